"""Word counts over texts and over streams of word events."""
