"""Site traffic: visitors, purchases and behaviour patterns."""
