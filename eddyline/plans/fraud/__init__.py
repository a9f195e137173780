"""Payment fraud detection with rules that can be updated at runtime."""
