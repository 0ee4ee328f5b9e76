"""Models trained on actas and shop events."""
