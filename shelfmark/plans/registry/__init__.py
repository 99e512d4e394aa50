"""Jobs that register and maintain metadata."""
