"""Jobs that list, search and count clinical notes."""
