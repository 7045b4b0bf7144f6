"""Readers and writers for the warehouse, uploaded files, exports and stored results."""
