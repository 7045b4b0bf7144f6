"""Jobs that profile the warehouse: its tables, join keys and codes."""
