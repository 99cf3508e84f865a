"""Job definitions: which tables are read and written, and in what order."""
