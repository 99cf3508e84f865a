"""I/O for input files, stored tables, databases and working directories."""
