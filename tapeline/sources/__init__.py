"""I/O for input tables, topics, stored tables and working directories."""
