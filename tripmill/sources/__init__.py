"""I/O for source files, the landing zone, stored tables and scratch space."""
