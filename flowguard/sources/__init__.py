"""I/O for input tables, JSON hits and records, committed tables and scratch space."""
