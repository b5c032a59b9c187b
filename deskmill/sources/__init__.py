"""I/O for input schemas, standalone data files, JSON config documents and published tables."""
