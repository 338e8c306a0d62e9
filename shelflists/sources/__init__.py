"""Data I/O: source schemas, files, scratch storage, versioned tables and JDBC."""
