"""Writers: files, message topics, databases, key-value stores and search indexes."""
