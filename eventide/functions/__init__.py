"""Column expressions: parsing of raw messages, hashing and text splitting."""
