"""Column expressions for text, dates, names, types, JSON values, filters and checksums."""
