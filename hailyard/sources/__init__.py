"""Table definitions, and readers and writers for tables, dumps and extracts."""
