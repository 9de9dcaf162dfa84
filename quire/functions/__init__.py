"""Column expressions: text cleaning, access-log parsing and time helpers."""
