"""Column expressions: cell conversion, natural keys, text and time helpers."""
