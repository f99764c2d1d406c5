"""Column expressions for cleaning text, numbers and timestamps. None raises on invalid values."""
