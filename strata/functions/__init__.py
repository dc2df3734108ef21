"""Column -> Column scalar helpers."""
