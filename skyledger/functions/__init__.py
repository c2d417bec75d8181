"""Column expressions for dates, text, numbers, JSON and geographic coordinates."""
