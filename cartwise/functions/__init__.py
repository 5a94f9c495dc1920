"""Column-level building blocks (text, time, money, bands, formatting)."""
