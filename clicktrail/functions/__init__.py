"""Column expressions: engine labels, Accept-Language parsing, times, text lines, JSON lines."""
