"""Column expressions for numbers, times, text fields and message payloads."""
