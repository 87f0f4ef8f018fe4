"""Column expressions shared by the operators (strings, dates, durations, aggregates)."""
