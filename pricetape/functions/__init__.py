"""Column expressions: JSON codecs, number and time parsing, formatting and rounding."""
