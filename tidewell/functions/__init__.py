"""Column expressions: lenient parsing, unit conversions, strict JSON checks, row selection."""
