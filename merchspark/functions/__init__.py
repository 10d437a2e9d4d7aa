"""Column expressions: reporting periods, measures and text parsing."""
