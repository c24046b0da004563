"""Column expressions: geometry, colour, time, CSV cells and common predicates."""
