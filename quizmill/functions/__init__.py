"""Column expressions: exact ratios, wall-clock time, text parsing and record keys."""
