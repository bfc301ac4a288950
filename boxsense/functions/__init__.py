"""Column-level building blocks: time bounds, text parsing and exact rounding."""
