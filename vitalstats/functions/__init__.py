"""Column-level building blocks: classification schemes, parsers, rate formulas."""
