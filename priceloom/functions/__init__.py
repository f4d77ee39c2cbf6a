"""Column expressions: cleaning, JSON, exact money arithmetic and dashboard measures."""
