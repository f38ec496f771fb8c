"""Column expressions: timestamp arithmetic, market ratios, surge rules and text parsing."""
