"""Column expressions: date arithmetic, counters, hashes, tail probabilities and text formatting."""
