"""Column expressions of the intake: units, times, keys, labels, numbers, messages."""
