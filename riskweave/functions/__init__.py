"""Column expressions used by the operators: dates, hashing, special functions."""
