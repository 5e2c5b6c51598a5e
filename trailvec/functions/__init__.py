"""Column expressions, and the small NumPy helpers that tasks use."""
