"""Column expressions and small NumPy routines that tasks apply to a single matrix tile."""
