"""Column expressions, and NumPy routines that tasks run on a single block of bounded size."""
