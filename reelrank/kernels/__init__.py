"""Small NumPy helpers that tasks apply to one bounded block of vectors at a time."""
