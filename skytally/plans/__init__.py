"""Batch jobs composed from the operators, and one runnable job per named query."""
