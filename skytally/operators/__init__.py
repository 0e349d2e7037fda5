"""DataFrame -> DataFrame operators: Silver refinement, Gold roll-ups, quality checks, diagnostics."""
