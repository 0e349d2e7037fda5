"""Column builders, schemas and presets."""
