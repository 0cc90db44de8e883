"""Column expressions used across the layers."""
