"""Column-level expressions applied table-wide."""
