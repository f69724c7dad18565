"""Read raw source tables and write job outputs."""
