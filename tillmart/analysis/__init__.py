"""Rankings, year-over-year comparisons, product classes, supplier risk and dashboard reports.

Each result is computed at its own grain, from narrow rows. Names and other attributes are joined
last, and annual metrics are denormalized onto weekly rows only in the detail views that need them.
"""
