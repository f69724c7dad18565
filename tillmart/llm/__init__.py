"""Text preprocessing for language model training: extraction, filtering, deduplication and packing.

The operators take and return DataFrames. Spark handles partitioning and shuffling; within a task,
Arrow batches are split into bounded-size slices and processed with NumPy. Nothing else in the
library depends on this package.
"""
