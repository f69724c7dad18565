"""Select a small, balanced portfolio based on the metrics of all products."""
