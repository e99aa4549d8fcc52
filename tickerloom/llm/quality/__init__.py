"""Text quality filtering: a trained classifier, and heuristic rules that need no Python UDFs."""
