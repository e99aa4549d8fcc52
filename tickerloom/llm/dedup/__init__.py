"""Deduplicate documents, line spans and sentence spans."""
