"""Data sources and storage: the price feed, export files and stored tables."""
