"""Column expressions for safe arithmetic, time series windows, aggregates and text formatting."""
