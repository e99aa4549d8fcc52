"""DataFrame transformations, each processing all tickers in a single query plan.

A parameter named ``prices`` takes a price table as stored, with one row per ticker and day.
A parameter named ``bars`` takes that table after ``returns.filter_usable_bars``.
"""
