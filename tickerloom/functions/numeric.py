"""Arithmetic helpers that return null for undefined results.

Spark orders NaN above every number and, in ANSI mode, raises on division by zero. Both become null
here so that one invalid bar cannot rank highest in a comparison or fail a job.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A standard deviation or relative difference below this is floating-point noise.
EPSILON = 1e-12


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinities, using a range check to allow predicate pushdown."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def all_finite(*values: ColumnOrName) -> Column:
    """Return true if every value is non-null and finite."""
    return reduce(operator.and_, (F.abs(value) < math.inf for value in values))


def is_positive(value: ColumnOrName) -> Column:
    """Return true for a finite number greater than zero."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), as_column(value))


def relative_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return ``new / old - 1``, or null if ``old`` is zero or null."""
    return F.try_divide(new, old) - 1


def exceeds(
    value: ColumnOrName, other: ColumnOrName, margin: Column | float = 0.0
) -> Column:
    """Check whether ``value`` exceeds ``other`` by over ``margin``; false if either is null."""
    return F.coalesce(as_column(value) - as_column(other) > margin, F.lit(False))


def safe_scale(stddev: ColumnOrName) -> Column:
    """Return the divisor for standardising: ``stddev``, or 1 for a constant column."""
    stddev = as_column(stddev)
    return F.when(stddev < EPSILON, 1.0).otherwise(stddev)
