"""Format numeric and boolean columns as text for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.functions.numeric import ColumnOrName, as_column, is_finite


def format_decimal(value: ColumnOrName, suffix: str = "", decimals: int = 2) -> Column:
    """Format as fixed-point and append ``suffix``. Null and non-finite values become ``nan``."""
    text = F.when(is_finite(value), F.format_string(f"%.{decimals}f", value)).otherwise(
        "nan"
    )
    return F.concat(text, F.lit(suffix))


def format_percent(fraction: ColumnOrName) -> Column:
    """Format a fraction as a percentage with one decimal place: 0.61 becomes ``61.0%``."""
    return format_decimal(as_column(fraction) * 100, "%", decimals=1)


def format_boolean(flag: ColumnOrName) -> Column:
    """Format a boolean as the string ``True`` or ``False``."""
    return F.when(as_column(flag), "True").otherwise("False")
