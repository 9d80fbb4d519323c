"""Column expressions for cleaning and comparing values. Values may be columns or column names."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, to_column(value))


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is positive and finite, otherwise null."""
    value = to_column(value)
    return F.when((value > 0) & (value < math.inf), value)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0).cast("long")


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group has more than one distinct non-null value. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)


def count_below(thresholds: Column | str, value: Column | str) -> Column:
    """Count the elements of the array ``thresholds`` that are less than the value; null if the value is null.

    Appending the value and sorting supports codegen, so it is many times faster than filtering with a lambda.
    """
    value = to_column(value)
    return (
        F.array_position(F.sort_array(F.concat(thresholds, F.array(value))), value) - 1
    )


def hash_fraction(value: Column | str) -> Column:
    """Hash the value to a number in [0, 1), for deterministic sampling that is independent of partitioning."""
    return F.pmod(F.xxhash64(value, F.lit("sample")), F.lit(2**40)) / 2**40
