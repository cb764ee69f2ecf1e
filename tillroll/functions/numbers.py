"""Exact decimal arithmetic for monetary amounts, and safe division."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from tillroll.functions import ColumnOrName, as_column

# Prices and rates: up to nine integer digits and four decimal places.
AMOUNT_PATTERN = r"\A-?[0-9]{1,9}([.][0-9]{1,4})?\z"


def amount(text: ColumnOrName) -> Column:
    """Parse a price or rate as ``decimal(18,4)``; null if invalid, e.g. ``4,99`` or ``free``."""
    text = as_column(text)
    return when(text.rlike(AMOUNT_PATTERN), text.try_cast("decimal(18,4)"))


def price() -> Column:
    """Parse an event's price; null if missing or invalid."""
    return amount("item_price").alias("price")


def total(values: ColumnOrName) -> Column:
    """Sum a group's values, returning 0 if there are no non-null values."""
    return coalesce(F.sum(values), lit(0))


def sum_amounts(amounts: ColumnOrName) -> Column:
    """Sum a group's amounts exactly as ``decimal(38,4)``, returning 0 if there are none."""
    return total(amounts).cast("decimal(38,4)")


def calculate_royalty(revenue: ColumnOrName, rate: ColumnOrName) -> Column:
    """Multiply revenue by rate, returning ``decimal(38,8)``.

    The operands are narrowed so that the product fits 38 digits; Spark would round a wider one.
    """
    return as_column(revenue).cast("decimal(24,4)") * as_column(rate).cast(
        "decimal(13,4)"
    )


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double; null if the denominator is null or zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent_of(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a percentage; null if the denominator is null or zero."""
    return safe_divide(numerator, denominator) * 100
