"""Column expressions for a record's numeric values and position codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roundstats.schema import POSITION_LABELS

INFINITY = float("inf")


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return F.when(F.abs(number) < INFINITY, number)


def decode_position(position: Column) -> Column:
    """Map position codes '1' to '6' to their labels, leaving other values unchanged."""
    label_map = F.create_map(
        *(F.lit(item) for pair in POSITION_LABELS.items() for item in pair)
    )
    code = position.cast("string")
    return F.coalesce(F.try_element_at(label_map, code), code)


def opening_price(closing_price: Column, price_change: Column) -> Column:
    """Return the price before the round, which is what a manager paid for that round's points."""
    return closing_price - price_change


def benefit_ratio(
    points: Column, price: Column, infinite_when_free: bool = False
) -> Column:
    """Return points per unit of price.

    A zero price gives null, because a single infinite ratio would dominate any mean. With
    `infinite_when_free`, non-zero points at a zero price give a signed infinity instead.
    """
    ratio = F.try_divide(points, price)
    if infinite_when_free:
        return F.when(
            (price == 0) & (points != 0), F.signum(points) * INFINITY
        ).otherwise(ratio)
    return ratio


def to_exact_decimal(number: Column) -> Column:
    """Cast to a decimal with scale 10, so that sums do not depend on the order of addition."""
    return number.try_cast("decimal(38,10)")
