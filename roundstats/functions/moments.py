"""Least-squares regression and correlation computed from the central moments of two columns.

Spark merges central moments across partitions without the catastrophic cancellation of raw sums
of squares. Constant columns are detected by comparing min and max, because rounding error can
leave a merged variance slightly off zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum fraction of the variance that rounding error can leave unexplained in a perfect linear fit.
_ROUNDING_TOLERANCE = 1e-13


def pair_moments() -> list[Column]:
    """Return aggregate expressions for the moments of `x` and `y`, which must be null in the same rows."""
    n = F.count("x")
    return [
        n.alias("n"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
        (F.var_pop("x") * n).alias("sxx"),
        (F.var_pop("y") * n).alias("syy"),
        (F.covar_pop("x", "y") * n).alias("sxy"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        (F.min("y") < F.max("y")).alias("y_varies"),
    ]


def slope() -> Column:
    """Return the least-squares slope, or null if `x` has fewer than two distinct values."""
    return F.when(_x_has_variance(), F.try_divide("sxy", "sxx"))


def intercept() -> Column:
    return F.col("mean_y") - slope() * F.col("mean_x")


def correlation() -> Column:
    """Return the Pearson correlation coefficient, or null if either column is constant."""
    corr = F.try_divide("sxy", F.sqrt(F.col("sxx") * F.col("syy")))
    return F.when(
        _x_has_variance() & F.col("y_varies"),
        F.when(F.abs(corr) > 1, F.signum(corr)).otherwise(corr),
    )


def residual_sum_of_squares() -> Column:
    """Return the sum of squared residuals of the least-squares fit."""
    rss = F.col("syy") - slope() * F.col("sxy")
    return F.when(rss > _ROUNDING_TOLERANCE * F.col("syy"), rss).otherwise(0.0)


def _x_has_variance() -> Column:
    return F.col("min_x") < F.col("max_x")
