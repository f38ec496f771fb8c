"""Demand and supply ratios, and statistics that handle degenerate input safely."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, covar_pop, lit, stddev_pop, try_divide, when


def demand_excess_ratio(
    demand: Column | str = "demand",
    supply: Column | str = "supply",
    default: float = 1.0,
) -> Column:
    """Return requests per driver (``der``). By default, a bin with no drivers counts as balanced."""
    return coalesce(try_divide(demand, supply), lit(default))


def supply_elasticity(
    demand: Column | str = "demand",
    supply: Column | str = "supply",
    default: float = 0.0,
) -> Column:
    """Return drivers per request. The defaults differ, so this is not always the inverse of ``der``."""
    return coalesce(try_divide(supply, demand), lit(default))


def correlation(left: str, right: str) -> Column:
    """Return the Pearson correlation of two columns, or null if either is constant.

    The columns must be null in the same rows. The built-in ``corr`` fails on a constant column in ANSI mode.
    """
    has_variance = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    stddev_product = stddev_pop(left) * stddev_pop(right)
    return when(has_variance, try_divide(covar_pop(left, right), stddev_product))
