"""Spark aggregate expressions for the reducers available in config. All except ``size`` ignore nulls."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.functions.amounts import total

# Absolute skewness below this threshold is treated as floating-point noise on a symmetric group.
_SKEW_EPSILON = 1e-6


class Reduction(NamedTuple):
    """An aggregation spec: apply ``reducer`` to the ``source`` column and alias it as ``output``."""

    source: str
    reducer: str
    output: str


def _variance(value: Column) -> Column:
    return (
        F.when(F.count(value) < 2, None)
        .when(F.min(value) == F.max(value), 0.0)
        .otherwise(F.var_samp(value))
    )


def _skew(value: Column) -> Column:
    """Return the sample skewness. Spark's ``skewness`` computes population skewness."""
    n = F.count(value).cast("double")
    skew = F.skewness(value) * F.try_divide(F.sqrt(n * (n - 1)), n - 2)
    is_skewed = (F.min(value) < F.max(value)) & (F.abs(skew) >= _SKEW_EPSILON)
    return F.when(n < 3, None).when(is_skewed, skew).otherwise(0.0)


def _product(value: Column) -> Column:
    """Return the product of the non-null values, or 1 if there are none.

    A running product can overflow or underflow even when the final result fits in a double.
    Summing logarithms avoids this, so it is used as a fallback whenever the two results differ.
    """
    direct_product = F.product(value)
    magnitude = F.exp(F.sum(F.log(F.abs(value))))
    product_from_logs = F.when(F.count_if(value < 0) % 2 == 0, magnitude).otherwise(
        -magnitude
    )
    return (
        F.when(F.count(value) == 0, 1.0)
        .when(F.bool_or(value == 0), 0.0)
        .when(
            F.abs(direct_product - product_from_logs) < magnitude * 1e-9, direct_product
        )
        .otherwise(product_from_logs)
    )


AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "sum": total,
    "prod": _product,
    "mean": lambda value: F.try_divide(F.sum(value).cast("double"), F.count(value)),
    "min": F.min,
    "max": F.max,
    "count": F.count,
    "size": lambda value: F.count(F.lit(1)),
    "nunique": F.count_distinct,
    "var": _variance,
    "std": lambda value: F.sqrt(_variance(value)),
    "sem": lambda value: F.sqrt(F.try_divide(_variance(value), F.count(value))),
    "skew": _skew,
    "any": lambda value: F.count_if(value != 0) > 0,
    "all": lambda value: F.count_if(value == 0) == 0,
}

# Order-dependent aggregates, which also take each row's position within its group.
ORDERED_AGGREGATES: dict[str, Callable[[Column, Column], Column]] = {
    "first": lambda value, position: F.min_by(
        value, F.when(value.isNotNull(), position)
    ),
    "last": lambda value, position: F.max_by(
        value, F.when(value.isNotNull(), position)
    ),
}

# Both are aliases for the exact median, which needs a separate query plan.
MEDIAN_REDUCERS = ("median", "quantile")

REDUCERS = (*AGGREGATES, *ORDERED_AGGREGATES, *MEDIAN_REDUCERS)
TEXT_REDUCERS = ("sum", "min", "max", "count", "size", "nunique", "first", "last")
