"""Forecast monthly charges as a baseline for validating exports before the ledger is available."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.catalog import ready_made
from tieout.functions.dates import format_period
from tieout.operators.summarize import BY_PRACTITIONER, aggregate_by_period
from tieout.sources.lines import read_lines
from tieout.storage import materialize

# Half-life, in months, of the exponential decay weights applied to past totals.
_HALF_LIFE = 12
# Each month's ratio to the practitioner's median is clipped to [1 / _CLIP, _CLIP].
_CLIP = 2.0
# Prior weight, in months, that shrinks each seasonal factor toward 1 to stabilize small samples.
_PRIOR_MONTHS = 10
# Sum as decimals so that forecasts are deterministic regardless of task order.
_DECIMAL_TYPE = "decimal(28,9)"


def forecast_charges(totals: DataFrame, last_month: str, horizon: int = 3) -> DataFrame:
    """Forecast the months after ``last_month`` for each practitioner with a total in that month.

    A forecast is the practitioner's level times the calendar month's seasonal factor. A single
    practitioner has too little history to estimate seasonality, so the factors are pooled across
    practitioners. The level is an exponentially weighted mean of seasonally adjusted charges,
    clipped to limit the effect of duplicate or partial exports.

    Args:
        totals: Monthly totals per practitioner from ``aggregate_by_period``. Totals after
            ``last_month`` are only used to populate ``actual_charges``.
    """
    origin = F.lit(last_month).cast("date")
    practitioner_window = Window.partitionBy("practitioner")
    charges = F.col("charges")
    weight = F.col("weight")
    history = totals.filter(F.col("period_start") <= origin).withColumns(
        {
            "month": F.month("period_start"),
            "weight": F.pow(0.5, F.months_between(origin, "period_start") / _HALF_LIFE),
        }
    )

    def clipped_ratio(value: Column) -> Column:
        ratio = F.coalesce(F.try_divide(value, F.col("usual")), F.lit(1.0))
        return F.least(F.greatest(ratio, F.lit(1 / _CLIP)), F.lit(_CLIP))

    def weighted_mean(value: Column, prior: int = 0) -> Column:
        weighted_sum, total_weight = (
            F.sum(v.cast(_DECIMAL_TYPE)).cast("double")
            for v in (weight * value, weight)
        )
        return F.try_divide(weighted_sum + prior, total_weight + prior)

    # Safe to broadcast: at most twelve rows.
    seasonal_factors = F.broadcast(
        history.withColumn("usual", F.median(charges).over(practitioner_window))
        .groupBy("month")
        .agg(weighted_mean(clipped_ratio(charges), _PRIOR_MONTHS).alias("factor"))
    )
    adjusted_charges = charges / F.col("factor")
    levels = (
        history.join(seasonal_factors, "month")
        .withColumn("usual", F.median(adjusted_charges).over(practitioner_window))
        .groupBy("practitioner")
        .agg(
            (F.max("usual") * weighted_mean(clipped_ratio(adjusted_charges))).alias(
                "level"
            ),
            F.max(F.when(F.col("period_start") == origin, charges)).alias(
                "last_charges"
            ),
        )
    )
    forecast_months = F.explode(
        F.array(*(F.add_months(origin, step) for step in range(1, horizon + 1)))
    )
    forecast = F.bround(F.col("level") * F.coalesce("factor", F.lit(1.0)), 2)
    return (
        levels.filter(F.isnotnull("last_charges"))
        .withColumn("period_start", forecast_months)
        .withColumn("month", F.month("period_start"))
        .join(seasonal_factors, "month", "left")
        .join(totals, ["practitioner", "period_start"], "left")
        .select(
            "practitioner",
            format_period("period_start").alias("period"),
            "last_charges",
            charges.alias("actual_charges"),
            forecast.alias("forecast_charges"),
        )
    )


@ready_made
def forecast_monthly_totals(
    spark: SparkSession, data_dir: str, last_month: str = "2025-09"
) -> DataFrame:
    """Forecast each practitioner's charges for the three months after ``last_month``."""
    totals = aggregate_by_period(read_lines(spark, data_dir), BY_PRACTITIONER)
    charges = materialize(
        totals.select("practitioner", "period_start", "charges"), "charges"
    )
    return forecast_charges(charges, last_month)
