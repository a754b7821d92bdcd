"""Approximate quantiles and distinct counts, using mergeable sketches to avoid shuffling line-level data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.catalog import ready_made
from tieout.functions.amounts import (
    AMOUNT_TYPE,
    MEASURES,
    SCALE_FACTOR,
    unpivot_measures,
)
from tieout.operators.summarize import aggregate_by_period
from tieout.sources.lines import read_lines

# A KLL sketch of this size has a rank error below 0.02% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 16_384
# A HyperLogLog sketch with 2**15 registers has a standard error of 0.6%.
_DISTINCT_SKETCH_BITS = 15


@ready_made
def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles of non-zero line amounts per system and measure, to detect sign or unit errors.

    The sketches store amounts as integers scaled by 10,000, so each estimate is an amount present in the data.
    """
    dated_df = read_lines(spark, data_dir).filter(F.isnotnull("line_date"))
    scaled_df = dated_df.select(
        "source_system",
        *(
            F.when(F.col(m) != 0, (F.col(m) * SCALE_FACTOR).cast("bigint")).alias(m)
            for m in MEASURES
        ),
    )
    sketches_df = scaled_df.groupBy("source_system").agg(
        *(F.count(m).alias(f"n_{m}") for m in MEASURES),
        *(F.kll_sketch_agg_bigint(m, _QUANTILE_SKETCH_SIZE).alias(m) for m in MEASURES),
    )
    unpivoted_df = sketches_df.select(
        "source_system",
        unpivot_measures(lambda m: {"n": F.col(f"n_{m}"), "sketch": F.col(m)}),
    )
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    estimates = F.map_from_arrays(
        F.lit(list(percentiles)), F.kll_sketch_get_quantile_bigint("sketch", ranks)
    )
    return (
        unpivoted_df.filter(F.col("n") > 0)
        .select("*", F.explode(estimates).alias("percentile", "units"))
        .withColumn(
            "amount",
            (F.col("units").cast("decimal(18,0)") / SCALE_FACTOR).cast(AMOUNT_TYPE),
        )
        .select("source_system", "measure", "percentile", "n", "amount")
    )


@ready_made
def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient accounts per system by month, by year and overall (``ALL``).

    Duplicate exports cannot inflate the count. Yearly and overall counts merge the monthly sketches.
    """
    sketch = F.hll_sketch_agg("account_id", _DISTINCT_SKETCH_BITS).alias("sketch")
    monthly_df = aggregate_by_period(
        read_lines(spark, data_dir, ["a", "b"], keep=["account_id"]),
        by=["source_system"],
        aggregates=[F.count("*").alias("lines"), sketch],
    )
    rollup_periods = F.array(
        "period", F.substring_index("period", "-", 1), F.lit("ALL")
    )
    return (
        monthly_df.withColumn("period", F.explode(rollup_periods))
        .groupBy("source_system", "period")
        .agg(
            F.sum("lines").alias("lines"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("accounts"),
        )
    )
