"""An equi-join that handles data skew by salting hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.comparison import any_of
from tieout.storage import get_shuffle_partitions

ROWS_PER_TASK_SETTING = "spark.tieout.skew.rowsPerTask"
_ROWS_PER_TASK = 200_000
_SKETCH_KEYS = 10_000

_JOIN_TYPES = {"matched": "inner", "few": "left", "many": "right"}


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a plain scan is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the frame is within the session's ``autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold >= 0 and estimate_size_bytes(df) <= threshold


def join_skewed(
    few: DataFrame,
    many: DataFrame,
    on: Sequence[str],
    keep: Literal["matched", "few", "many"] = "matched",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``few``, which has few rows per key, to ``many``, which may be arbitrarily skewed.

    Adaptive query execution cannot split a partition on the nullable side of an outer join, nor
    when the other side comes directly from an aggregate, and this library needs both cases.
    Instead, hot keys are detected first, at most one per shuffle partition. Their rows in ``many``
    are salted across several tasks and their rows in ``few`` are replicated for each salt. Any
    other key has fewer rows than an average partition. Falls back to a regular join if there are
    no hot keys or one side is small enough for Spark to broadcast.

    Args:
        keep: The side whose unmatched rows are preserved, as in a left or right outer join.
        sizes: Optional precomputed ``count`` of rows in ``many`` per join key.
    """
    on, how = list(on), _JOIN_TYPES[keep]
    if (keep != "many" and fits_broadcast(many)) or (
        keep != "few" and fits_broadcast(few)
    ):
        return few.join(many, on, how)

    key = F.xxhash64(
        *(
            F.col(field.name).try_cast(field.dataType)
            for field in many.select(*on).schema
        )
    )
    salt_counts = _hot_keys(many, key, sizes, get_shuffle_partitions(many.sparkSession))
    if not salt_counts:
        return few.join(many, on, how)
    values_sql = ", ".join(
        f"({key_hash}L, {num_salts})" for key_hash, num_salts in salt_counts.items()
    )
    salts_df = F.broadcast(
        many.sparkSession.sql(f"SELECT * FROM VALUES {values_sql} AS hot(_key, _salts)")
    )
    many, few = (
        df.withColumn("_key", key).join(salts_df, "_key", "left").drop("_key")
        for df in (many, few)
    )

    # Salt by input partition rather than randomly, so a row goes to the same task on retry.
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = many.withColumns(
        {"_salt": F.spark_partition_id() % num_salts, "_found": F.lit(True)}
    ).drop("_salts")
    replicated_df = few.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined_df = replicated_df.join(salted_df, [*on, "_salt"], how)
    if keep == "few":
        # A non-null hot key always has a match, though not necessarily for every salt.
        is_unmatched = F.isnull("_salts") | (
            any_of(map(F.isnull, on)) & (F.col("_salt") == 0)
        )
        joined_df = joined_df.filter(is_unmatched | F.isnotnull("_found"))
    return joined_df.drop("_salt", "_salts", "_found")


def find_skewed_keys(many: DataFrame, on: Sequence[str]) -> DataFrame:
    """Precompute ``sizes`` for a repeatedly joined DataFrame, to avoid rescanning it for each join.

    Counts are computed eagerly. Only keys large enough to salt are kept, at most one per shuffle partition.
    """
    spark = many.sparkSession
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_ROWS_PER_TASK)))
    skewed_df = many.groupBy(*on).count().filter(F.col("count") > rows_per_task)
    return spark.createDataFrame(
        skewed_df.orderBy(F.desc("count"))
        .limit(get_shuffle_partitions(spark))
        .toArrow()
    )


def _hot_keys(
    many: DataFrame, key: Column, sizes: DataFrame | None, tasks: int
) -> dict[int, int]:
    """Return the salt count by key hash for at most ``tasks`` hot keys.

    Without ``sizes``, a mergeable sketch finds them without shuffling the keys. Its approximation
    errors cannot change the join result.
    """
    rows_per_task = int(
        many.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(_ROWS_PER_TASK))
    )
    if sizes is None:
        sketch_sql = f"approx_top_k(key, {min(tasks, _SKETCH_KEYS)}, {_SKETCH_KEYS})"
        top_keys = many.select(key.alias("key")).agg(F.expr(sketch_sql)).collect()[0][0]
    else:
        skewed_df = sizes.filter(F.col("count") > rows_per_task).select(key, "count")
        top_keys = skewed_df.orderBy(F.desc("count")).take(tasks)
    return {
        key_hash: min(math.ceil(count / rows_per_task), tasks)
        for key_hash, count in top_keys
        if count > rows_per_task
    }
