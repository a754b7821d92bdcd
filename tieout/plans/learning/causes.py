"""Predict why a total differs from the ledger, using causes labelled on earlier reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.catalog import ready_made
from tieout.functions.amounts import (
    MEASURES,
    amount_failed,
    sum_measures,
    prefix_measures,
)
from tieout.functions.comparison import any_of
from tieout.functions.keys import concat_key
from tieout.operators.classifier import classify, train_classifier
from tieout.operators.reconcile import with_differences
from tieout.operators.summarize import BY_SYSTEM, aggregate_by_period
from tieout.plans.reconciliation.publishing import latest_notes
from tieout.plans.reconciliation.reports import read_entries
from tieout.sinks.tables import write_table
from tieout.sources.lines import read_lines
from tieout.sources.tables import read_table
from tieout.storage import materialize, new_folder

# Tree splits depend only on ordering, so any out-of-range value works as a null sentinel.
_MISSING_VALUE = -1e9


def _count(conditions: Iterable[Column]) -> Column:
    return sum(condition.eqNullSafe(True).cast("int") for condition in conditions)


def _build_features() -> dict[str, Column]:
    """Build features that indicate a mismatch's cause from the total, its entry and adjacent months."""
    diffs, ledger_amounts = (
        list(map(F.col, prefix_measures(prefix))) for prefix in ("diff", "ledger")
    )
    ratios = [
        F.try_divide(amount.cast("double"), F.col(m))
        for amount, m in zip(ledger_amounts, MEASURES)
    ]
    return {
        **{
            name: F.col(name)
            for name in ("systems", "files", "lines", "failed_lines", "entries")
        },
        "null_amounts": _count(amount.isNull() for amount in ledger_amounts),
        "whole_tens": _count(
            (amount % 10 == 0) & (diff != 0)
            for amount, diff in zip(ledger_amounts, diffs)
        ),
        "booked_less": _count(ratio < 1 for ratio in ratios),
        "booked_more": _count(ratio > 1 for ratio in ratios),
        "differing": _count(diff != 0 for diff in diffs),
        "largest_diff": F.greatest(*map(F.abs, diffs)),
        "least_ratio": F.least(*ratios),
        "greatest_ratio": F.greatest(*ratios),
        "diff_in_lines": F.try_divide(
            F.col("diff_charges") * F.col("lines"), F.col("charges")
        ),
        "booked_of_largest_file": F.try_divide("ledger_charges", "largest_file"),
        "largest_file_share": F.try_divide("largest_file", "charges"),
        "reversed_nearby": _count(
            (F.col(f"{side}.{name}") == -F.col(name)) & (F.col(name) != 0)
            for side in ("before", "after")
            for name in prefix_measures("diff")
        ),
    }


def _build_feature_inputs(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one row of feature inputs for each key in the lines or the ledger."""
    failed_count = F.count_if(any_of(map(amount_failed, MEASURES))).alias(
        "failed_lines"
    )
    file_totals = aggregate_by_period(
        lines,
        by=[*BY_SYSTEM, "file_id"],
        aggregates=[*sum_measures(), F.count("*").alias("lines"), failed_count],
    )
    totals = file_totals.groupBy("practitioner", "period").agg(
        *(F.sum(name).alias(name) for name in (*MEASURES, "lines", "failed_lines")),
        F.size(F.collect_set("source_system")).alias("systems"),
        F.count("*").alias("files"),
        F.max("charges").alias("largest_file"),
    )
    entries = ledger.groupBy(F.col("matchkey").alias("concat_key")).agg(
        F.count("*").alias("entries"),
        *(F.max(name).alias(name) for name in prefix_measures("ledger")),
    )
    joined = totals.withColumn("concat_key", concat_key()).join(
        entries, "concat_key", "full"
    )
    period_window = Window.partitionBy(
        F.coalesce("practitioner", "concat_key")
    ).orderBy("period")
    diffs = F.struct(*prefix_measures("diff"))
    return with_differences(joined).withColumns(
        {
            "before": F.lag(diffs).over(period_window),
            "after": F.lead(diffs).over(period_window),
        }
    )


def predict_causes(
    lines: DataFrame,
    ledger: DataFrame,
    notes: DataFrame,
    train_before: str,
    output_dir: str,
) -> DataFrame:
    """Train on keys last labelled before ``train_before`` and predict causes for the other labelled keys.

    Features come from lines and ledger entries only, never from note text. Under ``output_dir``,
    each run adds its model to ``models`` and overwrites ``predictions`` and per-cause ``accuracy``.
    """
    labels = latest_notes(notes.filter(F.isnotnull("cause")), "cause")
    features = {f"x_{name}": value for name, value in _build_features().items()}
    examples = labels.join(
        _build_feature_inputs(lines, ledger), "concat_key", "left"
    ).select(
        "concat_key",
        F.col("cause").alias("actual_cause"),
        (F.col("noted_at") < F.lit(train_before).cast("timestamp_ntz")).alias(
            "is_known"
        ),
        *(
            F.coalesce(v.cast("double"), F.lit(_MISSING_VALUE)).alias(name)
            for name, v in features.items()
        ),
    )
    examples = materialize(examples, "cause-examples")
    train_df = examples.filter("is_known")
    test_df = examples.filter(~F.col("is_known"))
    model = train_classifier(
        train_df, ["concat_key"], features, "actual_cause", f"{output_dir}/models"
    )
    scored_df = classify(model, test_df).select(
        "concat_key",
        "actual_cause",
        F.col("predicted").alias("predicted_cause"),
        "confidence",
    )
    predictions = write_table(scored_df, f"{output_dir}/predictions")
    key_count = F.count("*")
    correct_count = F.count_if(F.col("predicted_cause") == F.col("actual_cause"))
    accuracy = predictions.groupBy("actual_cause").agg(
        key_count.alias("keys"),
        correct_count.alias("right"),
        (correct_count / key_count).alias("accuracy"),
    )
    write_table(accuracy, f"{output_dir}/accuracy")
    return predictions


@ready_made
def predict_mismatch_cause(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: str = "2025-09-01",
) -> DataFrame:
    """Return a predicted cause and confidence for each key labelled on or after ``train_before``."""
    return predict_causes(
        read_lines(spark, data_dir),
        read_entries(spark, data_dir),
        read_table(spark, data_dir, "review_notes"),
        train_before,
        output_dir or new_folder(spark, "causes"),
    )
