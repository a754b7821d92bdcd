"""Infer a column's role from its values, to suggest mappings for unconfigured headers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.catalog import ready_made
from tieout.config import SystemConfig
from tieout.functions.amounts import parse_amount, total
from tieout.functions.dates import clean_month_text, parse_date
from tieout.operators.classifier import classify, train_classifier
from tieout.operators.file_audits import role_of_header
from tieout.plans.exports.files import read_stored_exports
from tieout.profiles import FILE_SYSTEMS
from tieout.sinks.tables import write_table
from tieout.sources.sheets import read_sheets, explode_sheet_cells
from tieout.storage import materialize, new_folder

OTHER_ROLE = "other"

_COLUMN_KEY = ["file_path", "column_no"]


def _profile_columns(sheets: DataFrame) -> DataFrame:
    """Return one row per non-empty column, with statistics that do not depend on row order."""
    file_cols = ["file_path", "source_system", "modified_at"]
    text, amount = F.col("cell_text"), F.col("amount")
    cells = explode_sheet_cells(sheets, file_cols).withColumns(
        {"date": parse_date(clean_month_text(text)), "amount": parse_amount(text)}
    )
    predicates = {
        "dates": F.isnotnull("date"),
        "mid_month": F.day("date") > 1,
        "amounts": amount.isNotNull(),
        "fractions": amount % 1 != 0,
        "negatives": amount < 0,
        "zeros": amount == 0,
        "capitalized": text.rlike(r"^\p{Lu}\p{Ll}"),
        "spaced": text.contains(" "),
    }
    cell_count = F.count("*")
    return cells.groupBy(*file_cols, "column_no", "header").agg(
        *(
            (F.count_if(predicate) / cell_count).alias(f"x_{name}")
            for name, predicate in predicates.items()
        ),
        (F.sum(F.length(text)) / cell_count).alias("x_length"),
        F.try_divide(F.min(F.abs(amount)), F.max(F.abs(amount))).alias("x_evenness"),
        cell_count.alias("cells"),
        total(F.abs(amount)).alias("money"),
    )


def _build_relative_features(systems: Sequence[SystemConfig]) -> dict[str, Column]:
    """Build features that compare columns within a file. Charges tend to be the largest amounts."""
    file_window = Window.partitionBy("file_path")
    money = F.col("money")
    # Account numbers and unit counts are also numeric, but are small or similar in magnitude.
    is_money = (money > 10 * F.col("cells")) & (
        (F.col("x_evenness") < 0.5) | (F.col("x_fractions") > 0)
    )
    return {
        "x_place": F.col("column_no"),
        "x_filled": F.col("cells") / F.max("cells").over(file_window),
        "x_mean": money / F.col("cells"),
        "x_date_place": F.count_if(F.col("x_dates") > 0.5).over(
            file_window.orderBy("column_no")
        ),
        "x_money_place": F.count_if(is_money).over(file_window.orderBy("column_no")),
        "x_money_rank": F.count_if(is_money).over(file_window.orderBy(money.desc())),
        "x_money_share": F.try_divide(
            money, F.sum(F.when(is_money, money)).over(file_window)
        ),
        "x_cents_rank": F.count_if(F.col("x_fractions") > 0.2).over(
            file_window.orderBy(money.desc())
        ),
        "x_system": F.array_position(
            F.lit([s.name for s in systems]), F.col("source_system")
        ),
    }


def column_suggestions(
    sheets: DataFrame,
    systems: Sequence[SystemConfig],
    train_before: str,
    output_dir: str,
) -> DataFrame:
    """Train on the column mappings of older files and suggest a role for each column in newer files.

    Headers are used as labels, never as features, so renaming a column does not change its
    suggestion. Under ``output_dir``, each run adds its model to ``models`` and overwrites
    ``suggestions`` and ``proposed_mappings``. The latter lists unmapped headers whose predicted
    role is otherwise missing from their file.
    """
    profiles = _profile_columns(sheets).withColumns(_build_relative_features(systems))
    feature_cols = [name for name in profiles.columns if name.startswith("x_")]
    examples = profiles.filter(F.isnotnull("header")).select(
        *_COLUMN_KEY,
        "source_system",
        "header",
        F.coalesce(role_of_header(systems), F.lit(OTHER_ROLE)).alias("mapped_role"),
        (F.col("modified_at") < F.lit(train_before).cast("timestamp_ntz")).alias(
            "is_known"
        ),
        *(
            F.coalesce(F.col(name).cast("double"), F.lit(-1.0)).alias(name)
            for name in feature_cols
        ),
    )
    examples = materialize(examples, "column-examples")
    train_df = examples.filter("is_known")
    test_df = examples.filter(~F.col("is_known"))
    model = train_classifier(
        train_df, _COLUMN_KEY, feature_cols, "mapped_role", f"{output_dir}/models"
    )
    scored_df = (
        classify(model, test_df)
        .drop("is_known", *feature_cols)
        .fillna({"predicted": OTHER_ROLE, "confidence": 0.0})
        .withColumnRenamed("predicted", "suggested_role")
    )
    suggestions = write_table(scored_df, f"{output_dir}/suggestions")
    write_table(_propose_mappings(suggestions), f"{output_dir}/proposed_mappings")
    return suggestions.drop("source_system")


def _propose_mappings(suggestions: DataFrame) -> DataFrame:
    mapped_roles = F.collect_set("mapped_role").over(Window.partitionBy("file_path"))
    return (
        suggestions.withColumn(
            "is_filled", F.array_contains(mapped_roles, F.col("suggested_role"))
        )
        .filter((F.col("mapped_role") == OTHER_ROLE) & ~F.col("is_filled"))
        .groupBy("source_system", "header", "suggested_role")
        .agg(
            F.count("*").alias("files"),
            F.avg("confidence").alias("confidence"),
            F.min("file_path").alias("example_path"),
        )
    )


@ready_made
def suggest_column_roles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: str = "2025-04-01",
) -> DataFrame:
    """Return a suggested role and confidence for each column of exports modified since ``train_before``."""
    sheets = read_sheets(read_stored_exports(spark, data_dir))
    folder = output_dir or new_folder(spark, "column-roles")
    return column_suggestions(sheets, list(FILE_SYSTEMS.values()), train_before, folder)
