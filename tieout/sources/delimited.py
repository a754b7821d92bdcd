"""Read CSV and TSV exports that are too large for a single task with Spark's native CSV source.

Files are split across tasks and never pass through Python. This requires that all of a system's files
with the same suffix share one header, and that there are no multiline fields. A file that violates
these rules fails the job instead of producing misaligned amounts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.config import SystemConfig
from tieout.functions.text import column, normalize_header
from tieout.sources.decoding import DELIMITERS, NULL_TOKENS
from tieout.sources.export_tree import (
    is_lock_file,
    path_segment,
    select_exports,
    with_folder_columns,
)
from tieout.sources.folders import decode_path
from tieout.storage import escape_glob, materialize


def _read_records(
    spark: SparkSession, root: str, system: str, suffix: str
) -> tuple[DataFrame, list[str]]:
    """Return a DataFrame of each record's ``file_path``, input ``split`` and ``cells``, plus the headers."""
    raw_df = spark.read.csv(
        f"{escape_glob(f'{root}/{system}')}/[^_.]*/*.{suffix}",
        sep=DELIMITERS[suffix],
        header=True,
        enforceSchema=False,
        escape='"',
        mode="FAILFAST",
    )
    cells = (
        F.when(~column(name).isin(*NULL_TOKENS), column(name))
        for name in raw_df.columns
    )
    records = raw_df.select(
        F.substring_index(decode_path(F.col("_metadata.file_path")), "/", -3).alias(
            "file_path"
        ),
        F.col("_metadata.file_block_start").alias("split"),
        F.array(*cells).cast("array<string>").alias("cells"),
    )
    return records.filter(~is_lock_file()), raw_df.columns


def read_uniform_exports(
    spark: SparkSession, root: str, system: str, suffix: str = "csv"
) -> DataFrame:
    """Read one system's delimited exports in a single pass, as a table for ``run_job_on_tables``.

    Rows are not numbered, so reducers that depend on row position are unsupported, and Spark skips
    names that start with ``_`` or ``.``. The ``uniform_delimited`` system setting has neither limitation.
    """
    records, raw_headers = _read_records(spark, root, system, suffix)
    cells = (
        F.col("cells")[index].alias(name) for index, name in enumerate(raw_headers)
    )
    return records.select(path_segment(1).alias("practitioner"), *cells)


def is_uniform(systems: Sequence[SystemConfig]) -> Column:
    """Return whether ``read_uniform_sheets`` handles a file. Paths hidden from Spark use the Python decoder."""
    is_visible = F.col("file_path").rlike(
        r"(?s)^[^/]+/[^_./][^/]*/[^_./][^/]*\.[ct]sv\z"
    )
    return is_visible & path_segment(2).isin(
        [system.name for system in systems if system.uniform_delimited]
    )


def read_uniform_sheets(
    files: DataFrame, root: str, systems: Sequence[SystemConfig]
) -> list[DataFrame]:
    """Read the ``is_uniform`` exports in the file table of ``root`` as sheets. Empty rows are not numbered."""
    if not any(system.uniform_delimited for system in systems):
        return []
    exports = select_exports(
        files.filter(is_uniform(systems)), [system.name for system in systems]
    )
    group_key = F.array("source_system", F.substring_index("file_path", ".", -1))
    return [
        _records_to_sheets(
            exports.filter(group_key == F.lit(group)),
            *_read_records(files.sparkSession, root, *group),
        )
        for (group,) in exports.select(group_key).distinct().collect()
    ]


def _records_to_sheets(
    exports: DataFrame, records: DataFrame, raw_headers: Sequence[str]
) -> DataFrame:
    """Build one metadata-only block per file and one block per line, numbered from its split's offset."""
    normalized_headers = list(map(normalize_header, raw_headers))
    if len(set(normalized_headers)) < len(raw_headers):
        raise ValueError(
            f"several of the headers {raw_headers} are equal once normalized"
        )
    records = materialize(
        records.withColumn("id", F.monotonically_increasing_id()), "records"
    )
    has_values = F.exists("cells", F.isnotnull)
    splits = records.groupBy("file_path", "split").agg(
        F.count("*").alias("count"),
        F.count_if(has_values).alias("line_count"),
        F.max("id").alias("last"),
    )
    running_count = F.sum("count").over(
        Window.partitionBy("file_path").orderBy("split")
    )
    splits = materialize(
        splits.withColumn("offset", 1 + running_count - F.col("last")), "splits"
    )

    row_no = (F.col("id") + F.col("offset")).cast("int")
    line_blocks = (
        records.filter(has_values)
        .join(splits, ["file_path", "split"])
        .select(
            "file_path",
            row_no.alias("block_no"),
            F.array(F.struct(row_no.alias("row_no"), "cells")).alias("lines"),
        )
    )
    file_blocks = (
        exports.join(splits, "file_path", "left")
        .groupBy("file_path")
        .agg(
            F.lit(0).alias("block_no"),
            F.coalesce(F.sum("line_count"), F.lit(0)).alias("line_count"),
        )
    )
    header_cols = {
        "raw_headers": F.lit(list(raw_headers)),
        "headers": F.lit(normalized_headers),
    }
    return with_folder_columns(
        file_blocks.unionByName(line_blocks, allowMissingColumns=True)
    ).withColumns(header_cols)
