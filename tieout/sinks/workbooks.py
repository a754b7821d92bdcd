"""Write a table of any size as a sorted series of workbooks, each built within a single Spark task."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tieout.config import MAX_SHEET_ROWS
from tieout.functions.text import column
from tieout.operators.ordering import add_global_index
from tieout.storage import (
    Folder,
    prepare_output_folder,
    run_concurrently,
    scratch,
    get_shuffle_partitions,
)
from tieout.xlsx import add_continuation_columns, write_sheet

_LINE_END = "\n"
_TEMP_FOLDER = "_temporary"


def _stem(path: str) -> str:
    return posixpath.basename(path.rstrip("/")).removesuffix(".xlsx")


def _file_name(path: str, number: int) -> str:
    return f"{_stem(path)}-{number:05d}.xlsx"


def workbook_name_pattern(path: str) -> str:
    """Return a regex matching the file and partition names that ``write_workbooks`` creates under ``path``."""
    return rf"{re.escape(_stem(path))}-\d{{5,}}\.xlsx|workbook=\d+"


def write_workbooks(
    df: DataFrame,
    path: str,
    order_by: Sequence[str],
    rows_per_workbook: int = MAX_SHEET_ROWS,
    omit: Sequence[str] = (),
    continue_text: bool = False,
) -> None:
    """Overwrite the folder ``path`` with numbered workbooks named after it, starting at ``<name>-00001.xlsx``.

    Every workbook except the last is full, and empty input produces none. A failed or retried task
    leaves no partial workbook, output from earlier runs is removed, and ``_SUCCESS`` is created
    once all workbooks are written.

    Args:
        order_by: Columns to sort by, ascending with nulls first.
        omit: Columns used only for sorting and excluded from the sheets.
        continue_text: Whether to split text over the cell size limit into continuation columns, which
            ``read_workbooks`` reassembles. If false, the columns are fixed and such text raises an error.
    """
    if not 0 < rows_per_workbook <= MAX_SHEET_ROWS:
        raise ValueError(
            f"a workbook holds between 1 and {MAX_SHEET_ROWS} rows below its header"
        )
    spark = df.sparkSession
    output_cols = [column(name) for name in df.columns if name not in omit]
    # The hash breaks ties deterministically. The partition ID lets duplicate rows be split across partitions.
    tiebreakers = {
        "_content": F.xxhash64(*output_cols),
        "_partition": F.spark_partition_id(),
    }
    workbook_id = F.expr(f"int(_position div {rows_per_workbook} + 1)").alias(
        "_workbook"
    )
    with scratch(spark):
        workbook_groups = (
            add_global_index(
                df.withColumns(tiebreakers),
                [column(c) for c in (*order_by, *tiebreakers)],
                "_position",
            )
            .select(F.struct(*output_cols).alias("cells"), "_position", workbook_id)
            .repartitionById(get_shuffle_partitions(spark), "_workbook")
            .groupBy("_workbook")
        )
        prepare_output_folder(spark, path, workbook_name_pattern(path))
        if uri := Folder(spark, path).arrow_uri():
            _save_in_tasks(spark, workbook_groups, path, uri, continue_text)
        else:
            _save_through_hadoop(spark, workbook_groups, path, continue_text)


def _content(group: pa.Table, continue_text: bool) -> bytes:
    table = pa.Table.from_struct_array(group.sort_by("_position")["cells"])
    return write_sheet(
        add_continuation_columns(table) if continue_text else table, _LINE_END.encode()
    )


def _save_in_tasks(
    spark: SparkSession,
    workbook_groups: GroupedData,
    path: str,
    uri: str,
    continue_text: bool,
) -> None:
    """Write each workbook from its task to a temporary file, then rename it. Retries write identical bytes."""

    def save_workbook(group: pa.Table) -> pa.Table:
        fs, root = FileSystem.from_uri(uri)
        fs.create_dir(f"{root}/{_TEMP_FOLDER}")
        temp_path = f"{root}/{_TEMP_FOLDER}/{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            stream.write(_content(group, continue_text))
        fs.move(temp_path, f"{root}/{_file_name(path, group['_workbook'][0].as_py())}")
        return group.select(["_workbook"])[:1]

    folder = Folder(spark, path)
    try:
        workbook_groups.applyInArrow(save_workbook, "_workbook int").write.format(
            "noop"
        ).mode("append").save()
    finally:
        folder.remove_own(_TEMP_FOLDER)
    folder.touch("_SUCCESS")


def _save_through_hadoop(
    spark: SparkSession, workbook_groups: GroupedData, path: str, continue_text: bool
) -> None:
    """Write workbooks with Spark's text writer, then rename them. Fallback for file systems Arrow cannot open."""

    def build_workbook(group: pa.Table) -> pa.Table:
        # The text writer appends a newline to each value. That byte is declared as the ZIP archive comment
        # and stripped here, so the appended newline completes the file instead of becoming trailing data.
        content = _content(group, continue_text)[: -len(_LINE_END)]
        return pa.table({"workbook": group["_workbook"][:1], "content": [content]})

    binary_df = workbook_groups.applyInArrow(
        build_workbook, "workbook int, content binary"
    )
    text_df = binary_df.withColumn("content", F.col("content").cast("string"))
    text_df.write.mode("append").partitionBy("workbook").text(path, "none", _LINE_END)
    folder = Folder(spark, path)

    def rename_part_file(partition_dir: str) -> None:
        (part_file,) = (
            entry for entry in folder.names(partition_dir) if entry.startswith("part-")
        )
        folder.rename(
            f"{partition_dir}/{part_file}",
            _file_name(path, int(partition_dir.partition("=")[2])),
        )
        folder.remove_own(partition_dir)

    run_concurrently(
        spark,
        (
            partial(rename_part_file, name)
            for name in folder.names()
            if name.startswith("workbook=")
        ),
    )
