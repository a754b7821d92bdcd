"""Write and read output tables in the format determined by the path's extension.

``.xlsx`` selects workbooks, ``.csv`` or ``.tsv`` selects delimited text, and anything else selects
Parquet. As usual with Spark, the path refers to a folder of files.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tieout.config import MAX_SHEET_ROWS
from tieout.functions.text import column
from tieout.sinks.workbooks import workbook_name_pattern, write_workbooks
from tieout.sources.decoding import DELIMITERS
from tieout.sources.workbooks import read_workbooks
from tieout.storage import Folder, prepare_output_folder, escape_glob, new_folder

# RFC 4180 quoting, with whitespace preserved.
_CSV_OPTIONS = {
    "format": "csv",
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _suffix(path: str) -> str:
    return PurePosixPath(path).suffix.removeprefix(".")


def is_workbook(path: str) -> bool:
    return _suffix(path) == "xlsx"


def _format_options(path: str) -> dict[str, object]:
    delimiter = DELIMITERS.get(_suffix(path))
    return {**_CSV_OPTIONS, "sep": delimiter} if delimiter else {"format": "parquet"}


def _data_name_pattern(path: str, partition_by: str | None) -> str:
    if is_workbook(path):
        return workbook_name_pattern(path)
    return rf"{re.escape(partition_by)}=.*" if partition_by else r"part-\d.*"


def read_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by ``write_table``. Types come from the schema and are never inferred."""
    if is_workbook(path):
        return read_workbooks(spark, path, schema, with_places=False)
    # With the default nullValue, the CSV reader would also parse quoted empty strings as null.
    reader = spark.read.schema(schema).option("nullValue", "\0")
    stored_df = reader.load(escape_glob(path), **_format_options(path))
    return stored_df.select(*map(column, schema.names))


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    order_by: Sequence[str] = (),
    rows_per_workbook: int = MAX_SHEET_ROWS,
    omit: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows``, then read it back and return it.

    ``order_by`` applies only to workbooks, where human readers justify the cost of a sort.
    ``partition_by`` applies only to the other formats. Columns in ``omit`` are not written.
    """
    output_df = rows.drop(*omit)
    if is_workbook(path):
        write_workbooks(
            rows, path, order_by, rows_per_workbook, omit, continue_text=True
        )
    else:
        prepare_output_folder(
            rows.sparkSession, path, _data_name_pattern(path, partition_by)
        )
        output_df.write.save(
            path, mode="append", partitionBy=partition_by, **_format_options(path)
        )
    return read_output(rows.sparkSession, path, output_df.schema)


def clear_stale_output(
    spark: SparkSession, path: str, partition_by: str | None = None
) -> None:
    """Clear any previous output at ``path``. Used when the current run has no rows to write there."""
    if Folder(spark, path).exists():
        prepare_output_folder(spark, path, _data_name_pattern(path, partition_by))


def publish(
    rows: DataFrame, name: str, destination: str | None, partition_by: str | None = None
) -> DataFrame:
    """Call ``write_table`` on ``destination``, defaulting to a new folder under the shared folder."""
    return write_table(
        rows, destination or new_folder(rows.sparkSession, name), partition_by
    )
