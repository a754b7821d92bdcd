"""Build document join keys and join per-document results back to the input rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key() -> Column:
    """Build the ``document`` join key, which sorts by id and supports null or duplicate ids."""
    # Match the nullable fields of a stored key so that joins need no cast and can reuse partitioning.
    return (
        F.struct("doc_id", F.xxhash64("text"))
        .cast("struct<doc_id: long, text_hash: long>")
        .alias("document")
    )


def nest_row(df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return df.select(F.struct("*").alias("row"), *extra_columns)


def unnest_row(df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Undo ``nest_row``. Each new column replaces an existing column of the same name or is appended."""
    input_names = df.schema["row"].dataType.names
    lowercase_names = {name.lower() for name in input_names}
    return df.select(
        *(
            new_columns.get(name.lower(), F.col("row")[name]).alias(name)
            for name in input_names
        ),
        *(
            value.alias(name)
            for name, value in new_columns.items()
            if name not in lowercase_names
        ),
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, new_columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns derived from a left join with ``results``, which must be unique on ``document``."""
    return unnest_row(
        nest_row(docs, document_key()).join(results, "document", "left"), new_columns
    )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct expression once and add its fields as top-level columns."""
    nested = nest_row(docs, struct_col.alias("result"))
    return unnest_row(
        nested,
        {
            name: F.col("result")[name]
            for name in nested.schema["result"].dataType.names
        },
    )
