"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last return the filtered documents with their input columns. Columns outside
the ``documents`` schema pass through unchanged regardless of name, and empty input produces empty
output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.text import column
from tieout.llm.decontamination import flag_contaminated
from tieout.llm.jaccard import drop_near_duplicates
from tieout.llm.language import fit_language_model, identify_languages
from tieout.llm.line_dedup import remove_repeated_lines
from tieout.llm.queries import packing_plan, read_corpus_table
from tieout.storage import IterationCheckpointer, scratch

_INPUT_COLUMNS = ("doc_id", "text")


def _apply_to_texts(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to id and text, nesting other columns in a struct to avoid name collisions."""
    passthrough = F.struct(
        *(column(name) for name in docs.columns if name not in _INPUT_COLUMNS)
    ).alias("others")
    result_df = transform(docs.select(*_INPUT_COLUMNS, passthrough))
    return result_df.select(
        *(
            name if name in _INPUT_COLUMNS else F.col("others")[name].alias(name)
            for name in docs.columns
        )
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the ``lang`` labels and drop documents that match no known language.

    Null texts and texts without letters are dropped. Documents with a null ``lang`` are excluded from
    training but still scored; if none is labeled, every document containing a letter is kept.
    Duplicate rows get the same result.
    """
    model = fit_language_model(docs)
    return _apply_to_texts(
        docs, lambda df: identify_languages(df, model).filter("NOT rejected")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first occurrence by document id and position.

    Documents that lose all their lines are dropped, and ``n_chars`` is recomputed. Null and blank
    texts are kept. Rows with the same id and text are kept or dropped together.
    """
    has_lines_left = "n_lines = 0 OR n_exact + n_near < n_lines"
    deduplicated_df = _apply_to_texts(
        docs, lambda df: remove_repeated_lines(df).filter(has_lines_left)
    )
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(dict(docs.dtypes).get("n_chars", "long"))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% Jaccard similarity on 5-word shingles).

    Null ids sort first, and duplicate rows are reduced to one. Null and blank texts never match.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _apply_to_texts(
        docs, lambda df: flag_contaminated(df, benchmark).filter("NOT contaminated")
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document and return each chunk's sequence and offset. Null text is treated as empty."""
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (final_name, final_stage) = STAGES
    with scratch(spark) as persist_result:
        checkpointer = IterationCheckpointer(spark, "corpus")
        for _, stage in filter_stages:
            docs = checkpointer.store(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir), final_name)
