"""Predefined jobs that each apply one operator to the tables at ``<data_dir>/<name>.parquet``.

The tables are ``documents`` (doc_id, text, lang), ``pages`` (page_id, url, html), ``benchmark``
(item_id, text) and ``labels`` (doc_id, toxic).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm import secret_scan, warc
from tieout.llm.decontamination import flag_contaminated
from tieout.llm.html_templates import extract_main_text
from tieout.llm.jaccard import JaccardJoinConfig, group_near_duplicates
from tieout.llm.language import fit_language_model, identify_languages
from tieout.llm.line_dedup import remove_repeated_lines
from tieout.llm.packing import tokenize_and_split, pack_pieces
from tieout.llm.quality import apply_quality_rules
from tieout.llm.toxicity import fit_toxicity_model, score_toxicity
from tieout.sources.tables import table_path
from tieout.storage import escape_glob, materialize, new_folder


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(table_path(data_dir, name)))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, 3)
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, whether it passes the quality filter, and its failed rules."""
    return apply_quality_rules(_read_texts(spark, data_dir)).drop("text")


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, verbatim or with changed values, and list the items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(_read_texts(spark, data_dir), benchmark).drop("text")


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum in place of its token ids."""
    pieces = tokenize_and_split(docs)
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan for packing all documents into 2,048-token sequences."""
    return packing_plan(_read_texts(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets using a new ledger. Return base-rule counts and a digest, plus all spans."""
    ledger = secret_scan.BlobLedger(spark, new_folder(spark, "blob-ledger"))
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    return ledger.scan(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate earlier lines, and report the number removed per document."""
    return remove_repeated_lines(_read_texts(spark, data_dir))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC and read them back, returning each page's record type, payload size and digest."""
    archives = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), new_folder(spark, "warc")
    )
    records = warc.read_archives(archives).select(
        "page_id",
        "record_type",
        "record_id",
        "refers_to",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    resolved_df = warc.resolve_revisits(
        materialize(records, "records"), "page_id", "payload_bytes", "payload_digest"
    )
    return resolved_df.select(
        "page_id",
        *(
            F.coalesce(f"original.{name}", name).alias(name)
            for name in ("payload_bytes", "payload_digest")
        ),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. One quarter of the documents are ``held_out`` from training."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(2, 4)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at a Jaccard threshold of 85 percent on 4-word shingles."""
    return group_near_duplicates(
        _read_texts(spark, data_dir), JaccardJoinConfig(words=4, percent=85)
    ).drop("text")
