"""Incremental secret scanning across all versions of all files.

A *blob* is a distinct text, identified by its SHA-256. The *ledger* is a persisted table recording
which blobs each rule version has scanned and the spans it matched. A run scans only the
(blob, rule version) pairs missing from the ledger, then joins the findings back to every row with
that blob. The ledger stores offsets, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.batches import map_rows
from tieout.llm.documents import nest_row, unnest_row
from tieout.storage import Folder, materialize, read_parquet, scratch

_SPANS_TYPE = "array<struct<start: long, end: long, rule: string>>"
_LEDGER_SCHEMA = f"blob binary, rules array<string>, spans {_SPANS_TYPE}"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds the leftmost non-overlapping matches of an ASCII regex.

    A match is dropped if its ``group`` is shorter than ``min_length`` or has fewer than
    ``min_entropy`` bits per character. The reported span covers the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0
    min_entropy: float = 0.0

    @property
    def version(self) -> str:
        """A fingerprint of the rule's settings, so a change triggers a full rescan for this rule only."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:8]}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            value = match[self.group]
            if len(value) >= self.min_length and _entropy(value) >= self.min_entropy:
                yield match.span()


def _entropy(value: str) -> float:
    return sum(
        count / len(value) * math.log2(len(value) / count)
        for count in Counter(value).values()
    )


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# The base rules plus other publicly documented credential formats.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]+-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "service_token",
        r"(?:gh[opsru]_|glpat-|xox[abprs]-|sk_live_|AIza)([\w-]{20,})",
        1,
        min_entropy=3,
    ),
    SecretRule("bearer", r"Bearer ([\w.~+/-]{20,}=*)", 1, min_entropy=3),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)@", 1, min_length=6),
)


def _content_hash() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("blob")


class BlobLedger:
    """An append-only scan ledger in the directory ``path``, created by the first scan.

    Interrupted or concurrent scans may leave missing or duplicate entries. The next scan backfills
    missing entries, and duplicates are ignored when findings are read.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[SecretRule] = RULES
    ):
        self._spark = spark
        self._path = path
        self._rules = {rule.version: rule for rule in rules}

    def entries(self) -> DataFrame:
        """Return one row per scan of a ``blob``, with the ``rules`` applied and the ``spans`` found."""
        if Folder(self._spark, self._path).exists():
            return read_parquet(self._spark, self._path, _LEDGER_SCHEMA)
        return self._spark.createDataFrame([], _LEDGER_SCHEMA).limit(0)

    def record(self, file_versions: DataFrame) -> None:
        """Scan each distinct ``text`` with the rules not yet applied to it, and append the results."""
        rules = self._rules

        def scan_blobs(blobs: Iterator) -> Iterator[tuple]:
            for blob, text, pending_rules in blobs:
                yield blob, pending_rules, [
                    (*span, version)
                    for version in pending_rules
                    for span in rules[version].spans(text or "")
                ]

        scanned_df = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rules")).alias("seen"))
        )
        pending_rules = F.array_except(
            F.lit(list(rules)), F.coalesce("seen", F.array())
        )
        pending_df = (
            file_versions.select(_content_hash(), "text")
            .dropDuplicates(["blob"])
            .join(scanned_df, "blob", "left")
            .select("blob", "text", pending_rules.alias("unseen"))
            .filter(F.size("unseen") > 0)
        )
        with scratch(self._spark):
            map_rows(pending_df, scan_blobs, _LEDGER_SCHEMA).write.mode(
                "append"
            ).parquet(self._path)

    def findings(self) -> DataFrame:
        """Return the ``secrets`` of each blob with at least one match under the current rules."""
        rule_versions = F.lit(list(self._rules))
        kinds = F.lit([rule.kind for rule in self._rules.values()])
        spans_df = (
            self.entries()
            .select("blob", F.inline("spans"))
            .withColumn(
                "order", F.array_position(rule_versions, F.col("rule")).cast("int")
            )
            .filter("order > 0")
        )

        def build_finding(span: Column) -> Column:
            kind = F.element_at(kinds, span["order"])
            return F.struct(
                kind.alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            )

        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "order", "end")))
        return spans_df.groupBy("blob").agg(
            F.transform(sorted_spans, build_finding).alias("secrets")
        )

    def scan(self, file_versions: DataFrame) -> DataFrame:
        """Update the ledger and add a ``secrets`` array of (kind, start, end) to each row.

        Offsets are in code points, ends are exclusive, and spans are sorted by start, then by rule
        order. Only ``text`` is read, and it is scanned in full, so rows may carry paths, commits or
        ids, including nulls and duplicates. Null text is treated as empty and has no secrets. An
        existing ``secrets`` column is overwritten, and empty input yields empty output.
        """
        self.record(file_versions)
        # Materialize the findings so adaptive query execution can split partitions skewed by a common blob.
        joined_df = nest_row(file_versions, _content_hash()).join(
            materialize(self.findings(), "secrets"), "blob", "left"
        )
        return unnest_row(joined_df, {"secrets": F.coalesce("secrets", F.array())})
