"""Finding benchmark items in documents, also where their numbers, names and units were changed.

Texts are cut into tokens, ignoring punctuation and spacing. In a text's *template*, numbers, names
and units are typed placeholders, the *slots*, and all other tokens are in lower case. Windows of
templates are hash-joined. Where one matches, the item's whole template is laid beside the document's,
which gives the tokens of the item that are covered and what the document has in its slots. A real
variant fills those consistently: wherever the item repeats a value, the variant repeats its
replacement.

Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.llm.documents import document_key, join_document_results
from tieout.llm.words import STOP_WORDS, UNITS
from tieout.storage import materialize, scratch

BROADCAST_BYTES = 64 << 20

_WINDOW_BYTES = 300
_TOKEN_PATTERN = r"[\p{L}\p{M}]++|\p{N}++(?:[.,]\p{N}++)*+|[\p{Sc}%°]"
_NUMBER, _NAME, _UNIT = _PLACEHOLDERS = (-1, -2, -3)


def _encode_token(token: Column) -> Column:
    """A token's placeholder, or a hash of it in lower case that is negative only for a stop word.

    A name is a capitalized word that is no stop word or unit, wherever it stands in a sentence.
    """
    word = F.lower(token)
    hashed = F.shiftrightunsigned(F.xxhash64(word), 1)
    return (
        F.when(
            word.isin(sorted(UNITS | STOP_WORDS)),
            F.when(word.isin(sorted(UNITS)), _UNIT).otherwise(-hashed),
        )
        .when(token.between("a", "zz"), hashed)
        .when(token.rlike(r"^\p{Lu}\p{Ll}"), _NAME)
        .when(token.rlike(r"^\p{N}"), _NUMBER)
        .otherwise(hashed)
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0).alias("tokens")


def _build_token_windows(texts: DataFrame, width: Column, *carried: str) -> DataFrame:
    """Every run of ``width`` tokens with its ``start`` from 0, once for each of its keys, ``window``.

    A run with an ordinary word is keyed by its template. One without is keyed by its tokens and,
    as ``is_loose``, by its template too. Only a bare list of figures, of names or of units gets no
    key from its template, which is that of every other such list.
    """
    last = F.size("tokens") - F.col("width")
    starts = F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("start")
    template, tokens = (
        F.slice(name, F.col("start") + 1, F.col("width"))
        for name in ("template", "tokens")
    )
    by_template = F.xxhash64(template)
    by_tokens = F.xxhash64(F.lower(F.concat_ws(" ", tokens)))
    keys = (
        F.when(F.array_max(template) >= 0, F.array(by_template))
        .when(F.array_min(template) == F.array_max(template), F.array(by_tokens))
        .otherwise(F.array(by_tokens, by_template))
    )
    return (
        texts.withColumn("template", F.transform("tokens", _encode_token))
        .withColumn("width", width)
        .select("*", starts)
        .select(*carried, "start", F.posexplode(keys).alias("number", "window"))
        .select(*carried, "start", "window", (F.col("number") > 0).alias("is_loose"))
    )


def _build_item_variants(benchmark: DataFrame, min_item_tokens: int) -> DataFrame:
    """The ``tokens`` of each ``spelling`` of each item, and the ``own_template`` of the item as it was given."""
    # A copy all in one case shows no names, and one in title case nothing but names, so each item is
    # filed in those spellings too.
    given, spelled = F.col("text"), F.col("spelled")
    return (
        benchmark.select(
            "item_id",
            given,
            F.explode(F.array(given, F.lower(given), F.initcap(given))).alias(
                "spelled"
            ),
        )
        .distinct()
        .select(
            "item_id",
            F.xxhash64("item_id", given, spelled).alias("spelling"),
            _tokenize(spelled),
            F.transform(_tokenize(given), _encode_token).alias("own_template"),
            (~spelled.isin(given, F.lower(given))).alias("is_titled"),
        )
        .withColumn("item_size", F.size("tokens"))
        .filter(F.col("item_size") >= min_item_tokens)
    )


def _find_occurrences(
    docs: DataFrame, items: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    """Each ``document``, ``spelling`` and ``shift``, in tokens, at which a window of the two matches."""
    index = _build_token_windows(
        items, F.least("item_size", F.lit(window)), "spelling", "is_titled", "width"
    )
    # Words that only title case made into names are no slots.
    index = materialize(
        index.filter("NOT (is_titled AND is_loose)"), "benchmark-windows"
    )
    count, widths = index.agg(F.count("*"), F.collect_set("width")).first()
    index = index.select("window", "spelling", F.col("start").alias("item_start"))
    each_width = F.explode(F.lit(sorted(widths) or [window]))
    found = _build_token_windows(
        docs.select(document_key(), _tokenize(F.col("text"))), each_width, "document"
    )
    matches = found.join(
        F.broadcast(index) if count * _WINDOW_BYTES <= broadcast_bytes else index,
        "window",
    )
    return matches.select(
        "document", "spelling", (F.col("start") - F.col("item_start")).alias("shift")
    ).distinct()


def _align_tokens(
    docs: DataFrame, items: DataFrame, occurrences: DataFrame, window: int
) -> DataFrame:
    """Each ``position`` of an occurrence that lies in a window on which both templates agree, with both values."""
    sized = occurrences.join(items.select("spelling", "item_size"), "spelling")
    places = sized.groupBy("document").agg(
        F.collect_list(F.struct("spelling", "shift", "item_size")).alias("places")
    )
    shift, size = F.col("shift"), F.col("item_size")
    # An occurrence may begin before its document does.
    missing = F.greatest(-shift, F.lit(0))
    opposite = F.concat(
        F.array_repeat(F.lit(""), missing),
        F.slice("tokens", shift + missing + 1, size - missing),
    )
    pairs = (
        docs.select(document_key(), "text")
        .join(places.hint("shuffle_hash"), "document")
        .select("document", "places", _tokenize(F.col("text")))
        .select("document", "tokens", F.inline("places"))
        .select("document", "spelling", "shift", opposite.alias("opposite"))
        .join(items, "spelling")
    )

    def compare(token: Column, at: Column) -> Column:
        other = F.get("opposite", at)
        code = _encode_token(token)
        only_looks_a_name = (code == _NAME) & (F.get("own_template", at) != _NAME)
        agrees = (code == _encode_token(other)) & (
            ~only_looks_a_name | (F.lower(token) == F.lower(other))
        )
        return F.struct(
            at.alias("position"),
            code.isin(*_PLACEHOLDERS).alias("is_slot"),
            F.lower(token).alias("item_value"),
            F.lower(other).alias("value"),
            agrees.eqNullSafe(True).alias("fits"),
        )

    width = F.least(size, F.lit(window))
    windows = F.transform(
        F.sequence(F.lit(1), size - width + 1),
        lambda start: F.slice("compared", start, width),
    )
    fitting = F.flatten(F.filter(windows, lambda tokens: F.array_min(tokens["fits"])))
    compared = pairs.withColumn("compared", F.transform("tokens", compare))
    return compared.select(
        "document", "item_id", "item_size", "shift", F.inline(fitting)
    ).distinct()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_covered: int = 13,
    min_consistency: float = 0.75,
    min_item_tokens: int = 5,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """One row for each ``document`` and ``item_id`` of ``benchmark`` that the document contains.

    ``coverage`` is the share of the item's tokens that were found, and ``changed_slots`` the number
    of those that hold another value than the item's.

    Args:
        window: Tokens that must match in a row. A shorter item must match whole.
        min_covered: Tokens of an item, or all of a shorter one, that consistent matches must cover.
        min_consistency: Of the times that a matched stretch of the item repeats a value, the share
            for which the document must repeat its own.
        min_item_tokens: A shorter item cannot be told from ordinary prose, and matches nothing.
        broadcast_bytes: A benchmark whose windows take more is joined by a shuffle, to the same result.
    """
    items = materialize(
        _build_item_variants(benchmark, min_item_tokens), "benchmark-spellings"
    )
    aligned = _align_tokens(
        docs, items, _find_occurrences(docs, items, window, broadcast_bytes), window
    )
    aligned = aligned.repartition("document", "item_id")
    pair = ["document", "item_id", "item_size"]
    covered = (
        _filter_consistent_occurrences(aligned, [*pair, "shift"], min_consistency)
        .groupBy(*pair)
        .agg(
            F.size(F.collect_set("position")).alias("covered"),
            F.size(
                F.collect_set(
                    F.when(F.col("value") != F.col("item_value"), F.col("position"))
                )
            ).alias("changed"),
        )
    )
    return (
        covered.filter(F.col("covered") >= F.least("item_size", F.lit(min_covered)))
        .groupBy("document", "item_id")
        .agg(
            F.max(F.col("covered") / F.col("item_size")).alias("coverage"),
            F.max("changed").alias("changed_slots"),
        )
    )


def _filter_consistent_occurrences(
    aligned: DataFrame, occurrence: list[str], min_consistency: float
) -> DataFrame:
    """The aligned tokens of those occurrences that fill repeated slots alike."""
    same_slot = Window.partitionBy(*occurrence, "is_slot", "item_value").orderBy(
        "position"
    )
    agrees = F.when(
        F.col("is_slot"), (F.col("value") == F.lag("value").over(same_slot)).cast("int")
    )
    consistency = F.coalesce(
        F.avg("agrees").over(Window.partitionBy(*occurrence)), F.lit(1)
    )
    scored = aligned.withColumn("agrees", agrees).withColumn("consistency", consistency)
    return scored.filter(F.col("consistency") >= min_consistency)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Add ``contaminated``, the sorted ``item_ids``, their best ``coverage`` and ``changed_slots``.

    ``benchmark`` has ``item_id`` and ``text``, and ``settings`` are those of ``find_leaks``. Null and
    empty texts, on either side, match nothing, so an empty benchmark leaves all documents clean.
    Texts of any length are searched whole. Items with equal texts are all listed, and a null item
    id is listed as null. Repeated rows on either side change no verdict. A column of an added name
    is replaced, and no documents give no rows.
    """
    with scratch(docs.sparkSession) as keep:
        leaks = (
            find_leaks(docs, benchmark, **settings)
            .groupBy("document")
            .agg(
                F.sort_array(F.collect_list(F.struct("item_id")))["item_id"].alias(
                    "item_ids"
                ),
                F.max("coverage").alias("coverage"),
                F.sum("changed_slots").alias("changed_slots"),
            )
        )
        leaks = keep(leaks, "leaks")
    added = {
        "contaminated": F.isnotnull("item_ids"),
        "item_ids": F.coalesce("item_ids", F.array()),
        "coverage": F.coalesce("coverage", F.lit(0.0)),
        "changed_slots": F.coalesce("changed_slots", F.lit(0)),
    }
    return join_document_results(docs, leaks, added)
