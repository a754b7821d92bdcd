"""Extract the main text of web pages by inferring each host's template.

This follows Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003). A token's
*occurrence vector* holds its count on each page of its host, and tokens with equal vectors form an
*equivalence class*. A class is valid if it is frequent, contains markup, is consistently ordered
across pages, and is nested in valid classes. The valid classes make up the template, and the gaps
between them are its *slots*. The article is the slot with the most prose across the host, so a long
advert or comment is not selected over a short article next to it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.text import ascii_lower
from tieout.llm.batches import map_rows
from tieout.llm.html_pages import Block, Element, parse_page
from tieout.storage import materialize, scratch

_TOKEN_TYPE = (
    "struct<token: long, parent: long, is_text: boolean, count: int, weight: long>"
)
_MIN_PAGES = 2
# With fewer pages, identical text is too likely to be a sentence that a few articles share by chance.
_MIN_PAGES_FOR_TEXT = 4
_MIN_ORDERED_FRACTION = 0.9


def _url_host() -> Column:
    """Return the lowercase host of ``url``, or null if it has none."""
    host = F.regexp_extract(
        "url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)", 1
    )
    return F.nullif(ascii_lower(host), F.lit("")).alias("host")


def _extract_page_tokens(pages: Iterator) -> Iterator[tuple]:
    """Yield each page's distinct tokens in order of first occurrence."""
    for host, page_hash, html in pages:
        items = parse_page(html)[1:]
        counts, weights = Counter(item.token for item in items), Counter()
        for item in items:
            if isinstance(item, Block):
                weights[item.parent.box.token] += item.weight
        token_info = {
            item.token: (item.parent.token, isinstance(item, Block)) for item in items
        }
        yield host, page_hash, [
            (token, *info, counts[token], weights[token])
            for token, info in token_info.items()
        ]


def infer_templates(pages: DataFrame, min_support: float = 0.2) -> DataFrame:
    """Return the template tokens of each ``host``, with their ``class_id`` and ``parent_class``.

    ``weight`` is the mean prose length of an element. ``is_fixed`` is true if the token has the same
    occurrence vector as its parent. All pages are used, with identical pages deduplicated per host.
    Only hashes are shuffled, after a partial aggregation, so the input can be arbitrarily skewed by host.

    Args:
        min_support: Minimum fraction of a host's pages on which a class must occur. This limits a
            template to the token count of ``1 / min_support`` average pages.
    """
    host_pages = pages.select(
        _url_host(), F.xxhash64("html").alias("page"), "html"
    ).dropna()
    parsed = map_rows(
        host_pages,
        _extract_page_tokens,
        f"host string, page long, tokens array<{_TOKEN_TYPE}>",
    )
    parsed = materialize(parsed.dropDuplicates(["host", "page"]), "page-tokens")
    occurrences = parsed.select("host", "page", F.posexplode("tokens")).select(
        "host", "page", "pos", "col.*"
    )

    token_stats = occurrences.groupBy("host", "token", "parent", "is_text").agg(
        F.bit_xor(F.xxhash64("page", "count")).alias("class_id"),
        F.count("*").alias("support"),
        (F.sum("weight") / F.sum("count")).alias("weight"),
    )
    frequent = (
        token_stats.filter(
            F.col("support")
            >= F.when(F.col("is_text"), _MIN_PAGES_FOR_TEXT).otherwise(_MIN_PAGES)
        )
        .join(parsed.groupBy("host").count(), "host")
        .filter(F.col("support") >= min_support * F.col("count"))
        .withColumn(
            "only_text",
            F.bool_and("is_text").over(Window.partitionBy("host", "class_id")),
        )
        .filter(~F.col("only_text"))
    )
    frequent = materialize(
        frequent.select("host", "token", "parent", "class_id", "weight"),
        "frequent-tokens",
    )

    ordered_classes = (
        occurrences.join(
            frequent.select("host", "token", "class_id"), ["host", "token"]
        )
        .groupBy("host", "class_id", "page")
        .agg(
            F.xxhash64(
                F.sort_array(F.collect_list(F.struct("pos", "token")))["token"]
            ).alias("order")
        )
        .groupBy("host", "class_id", "order")
        .count()
        .groupBy("host", "class_id")
        .agg((F.max("count") / F.sum("count")).alias("share"))
        .filter(F.col("share") >= _MIN_ORDERED_FRACTION)
    )
    valid_tokens = materialize(
        frequent.join(ordered_classes, ["host", "class_id"], "left_semi"),
        "valid-tokens",
    )
    parents = valid_tokens.select(
        "host", F.col("token").alias("parent"), F.col("class_id").alias("parent_class")
    )
    nested = valid_tokens.join(parents, ["host", "parent"], "left").filter(
        "parent = 0 OR parent_class IS NOT NULL"
    )
    return nested.withColumn(
        "is_fixed", F.col("class_id").eqNullSafe(F.col("parent_class"))
    )


def extract_main_text(pages: DataFrame, min_support: float = 0.2) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and text length as ``n_chars``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single
    space in page order, without truncation. Null or empty HTML produces empty text. A page that has
    no host, or is its host's only page, has no template and is extracted from its own markup alone.
    Ties between slots go to the first one. Ids are passed through, duplicate rows are preserved,
    and other columns are dropped. Empty input returns an empty DataFrame.
    """
    with scratch(pages.sparkSession) as persist_result:
        tokens = infer_templates(pages, min_support)
        template_agg = F.collect_list(F.struct("token", "weight", "is_fixed")).alias(
            "template"
        )
        templates = persist_result(
            tokens.groupBy("host").agg(template_agg), "templates"
        )

    def extract_text(rows: Iterator) -> Iterator[tuple]:
        for row in rows:
            template = {entry["token"]: entry for entry in row.template or ()}
            text = " ".join(
                block.text for block in _extract_article(parse_page(row.html), template)
            )
            yield row.page_id, row.url, text, len(text)

    # Joining a materialized table lets adaptive query execution (AQE) split a skewed host's pages.
    joined = pages.select("page_id", "url", "html", _url_host()).join(
        templates, "host", "left"
    )
    return map_rows(
        joined, extract_text, "page_id long, url string, text string, n_chars long"
    )


def _extract_article(
    items: list[Element | Block], template: Mapping[int, dict]
) -> list[Block]:
    elements = [item for item in items if isinstance(item, Element)]
    blocks = [item for item in items if isinstance(item, Block)]
    content = [block for block in blocks if block.token not in template]
    # Fall back to all blocks: an article that appears on every page of a host becomes part of the template.
    return _extract_slot_blocks(
        elements, blocks, content, template
    ) or _extract_slot_blocks(elements, blocks, blocks, template)


def _extract_slot_blocks(
    elements: list[Element],
    blocks: list[Block],
    content: list[Block],
    template: Mapping[int, dict],
) -> list[Block]:
    """Return the ``content`` blocks in the main slot, prepending the headline if it is outside the slot."""
    main_box, roots = _find_main_slot(elements, blocks, content, template)
    in_slot = set(roots)
    ancestor = main_box
    ancestor_labels = set()
    while ancestor:
        ancestor_labels.add(ancestor.label)
        ancestor = ancestor.parent

    def is_trailing_record(element: Element) -> bool:
        """Return whether the element is a repeated item after the prose, such as a comment or teaser."""
        count_varies = (
            element.token in template and not template[element.token]["is_fixed"]
        )
        is_repeated = count_varies or element.parent.children[element.label] > 1
        follows_prose = (
            element.start > main_box.last_block and element.label not in ancestor_labels
        )
        return element.tag == "div" and is_repeated and follows_prose

    for element in elements:
        if (
            element.parent in in_slot
            and not element.is_link_list
            and not is_trailing_record(element)
        ):
            in_slot.add(element)

    def is_headline(block: Block) -> bool:
        return block.parent.tag == "h1" and not block.link_chars

    selected = [
        b
        for b in content
        if b.parent in in_slot and (is_headline(b) or not b.parent.is_furniture)
    ]
    if selected and not any(block.parent.tag == "h1" for block in selected):
        preceding = content[: content.index(selected[0])]
        return [
            block
            for block in preceding
            if is_headline(block) and not block.parent.is_furniture
        ][-1:] + selected
    return selected


def _find_main_slot(
    elements: list[Element],
    blocks: list[Block],
    content: list[Block],
    template: Mapping[int, dict],
) -> tuple[Element, list[Element]]:
    """Return the box with the highest prose score and the root elements of the article containing it."""
    article_of: dict[Element | None, Element | None] = {None: None}
    for element in elements:
        article_of[element] = article_of[element.parent] or (
            element if element.tag == "article" else None
        )
    boxes = [
        element
        for element in elements
        if element.box is element and not element.is_furniture
    ]
    articles = {article_of[box] for box in boxes} - {None}
    if any(article.has_title for article in articles):
        boxes = [box for box in boxes if article_of[box] and article_of[box].has_title]

    content_len, total_len = Counter(), Counter()
    for counter, source_blocks in ((content_len, content), (total_len, blocks)):
        for block in source_blocks:
            counter[block.parent.box] += block.weight

    def score_box(box: Element) -> float:
        """Score a box by its non-template prose length, both on this page and averaged across the host."""
        mean = (
            template[box.token]["weight"] - total_len[box] + content_len[box]
            if box.token in template
            else content_len[box]
        )
        return (content_len[box] + 3 * mean) * (
            3 if article_of[box] or box.has_title else 1
        )

    main_box = max(boxes, key=score_box)
    if article_of[main_box] or main_box.parent is None:
        return main_box, [article_of[main_box] or main_box]

    # Siblings with the same label belong to one article if their count varies across pages. They are
    # layout if the count is fixed, or if any of them is mostly links or contains only template text.
    siblings = [element for element in elements if element.parent is main_box.parent]
    same_label = [el for el in siblings if el.label == main_box.label and el.chars]
    counts_vary = any(
        not template[token]["is_fixed"]
        for token in main_box.like_tokens()
        if token in template
    )
    has_boilerplate = any(
        2 * el.link_chars > el.chars or (total_len[el] and not content_len[el])
        for el in same_label
    )
    is_layout = has_boilerplate or (main_box.token in template and not counts_vary)
    if is_layout and main_box.tag != "section":
        return main_box, [main_box]
    include_parent_prose = len(same_label) > 1 and main_box.parent.tag not in (
        "",
        "body",
    )
    return main_box, same_label + [
        el for el in siblings if include_parent_prose and el.box is not el
    ]
