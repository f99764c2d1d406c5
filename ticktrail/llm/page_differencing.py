"""Article extraction by removing lines shared with neighbouring pages on the same host.

Distinct pages are sorted by host, path and query, and each is aligned with its neighbours using
the longest common subsequence (LCS) of their lines. Aligned lines are treated as the site template.
Boilerplate that diffing cannot detect, such as reader comments, is then identified by its markup.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from hashlib import blake2b
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktrail.llm.batches import map_rows, map_values, encode_utf8
from ticktrail.llm.html_lines import extract_page_lines
from ticktrail.llm.staging import with_row_index, stage

_SCHEME_AND_USER_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*://|//)?(?:[^/?#@]*@)?"
_URL_PATTERN = (
    _SCHEME_AND_USER_PATTERN + r"([^/?#]*?)(?::\d*)?(/[^?#]*)?(?:\?([^#]*))?(?:#|$)"
)
# Tracking and session query parameters, which identify a visit rather than a page.
_TRACKING_PARAM_PATTERN = r"(?i)^(?:utm(?:_\w*)?|(?:fb|g|d|y)clid|msclkid|mc_[ce]id|(?:j|php)?sess(?:ion)?_?id)="

_URL_COLUMNS = ["host", "path", "query"]
# An outline stores only what diffing needs for each line: its text hash, style and markup flags.
_LINE_FLAGS = ("furniture", "in_article", "prose", "linked", "headline")
_OUTLINE_DTYPE = np.dtype(
    [("text", "S8"), ("style", "<u4"), *((flag, "?") for flag in _LINE_FLAGS)]
)


def _compute_lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for symbol in left:
        candidate_lengths = np.maximum(lengths[1:], lengths[:-1] + (right == symbol))
        lengths[1:] = np.maximum.accumulate(candidate_lengths)
    return lengths


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    return int(np.append(left[:size] != right[:size], True).argmax())


def _align(left: np.ndarray, right: np.ndarray, lcs_mask: np.ndarray) -> None:
    """Mark a longest common subsequence in ``lcs_mask``, in linear memory (Hirschberg, 1975)."""
    for _ in ("start", "end"):
        prefix_length = _common_prefix_length(left, right)
        lcs_mask[:prefix_length] = True
        left, right, lcs_mask = (
            array[prefix_length:][::-1] for array in (left, right, lcs_mask)
        )
    if len(left) <= 1 or not len(right):
        lcs_mask[:] = np.isin(left, right)
        return
    mid = len(left) // 2
    forward_lengths = _compute_lcs_lengths(left[:mid], right)
    backward_lengths = _compute_lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    split = (forward_lengths + backward_lengths).argmax()
    _align(left[:mid], right[:split], lcs_mask[:mid])
    _align(left[mid:], right[split:], lcs_mask[mid:])


def find_shared_lines(left: Sequence[str], right: Sequence[str]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``."""
    line_ids = {
        line: line_id for line_id, line in enumerate(set(left).intersection(right))
    }
    indices = [index for index, line in enumerate(left) if line in line_ids]
    left_ids, right_ids = (
        [line_ids[line] for line in lines if line in line_ids]
        for lines in (left, right)
    )
    if left_ids == right_ids:
        return indices
    lcs_mask = np.zeros(len(left_ids), bool)
    _align(np.array(left_ids), np.array(right_ids), lcs_mask)
    return np.compress(lcs_mask, indices).tolist()


def _remove_template_lines(
    lines: list[dict], neighbours: list[list[dict]]
) -> list[dict]:
    """Remove the site template from ``lines`` by aligning them with ``neighbours``."""
    texts = [line["text"] for line in lines]
    body_indices = {index for index, line in enumerate(lines) if not line["furniture"]}
    alignments = [
        find_shared_lines(texts, [line["text"] for line in neighbour])
        for neighbour in neighbours
    ]
    # Skip neighbours that match the whole body (duplicates) or no lines (a different template).
    alignments = [
        indices
        for indices in alignments
        if indices and not body_indices.issubset(indices)
    ]
    match_counts = Counter(chain(*alignments))
    content_styles = {
        line["style"]
        for index, line in enumerate(lines)
        if not match_counts[index] or line["headline"]
    }

    def is_template(index: int, line: dict) -> bool:
        # Articles can share a paragraph, so a line styled like the page's content is removed only
        # if every neighbour has it. Non-link prose marked up as an article is never removed.
        if (
            not match_counts[index]
            or line["in_article"]
            and line["prose"]
            and not line["linked"]
        ):
            return False
        return (
            match_counts[index] == len(alignments)
            or line["style"] not in content_styles
        )

    return [line for index, line in enumerate(lines) if not is_template(index, line)]


def _remove_boilerplate_lines(lines: list[dict]) -> list[dict]:
    """Filter non-template lines down to the article using their markup flags."""
    lines = [line for line in lines if not line["furniture"]]
    if any(line["in_article"] for line in lines):
        return [line for line in lines if line["in_article"] or line["headline"]]
    return [line for line in lines if line["headline"] or not line["linked"]]


def _parse_url(url_column: str) -> list[Column]:
    """Return host, path and query columns, with tracking parameters removed from the query."""
    host, path, query = (
        F.regexp_extract(url_column, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    params = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.array_join(F.sort_array(params), "&")
    return [
        encode_utf8(part).alias(name)
        for part, name in zip((F.lower(host), path, query), _URL_COLUMNS)
    ]


def _parse_pages(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Parse each page into its outline and the ``texts`` of lines not flagged ``furniture``.

    Within a host, pages with equal outlines share a ``content`` hash, and pages with equal
    ``texts`` share a ``body`` hash. ``body`` is null for pages with no host or no text, which are
    never used as neighbours.
    """
    for host, path, query, page_id, url, html in rows:
        lines = extract_page_lines(html.decode(errors="replace"))
        texts = "\n".join(
            line["text"] for line in lines if not line["furniture"]
        ).encode()
        for line in lines:
            line["text"] = blake2b(line["text"].encode(), digest_size=8).digest()
        records = [tuple(line[name] for name in _OUTLINE_DTYPE.names) for line in lines]
        outline = np.array(records, _OUTLINE_DTYPE).tobytes()
        content_hash, body_hash = (
            blake2b(host + b"/" + part, digest_size=16).digest()
            for part in (outline, texts)
        )
        body_hash = body_hash if host and texts else None
        yield host, path, query, page_id, url, content_hash, body_hash, outline, texts


def _with_neighbours(parsed: DataFrame, window_radius: int) -> DataFrame:
    """Return each distinct ``content`` with its ``outline`` and the outlines of its ``neighbours``.

    Duplicate pages are ranked by their first URL, and each URL has one representative page, so
    neither duplicates nor refetches take up extra positions within ``window_radius``.
    """
    first_page = F.min(F.struct(*_URL_COLUMNS, "outline")).alias("first")
    by_body = parsed.filter("body IS NOT NULL").groupBy("body")
    ranked_urls = by_body.agg(first_page).select("first.*").groupBy(_URL_COLUMNS)
    ranked_urls = with_row_index(
        ranked_urls.agg(F.min("outline").alias("outline")), _URL_COLUMNS, "rank"
    )

    body_ranks = by_body.agg(F.min(F.struct(*_URL_COLUMNS)).alias("first")).select(
        "body", "first.*"
    )
    body_ranks = body_ranks.join(ranked_urls, _URL_COLUMNS).select(
        "body", "host", "rank"
    )
    neighbour_ranks = F.array(
        *(
            F.col("rank") + offset
            for offset in range(-window_radius, window_radius + 1)
            if offset
        )
    )
    neighbours = ranked_urls.select(
        "host", F.explode(neighbour_ranks).alias("rank"), "outline"
    )
    # Co-locate consecutive ranks so that repeated outlines compress well in the shuffle.
    neighbours = neighbours.withColumn("run", F.shiftright("rank", 4)).repartition(
        "run"
    )
    outlines_agg = F.collect_list("outline").alias("neighbours")
    neighbours = neighbours.groupBy("run", "host", "rank").agg(outlines_agg)
    contents = (
        parsed.select("content", "body", "outline")
        .distinct()
        .join(body_ranks, "body", "left")
    )
    contents = contents.join(neighbours, ["host", "rank"], "left")
    return contents.select("content", "outline", "neighbours")


def _decode_outline(outline: bytes) -> list[dict]:
    return [
        dict(zip(_OUTLINE_DTYPE.names, line))
        for line in np.frombuffer(outline, _OUTLINE_DTYPE).tolist()
    ]


def _select_article_lines(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each content hash, its article's line indices in ``texts``, and removed line counts."""
    for content_hash, outline, neighbours in rows:
        lines = _decode_outline(outline)
        for index, line in enumerate(line for line in lines if not line["furniture"]):
            line["place"] = index
        content_lines = _remove_template_lines(
            lines, [_decode_outline(neighbour) for neighbour in neighbours or []]
        )
        article_indices = [
            line["place"] for line in _remove_boilerplate_lines(content_lines)
        ]
        yield content_hash, article_indices, len(lines) - len(content_lines), len(
            content_lines
        ) - len(article_indices)


def _join_selected_lines(texts: bytes, kept: list[int]) -> str:
    lines = zlib.decompress(texts).decode().split("\n")
    return "\n".join(lines[index] for index in kept)


def extract_articles(pages: DataFrame, window_radius: int = 2) -> DataFrame:
    """Extract the main ``text`` and its ``n_chars`` from ``pages`` (page_id, url, html).

    Each page is compared with the ``window_radius`` pages before and after it on the same host.
    Duplicates count as one page, as do refetches of the same URL, and pages without text are not
    counted. ``n_shared_lines`` is the number of lines removed by this comparison, and
    ``n_marked_lines`` is the number removed afterwards based on markup. Character references are
    decoded, whitespace within a block is collapsed, and blocks are joined with newlines.

    Neighbours are joined on their rank in URL order, so a very large host is spread over many
    tasks. Each page is parsed once, and its text is shuffled once, for the join with its result.

    Null html produces empty text. Pages with no host or no neighbours are filtered by markup alone.
    Duplicate rows each produce an output row. Other columns are dropped, and empty input returns
    no rows.
    """
    page_columns = (
        F.col("page_id").cast("long"),
        "url",
        encode_utf8("html").alias("html"),
    )
    parsed = map_rows(
        pages.select(*_parse_url("url"), *page_columns),
        _parse_pages,
        """host binary, path binary, query binary, page_id long, url string,
        content binary, body binary, outline binary, texts binary""",
    )
    parsed = stage(parsed, "pages")
    selections = map_rows(
        _with_neighbours(parsed, window_radius),
        _select_article_lines,
        "content binary, kept array<int>, n_shared_lines long, n_marked_lines long",
    )
    # Text dominates the shuffle, so compress it and use a shuffle hash join to avoid sorting it.
    compressed = parsed.withColumn(
        "texts", map_values(zlib.compress, "binary", F.col("texts"))
    )
    articles = compressed.join(
        stage(selections, "verdicts").hint("shuffle_hash"), "content"
    )
    articles = articles.withColumn(
        "text",
        map_values(_join_selected_lines, "string", F.col("texts"), F.col("kept")),
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return articles.select(
        "page_id", "url", "text", n_chars, "n_shared_lines", "n_marked_lines"
    )
