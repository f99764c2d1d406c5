"""Counts that describe a text's quality, computed within its row by built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktrail.llm.staging import with_struct_fields

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often and deeply ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Those ``items`` whose ``key``, which must be what they sort by, another item has too."""

    def select(ordered: Column) -> Column:
        def has_twin(item: Column, place: Column) -> Column:
            before, after = (key(F.get(ordered, place + step)) for step in (-1, 1))
            return (key(item) == before) | (key(item) == after)

        return F.filter(ordered, has_twin)

    return _evaluate_once(F.sort_array(items), select)


def _count_repeated_words(words: Column) -> Column:
    """How many ``words`` lie in a three-word window that occurs more than once.

    Numbers sort far faster than text. So each window is first its hash and its start in one long,
    and only those whose hash comes again are compared by their wording.
    """

    def window(start: Column) -> list[Column]:
        return [F.get(words, at) for at in (start, start + 1, start + 2)]

    def hashed(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*window(start)), 32).bitwiseOR(start.cast("long"))

    def worded(number: Column) -> Column:
        start = number.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("wording"), start.alias("start")
        )

    numbers = F.transform(F.sequence(F.lit(0), F.size(words) - 3), hashed)
    suspects = F.transform(
        _find_duplicates_by_key(numbers, lambda number: F.shiftright(number, 32)),
        worded,
    )
    starts = _find_duplicates_by_key(suspects, lambda suspect: suspect["wording"])[
        "start"
    ]
    covered = F.flatten(
        F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
    )
    return F.when(F.size(words) > 3, F.size(F.array_distinct(covered))).otherwise(0)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def with_text_statistics(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the counts below. Words are separated by ASCII white space; a null text counts zero.

    ``n_words``; ``word_chars``, the code points in them; ``n_symbols``, the characters of
    ``#*$%&|<>``; ``n_digits``; ``n_capitals``; ``n_lines``, the lines with a word; ``n_dup_lines``,
    those that equal an earlier one; and ``n_repeat_words``, the words in three-word windows that
    the text has more than once.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))

    def characters(kind: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"{kind}+", ""))

    def counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": characters(_SYMBOL_PATTERN),
            "n_digits": characters(r"\d"),
            "n_capitals": characters(r"\p{Lu}"),
            "n_lines": F.size(lines),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    record = _evaluate_once(
        all_words,
        lambda words: _evaluate_once(all_lines, lambda lines: counts(words, lines)),
    )
    return with_struct_fields(documents, record)
