"""License detection using finite automata compiled from marked-up license templates."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame

from ticktrail.llm.batches import map_values, encode_utf8
from ticktrail.llm.license_templates import PHRASES, TEMPLATES
from ticktrail.llm.staging import with_struct_fields

_MARKUP_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
_MATCH_ATTRIBUTE_PATTERN = re.compile(r'match="(.*?)"', re.DOTALL)
_WILDCARD_PATTERN = re.compile(r"\.\{(\d+),(\d+)\}")
_WILDCARD_TOKEN = b""

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

_MATCH_SPANS_SCHEMA = "array<struct<label: string, start: long, stop: long>>"


def _tokenize(body: bytes) -> list[bytes]:
    return body.translate(_NORMALIZATION_TABLE).split()


class TemplateAutomaton:
    """An NFA that accepts the word sequences matching a template; see ``license_templates``.

    Each word in the template is a state, with a transition on that word from every state that can
    precede it. State 0 is the start state.
    """

    def __init__(self, label: str, template: str):
        self.label = label
        self._moves: list[dict[bytes, set[int]]] = [defaultdict(set)]
        self._landmark: list[bytes] = []
        end_states, optional_stack = {0}, []
        for index, part in enumerate(_MARKUP_PATTERN.split(template)):
            if index % 2 == 0:
                words = _tokenize(part.encode())
                end_states = self._append(end_states, words)
                if not optional_stack:
                    self._landmark = max(
                        self._landmark, words, key=_score_distinctiveness
                    )
            elif part.startswith("beginOptional"):
                optional_stack.append(end_states)
            elif part == "endOptional" and optional_stack:
                end_states = end_states | optional_stack.pop()
            elif part.startswith("var") and (
                match := _MATCH_ATTRIBUTE_PATTERN.search(part)
            ):
                end_states = self._append_replaceable(end_states, match[1])
            else:
                raise ValueError(f"Unexpected <<{part}>> in a template for {label}.")
        if optional_stack or not self._landmark:
            raise ValueError(
                f"A template for {label} lacks <<endOptional>> or mandatory wording."
            )
        self._accepting = end_states
        self._landmark_text = b" %b " % b" ".join(self._landmark)

    def _append(self, end_states: set[int], words: Iterable[bytes]) -> set[int]:
        for word in words:
            for state in end_states:
                self._moves[state][word].add(len(self._moves))
            end_states = {len(self._moves)}
            self._moves.append(defaultdict(set))
        return end_states

    def _append_replaceable(self, end_states: set[int], pattern: str) -> set[int]:
        if not (bounds := _WILDCARD_PATTERN.fullmatch(pattern)):
            choices = [_tokenize(choice.encode()) for choice in pattern.split("|")]
            return {
                state for words in choices for state in self._append(end_states, words)
            }
        min_words, max_words = map(int, bounds.groups())
        end_states = last_states = self._append(
            end_states, [_WILDCARD_TOKEN] * min_words
        )
        for _ in range(max_words - min_words):
            last_states = self._append(last_states, [_WILDCARD_TOKEN])
            end_states = end_states | last_states
        return end_states

    def _stretches(self, padded_text: bytes) -> Iterator[tuple[int, int]]:
        """Yield word ranges within the maximum match length of the required anchor phrase."""
        word_index = 0
        prev_offset = 0
        offset = padded_text.find(self._landmark_text)
        while offset >= 0:
            word_index = word_index + padded_text.count(b" ", prev_offset, offset)
            prev_offset = offset
            yield max(word_index - len(self._moves), 0), word_index + len(self._moves)
            offset = padded_text.find(self._landmark_text, offset + 1)

    def matches(
        self, words: Sequence[bytes], padded_text: bytes
    ) -> Iterator[tuple[int, int]]:
        """Yield the longest match ending at each word, if any, as a ``[start, stop)`` span.

        ``padded_text`` is ``words`` joined by spaces, with a leading and a trailing space.
        """
        for window_start, window_stop in _merge_ranges(self._stretches(padded_text)):
            start_by_state: dict[int, int] = {}
            for position, word in enumerate(
                words[window_start:window_stop], window_start
            ):
                active_states, start_by_state = start_by_state | {0: position}, {}
                for state, start in active_states.items():
                    transitions = self._moves[state]
                    for next_state in (
                        *transitions.get(word, ()),
                        *transitions.get(_WILDCARD_TOKEN, ()),
                    ):
                        start_by_state[next_state] = min(
                            start, start_by_state.get(next_state, start)
                        )
                if accepting_states := self._accepting.intersection(start_by_state):
                    yield min(
                        start_by_state[state] for state in accepting_states
                    ), position + 1


def _score_distinctiveness(words: Sequence[bytes]) -> int:
    return sum(map(len, words))


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort ``ranges`` and merge those that overlap."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(ranges):
        if merged and start < merged[-1][1]:
            start = merged[-1][0]
            stop = max(stop, merged.pop()[1])
        merged.append((start, stop))
    return merged


def _scan(
    body: bytes,
    phrases: Sequence[TemplateAutomaton],
    templates: Sequence[TemplateAutomaton],
) -> tuple:
    words = _tokenize(body)
    padded_text = b" %b " % b" ".join(words)
    mentions = [
        (nfa.label, *span)
        for nfa in phrases
        for span in nfa.matches(words, padded_text)
    ]
    licenses = [
        (nfa.label, *span)
        for nfa in templates
        for span in _merge_ranges(nfa.matches(words, padded_text))
    ]
    return len(words), mentions, licenses


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``mentions`` (``phrases`` matches) and ``licenses`` (``templates`` matches).

    Both match columns are arrays of (label, start, stop) with zero-based word offsets. A word is a
    run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A license is
    detected only if all of a template's required text matches exactly; overlapping matches of the
    same template are merged. Each row is scanned in full and independently, so duplicate rows get
    the same result. Null or empty text gives zero words and empty arrays, and empty input returns
    no rows.
    """
    phrases, templates = (
        [TemplateAutomaton(*spec) for spec in specs] for specs in (phrases, templates)
    )
    scan = partial(_scan, phrases=phrases, templates=templates)
    schema = f"struct<n_words: long, mentions: {_MATCH_SPANS_SCHEMA}, licenses: {_MATCH_SPANS_SCHEMA}>"
    return with_struct_fields(
        documents, map_values(scan, schema, encode_utf8(text_column))
    )
