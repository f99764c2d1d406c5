"""Test template automata against regular expressions. The license notices are synthetic."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import make_corpus_df, prose
from ticktrail.llm import queries
from ticktrail.llm.licenses import TemplateAutomaton, scan_licenses
from ticktrail.sources.tables import read_table

TEMPLATE = """<<beginOptional>>a <<beginOptional>>b<<endOptional>><<endOptional>> C,
    <<var;name="who";match=".{1,2}">> a <<var;match="b|c c">>"""


@settings(deadline=None, max_examples=500)
@given(st.text("abc", max_size=40))
def test_automaton_matches_equivalent_regex(letters):
    pattern = re.compile("(ab?)?c.{1,2}a(b|cc)")
    positions = range(len(letters) + 1)
    longest_matches = {
        stop: start
        for start in positions[::-1]
        for stop in positions
        if pattern.fullmatch(letters, start, stop)
    }
    spaced_text = f" {' '.join(letters)} ".encode()
    matches = TemplateAutomaton("test", TEMPLATE).matches(
        spaced_text.split(), spaced_text
    )
    assert {stop: start for start, stop in matches} == longest_matches


@pytest.mark.parametrize(
    "template",
    ["a <<beginOptional>>b", "a <<endOptional>>", "a <<what>>", '<<var;match="a">>'],
)
def test_rejects_invalid_templates(template):
    with pytest.raises(ValueError):
        TemplateAutomaton("test", template)


def test_mandatory_wording_must_match_exactly(spark):
    isc = """Copyright (c) 2020 Some One. Permission to use, copy, modify, and/or distribute this
        software for any purpose with or without fee is hereby granted, provided that the above
        * copyright notice and this permission notice appear in all copies."""
    expected = {
        isc: ["isc"],
        isc.replace("and/or", "AND").partition("One.")[2]: ["isc"],
        isc.replace("any purpose", "any peaceful purpose"): [],
        isc.replace("with or without", "without"): [],
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
        "Released under the terms of the GNU Lesser General Public Licence": ["lgpl"],
        "I once read the MIT license.": [],
        f"{prose(100_000, 1)} Released under the MIT License. All rights reserved.": [
            "mit",
            "all-rights-reserved",
        ],
        "": [],
        None: [],
    }
    result = scan_licenses(
        make_corpus_df(spark, [(None, text) for text in expected])
    ).collect()
    assert {
        row.text: [match.label for match in row.licenses] for row in result
    } == expected
    (isc_row,) = (row for row in result if row.text == isc)
    assert isc_row.licenses == [("isc", 0, isc_row.n_words)]


def test_finds_mentions_with_duplicate_rows_and_column_collisions(spark):
    text = "MIT_license mit-LICENSE émit license ÀPACHE license mit license"
    docs_df = make_corpus_df(spark, [(1, text), (1, text)]).selectExpr(
        "*", "'own' AS n_words"
    )
    rows = scan_licenses(docs_df).select("n_words", "mentions", "label").collect()
    assert rows == [(10, [("mit", 0, 2), ("mit", 2, 4), ("mit", 8, 10)], "label")] * 2


def test_empty_table(spark):
    assert scan_licenses(make_corpus_df(spark, [])).collect() == []


def test_query_on_a_realistic_corpus(spark, sample_data):
    phrases = {
        "mit": "mit license",
        "apache": "apache license",
        "gpl": "general public license",
    }
    result = {
        row.doc_id: row for row in queries.license_labels(spark, sample_data).collect()
    }
    for document in read_table(spark, sample_data, "documents").collect():
        words = re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", document.text.encode().lower()
        )
        mentions = {
            offset: label
            for label, phrase in phrases.items()
            for offset in range(len(words))
            if words[offset : offset + len(phrase.split())] == phrase.encode().split()
        }
        row, offset_bounds = result[document.doc_id], (
            min(mentions, default=None),
            max(mentions, default=None),
        )
        assert row[1:6] == (
            len(words),
            len(mentions),
            *offset_bounds,
            ",".join(sorted(set(mentions.values()))),
        )
        assert set(mentions.values()) <= set(row.labels.split(","))
        assert ("cc-by-nc" in row.labels) >= ("CC BY-NC 4.0" in document.text)
