"""Test text statistics against a Python reference and decision lists against known rules."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.support import make_corpus_df, prose, uses_python_udf
from ticktrail.llm import queries
from ticktrail.llm.decision_lists import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from ticktrail.llm.quality import apply_quality_rules, learn_quality_rules
from ticktrail.llm.text_statistics import with_text_statistics
from ticktrail.session import create_local_dataframe
from ticktrail.sources.tables import read_table

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force_statistics(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_statistics_match_reference_on_edge_cases(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "ab",
        "\n",
        "\r\n",
        " ",
        "\x0b",
        " ",
        "#",
        "|>",
        "😀 ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)]
    texts += [None, "", "a a a", "a a a a", prose(50_000, 1) * 2]
    documents = make_corpus_df(spark, [(None, text) for text in texts]).selectExpr(
        "*", "'own' AS n_words"
    )
    statistics = with_text_statistics(documents)
    assert not uses_python_udf(statistics)
    rows = statistics.select("text", *COUNT_COLUMNS).collect()
    assert len(rows) == len(texts)
    assert [row[1:] for row in rows] == [
        brute_force_statistics(row.text or "") for row in rows
    ]


def test_rules_learned_from_noisy_labels_generalize_to_holdout(spark):
    points = spark.range(6000).select(
        "id",
        (F.rand(1) * 100).alias("x"),
        (F.rand(2) - 0.5).alias("y"),
        F.when(F.rand(3) < 0.3, float("nan"))
        .when(F.rand(4) < 0.5, F.rand(5))
        .alias("noise"),
        (F.rand(6) < 0.05).alias("flipped"),
    )
    true_label = ~F.expr("x > 85 OR x < 30 AND y < -0.1")
    noisy_label = true_label != F.col("flipped")
    rules = learn_decision_list(
        points.filter("id < 4000"), ["noise", "x", "y"], noisy_label
    )
    assert rules.default and 2 <= len(rules.rules) <= 6
    assert points.filter("id >= 4000").filter(rules.label() != true_label).count() < 50


def test_first_matching_rule_determines_label(spark):
    low = Condition("x", ">", 1.0)
    high = Condition("x", ">", 2.0)
    rules = DecisionList((Rule((high,), True), Rule((low,), False)), True)
    points = create_local_dataframe(
        spark, [(1.0,), (2.0,), (3.0,), (None,), (float("nan"),)], "x double"
    )
    predictions = points.select(rules.label(), rules.deciding_rule()).collect()
    assert predictions == [
        (True, None),
        (False, 1),
        (True, 0),
        (True, None),
        (True, None),
    ]


def test_base_rules_with_edge_case_labels_and_empty_tables(spark):
    half_repeated = f"{prose(25, 1)} x {prose(25, 1)} {prose(49, 2)}"
    rows = list(
        enumerate(
            [
                prose(49, 3),
                prose(50, 3),
                half_repeated,
                half_repeated.rpartition(" ")[0],
                None,
            ],
            1,
        )
    )
    statistics = with_text_statistics(
        make_corpus_df(spark, [*rows, (2, prose(50, 3)), (None, half_repeated)])
    )
    label_rows = [(2, None), (None, 0), (3, 1), (3, 1), (9, 0)]
    labels = create_local_dataframe(spark, label_rows, "doc_id long, quality int")
    rules = learn_quality_rules(statistics, labels)
    assert (
        rules
        == learn_quality_rules(statistics.limit(0), labels)
        == DecisionList((), True)
    )
    kept_rows = apply_quality_rules(statistics, rules).filter("kept").collect()
    assert sorted(row.doc_id or 0 for row in kept_rows) == [0, 2, 2, 3]
    assert apply_quality_rules(statistics.limit(0), rules).collect() == []


def test_quality_rules_predict_holdout_labels(spark, sample_data):
    statistics = with_text_statistics(read_table(spark, sample_data, "documents"))
    labels = read_table(spark, sample_data, "labels")
    rules = learn_quality_rules(statistics, labels.filter("doc_id % 2 = 0"))
    holdout = apply_quality_rules(statistics, rules).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.kept, row.quality) for row in holdout.collect() if not row.base_failed
    )
    assert (
        confusion_matrix[False, 0] >= 5
        and confusion_matrix[False, 1] + confusion_matrix[True, 0] <= 2
    )


def test_document_quality_query_on_sample_data(spark, sample_data):
    documents = read_table(spark, sample_data, "documents").collect()
    result = queries.document_quality(spark, sample_data).collect()
    expected = {
        document.doc_id: brute_force_statistics(document.text) for document in documents
    }
    assert {row.doc_id: row[1:6] for row in result} == expected
    assert all(row.kept == (not row.base_failed and row.rule is None) for row in result)
