"""Document quality filtering with two fixed rules and a decision list learned from labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktrail.llm.decision_lists import DecisionList, learn_decision_list
from ticktrail.operators.joins import skew_join

# These SQL expressions use the columns added by text_statistics.with_text_statistics.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
FEATURES = (
    "try_divide(n_symbols, n_words)",
    "try_divide(n_dup_lines, n_lines)",
    "try_divide(n_repeat_words, n_words)",
    "try_divide(word_chars, n_words)",
    "try_divide(n_capitals, word_chars)",
    "try_divide(n_digits, word_chars)",
    "try_divide(n_words, n_lines)",
    "n_words",
)


def learn_quality_rules(
    statistics: DataFrame,
    labels: DataFrame,
    features: Sequence[str] = FEATURES,
    id_column: str = "doc_id",
    label_column: str = "quality",
) -> DecisionList:
    """Train a decision list on all labelled documents that pass the fixed rules (label 1 is good).

    Null ids and labels are ignored, and a document with conflicting labels is treated as bad. With
    no labels, the decision list classifies every document as good.
    """
    labels = labels.groupBy(id_column).agg((F.min(label_column) > 0).alias("is_good"))
    passing = statistics.drop("is_good").filter(f"NOT ({BASE_FAILURE_CONDITION})")
    labels = labels.withColumn(
        id_column, F.col(id_column).cast(passing.schema[id_column].dataType)
    )
    labelled = skew_join(passing, labels, [id_column], "inner")
    return learn_decision_list(labelled, features, F.col("is_good"))


def apply_quality_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``rule`` (the number of the deciding learned rule, if any).

    A document is kept if it passes the fixed rules and ``rules`` classifies it as good. Null and
    empty texts fail the minimum word count. Rows are evaluated independently, so duplicate rows
    get the same result.
    """
    base_failed = F.expr(BASE_FAILURE_CONDITION)
    return statistics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & rules.label(),
            "rule": F.when(~base_failed, rules.deciding_rule()),
        }
    )
