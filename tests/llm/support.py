"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktrail.session import create_local_dataframe

# Names that could collide with an operator's intermediate columns.
CONFLICTING_COLUMNS = (
    "doc",
    "body",
    "key",
    "start",
    "count",
    "variant",
    "weight",
    "values",
    "label",
    "pool",
)


def generate_random_words(
    count: int, seed: int, alphabet: str = "abcdefghijklmnoprstuvé"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def prose(count: int, seed: int) -> str:
    return " ".join(generate_random_words(count, seed))


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns to expose column name collisions."""
    docs_df = create_local_dataframe(
        spark, rows, "doc_id long, text string"
    ).repartition(num_partitions)
    return docs_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def shingles(text: str | None, width: int = 5) -> list[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))
