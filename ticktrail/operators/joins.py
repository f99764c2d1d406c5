"""Join and union helpers that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    seed: int = 0,
) -> DataFrame:
    """Join ``df``, whose ``keys`` may be skewed, to a ``lookup`` table with few rows per key.

    Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both
    sides come straight from a shuffle and no later step relies on the join's partitioning. A table
    just aggregated by the join key breaks the first condition, and a downstream aggregate the
    second, leaving a hot or null key to a single task. Also joining on a hash of the keys gives
    the join its own partitioning, so AQE can split it. The keys must therefore have the same types
    on both sides, and successive lookups on the same keys each need a different ``seed``.

    There is no broadcast hint: Spark broadcasts ``lookup`` only if it is small enough.
    The result has the columns of ``df``, followed by any that ``lookup`` adds.
    """
    lookup_keys = {key: f"_lookup_{key}" for key in keys}
    key_pairs = [(f"`{left}`", f"`{right}`") for left, right in lookup_keys.items()]
    hashes = [f"xxhash64({', '.join(side)}, {seed})" for side in zip(*key_pairs)]
    join_condition = F.expr(
        " AND ".join(f"{left} = {right}" for left, right in [hashes, *key_pairs])
    )
    return df.join(lookup.withColumnsRenamed(lookup_keys), join_condition, how).drop(
        *lookup_keys.values()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
