"""Column statistics for data profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktrail.functions.text import is_blank


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null, blank and exact distinct counts and the maximum length for each column.

    Values are cast to string and the table is scanned once. Equal values are combined before the
    shuffle, so each distinct value is checked once.
    """
    columns = df.columns
    string_values = F.array(*(F.expr(f"string(`{name}`)") for name in columns))
    unpivoted = df.select(F.posexplode(string_values).alias("position", "value"))
    frequencies = unpivoted.groupBy("position", "value").agg(F.count("*").alias("rows"))
    # Add a zero-count row per column so that every column is reported even if the table is empty.
    placeholders = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS position", "string(NULL) AS value", "0L AS rows"
    )
    row_count = F.col("rows")
    return (
        frequencies.unionByName(placeholders)
        .groupBy(F.lit(columns)[F.col("position")].alias("column_name"))
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(F.isnull("value"), row_count).otherwise(0)).alias(
                "null_count"
            ),
            F.sum(F.when(is_blank("value"), row_count).otherwise(0)).alias(
                "blank_count"
            ),
            F.count("value").alias("distinct_count"),
            F.max(F.length("value")).cast("bigint").alias("max_length"),
        )
    )
