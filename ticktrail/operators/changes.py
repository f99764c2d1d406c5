"""Change detection between refreshes of the unified table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktrail.operators.quality import sum_counters
from ticktrail.operators.unify import MESSAGE_COLUMN_SOURCES
from ticktrail.schemas import KNOWN_STATUSES

COMPARED_COLUMNS = (*MESSAGE_COLUMN_SOURCES, *KNOWN_STATUSES)


def diff_messages(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each ``message_uuid``, including null, whose rows differ between two table versions.

    Rows are matched one to one on ``COMPARED_COLUMNS``; unmatched rows count as removed or added.
    Rows are hashed with SHA-256 to avoid shuffling message text. Both aggregations combine
    map-side, so a skewed uuid does not send all its rows to one task.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*COMPARED_COLUMNS)), 256)).alias(
        "digest"
    )
    hashed_versions = [
        df.select("message_uuid", digest, F.lit(1).alias(counter_name))
        for counter_name, df in (("old_rows", old), ("new_rows", new))
    ]
    digest_diffs = sum_counters(hashed_versions, ["message_uuid", "digest"]).selectExpr(
        "message_uuid",
        "old_rows",
        "new_rows",
        "greatest(old_rows - new_rows, 0) AS rows_removed",
        "greatest(new_rows - old_rows, 0) AS rows_added",
    )
    changed = sum_counters([digest_diffs], ["message_uuid"]).filter(
        "rows_removed + rows_added > 0"
    )
    change_type = "if(old_rows = 0, 'added', if(new_rows = 0, 'removed', 'changed'))"
    return changed.selectExpr(
        "message_uuid", f"{change_type} AS change", "* EXCEPT (message_uuid)"
    )
