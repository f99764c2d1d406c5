"""Read export files as one row per file, with the contents in ``body``.

An export is a single spreadsheet tab, so its size is bounded, and record boundaries can only be
found by reading from the start. Each file is therefore read whole by one task, with parallelism
across files. For larger dumps, use :func:`ticktrail.sources.feeds.read_csv`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktrail.schemas import Feed
from ticktrail.session import limit_listing_parallelism, shuffle_partitions
from ticktrail.sources.exports import filter_usable_exports
from ticktrail.workspace import list_input_files

WHOLE_FILE_OPTIONS = {"wholetext": "true", "recursiveFileLookup": "true"}
FILE_AND_BODY_EXPRS = ("_metadata.file_path AS file", "value AS body")

_FILE_NAME_PATTERN = r"[/=]([^/=]*)_(-?\d+)\.csv(?:[./][^/]*)?\z"


def parse_file_names(files_df: DataFrame) -> DataFrame:
    """Add ``tab`` and ``export_id``, parsed from a ``file`` name like ``messages_17.csv``."""
    tab, export_id = (
        F.regexp_extract("file", _FILE_NAME_PATTERN, group) for group in (1, 2)
    )
    return files_df.withColumns({"tab": tab, "export_id": export_id.try_cast("bigint")})


def limit_partitions(files_df: DataFrame) -> DataFrame:
    """Coalesce to the shuffle partition count or the default parallelism, whichever is larger.

    A scan otherwise creates one partition per 32 files, however small they are.
    """
    spark = files_df.sparkSession
    return files_df.coalesce(
        max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )


class ExportFolder:
    """The export files in ``path`` and its subdirectories.

    Attributes:
        bodies: The ``file`` and ``body`` of each non-empty file.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        limit_listing_parallelism(spark)
        self._scan = spark.read.format("text").options(**WHOLE_FILE_OPTIONS).load(path)
        self.bodies = limit_partitions(self._scan.selectExpr(*FILE_AND_BODY_EXPRS))

    def files(self) -> DataFrame:
        """Return every ``file`` path, including the empty files that a scan skips."""
        return list_input_files(self._scan)

    def unusable(self, feed: Feed) -> DataFrame:
        """Return each ``file`` that is empty or lacks columns required by ``feed``."""
        return self.files().join(
            filter_usable_exports(self.bodies, feed), "file", "left_anti"
        )
