"""Unpack a table of downloaded spreadsheet tabs into individual CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktrail.schemas import FEEDS
from ticktrail.session import run_concurrently, shuffle_partitions

_OTHER_TAB = "other"


def tab_folder(folder: str, tab: str) -> str:
    """Return the partition directory that :func:`unpack_downloads` writes for ``tab``."""
    return f"{folder}/tab={tab}"


def unpack_downloads(downloads: DataFrame, folder: str, named: bool = False) -> None:
    """Write each download's ``body`` to a separate file in ``folder``, which must not exist.

    If ``named`` is set, each file goes in a ``name=<tab>_<export_id>.csv`` partition so that
    readers can identify the export. This is slower to write and to list.
    """
    known_tabs = [feed.name for feed in FEEDS]
    tab = F.when(F.col("tab").isin(known_tabs), F.col("tab")).otherwise(_OTHER_TAB)
    file_name = F.concat(
        tab, F.lit("_"), F.col("export_id").cast("string"), F.lit(".csv")
    )
    partition_by = ["tab", "name"] if named else ["tab"]
    files_df = downloads.repartition(
        shuffle_partitions(downloads.sparkSession), "export_id"
    )
    files_df = files_df.withColumns({"tab": tab, "name": file_name}).select(
        *partition_by, "body"
    )
    files_df.write.option("maxRecordsPerFile", 1).partitionBy(*partition_by).text(
        folder
    )


def unpack_deliveries(
    downloads: DataFrame, folder: str, num_deliveries: int
) -> list[str]:
    """Hash-partition ``downloads`` into ``num_deliveries`` new subdirectories, one file per row."""
    bucket = F.pmod(F.hash("export_id"), F.lit(num_deliveries))
    folders = [f"{folder}/delivery-{index}" for index in range(num_deliveries)]
    writes = [
        partial(unpack_downloads, downloads.filter(bucket == index), path)
        for index, path in enumerate(folders)
    ]
    run_concurrently(downloads.sparkSession, writes)
    return folders
