"""Incremental daily load queries. Pass a previous run's ``folder`` to resume from it."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktrail.functions.times import parse_time
from ticktrail.operators.joins import union_by_name
from ticktrail.schemas import KNOWN_STATUSES
from ticktrail.session import run_concurrently
from ticktrail.sources.tables import read_table
from ticktrail.workspace import new_folder_path

DEFAULT_LATE_LOAD = date(2024, 12, 27)
