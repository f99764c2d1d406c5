"""Spark jobs that load, validate and analyse chat messages and their delivery statuses."""

__version__ = "0.1.0"
