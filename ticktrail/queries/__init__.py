"""Predefined queries over a data directory, each a function taking ``(spark, data_dir)``.

Queries that write output create a new directory or database under ``spark.checkpoint.dir``,
unless one is provided. Each query's accompanying ``.sql`` file is an independent reference
implementation in DuckDB SQL; see :mod:`ticktrail.queries.specification`.
"""
