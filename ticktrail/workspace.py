"""File system helpers for working storage that all executors share and that survives their loss."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Codec for stored tables. Spark's default, Snappy, barely compresses UUID and timestamp strings.
COMPRESSION = "zstd"


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ticktrail-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root. The directory is created on first write."""
    return f"{get_shared_root(spark)}/ticktrail/{prefix}-{uuid.uuid4().hex}"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using Spark's configuration."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _paths_to_strings(spark: SparkSession, paths: JavaObject) -> list[str]:
    """Convert a Java array of paths to strings in bulk, avoiding a Py4J call per element."""
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\n")
        .splitlines()
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in ``folder``, including hidden ones, or ``[]`` if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    return sorted(path.rpartition("/")[2] for path in _paths_to_strings(spark, paths))


def normalize_file_uri(uri_col: str) -> Column:
    """Normalize the URIs in ``uri_col`` to the format of ``_metadata.file_path``."""
    return F.regexp_replace(uri_col, "^([^:]+):///", "$1:/")


def list_input_files(df: DataFrame) -> DataFrame:
    """Return each ``file`` that ``df`` scans, in the format of ``_metadata.file_path``.

    Reuses Spark's existing file listing and keeps it in the JVM.
    """
    spark = df.sparkSession
    paths = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(df._jdf.inputFiles())
        .toSeq()
    )
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    files = DataFrame(spark._jsparkSession.createDataset(paths, encoder).toDF(), spark)
    return files.select(normalize_file_uri("value").alias("file"))


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory to ``new_path``, which must not exist yet."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"Cannot rename {path} to {new_path}.")


def qualified_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path`` so a catalog does not resolve it against its warehouse directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, which must not exist yet."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, which must not exist yet."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back to truncate its lineage."""
    spark = df.sparkSession
    path = new_folder_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
