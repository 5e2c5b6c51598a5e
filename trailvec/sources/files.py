"""Helpers for folders, marker files and tables on any file system that Spark supports."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


class IncompleteOutput(RuntimeError):
    """Raised when a required output is missing or only partially written."""


def validate_folder_name(name: str) -> str:
    """Return `name` if it is a safe path component; otherwise raise `ValueError`."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(
            f"{name!r} must be a letter or digit, then only those and '_', '.', '-'"
        )
    return name


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a regular file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in `folder` that match a glob, or an empty list if it is missing."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    names = (status.getPath().getName() for status in statuses)
    return sorted(name for name in names if not name.startswith("."))


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a marker or another small text file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, such as one written by `write_note`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` has the `_SUCCESS` marker of a completed write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def require_complete(spark: SparkSession, folder: str, hint: str) -> str:
    """Return `folder` if it is complete; otherwise raise `IncompleteOutput` with `hint`."""
    if not is_complete(spark, folder):
        reason = "was only half written" if exists(spark, folder) else "is missing"
        raise IncompleteOutput(f"{folder} {reason}; {hint}")
    return folder


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet table at `path`, or return an empty DataFrame if it does not exist."""
    return spark.read.schema(schema).parquet(*([path] if exists(spark, path) else []))


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at `path` and read it back."""
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def partition_path(path: str, columns: Sequence[str], values: Sequence) -> str:
    """Return the Hive-style path of a table partition."""
    parts = (
        f"{column}={validate_folder_name(str(value))}"
        for column, value in zip(columns, values)
    )
    return "/".join((path, *parts))


def replace_partitions(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    partitions: Iterable[Sequence] = (),
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Overwrite the partitions present in `df`, leaving the others unchanged.

    Those listed in `partitions` are overwritten even if `df` has no rows for them; Spark's dynamic
    partition overwrite alone would leave their stale rows in place.
    """
    spark = df.sparkSession
    folders = [partition_path(path, columns, values) for values in partitions]
    files_before = {folder: list_names(spark, folder) for folder in folders}
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.save(path, file_format, "overwrite", list(columns), **options)
    for folder, names in files_before.items():
        if names and names == list_names(spark, folder):
            df.drop(*columns).limit(0).write.save(
                folder, file_format, "overwrite", **options
            )
