"""Small file-system helpers over Hadoop's FileSystem, so paths work on any cluster store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when something exists at the path."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths that match a pattern, sorted."""
    fs, p = _fs_and_path(spark, pattern)
    return sorted(str(s.getPath().toString()) for s in fs.globStatus(p) or [])


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small UTF-8 file (a commit marker or profile), replacing any earlier one.

    It is written aside and renamed over the earlier one, so a stop in between leaves one of the two whole.
    """
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    aside = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}-{uuid.uuid4().hex}")
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    fs, _ = _fs_and_path(spark, path)
    out = fs.create(aside, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    option = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(option, 1)
    options[0] = option.OVERWRITE
    files.rename(aside, target, options)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """The text of one small UTF-8 file; None if there is none."""
    if not path_exists(spark, path):
        return None
    rows = spark.read.format("binaryFile").load(path).select("content").collect()
    return bytes(rows[0]["content"]).decode("utf-8", "replace") if rows else None


def make_dirs(spark: SparkSession, paths: list[str]) -> None:
    """Create folders (and their parents); existing ones are left alone."""
    for path in paths:
        fs, p = _fs_and_path(spark, path)
        fs.mkdirs(p)
