"""Named tables in versions: a new one is written whole, then made the current one in a single step.

A version's data has a folder of its own.  It becomes visible by an empty file in the table's
``versions`` folder whose name holds its number and its data folder.  Creating that file either happens or
doesn't, on any file system, so readers never see half a version, and a job that stops before leaves the
old one in place.  Earlier versions stay readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from civitas.sources.sinks import dataset_path


def _versions(spark: SparkSession, root: str, name: str) -> tuple:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{dataset_path(root, name)}/versions")
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def versions(spark: SparkSession, root: str, name: str) -> dict[int, str]:
    """The complete versions of a table: number to data folder.  Of two jobs that published the same number
    at once, the one with the greater folder name counts."""
    fs, folder = _versions(spark, root, name)
    if not fs.exists(folder):
        return {}
    names = sorted(f.getPath().getName() for f in fs.listStatus(folder))
    return {int(n.split("-")[0]): f"{dataset_path(root, name)}/data-{n.split('-')[1]}" for n in names}


def publish(df: DataFrame, root: str, name: str) -> int:
    """Write the table's next version and make it the current one; returns its number."""
    spark, key = df.sparkSession, uuid.uuid4().hex
    df.write.parquet(f"{dataset_path(root, name)}/data-{key}")
    number = max(versions(spark, root, name), default=0) + 1
    fs, folder = _versions(spark, root, name)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, f"{number:012d}-{key}")
    fs.create(marker, False).close()
    return number


def read_published(spark: SparkSession, root: str, name: str, version: int | None = None) -> DataFrame:
    """The current version of a table, or an earlier one by number."""
    known = versions(spark, root, name)
    if not known or version is not None and version not in known:
        raise ValueError(f"no such version of {name} under {root}: {version or 'any'}")
    return spark.read.parquet(known[version or max(known)])
