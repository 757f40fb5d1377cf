"""Versioned tables: every write goes to a new version folder, and readers take the newest complete one.

Layout under a table root::

    <root>/v000001/...parquet    one folder per version, never rewritten once complete
    <root>/v000002/parts.txt     or a list of the folders that make up the version

A version that only adds rows lists the folders of the one before it and its own
new one, so nothing is copied. The ``_SUCCESS`` file comes into a folder in one
step after all else is in place, so a reader sees either the old or the new
version, never a partial one, and older versions stay readable. Paths go through
Hadoop's FileSystem API, so the same code works on local disks, HDFS or object
stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

PARTS = "parts.txt"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def folders(spark: SparkSession, root: str) -> list[str]:
    """The folders right under ``root``."""
    fs, p = _fs(spark, root)
    return [f"{root}/{st.getPath().getName()}" for st in fs.listStatus(p) if st.isDirectory()] if fs.exists(p) else []


def _versions(spark: SparkSession, root: str) -> list[str]:
    names = [f.rsplit("/", 1)[1] for f in folders(spark, root)]
    return sorted(n for n in names if n.startswith("v") and n[1:].isdigit())


def _complete(spark: SparkSession, root: str, version: str) -> bool:
    return exists(spark, f"{root}/{version}/_SUCCESS")


def current_version(spark: SparkSession, root: str, before: str | None = None) -> str | None:
    """Name of the newest complete version, if given below ``before``; None if there is none."""
    names = [v for v in _versions(spark, root) if before is None or v < before]
    return next((v for v in reversed(names) if _complete(spark, root, v)), None)


def _next_version(spark: SparkSession, root: str) -> str:
    existing = _versions(spark, root)
    return f"v{(int(existing[-1][1:]) + 1) if existing else 1:06d}"


def write_version(df: DataFrame, root: str, version: str | None = None) -> str:
    """Write ``df`` as a new version under ``root``; returns the version's name.

    Without a name the next number is used. A named version that is complete
    stays as it is, so a step that is repeated after a failure neither changes
    nor withdraws what readers already see; an incomplete one is written anew.
    """
    spark = df.sparkSession
    if version is None:
        version = _next_version(spark, root)
    elif _complete(spark, root, version):
        return version
    df.write.mode("overwrite").parquet(f"{root}/{version}")
    return version


def publish_version(spark: SparkSession, root: str, parts: list[str], version: str | None = None) -> str:
    """Make the tables in the folders ``parts`` the new version under ``root``, without copying them; names as in ``write_version``."""
    if version is None:
        version = _next_version(spark, root)
    elif _complete(spark, root, version):
        return version
    for name, text in ((PARTS, "\n".join(parts)), ("_SUCCESS", "")):
        fs, path = _fs(spark, f"{root}/{version}/{name}")
        out = fs.create(path, True)
        out.write(bytearray(text.encode()))
        out.close()
    return version


def append_version(df: DataFrame, root: str, to: list[str]) -> str:
    """A new version under ``root``: the tables in the folders or files ``to``, and the rows of ``df``, which alone are written."""
    spark = df.sparkSession
    added = f"{root}/added/{uuid.uuid4().hex}"
    df.write.parquet(added)
    return publish_version(spark, root, [*to, added])


def version_parts(spark: SparkSession, root: str, version: str) -> list[str]:
    """The folders that hold a version's rows."""
    if not exists(spark, f"{root}/{version}/{PARTS}"):
        return [f"{root}/{version}"]
    return [r[0] for r in spark.read.text(f"{root}/{version}/{PARTS}").collect() if r[0]]  # one line for each folder


def read_current(spark: SparkSession, root: str, schema=None, before: str | None = None) -> DataFrame:
    """Read the newest complete version, if given below ``before``."""
    version = current_version(spark, root, before)
    if version is None:
        raise FileNotFoundError(f"no version written under {root}")
    return read_parts(spark, version_parts(spark, root, version), schema)


def read_parts(spark: SparkSession, parts: list[str], schema=None) -> DataFrame:
    """The rows of several folders; without any, an empty table of ``schema``."""
    if not parts:
        return spark.createDataFrame([], schema)
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(*parts)
