"""Tables stored as numbered versions: ``<root>/<name>/v<N>/``.

A job reads the newest version and writes the next one, so it never
overwrites the files it is reading, and a failed job leaves the newest
complete version in place (Spark writes ``_SUCCESS`` last; versions without
it are ignored).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def versions(spark: SparkSession, root: str, name: str) -> list[int]:
    """Complete version numbers of table ``name``, ascending."""
    fs, p, jvm = _fs(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        m = re.fullmatch(r"v(\d+)", status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def latest_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Where the newest complete version lies, or None when there is none."""
    v = versions(spark, root, name)
    return f"{root.rstrip('/')}/{name}/v{v[-1]}" if v else None


def read_latest(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The newest complete version, or None when the table has none."""
    path = latest_path(spark, root, name)
    return spark.read.parquet(path) if path else None


def _all_versions(spark: SparkSession, root: str, name: str) -> list[int]:
    fs, p, _ = _fs(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(p):
        return []
    found = [re.fullmatch(r"v(\d+)", s.getPath().getName()) for s in fs.listStatus(p)]
    return sorted(int(m.group(1)) for m in found if m)


def next_path(spark: SparkSession, root: str, name: str) -> str:
    """Where the next version of a table goes: after every earlier attempt,
    complete or not, so an interrupted load never blocks later ones."""
    return f"{root.rstrip('/')}/{name}/v{max(_all_versions(spark, root, name), default=0) + 1}"


def write_next(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` as the next version and return it read back."""
    path = next_path(df.sparkSession, root, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def job_table(spark: SparkSession, job: str, source: str, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as the next version of table ``name`` in ``job``'s folder
    below the shared checkpoint folder (one folder per input location) and
    return the written copy."""
    from galena.session import job_folder

    return write_next(df, job_folder(spark, job, source), name)
