"""Cutting the lineage of a plan."""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet below the session's shared checkpoint
    folder and continue from the written copy: the lineage is cut, later
    steps that read it several times see the same rows even after executor
    loss, and the optimizer plans with the written size. (An eager RDD
    checkpoint would compute ``df`` twice: once to count, once to write.)"""
    import uuid

    from galena.session import checkpoint_dir

    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
