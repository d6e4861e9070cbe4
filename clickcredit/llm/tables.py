"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickcredit.session import run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder below the shared one and read it back.

    Cuts the lineage with files that survive the loss of any executor.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
