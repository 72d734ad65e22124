"""Intermediate tables in the folder that every executor and the driver share.

A table written once is read by several later steps, survives the loss of an executor
and cuts the lineage behind it. The folders stay after the run, because results are read
lazily; they lie under ``<work folder>/tables`` and can be removed by age.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from confsift.session import work_dir


def shared_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and return it read back."""
    path = f"{work_dir(df.sparkSession)}/tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
