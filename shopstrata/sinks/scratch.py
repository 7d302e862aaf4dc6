"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a result truncates its lineage, protects it from executor loss, and gives the optimizer
accurate size statistics.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from shopstrata.sinks.files import Folder, TemporaryFolder, write_parquet

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (`spark.checkpoint.dir`). Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopstrata-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint folder, for jobs with no configured output location."""
    return f"{get_checkpoint_folder(spark)}/shopstrata/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the intermediate tables created inside the block when it exits.

    Tables created outside a scope are kept until the application exits, since a returned DataFrame may read them.
    """
    temp_folders: list[TemporaryFolder] = []
    token = _scope.set(temp_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in temp_folders:
            folder.remove()


def materialize_measured(
    df: DataFrame,
    metrics: Mapping[str, Column] | None = None,
    partition_by: Sequence[str] = (),
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` as Parquet and return the result with its row count (`rows`) and observed `metrics`."""
    spark = df.sparkSession
    folder = Folder(
        spark, f"{get_checkpoint_folder(spark)}/shopstrata/scratch"
    ).temporary()
    temp_folders = _scope.get()
    if temp_folders is not None:
        temp_folders.append(folder)
    metric_values = write_parquet(df, folder.url, metrics, partition_by)
    if temp_folders is None:
        folder.remove_on_exit()
    return spark.read.schema(df.schema).parquet(folder.url), metric_values


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute `df` once and return a DataFrame backed by the written Parquet files."""
    return materialize_measured(df, partition_by=partition_by)[0]
