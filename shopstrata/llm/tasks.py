"""Shared helpers for operators that run Python code in Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

import shopstrata

CHUNK_BYTES = 4 << 20


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the driver's library path to the workers' `PYTHONPATH`. Hosts without that path need the library installed."""
    worker_env = spark.sparkContext.environment
    library_root = str(Path(shopstrata.__file__).parents[1])
    paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if library_root not in paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*paths, library_root])


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `CHUNK_BYTES` of `text` to bound a task's memory usage."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // CHUNK_BYTES
        )
        _, starts, counts = np.unique(chunk_ids, return_index=True, return_counts=True)
        for start, count in zip(starts, counts):
            yield batch.slice(start, count)
