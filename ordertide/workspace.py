"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ordertide.sources.filesystem import Location


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordertide-"))
    return sc.getCheckpointDir()


def _create_temp_folder(spark: SparkSession) -> tuple[str, Callable[[], object]]:
    folder = Location(spark, shared_folder(spark)) / f"ordertide-{uuid.uuid4().hex}"
    return folder.path, folder.make_temporary_folder()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder in shared storage that is deleted when the application exits."""
    return _create_temp_folder(spark)[0]


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` as a reliable checkpoint."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


def materialize_parquet(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize as Parquet, for large results that benefit from column or partition pruning."""
    return _materialize_in_folder(
        create_scratch_folder(rows.sparkSession), rows, partition_by
    )


def materialize_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, materializing each result and then deleting the previous one."""
    cleanup_previous = None
    for step in steps:
        folder, cleanup = _create_temp_folder(rows.sparkSession)
        rows = _materialize_in_folder(folder, step(rows))
        if cleanup_previous:
            cleanup_previous()
        cleanup_previous = cleanup
    return rows


def _materialize_in_folder(
    folder: str, rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    path = f"{folder}/rows"
    rows.write.partitionBy(*partition_by).parquet(path)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return materialized.select(rows.columns) if partition_by else materialized


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist ``rows`` within the context. Partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()
