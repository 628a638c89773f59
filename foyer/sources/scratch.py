"""Materialize intermediate results so they are computed once and survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from foyer.sources.folders import Folder

_WORKING_FOLDER: ContextVar[str | None] = ContextVar("working_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="foyer-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that exists for the lifetime of the application."""
    return Folder(spark, get_checkpoint_folder(spark)).make_temporary("foyer")


def materialize(
    rows: DataFrame, folder: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Truncate lineage by writing `rows` to shared storage, under `folder` if given, and reading them back."""
    spark = rows.sparkSession
    path = f"{folder or _get_working_folder(spark)}/{uuid4().hex}"
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[str]:
    """Write the tables this thread materializes within the block to a temporary folder that is deleted on exit.

    Yields a separate folder for the block's result. That folder exists until the enclosing block exits or, if there
    is none, until the application ends.
    """
    result_folder = _get_working_folder(spark)
    with Folder(spark, get_checkpoint_folder(spark)).temporary(
        "foyer"
    ) as working_folder:
        token = _WORKING_FOLDER.set(working_folder)
        try:
            yield result_folder
        finally:
            _WORKING_FOLDER.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_working_folder(spark: SparkSession) -> str:
    return _WORKING_FOLDER.get() or create_scratch_folder(spark)
