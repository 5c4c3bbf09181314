"""Intermediate tables in shared scratch storage, where they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from footfall.storage import files
from footfall.storage.partitioned import write_partitioned

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_PREFIX = "footfall"


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to the temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] in ("local", "local-cluster"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def result_path(spark: SparkSession) -> str:
    """Return an unused path for a DataFrame's backing data, kept until the application exits."""
    return f"{files.make_session_folder(spark, shared_root(spark), _PREFIX)}/result"


def work_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a temporary directory scoped to a `with` block."""
    return files.private_folder(spark, shared_root(spark), _PREFIX)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet, under `folder` if given, and read it back.

    This truncates the lineage, lets several branches share one computation, and gives the
    optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{folder}/{uuid4().hex}" if folder else result_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def split_by(rows: DataFrame, column: str) -> Iterator[dict[str, DataFrame]]:
    """Materialize `rows` and yield a DataFrame per date string in `column`, in ascending order."""
    spark = rows.sparkSession
    with work_folder(spark) as temp_dir:
        path = f"{temp_dir}/parts"
        write_partitioned(rows, path, column)
        partitioned_df = spark.read.schema(rows.schema).parquet(path)
        values = files.partition_values(spark, path, column)
        yield {
            value: partitioned_df.filter(partitioned_df[column] == value)
            for value in values
        }


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
