"""Backfill a streaming job by replaying archived tables as file streams."""

import math
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from footfall.storage import files
from footfall.storage.scratch import work_folder
from footfall.streaming.job import StreamJob

BATCHES = 3


def _stage_archive(archive: DataFrame, input_dir: str, batches: int) -> int:
    """Stage an archive as files to be streamed in delivery order, and return the file count.

    Tables without a `file_date` column are split into deliveries by a hash of `file_name`.
    """
    spark = archive.sparkSession
    has_file_date = "file_date" in archive.columns
    delivery = (
        col("file_date") if has_file_date else pmod(xxhash64("file_name"), lit(batches))
    )
    archive.withColumn("delivery", delivery).write.partitionBy("delivery").parquet(
        input_dir
    )
    deliveries = files.partition_values(spark, input_dir, "delivery")
    # The file source processes files by modification time, oldest first.
    mtimes = enumerate(deliveries, int(time.time()) - len(deliveries))
    return sum(
        files.set_part_file_mtimes(spark, f"{input_dir}/delivery={name}", mtime)
        for mtime, name in mtimes
    )


def backfill(
    job: StreamJob,
    archives: Sequence[DataFrame],
    batches: int = BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Replay archived inputs in about `batches` micro-batches and return the job's final result."""
    with work_folder(job.spark) as staging_dir:
        input_dirs = [f"{staging_dir}/{name}" for name in job.INPUTS]
        max_file_count = max(
            _stage_archive(archive, input_dir, batches)
            for archive, input_dir in zip(archives, input_dirs, strict=True)
        )
        files_per_batch = math.ceil(max_file_count / batches)
        job.catch_up(
            *input_dirs,
            files_per_batch=files_per_batch,
            state_partitions=state_partitions,
        )
    return job.finish()
