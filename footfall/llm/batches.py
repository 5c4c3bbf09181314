"""Limit the memory that Python workers use outside the executor heap."""

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from footfall.session import temporary_settings

ARROW_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps Arrow batches sent to workers at `ARROW_BATCH_BYTES`.

    Workers are reused and retain the memory allocated for their largest batch, which by default
    is up to 64 MB of text plus several copies of it.
    """
    settings = {"spark.sql.execution.arrow.maxBytesPerBatch": str(ARROW_BATCH_BYTES)}
    return temporary_settings(spark, settings)
