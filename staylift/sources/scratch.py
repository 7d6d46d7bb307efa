"""Materialize intermediate results as Parquet tables in the checkpoint directory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from staylift.runtime import new_scratch_path, session_defaults
from staylift.sources.files import Folder, escape_glob

Materializer = Callable[[DataFrame], DataFrame]

# Upstream shuffle files are no longer needed once a table has been written.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet, by default under the checkpoint directory, and read them back.

    This truncates the lineage, so losing an executor does not recompute upstream stages.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "table")
    with session_defaults(spark, SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``store`` function that writes to a temporary directory, which is deleted on exit."""
    folder = Folder(spark, new_scratch_path(spark, "scratch"))
    table_ids = count()
    try:
        yield lambda rows: store(rows, folder.path_of(str(next(table_ids))))
    finally:
        folder.remove("")
