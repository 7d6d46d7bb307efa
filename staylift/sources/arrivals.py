"""Streaming file source that reads files in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staylift.sources.csv import READ_OPTIONS

# By default, Spark ignores new files last modified more than a week before the latest file.
MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream the files at ``path``, reading at most ``files_per_batch`` per micro-batch.

    CSV headers must match the column order of ``schema``; a mismatch fails the stream.
    """
    options = READ_OPTIONS if file_format == "csv" else {}
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("maxFileAge", MAX_FILE_AGE)
    )
    return reader.options(maxFilesPerTrigger=files_per_batch, **options).load(path)
