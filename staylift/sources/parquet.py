"""Read and write datasets stored as one ``NAME.parquet`` file or directory per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staylift.schema import LABELS, SCORES_SCHEMA, TRAIN, TableSpec
from staylift.sources.arrivals import read_file_stream
from staylift.sources.files import escape_glob

# Maximum number of titles to inline in the query plan as a filter. Longer lists use a join.
MAX_INLINE_TITLES = 1000


@dataclass(frozen=True)
class ParquetTables:
    """Reader for a dataset's raw tables. With ``streaming``, they are read as file streams."""

    spark: SparkSession
    folder: str
    streaming: bool = False

    def raw(self, table: TableSpec, split: str = TRAIN) -> DataFrame:
        """Read a raw table. Only the label table may include columns outside its declared schema."""
        name = table.name_in(split)
        if table.name != LABELS.name:
            return self._read(name, table.raw_schema)
        labels_df = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        return self._read(name, labels_df.schema) if self.streaming else labels_df

    def campaign_scores(self) -> DataFrame:
        """Read a previous campaign's ``member_id``, score (``te``), ``outreach`` and ``churn``."""
        return self._read("campaign_scores", SCORES_SCHEMA)

    def titles(self) -> list[str] | DataFrame:
        """Return the health-topic page titles as a list, or a DataFrame if too many to inline."""
        path = f"{self.folder}/relevant_titles.parquet"
        titles_df = self.spark.read.schema("title STRING").parquet(path)
        first_rows = titles_df.take(MAX_INLINE_TITLES + 1)
        return (
            titles_df
            if len(first_rows) > MAX_INLINE_TITLES
            else [row.title for row in first_rows]
        )

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        if self.streaming:
            # File streams need a directory or glob. The braces form a glob, so a single file works.
            return read_file_stream(
                self.spark, f"{self.folder}/{{{name}.parquet}}", schema
            )
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite ``NAME.parquet`` in ``folder`` and read it back."""
    path = f"{folder}/{name}.parquet"
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
