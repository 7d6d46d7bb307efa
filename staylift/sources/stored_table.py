"""A Parquet table that is updated through atomic, labelled commits.

Each commit writes its rows to a new directory and then creates an empty marker file. Readers use
the latest marker, so a partial commit is never visible, and its retry overwrites it. Rows are
hash-bucketed by key, and an upsert reads and compacts only the affected buckets.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Collection, Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from staylift.runtime import cached, get_shuffle_partitions
from staylift.sources.files import Folder
from staylift.sources.local import create_local_dataframe

# Reads merge a bucket's base snapshot with its deltas; this many may accumulate before compaction.
MAX_PENDING_CHANGES = 16


class StoredTable:
    """A single-writer table that reads the snapshot from when it was opened or last written.

    ``key`` lists the upsert key columns; a key may have multiple rows. The first key column is
    hashed into ``n_buckets`` buckets, which defaults to the session's shuffle partition count at
    the first commit. If ``schema`` is given, reads before that commit return an empty DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: str | None = None,
        n_buckets: int | None = None,
    ):
        self._spark = spark
        self._key = list(key)
        self._folder = Folder(spark, path)
        self._schema: StructType | str | None = schema
        self._n_buckets = (n_buckets or get_shuffle_partitions(spark)) if key else 1
        # Maps each bucket to the commits that hold its current rows, oldest first.
        self._parts: dict[int, list[int]] = {}
        self._written: set[int] = set()
        self._n_commits = self._count_commits()
        if self.exists:
            metadata = self._description(self._n_commits - 1)
            self._schema = StructType.fromJson(metadata["schema"])
            self._n_buckets = metadata["n_buckets"]
            self._parts = {
                int(bucket): parts for bucket, parts in metadata["parts"].items()
            }

    @property
    def exists(self) -> bool:
        return self._n_commits > 0

    def has(self, label: str) -> bool:
        """Return whether a commit with this label has completed."""
        label_path = _label_file_path(label)
        version = (
            self._folder.read_text(label_path)
            if self._folder.exists(label_path)
            else ""
        )
        completed = version != "" and int(version) < self._n_commits
        return completed and self._description(int(version))["label"] == label

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the buckets of the keys in ``near``."""
        if self._schema is None:
            raise FileNotFoundError(
                f"Nothing has been committed to {self._folder.path}"
            )
        return self._current(self._parts if near is None else self._buckets_of(near))

    def replace(self, label: str, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._commit(label, rows, {})

    def upsert(self, label: str, rows: DataFrame) -> None:
        """Replace existing rows whose keys appear in ``rows`` and insert rows with new keys.

        Writes only ``rows``, plus the remaining rows of any affected bucket due for compaction.
        """
        buckets_over_limit = {
            b for b, parts in self._parts.items() if len(parts) > MAX_PENDING_CHANGES
        }
        if not buckets_over_limit:
            self._commit(label, rows, self._parts)
            return
        with cached(rows):
            buckets_to_compact = buckets_over_limit & self._buckets_of(rows)
            existing_df = self._current(buckets_to_compact).alias("old")
            unchanged_df = existing_df.join(
                rows.alias("new"), self._same_key(), "left_anti"
            )
            retained_parts = {
                b: parts
                for b, parts in self._parts.items()
                if b not in buckets_to_compact
            }
            self._commit(label, rows.unionByName(unchanged_df), retained_parts)

    def superseded_paths(self) -> list[str]:
        """Return the data directories that are no longer referenced, which the owner may delete.

        A writer cleans up only its own commits, so these are left over from earlier runs.
        """
        stored_versions = {
            int(name.removeprefix("commit=")) for name in self._inside("data").names()
        }
        stale_versions = {
            v for v in stored_versions - self._commits_in_use() if v < self._n_commits
        }
        return [
            self._folder.path_of(f"data/commit={version}")
            for version in sorted(stale_versions)
        ]

    def _current(self, buckets: Collection[int]) -> DataFrame:
        """Return the rows from the latest commit of each key in the given buckets."""
        if not (parts := [(v, b) for b in buckets for v in self._parts.get(b, [])]):
            return create_local_dataframe(self._spark, [], self._schema)
        rows = self._scan(parts)
        if deltas := [(v, b) for v, b in parts if v != self._parts[b][0]]:
            latest_commits = (
                self._scan(deltas)
                .groupBy(*self._key)
                .agg(expr("max(commit) AS commit"))
            )
            is_superseded = self._same_key() & expr("old.commit < new.commit")
            rows = rows.alias("old").join(
                latest_commits.alias("new"), is_superseded, "left_anti"
            )
        return rows.drop("commit", "key_bucket")

    def _scan(self, parts: Sequence[tuple[int, int]]) -> DataFrame:
        base_path = self._folder.path_of("data")
        reader = self._spark.read.option("basePath", base_path).schema(self._schema)
        rows = reader.parquet(
            *(f"{base_path}/commit={v}/key_bucket={b}" for v, b in parts)
        )
        return rows.withColumn("commit", expr("int(commit)"))

    def _commit(
        self, label: str, rows: DataFrame, retained_parts: dict[int, list[int]]
    ) -> None:
        version = self._n_commits
        commit_dir = self._inside(f"data/commit={self._n_commits}")
        bucketed_df = rows.withColumn("key_bucket", self._bucket())
        writer = (
            bucketed_df.hint("rebalance", "key_bucket") if self._key else bucketed_df
        ).write
        writer = writer.partitionBy("key_bucket").option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(commit_dir.path, mode="overwrite")
        written_buckets = [
            int(name.removeprefix("key_bucket=")) for name in commit_dir.names()
        ]
        parts = retained_parts | {
            bucket: [*retained_parts.get(bucket, []), version]
            for bucket in written_buckets
        }
        metadata = {
            "schema": rows.schema.jsonValue(),
            "n_buckets": self._n_buckets,
            "parts": parts,
        }
        self._folder.write_text(
            f"commits/{version}.json", json.dumps({"label": label, **metadata})
        )
        self._folder.write_text(_label_file_path(label), str(version))
        self._folder.write_text(f"commits/{version}.done", "")
        # Retain the previous version for readers that are still using it.
        for stale_version in self._written - self._commits_in_use():
            self._folder.remove(f"data/commit={stale_version}")
        self._written = self._written & self._commits_in_use() | {version}
        self._schema, self._parts, self._n_commits = rows.schema, parts, version + 1

    def _bucket(self) -> Column:
        return expr(f"int(pmod(xxhash64({(self._key or [0])[0]}), {self._n_buckets}))")

    def _buckets_of(self, rows: DataFrame) -> set[int]:
        return {
            bucket for (bucket,) in rows.select(self._bucket()).distinct().collect()
        }

    def _same_key(self) -> Column:
        return expr(
            " AND ".join(f"old.{column} <=> new.{column}" for column in self._key)
        )

    def _commits_in_use(self) -> set[int]:
        return {version for parts in self._parts.values() for version in parts}

    def _count_commits(self) -> int:
        """Count completed commits by binary search to avoid listing a long commit log."""

        def is_missing(version: int) -> bool:
            return not self._folder.exists(f"commits/{version}.done")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=is_missing)

    def _description(self, version: int) -> dict:
        return json.loads(self._folder.read_text(f"commits/{version}.json"))

    def _inside(self, name: str) -> Folder:
        return Folder(self._spark, self._folder.path_of(name))


def _label_file_path(label: str) -> str:
    return f"labels/{quote(label, safe='')}.txt"
