"""Per-member activity totals, updated incrementally without rescanning historical events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylift.operators.activity import TOTALS_KEY, events_to_totals, merge_totals
from staylift.runtime import cached
from staylift.sources.stored_table import StoredTable


class ActivityTable:
    """Totals by member and source. Supports out-of-order deliveries and late-arriving events."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, TOTALS_KEY)

    def merge(self, delivery_id: str, events: DataFrame) -> bool:
        """Merge a delivery's events and return True, or return False if it was already merged.

        Reads only the buckets containing the delivery's members and upserts only the affected
        (member, source) keys. An interrupted merge leaves the table unchanged and is safe to retry.
        """
        if self._table.has(delivery_id):
            return False
        with cached(merge_totals(events_to_totals(events))) as incoming:
            updates = incoming
            if self._table.exists:
                bucket_rows = self._table.read(near=incoming)
                existing = bucket_rows.join(incoming, list(TOTALS_KEY), "left_semi")
                updates = merge_totals(existing.unionByName(incoming))
            self._table.upsert(delivery_id, updates)
        return True

    def read(self) -> DataFrame:
        """Return the current totals in the schema ``features.build_activity_features`` expects."""
        return self._table.read()
