"""A Parquet dataset at each pipeline stage: raw, cleaned, events, features and model inputs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame

from staylift.functions.times import ALL_TIME, TimeWindow
from staylift.functions.uplift import RETAINED_EXPR, VALID_FLAGS_CONDITION
from staylift.operators import cleaning, features, ranking
from staylift.operators.activity import union_logs
from staylift.operators.relational import union_with_label
from staylift.runtime import map_concurrently
from staylift.schema import LABELS, LOGS, ROSTER, SPLITS, TABLES, TRAIN, TableSpec
from staylift.sources.parquet import ParquetTables


class Dataset(ParquetTables):
    """Derived views of a dataset. Each split's features are built only from its own logs."""

    @cached_property
    def rules(self) -> cleaning.Rules:
        """Default cleaning rules: the dataset's title allowlist and no time bounds."""
        return cleaning.Rules(self.titles())

    def rules_for(
        self, table: TableSpec, window: TimeWindow = ALL_TIME
    ) -> cleaning.Rules:
        """Return a table's cleaning rules, loading the title allowlist only if it is needed."""
        return cleaning.Rules(
            self.rules.titles if table.listed_titles_only else (), window
        )

    def clean(
        self, table: TableSpec, split: str = TRAIN, window: TimeWindow = ALL_TIME
    ) -> DataFrame:
        return cleaning.clean(
            self.raw(table, split), table, self.rules_for(table, window)
        )

    def tables(
        self,
        split: str = TRAIN,
        tables: Sequence[TableSpec] = TABLES,
        window: TimeWindow = ALL_TIME,
    ) -> dict[str, DataFrame]:
        """Return the cleaned tables, keyed by name."""
        return {table.name: self.clean(table, split, window) for table in tables}

    def events(self, split: str = TRAIN, logs: Sequence[TableSpec] = LOGS) -> DataFrame:
        """Union the cleaned ``logs`` into a single event table."""
        return union_logs(self.tables(split, logs), logs)

    def events_within(self, window: TimeWindow) -> DataFrame:
        """Return the training events in ``window``, applying the time filter to web visits too."""
        rules = replace(self.rules, window=window, window_web_visits=True)
        return union_logs(
            {log.name: cleaning.clean(self.raw(log), log, rules) for log in LOGS}
        )

    def roster(self, split: str) -> DataFrame:
        """Return label rows with a member ID and signup date, without reading the flag columns."""
        return self.clean(ROSTER, split)

    def outcomes(self, split: str = TRAIN) -> DataFrame:
        """Return the cleaned label rows whose flags are 0 or 1, adding a ``retained`` column."""
        return (
            self.clean(LABELS, split)
            .filter(VALID_FLAGS_CONDITION)
            .selectExpr("*", RETAINED_EXPR)
        )

    def inputs(self, split: str = TRAIN, logs: Sequence[TableSpec] = LOGS) -> DataFrame:
        """Build a split's model inputs with features derived from ``logs``."""
        tables = self.tables(split, [LABELS, *logs])
        return features.build_model_inputs(features.member_features(tables, logs=logs))

    def both_splits(self, build_view: Callable[[str], DataFrame]) -> DataFrame:
        """Build train and test views concurrently and union them with a leading ``split`` column."""
        return union_with_label(
            map_concurrently(self.spark, build_view, SPLITS), "split"
        )

    def all_inputs(self) -> DataFrame:
        return self.both_splits(self.inputs)

    def rankable_scores(self) -> DataFrame:
        return ranking.filter_rankable(self.campaign_scores())

    def observed_scores(self) -> DataFrame:
        return ranking.filter_observed(self.campaign_scores())
