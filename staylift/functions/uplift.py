"""Uplift metric expressions, computed from four counts that are additive across partitions."""

from __future__ import annotations

from typing import NamedTuple

VALID_FLAGS_CONDITION = "outreach IN (0, 1) AND churn IN (0, 1)"

# Convert churn to retention so that a positive treatment effect is beneficial.
RETAINED_EXPR = "bigint(1 - churn) AS retained"


class UpliftCounts(NamedTuple):
    """SQL for the treatment and control sizes (nt, nc) and their retained counts (yt, yc)."""

    nt: str
    nc: str
    yt: str
    yc: str

    @classmethod
    def of(cls, template: str) -> UpliftCounts:
        """Build the count expressions by formatting ``template`` with each field name."""
        return cls(*(template.format(name) for name in cls._fields))

    def named(self) -> list[str]:
        """Return select expressions for the counts, aliased to their field names."""
        return [f"{count} AS {name}" for name, count in zip(self._fields, self)]

    def arms(self) -> list[str]:
        """Return select expressions for the treatment and control arm sizes."""
        return [f"{self.nt} AS n_treated", f"{self.nc} AS n_untreated"]

    @property
    def n(self) -> str:
        return f"({self.nt} + {self.nc})"

    @property
    def treated_rate(self) -> str:
        return f"try_divide({self.yt}, {self.nt})"

    @property
    def untreated_rate(self) -> str:
        return f"try_divide({self.yc}, {self.nc})"

    @property
    def uplift(self) -> str:
        """Treated minus untreated retention rate; null if an arm is empty."""
        return f"({self.treated_rate} - {self.untreated_rate})"

    @property
    def qini(self) -> str:
        """Qini value: retained treated rows minus the number expected at the untreated rate."""
        return f"({self.yt} - IF({self.nc} = 0, 0D, double({self.yc}) * {self.nt} / {self.nc}))"

    @property
    def gain(self) -> str:
        """Incremental retained count if all rows were treated; an empty arm has rate 0."""
        rate_diff = (
            f"coalesce({self.treated_rate}, 0D) - coalesce({self.untreated_rate}, 0D)"
        )
        return f"(({rate_diff}) * {self.n})"

    @property
    def perfect_lead(self) -> str:
        """Area between the perfect Qini curve and the random targeting baseline.

        The perfect curve rises over retained treated rows, stays flat, and falls over retained
        untreated rows. Summing the two resulting triangles gives exactly 0 when the true area is 0.
        """
        rise = f"double({self.yt}) * ({self.n} - {self.yt})"
        fall = f"({self.yt} - {self.qini}) * ({self.n} - {self.yc})"
        return f"(({rise} + {fall}) / 2)"


COUNT_COLUMNS = UpliftCounts._fields

# Per-row counts derived from ``outreach`` and ``retained``, and their per-group sums.
ROW_COUNTS = UpliftCounts(
    "outreach", "1 - outreach", "outreach * retained", "(1 - outreach) * retained"
)
SUMMED_COUNTS = UpliftCounts.of("coalesce(sum({0}), 0L)")
