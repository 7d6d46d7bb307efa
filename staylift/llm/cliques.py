"""Counting the links inside a mass of nearly equal vectors without comparing any two of them.

Angles obey the triangle inequality, so vectors within half the linking angle of one centre all link
with each other. One pass over a cluster finds that clique, and its size gives every member's links.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from staylift.functions.sql import double
from staylift.llm.arrays import to_list_array
from staylift.operators.relational import aggregate
from staylift.operators.skew import salted_join
from staylift.sources.scratch import Materializer

# Narrows a clique by far more than rounding could widen it.
COSINE_MARGIN = 1e-9


def find_cliques(
    points: DataFrame, groups: DataFrame, min_cosine: float, keep: Materializer
) -> DataFrame:
    """The ``member``, ``id`` and ``copies`` of the ``points`` that lie in a ``clique``, just one.

    ``groups`` (``member``, ``node``, ``size``) may overlap. Those around the same largest one make
    a cluster, whose centre is the mean direction of its members.
    """
    homes = aggregate(groups, ["member"], "max(struct(size, node)) AS home")
    leaders = keep(
        aggregate(groups.join(homes, "member"), ["node"], "max(home) AS home")
    )
    clusters = aggregate(
        salted_join(groups, leaders, "node"), ["member"], "max(home).node AS clique"
    )
    unit = arrow_udf(unit_vectors, "ARRAY<DOUBLE>")("vector").alias("unit")
    # Once stored, the clusters have a known size, and few of them cost no shuffle of all vectors.
    clustered = points.join(keep(clusters), "member")
    members = keep(clustered.select("member", "id", "copies", "clique", unit))
    axes = members.selectExpr("clique", "posexplode(unit) AS (axis, x)")
    centres = aggregate(
        aggregate(axes, ["clique", "axis"], "sum(x) AS x"),
        ["clique"],
        "sort_array(collect_list(struct(axis, x))).x AS centre",
        "sqrt(sum(x * x)) AS norm",
    )
    half_angle = math.acos(min(max(min_cosine, -1), 1)) / 2
    along = "aggregate(zip_with(unit, centre, (x, y) -> x * y), 0D, (total, x) -> total + x)"
    central = f"{along} > {double(math.cos(half_angle) + COSINE_MARGIN)} * norm"
    placed = salted_join(members, keep(centres), "clique", "inner")
    return keep(placed.filter(central).select("member", "id", "copies", "clique"))


def clique_links(cliques: DataFrame) -> DataFrame:
    """Each member's links with the rest of its clique, in the form that a tile reports them."""
    totals = aggregate(
        cliques, ["clique"], "min(id) AS linked_id", "sum(copies) AS n_rows"
    )
    placed = salted_join(cliques, totals, "clique", "inner")
    return placed.selectExpr("member", "id", "linked_id", "n_rows - copies AS n_links")


def unit_vectors(vectors: pa.Array) -> pa.Array:
    """Non-zero vectors of any lengths, in double precision and with the norm 1."""
    values = vectors.flatten().to_numpy().astype(float)
    owners = vectors.value_parent_indices().to_numpy()
    starts = np.searchsorted(owners, np.arange(len(vectors)))
    # Scaled first, so that squaring neither overflows nor vanishes.
    values /= np.maximum.reduceat(np.abs(values), starts)[owners]
    values /= np.sqrt(np.add.reduceat(values * values, starts))[owners]
    return to_list_array(values, owners, len(vectors))
