"""Shared similarity join helpers: exact deduplication, tiled comparison and duplicate grouping.

Linked pairs are never materialized as rows. Items are compared in *tiles* of bounded size, and each
tile emits one *link summary* per linked item: its ``id``, its number of ``links`` in the tile, and
its ``root``, the smallest id reachable within the tile. Aggregating the summaries gives each item's
link count and connected component.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from abasto.llm.components import connected_components
from abasto.operators.frames import SizedCheckpoint, checkpoint_and_measure
from abasto.operators.skew import join_lookup
from abasto.session import checkpoint

PairComparator = Callable[[pa.Table, pa.Table], np.ndarray]


def group_exact_duplicates(items: DataFrame) -> DataFrame:
    """Return the smallest ``id`` and the number of ``copies`` for each non-null ``fingerprint``."""
    groups = items.dropna(subset=["fingerprint"]).groupBy("fingerprint")
    return checkpoint(groups.agg(F.min("id").alias("id"), count("*").alias("copies")))


def summarize_clique_links(members: DataFrame) -> DataFrame:
    """Return link summaries for items known to link to every other item in their ``clique``."""
    members = members.select("id", "copies", "clique")
    totals = members.groupBy("clique").agg(
        F.min("id").alias("root"), F.sum("copies").alias("all")
    )
    links = col("all") - col("copies")
    return join_lookup(members, totals, ["clique"]).select(
        "id", "root", links.alias("links")
    )


def tile_findings(
    items: DataFrame, visits: DataFrame, compare: PairComparator
) -> DataFrame:
    """Compare the candidate pairs defined by ``visits`` and return their link summaries.

    Each row of ``visits`` is a probe: item ``id`` in ``group`` is compared with the items in group
    ``other`` that probe ``group``. The two groups may be the same. ``load`` is the fraction of a
    tile side that the item occupies. Oversized sides are split into cells, and each pair of cells
    forms a tile.

    ``compare`` receives both sides of a tile, with the columns of ``items`` and ``visits``, and
    returns their adjacency matrix. If a cell is paired with itself, both sides are the same object.
    """

    def summarize_tile(tile: pa.Table) -> pa.Table:
        return _summarize_links(*_compare_tile(tile, compare))

    return _group_into_tiles(items, visits).applyInArrow(
        summarize_tile, "id long, root long, links long"
    )


def prefilter_probes(
    items: DataFrame, visits: DataFrame, prefilter: PairComparator
) -> DataFrame:
    """Keep the probes with a match under ``prefilter``, a cheap test on lightweight ``items``."""
    columns = visits.columns

    def filter_tile(tile: pa.Table) -> pa.Table:
        tile_items, adjacency = _compare_tile(tile, prefilter)
        has_match = np.zeros(len(tile_items), bool)
        has_match[: len(adjacency)] = adjacency.any(axis=1)
        has_match[len(tile_items) - adjacency.shape[1] :] |= adjacency.any(axis=0)
        return tile_items.select(columns).filter(has_match)

    return (
        _group_into_tiles(items, visits)
        .applyInArrow(filter_tile, visits.schema)
        .distinct()
    )


def with_duplicate_groups(
    items: DataFrame, exact_groups: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to items with ``id`` and ``fingerprint``.

    ``summaries`` refer to the ids in ``exact_groups``. Exact duplicates link to each other.
    """
    summaries = checkpoint(summaries)
    link_counts = summaries.groupBy("id").agg(F.sum("links").alias("links"))
    linked_groups = (
        exact_groups.join(link_counts, "id", "left")
        .join(connected_components(summaries.select("id", "root")), "id", "left")
        .select(
            "fingerprint",
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
            coalesce("component_id", "id").alias("component_id"),
        )
        .filter("n_links > 0")
    )
    component = coalesce("component_id", "id")
    return join_lookup(items, linked_groups, ["fingerprint"], "left").withColumns(
        {
            "n_links": zeroifnull("n_links"),
            "component_id": component,
            "kept": component == col("id"),
        }
    )


def _group_into_tiles(items: DataFrame, visits: DataFrame) -> GroupedData:
    visits = checkpoint(visits)
    sides = visits.groupBy("group", "other").agg(ceil(F.sum("load")).alias("cells"))
    splits = checkpoint_and_measure(sides.filter("cells > 1"))
    other_splits = SizedCheckpoint(
        splits.frame.toDF("other", "group", "other_cells"),
        splits.rows,
        splits.size_bytes,
    )
    probes = visits
    for cell_counts in (splits, other_splits):
        probes = join_lookup(
            probes, cell_counts, ["group", "other"], "left", key_source=visits
        )

    own_cell = struct("group", pmod(xxhash64("id"), "cells").alias("cell"))
    other_cell = struct(col("other").alias("group"), col("other_cell").alias("cell"))
    tile_assignments = (
        probes.fillna(1, ["cells", "other_cells"])
        .withColumn("other_cell", explode(sequence(lit(0), col("other_cells") - 1)))
        .select(
            *visits.columns,
            least(own_cell, other_cell).alias("left_cell"),
            greatest(own_cell, other_cell).alias("right_cell"),
            when(own_cell != other_cell, own_cell < other_cell).alias("is_left"),
        )
    )
    return items.join(tile_assignments, "id").groupBy("left_cell", "right_cell")


def _compare_tile(
    tile: pa.Table, compare: PairComparator
) -> tuple[pa.Table, np.ndarray]:
    """Return the tile's items, left side first, and an adjacency matrix with each link once."""
    is_left = tile["is_left"]
    if is_left.null_count:
        return tile, np.triu(compare(tile, tile), 1)
    left = tile.filter(is_left)
    right = tile.filter(pc.invert(is_left))
    adjacency = (
        compare(left, right) if len(left) and len(right) else np.zeros((0, 0), bool)
    )
    return pa.concat_tables([left, right]), adjacency


def _summarize_links(tile_items: pa.Table, adjacency: np.ndarray) -> pa.Table:
    ids = tile_items["id"].to_numpy()
    copies = tile_items["copies"].to_numpy()
    roots = ids.copy()
    links = np.zeros(len(ids), np.int64)
    for row in np.flatnonzero(adjacency.any(axis=1)):
        matches = np.flatnonzero(adjacency[row]) + (
            len(tile_items) - adjacency.shape[1]
        )
        links[row] += copies[matches].sum()
        links[matches] += copies[row]
        roots_to_merge = np.append(roots[matches], roots[row])
        if roots_to_merge.min() < roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    has_links = links > 0
    return pa.table(
        {"id": ids[has_links], "root": roots[has_links], "links": links[has_links]}
    )
