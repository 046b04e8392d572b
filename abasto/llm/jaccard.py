"""Near-duplicate document detection using an exact Jaccard self-join on word shingles."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    posexplode,
    struct,
)

from abasto.llm.arrays import from_list_array
from abasto.llm.linking import (
    summarize_clique_links,
    group_exact_duplicates,
    tile_findings,
    with_duplicate_groups,
)
from abasto.llm.shingle_sets import build_shingle_sets
from abasto.llm.skip_index import TokenSets, SkipIndex
from abasto.llm.tables import deduplicate_by_key, materialize
from abasto.operators.frames import checkpoint_and_measure
from abasto.operators.skew import join_lookup

_SHINGLES_PER_CELL = 1_000_000


def jaccard_join(
    docs: DataFrame, width: int = 5, percent: int = 75, cell_rows: int = 2048
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) by the Jaccard similarity of their shingle sets.

    Text is split on ASCII whitespace and A-Z is lowercased. Each set holds a document's distinct
    shingles of ``width`` words, compared by 64-bit hash; a shorter text forms a single shingle.
    Two documents are linked if their Jaccard similarity is at least ``percent`` / 100.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its connected component), ``n_links`` (number of directly linked documents) and ``kept``
    (whether it has that smallest id). Null or blank text has an empty set and is never linked. Rows
    with a null id are dropped, ids are deduplicated, and empty input gives an empty result.

    There are no false negatives. Identical sets are deduplicated before comparison. The remaining
    sets are compared in a ``SkipIndex`` only if their rarest shingles overlap (prefix filtering),
    in tiles of at most ``cell_rows`` by ``cell_rows``.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100")
    docs = deduplicate_by_key(docs, "doc_id", "text").withColumn(
        "doc_id", col("doc_id").cast("long")
    )
    sets = materialize(build_shingle_sets(docs, width, percent), "shingle-sets")
    exact_groups = group_exact_duplicates(sets)
    distinct_sets = join_lookup(
        sets.where("prefix > 0"), exact_groups.select("id", "copies"), ["id"]
    )
    distinct_sets = _with_groups(distinct_sets, percent, cell_rows)

    def compare(left: pa.Table, right: pa.Table) -> np.ndarray:
        return _find_similar_pairs(left, right, percent)

    core_members = distinct_sets.where("group.is_core").withColumnRenamed(
        "group", "clique"
    )
    findings = tile_findings(
        distinct_sets.select("id", "copies", "size", "shared"),
        _build_probes(distinct_sets, percent, cell_rows),
        compare,
    ).unionByName(summarize_clique_links(core_members))
    return with_duplicate_groups(
        sets.select("id", "size", "fingerprint"), exact_groups, findings
    ).select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        "component_id",
        "n_links",
        "kept",
    )


def _with_groups(sets: DataFrame, percent: int, cell_rows: int) -> DataFrame:
    """Add a ``group`` struct holding each set's ``family`` and an ``is_core`` flag.

    A hot family (over ``cell_rows`` members) gets a pivot: the shingles found in a majority of its
    members. Core members are close enough to the pivot that any two must be linked. They need no
    pairwise comparison, so a large cluster of near-duplicates is processed in linear time.
    """
    family_sizes = sets.groupBy("family").agg(count("*").alias("members"))
    hot_families = checkpoint_and_measure(
        family_sizes.where(col("members") > cell_rows)
    )
    if not hot_families.rows:
        return sets.withColumn("group", struct("family", lit(False).alias("is_core")))

    pivots = (
        join_lookup(sets, hot_families, ["family"])
        .select("family", "members", explode("shared").alias("shingle"))
        .groupBy("family", "members", "shingle")
        .agg(count("*").alias("holders"))
        .where("2 * holders > members")
        .groupBy("family")
        .agg(collect_list("shingle").alias("pivot"))
    )
    pivot_size = array_size("pivot").cast("long")
    overlap = array_size(array_intersect("shared", "pivot"))
    # Two members' intersection is at least the pivot minus the shingles either lacks, and their
    # union is at most the pivot plus the shingles either adds.
    distance = 100 * (pivot_size - overlap) + percent * (col("size") - overlap)
    is_core = coalesce(2 * distance <= (100 - percent) * pivot_size, lit(False))
    group = struct("family", is_core.alias("is_core")).alias("group")
    grouped = join_lookup(sets, pivots, ["family"], "left").select(*sets.columns, group)
    return materialize(grouped, "grouped-sets")


def _build_probes(sets: DataFrame, percent: int, cell_rows: int) -> DataFrame:
    """Pair each set with the groups whose prefixes share a shingle with its own prefix.

    The first common shingle of two similar sets falls within an even shorter prefix of the smaller
    set, so at least one side must contain it in that shorter prefix (``is_early``).
    """
    remaining = array_size("shared").cast("long") - col("position")
    load = greatest(lit(1 / cell_rows), array_size("shared") / _SHINGLES_PER_CELL)
    prefixes = posexplode(F.slice("shared", 1, col("prefix"))).alias(
        "position", "shingle"
    )
    postings = sets.select("*", prefixes).select(
        "id",
        "group",
        "shingle",
        load.alias("load"),
        ((100 + percent) * remaining >= 2 * percent * col("size")).alias("is_early"),
    )
    inverted_index = postings.groupBy("shingle", col("group").alias("other")).agg(
        bool_or("is_early").alias("has_early"), (count("*") > 1).alias("has_several")
    )
    needs_self_join = col("has_several") & ~col("group.is_core")
    return (
        join_lookup(postings, inverted_index, ["shingle"])
        .where(col("is_early") | col("has_early"))
        .where((col("group") != col("other")) | needs_self_join)
        .select("id", "group", "other", "load")
        .distinct()
    )


def _find_similar_pairs(left: pa.Table, right: pa.Table, percent: int) -> np.ndarray:
    combined = left if left is right else pa.concat_tables([left, right])
    shingles, offsets = from_list_array(combined["shared"])
    tokens, vocabulary = pd.factorize(shingles)
    sizes = combined["size"].to_numpy()

    def slice_sets(start: int, end: int) -> TokenSets:
        bounds = offsets[start : end + 1]
        return TokenSets(
            sizes[start:end], tokens[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    index = SkipIndex(
        slice_sets(len(combined) - len(right), len(combined)), len(vocabulary), percent
    )
    return index.join(slice_sets(0, len(left)))
