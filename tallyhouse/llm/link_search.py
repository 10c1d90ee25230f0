"""Find all links between shingle sets by distributing DivideSkip searches across tasks.

Prefix filtering relies on linked sets sharing one of their rarest few shingles. Each set is queried in one
bucket (a cell), which also receives every set on its short posting lists. Near duplicates map to the same cell,
so each set is replicated only a few times. Large cells are split into tiles of bounded size. Each tile indexes
its members and finds those that reach the required overlap with each query. It returns link counts and a
spanning forest rather than pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import lengths_to_offsets, segment_ids, dense_ranks
from tallyhouse.llm.divide_skip import InvertedLists
from tallyhouse.llm.shingle_sets import JaccardThreshold
from tallyhouse.operators.broadcasts import broadcast_if_small
from tallyhouse.operators.scratch import materialize
from tallyhouse.operators.skew import skew_join, top_n_per_group

# Target nodes per slice (until a cell's tiles fill all tasks), and the approximate maximum shingles per slice.
SLICE_NODES, SLICE_SHINGLES = 128, 2**20

_CENTRE_SAMPLE_SIZE = 31


def find_links(
    nodes: DataFrame, threshold: JaccardThreshold, slice_nodes: int = SLICE_NODES
) -> DataFrame:
    """Return edges from each linked ``node`` to a ``root`` in its component.

    Summing ``links`` over a node's rows gives the total ``copies`` of its neighbours.

    ``nodes`` has one row per ``node``, with ``n_shingles``, its ``shared`` shingles sorted rarest first, their
    count ``n_shared``, and the number of ``copies`` that it represents.
    """
    cells = materialize(_assign_cells(nodes, threshold), "cells")
    cliques = materialize(
        _find_cliques(nodes, cells, threshold, slice_nodes), "cliques"
    )
    clique_totals = cliques.groupBy("cell").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    clique_links = skew_join(cliques, clique_totals, ["cell"]).selectExpr(
        "node", "root", "rows - copies AS links"
    )
    cells = cells.join(
        cliques.selectExpr("cell", "node", "true AS in_clique"),
        ["cell", "node"],
        "left",
    ).fillna(False)

    # Tiles are small but compute-heavy, so assign each cell's tiles to partitions round-robin.
    n_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        _tiled(
            nodes,
            materialize(_assign_slices(cells, slice_nodes, n_partitions), "slices"),
        )
        .withColumn("task", F.expr(f"int(pmod(hash(cell) + tile, {n_partitions}))"))
        .repartitionById(n_partitions, F.col("task"))
        .groupBy("task", "cell", "tile")
        .applyInArrow(
            lambda tile: _search_tile(tile, threshold),
            "node bigint, root bigint, links bigint",
        )
        .union(clique_links)
    )


def _assign_cells(nodes: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Assign each ``node`` to every ``cell`` that needs it, with ``is_query`` and ``is_member`` flags.

    A query only searches members of equal or smaller size. In both sets, the rarest shared shingle precedes the
    rest of their overlap. A query therefore probes only shingles whose suffix can still reach the minimum
    overlap, and a member is indexed only under those whose suffix is long enough to match an equal-sized set.
    """
    max_rank = F.expr(
        f"int(n_shared - 1 - ({threshold.numerator} * n_shingles - 1) DIV {threshold.denominator})"
    )
    prefix = F.posexplode(F.slice("shared", 1, max_rank + 1)).alias("rank", "shingle")
    is_indexed = threshold.links_equals(
        F.col("n_shared") - F.col("rank"), F.col("n_shingles")
    ).alias("is_listed")
    ranked = nodes.select("node", "n_shingles", "n_shared", prefix)
    postings = materialize(
        ranked.select("node", "n_shared", "shingle", is_indexed), "postings"
    )
    list_heads = (
        postings.groupBy("shingle")
        .agg(
            F.min(F.when(F.col("is_listed"), F.col("node"))).alias("head"),
            F.count("*").alias("holders"),
        )
        .filter("holders > 1 AND head IS NOT NULL")
    )
    shared_postings = materialize(
        skew_join(postings, list_heads.drop("holders"), ["shingle"]), "postings"
    )
    queries = shared_postings.groupBy("node", "n_shared").agg(
        F.min("head").alias("cell")
    )
    cell_shingles = (
        shared_postings.join(queries, ["node", "n_shared"])
        .select("cell", "shingle")
        .distinct()
    )
    members = cell_shingles.join(shared_postings.filter("is_listed"), "shingle").select(
        *queries.columns
    )
    return (
        queries.withColumn("asks", F.lit(True))
        .unionByName(members.withColumn("asks", F.lit(False)))
        .groupBy("cell", "node", "n_shared")
        .agg(
            F.expr("bool_or(asks) AS is_query"),
            F.expr("bool_or(NOT asks) AS is_member"),
        )
    )


def _find_cliques(
    nodes: DataFrame, cells: DataFrame, threshold: JaccardThreshold, slice_nodes: int
) -> DataFrame:
    """Find the queries in each large cell that are guaranteed to link to each other and need no comparison.

    The overlap of two sets is at least the size of any third set (the centre) minus the centre shingles that
    each is missing. If each set meets the threshold under this bound when paired with itself, so does the pair.
    The centre is the majority vote of a sample of queries; a poor centre costs time but never loses a link.
    """
    sample_size = min(slice_nodes, _CENTRE_SAMPLE_SIZE)
    queries = cells.filter("is_query").select("cell", "node")
    candidates = skew_join(
        queries,
        queries.groupBy("cell").count().filter(F.col("count") > slice_nodes),
        ["cell"],
        "left_semi",
    )
    n_candidates = candidates.count()
    centres = (
        nodes.join(
            broadcast_if_small(
                top_n_per_group(
                    candidates, ["cell"], [F.xxhash64("node")], sample_size
                ),
                n_candidates,
            ),
            "node",
        )
        .select("cell", F.explode("shared").alias("shingle"))
        .groupBy("cell", "shingle")
        .count()
        .filter(2 * F.col("count") > sample_size)
        .groupBy("cell")
        .agg(F.collect_list("shingle").alias("centre"))
    )
    candidate_sets = nodes.join(broadcast_if_small(candidates, n_candidates), "node")
    min_overlap = F.expr("2L * size(array_intersect(shared, centre)) - size(centre)")
    cliques = skew_join(candidate_sets, centres, ["cell"]).filter(
        threshold.links_equals(min_overlap, F.col("n_shingles"))
    )
    return cliques.select("cell", "node", "copies")


def _assign_slices(cells: DataFrame, slice_nodes: int, n_partitions: int) -> DataFrame:
    """Add each node's ``slice`` out of its cell's ``slices``. Non-clique slices (``open_slices``) come first."""
    target_slices = F.least(F.count("*") / slice_nodes, F.sqrt(F.lit(n_partitions)))
    slice_counts = (
        cells.groupBy("cell", "in_clique")
        .agg(
            F.ceil(F.greatest(target_slices, F.sum("n_shared") / SLICE_SHINGLES)).alias(
                "slices"
            )
        )
        .groupBy("cell")
        .agg(
            F.expr("sum(slices) AS slices"),
            F.expr("sum(IF(in_clique, 0, slices)) AS open_slices"),
        )
    )
    slice_expr = "IF(in_clique, open_slices + pmod(xxhash64(node), slices - open_slices), pmod(xxhash64(node), open_slices))"
    return skew_join(cells.drop("n_shared"), slice_counts, ["cell"]).withColumn(
        "slice", F.expr(slice_expr)
    )


def _tiled(nodes: DataFrame, slices: DataFrame) -> DataFrame:
    """Replicate each node to its tiles. A ``tile`` pairs one slice's queries with another's members."""
    other_slices_expr = (
        "explode(sequence(0, IF(in_clique, open_slices, slices) - 1)) AS other"
    )
    tile_roles_expr = """stack(2,
        slice * slices + other, is_query, is_member AND other = slice,
        other * slices + slice, false, is_member AND other != slice) AS (tile, is_query, is_member)"""
    return (
        nodes.join(broadcast_if_small(slices.filter("open_slices > 0")), "node")
        .selectExpr("*", other_slices_expr)
        .selectExpr(*nodes.columns, "cell", tile_roles_expr)
        .filter("is_query OR is_member")
    )


def _search_tile(tile: pa.Table, threshold: JaccardThreshold) -> pa.Table:
    """Match each query against the members that precede it in size order, so that each pair is found once."""
    tile = tile.sort_by([("n_shingles", "ascending"), ("node", "ascending")])
    node_ids, sizes, copies, is_query, is_member = (
        tile[name].to_numpy()
        for name in ("node", "n_shingles", "copies", "is_query", "is_member")
    )
    offsets = lengths_to_offsets(tile["n_shared"].to_numpy())
    terms = dense_ranks(tile["shared"].combine_chunks().flatten().to_numpy())
    row_ids = segment_ids(offsets)
    index = InvertedLists(terms[is_member[row_ids]], row_ids[is_member[row_ids]])
    first_candidate = np.searchsorted(sizes, threshold.least_partner(sizes))

    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for query in np.flatnonzero(is_query & (first_candidate < roots)):
        min_overlaps = threshold.required_overlap(
            sizes[query], sizes[first_candidate[query] : query]
        )
        matches = index.search(
            terms[offsets[query] : offsets[query + 1]],
            first_candidate[query],
            min_overlaps,
        )
        if len(matches):
            link_counts[matches] += copies[query]
            link_counts[query] += copies[matches].sum()
            roots[np.bincount(roots[matches], minlength=len(tile))[roots] > 0] = query
    return pa.table(
        {"node": node_ids, "root": node_ids[roots], "links": link_counts}
    ).filter(link_counts > 0)
