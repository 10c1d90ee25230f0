"""Exact Jaccard similarity self-join over word shingles, used to cluster near-duplicate documents.

1. Compute the document frequency of each shingle. A document with too many unique shingles cannot reach
   the threshold, which prunes most of a corpus.
2. Collapse documents with the same size and shared shingles into one node, since they overlap all others
   equally. This covers exact duplicates and templated pages that differ only in unique words.
3. Run a T-occurrence search over inverted lists to find the nodes that reach the required overlap.
4. Cluster the linked nodes with connected components.

Every link is found without materializing pairs as rows. Large clusters of close duplicates take linear time.
Only duplicates not guaranteed to match are compared with their whole group, spread evenly across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.link_search import SLICE_NODES, find_links
from tallyhouse.llm.shingle_sets import (
    JaccardThreshold,
    content_hash,
    build_shared_shingle_sets,
)
from tallyhouse.llm.word_blocks import BLOCK_TOKENS
from tallyhouse.operators.broadcasts import broadcast_if_small
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.scratch import materialize
from tallyhouse.operators.skew import skew_join

SHINGLE_WORDS = 5
THRESHOLD = 0.8


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    slice_nodes: int = SLICE_NODES,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every input row.

    Text is split on ASCII whitespace and compared case-insensitively for A to Z. Each text is represented by
    its distinct shingles; a text shorter than a shingle counts as a single shingle. Two rows are linked if
    their Jaccard similarity is at least the threshold, evaluated in integer arithmetic. ``component_id`` is the
    smallest ``doc_id`` in the connected component, and ``n_links`` counts the other rows linked directly.

    A text that is null or has no words has no shingles and no links. Rows are identified by position, not id:
    duplicate rows link to each other, and a row with a null id links normally but never supplies the
    component id. Other columns are ignored, and empty input returns no rows.
    """
    components = _assign_components(
        docs, shingle_words, threshold, slice_nodes, block_tokens
    )
    return components.select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep one row per component of ``jaccard_components``, with its columns unchanged.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by content hash, and then
    arbitrarily. Texts with no words are always kept.
    """
    components = _assign_components(
        docs, shingle_words, threshold, SLICE_NODES, BLOCK_TOKENS
    )
    is_canonical = "doc_id <=> first.doc_id AND content = first.content"
    duplicate_keys = materialize(
        components.filter("n_links > 0")
        .selectExpr(
            "doc_id AS contested_id",
            "content AS contested_content",
            f"{is_canonical} AS stays",
        )
        .groupBy("contested_id", "contested_content", "stays")
        .count()
        .filter("NOT stays OR count > 1"),
        "duplicates",
    )
    rows = docs.select("doc_id", content_hash(), F.struct("*").alias("row"))
    join_condition = F.expr("doc_id <=> contested_id AND content = contested_content")
    deduplicated = rows.join(
        broadcast_if_small(duplicate_keys), join_condition, "left_anti"
    )
    if not (tied_keys := duplicate_keys.filter("stays")).isEmpty():
        tied_rows = rows.join(
            broadcast_if_small(tied_keys), join_condition, "left_semi"
        )
        deduplicated = deduplicated.union(
            tied_rows.dropDuplicates(["doc_id", "content"])
        )
    return deduplicated.select("row.*")


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    similarity: float,
    slice_nodes: int,
    block_tokens: int,
) -> DataFrame:
    """Return each row's ``doc_id``, ``content``, ``n_shingles``, ``n_links`` and canonical row (``first``)."""
    threshold = JaccardThreshold(similarity)
    shingle_sets = build_shared_shingle_sets(
        docs, shingle_words, threshold, block_tokens
    )
    row_key = F.struct(F.isnull("doc_id").alias("unidentified"), "doc_id", "content")
    nodes = materialize(
        shingle_sets.filter("n_shared > 0")
        .groupBy("digest", "n_shingles", "n_shared")
        .agg(
            F.min("place").alias("node"),
            F.count("*").alias("copies"),
            F.min(row_key).alias("first"),
        ),
        "nodes",
    )
    node_sets = shingle_sets.filter("n_shared > 0").selectExpr(
        "place AS node", "n_shingles", "n_shared", "shared"
    )
    node_sets = node_sets.join(
        broadcast_if_small(nodes.select("node", "copies")), "node"
    )
    edges = materialize(find_links(node_sets, threshold, slice_nodes), "links")

    components = connected_components(edges.selectExpr("node AS src", "root AS dst"))
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    intra_node_links = F.when(
        threshold.links_equals(F.col("n_shared"), F.col("n_shingles")),
        F.col("copies") - 1,
    ).otherwise(0)
    linked = materialize(
        nodes.join(link_counts.join(components, "node"), "node", "left")
        .select(
            "digest",
            "first",
            "component",
            (F.zeroifnull("links") + intra_node_links).alias("n_links"),
        )
        .filter("n_links > 0"),
        "linked",
    )
    connected = linked.filter("component IS NOT NULL")
    canonical = connected.groupBy("component").agg(F.min("first").alias("first"))
    labelled = skew_join(connected.drop("first"), canonical, ["component"]).unionByName(
        linked.filter("component IS NULL")
    )
    return shingle_sets.join(labelled, "digest", "left").select(
        "doc_id",
        "content",
        "n_shingles",
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("first", row_key).alias("first"),
    )
