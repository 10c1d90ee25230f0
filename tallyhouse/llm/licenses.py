"""Detect licences by the Dice coefficient of word bigrams, using only built-in Spark functions.

A licence may be a whole document, a paragraph, a line or any run of lines, so each of these passages is
compared with the templates. For sets of ``a`` and ``b`` bigrams, the coefficient ``2 * shared / (a + b)``
can reach a threshold ``t`` only if each size is at least ``t / (2 - t)`` of the other. This size filter
leaves only a few candidate templates. The templates are broadcast, and only matches are shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.license_templates import TEMPLATES
from tallyhouse.llm.line_runs import bigram_hashes, evaluate_once, with_best_runs

THRESHOLD = 0.8
# Limits the broadcast size: a template's bigrams take at most four times the bytes of its text.
MAX_TEMPLATE_BYTES = 8 * 2**20

_BLANK_LINE = r"\n[^\p{L}\p{N}\n]*+\n"
_COPYRIGHT_STATEMENT = r"copyright *+(?:\(c\)|©)? *+\d{4}[^.\n]*+"
_WORD_SEPARATOR = r"[^\p{L}\p{N}]++"


def find_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``passage``, ``license`` and ``dice`` for each passage that reaches the threshold.

    ``templates`` contains (licence, text) pairs. Passages and templates are normalised the same way, ignoring
    case, punctuation, comment markers, copyright statements and the spelling of "licence". Each passage is
    matched to its most similar template, with ties broken by licence name. Passages of fewer than two words,
    including null and empty texts, never match. Results are deduplicated by passage and ``doc_id``, including
    null ids. Other columns are ignored.

    Every matching full text, paragraph and line is returned. A run with an extra or missing line can still
    match, possibly to a related licence, so only the best of any overlapping line runs is returned.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    if sum(len(text.encode()) for _, text in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(f"the templates exceed {MAX_TEMPLATE_BYTES} bytes")
    # The tolerance prevents rounding errors from pruning a pair that is exactly at the threshold.
    min_ratio = threshold / (2 - threshold) * (1 - 1e-9)
    pairs = F.explode(
        F.from_json(F.lit(json.dumps(list(templates))), "array<array<string>>")
    ).alias("pair")
    templates_df = docs.sparkSession.range(1, numPartitions=1).select(pairs)
    catalog = _with_bigrams(
        templates_df.selectExpr("pair[0] AS license", "pair[1] AS passage")
    )
    template_bigrams = [row.bigrams for row in catalog.select("bigrams").collect()]
    hash_literals = (
        ", ".join(f"{bigram}L" for bigram in sorted(set().union(*template_bigrams)))
        or "NULL"
    )
    known_bigrams = F.expr(f"filter(bigrams, bigram -> bigram IN ({hash_literals}))")
    size_buckets = F.sequence(
        _size_bucket(F.col("size") * min_ratio), _size_bucket(F.col("size") / min_ratio)
    )
    candidates = catalog.withColumn("size_class", F.explode(size_buckets))
    candidates = candidates.selectExpr("license", "bigrams AS wording", "size_class")

    def has_min_overlap(template: Column) -> Column:
        min_overlap = F.size(template) * min_ratio
        return (F.size("known") >= min_overlap) & (
            F.size(F.array_intersect(template, "known")) >= min_overlap
        )

    # A passage cannot overlap a template more than its full text does, so this prefilter drops nearly all prose.
    viable_templates = F.filter(
        F.from_json(F.lit(json.dumps(template_bigrams)), "array<array<bigint>>"),
        has_min_overlap,
    )
    texts = (
        _with_bigrams(docs.selectExpr("doc_id", "string(text) AS passage"))
        .select(
            "doc_id",
            F.col("passage").alias("text"),
            evaluate_once(known_bigrams).alias("known"),
        )
        .select("doc_id", "text", evaluate_once(viable_templates).alias("wordings"))
        .filter("size(wordings) > 0")
    )
    passages = F.array_distinct(
        F.concat(
            F.array("text"), F.split("text", _BLANK_LINE), F.split("text", "\n"), "runs"
        )
    )
    return (
        _with_bigrams(
            with_best_runs(texts, _tokenize, threshold).select(
                "doc_id", F.explode(passages).alias("passage")
            )
        )
        # The size bound also applies to the number of bigrams that appear in any template.
        .filter(F.size(known_bigrams) >= F.col("size") * min_ratio)
        .withColumn("size_class", _size_bucket(F.col("size")))
        .join(F.broadcast(candidates), "size_class")
        .filter(
            F.col("size").between(
                F.size("wording") * min_ratio, F.size("wording") / min_ratio
            )
        )
        .withColumn(
            "dice",
            F.expr(
                "2 * size(array_intersect(bigrams, wording)) / (size + size(wording))"
            ),
        )
        .filter(F.col("dice") >= threshold)
        .groupBy("doc_id", "passage")
        .agg(_best_match())
        .select("doc_id", "passage", "best.license", "best.dice")
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id``, all ``licenses`` that ``find_licenses`` detects for it, and the best match.

    ``license`` and ``dice`` come from the most similar passage, with ties broken by licence name. If nothing
    matches, both are null and the list is empty. Rows with the same id, including null, get the same results.
    """
    matches = (
        find_licenses(docs, templates, threshold)
        .groupBy(F.col("doc_id").alias("found_in"))
        .agg(_best_match(), F.sort_array(F.collect_set("license")).alias("licenses"))
    )
    return (
        docs.select("doc_id")
        .join(matches, F.col("doc_id").eqNullSafe(F.col("found_in")), "left")
        .selectExpr(
            "doc_id",
            "best.license",
            "best.dice",
            "coalesce(licenses, array()) AS licenses",
        )
    )


def _tokenize(passage: Column) -> Column:
    cleaned = F.regexp_replace(F.lower(passage), _COPYRIGHT_STATEMENT, "")
    cleaned = F.replace(cleaned, F.lit("licenc"), F.lit("licens"))
    return F.array_remove(F.split(cleaned, _WORD_SEPARATOR), "")


def _with_bigrams(passages: DataFrame) -> DataFrame:
    """Add each normalised passage's distinct hashed ``bigrams`` and their ``size``, dropping passages with none."""
    return (
        passages.withColumn("words", evaluate_once(_tokenize(F.col("passage"))))
        .filter("size(words) > 1")
        .withColumn("bigrams", evaluate_once(F.array_distinct(bigram_hashes())))
        .withColumn("size", F.size("bigrams"))
    )


def _size_bucket(size: Column) -> Column:
    """Bucket sizes by powers of two, so that the size bounds can be applied with an equi-join."""
    return F.floor(F.log2(size))


def _best_match() -> Column:
    return F.min(F.struct((-F.col("dice")).alias("rank"), "license", "dice")).alias(
        "best"
    )
