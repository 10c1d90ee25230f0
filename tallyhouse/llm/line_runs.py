"""Find runs of consecutive lines that are similar to a template, using only built-in Spark functions.

The search is exact. A run is pruned only if it has too many distinct bigrams for every template, or if its first
or last line adds no template bigram, in which case a shorter run is at least as good. Each word therefore appears
in a bounded number of candidate runs, however long or repetitive the text is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap a value in a generator so that Spark evaluates it once, whereas an alias is recomputed on each use."""
    return F.explode(F.array(value))


def bigram_hashes() -> Column:
    """Hash each adjacent pair in the ``words`` column, which must contain at least two words."""
    return F.expr(
        "transform(sequence(1, size(words) - 1), i -> xxhash64(words[i - 1], words[i]))"
    )


def with_best_runs(
    texts: DataFrame, tokenize: Callable[[Column], Column], threshold: float
) -> DataFrame:
    """Add ``runs``: the line runs in ``text`` whose Dice coefficient with a template reaches the threshold.

    ``wordings`` holds the templates as sets of bigram hashes, and each text must have at least two words. Runs
    are selected greedily, best first, skipping any that overlap a selected run. They are ranked by shared minus
    unshared bigrams, so a full licence outranks a fragment that resembles a shorter one. Ties are broken by
    fewest lines containing words, then by earliest position.
    """
    tokenized = F.transform(
        "lines",
        lambda line, i: F.struct(i.alias("number"), tokenize(line).alias("words")),
    )
    derived_cols = {
        "lines": F.split("text", "\n"),
        "worded": F.filter(tokenized, lambda line: F.size(line["words"]) > 0),
        "words": F.flatten("worded.words"),
        "line_of": F.expr(
            "flatten(transform(worded, (line, i) -> array_repeat(i, size(line.words))))"
        ),
        "offsets": F.expr(
            "filter(sequence(0, size(line_of)), i -> NOT get(line_of, i) <=> get(line_of, i - 1))"
        ),
        "grams": bigram_hashes(),
        "wanted": F.expr("array_intersect(grams, flatten(wordings))"),
        "most": F.ceil(
            F.array_max(F.transform("wordings", F.size)) * (2 - threshold) / threshold
        ),
        "ordered": F.expr(
            "sort_array(transform(grams, (gram, place) -> struct(gram AS gram, place AS place)))"
        ),
        # Position of each template bigram's next occurrence. A run that reaches it no longer needs this one.
        "needed_until": F.expr("""
            sort_array(transform(ordered, (own, i) -> struct(own.place, CASE
                WHEN NOT array_contains(wanted, own.gram) THEN 0
                WHEN get(ordered, i + 1).gram = own.gram THEN ordered[i + 1].place
                ELSE size(ordered) END AS stop))).stop
        """),
        "matches": F.flatten(
            F.transform("worded", lambda _, first: _matches_from(first, threshold))
        ),
        "lasts": F.sort_array("matches.last"),
        # Matches never overlap across these boundaries, so each segment is resolved independently.
        "cuts": F.expr(
            "filter(sequence(0, size(lasts)), i -> nvl(get(matches, i).first > get(lasts, i - 1), true))"
        ),
    }
    df = texts
    for name, expr in derived_cols.items():
        df = df.withColumn(name, evaluate_once(expr))

    def get_run_text(run: Column) -> Column:
        first, last = (
            F.col("worded")[run[field]]["number"] for field in ("first", "last")
        )
        return F.array_join(_array_slice("lines", first, last + 1), "\n")

    best_runs = F.transform(
        "cuts",
        lambda start, i: _drop_overlapping_matches(
            _array_slice("matches", start, F.get("cuts", i + 1))
        ),
    )
    return df.select(
        *texts.columns, F.transform(F.flatten(best_runs), get_run_text).alias("runs")
    )


def _matches_from(first: Column, threshold: float) -> Column:
    """Return the runs that start at line ``first`` and reach the threshold, as structs that sort best first."""
    offsets = F.col("offsets")
    start = offsets[first]
    max_stop = F.array_max(
        _array_slice(
            "needed_until", start, F.least(offsets[first + 1], F.size("grams"))
        )
    )

    def score_run(last: Column) -> Column:
        run_bigrams = F.array_distinct(
            _array_slice("grams", start, offsets[last + 1] - 1)
        )
        cost = _let(run_bigrams, lambda bigrams: _min_match_cost(bigrams, threshold))
        return F.struct(
            cost.alias("cost"),
            (last - first).alias("height"),
            first.alias("first"),
            last.alias("last"),
        )

    def find_matches(lookahead: Column) -> Column:
        shared = F.array_intersect(lookahead, "wanted")
        last_lines = F.array_distinct(
            F.transform(
                shared,
                lambda bigram: F.col("line_of")[
                    start + F.array_position(lookahead, bigram)
                ],
            )
        )
        last_lines = F.filter(
            last_lines, lambda last: offsets[last + 1] - 1 <= start + F.size(lookahead)
        )
        return F.filter(
            F.transform(last_lines, score_run), lambda run: run["cost"].isNotNull()
        )

    return _let(
        _let(max_stop, lambda stop: _lookahead_bigrams(start, stop)), find_matches
    )


def _lookahead_bigrams(start: Column, stop: Column) -> Column:
    """Return bigrams from ``start``, doubling the window until it hits ``stop`` or more than ``most`` are distinct."""

    def read_window(length: Column) -> Column:
        return _array_slice("grams", start, F.least(stop, start + length))

    def probe(length: Column) -> Column:
        is_done = (start + length >= F.zeroifnull(stop)) | (
            F.size(F.array_distinct(read_window(length))) > F.col("most")
        )
        return F.struct(length.alias("length"), is_done.alias("enough"))

    def grow_window(state: Column, _: Column) -> Column:
        return F.when(state["enough"], state).otherwise(probe(2 * state["length"]))

    # 31 doublings are enough, as no array is longer than 2 ** 31.
    lookahead = F.aggregate(
        F.array_repeat(F.lit(0), 31),
        probe(2 * F.col("most")),
        grow_window,
        lambda s: read_window(s["length"]),
    )
    return F.when(start < stop, lookahead).otherwise(F.array())


def _min_match_cost(bigrams: Column, threshold: float) -> Column:
    """Return the lowest cost (unshared minus shared bigrams) among templates that reach the threshold, or null."""

    def compute_cost(template: Column) -> Column:
        total_size = F.size(bigrams) + F.size(template)
        overlap = F.size(F.array_intersect(bigrams, template))
        can_match = (
            2 * F.least(F.size(bigrams), F.size(template)) / total_size >= threshold
        )
        return F.when(
            can_match,
            _let(
                overlap,
                lambda n: F.when(2 * n / total_size >= threshold, total_size - 3 * n),
            ),
        )

    return F.array_min(F.transform("wordings", compute_cost))


def _drop_overlapping_matches(matches: Column) -> Column:
    """Greedily select non-overlapping matches, best first."""

    def append_if_disjoint(acc: Column, run: Column) -> Column:
        overlaps = F.exists(
            acc,
            lambda other: (other["first"] <= run["last"])
            & (run["first"] <= other["last"]),
        )
        return F.when(overlaps, acc).otherwise(F.array_append(acc, run))

    initial = F.array().cast("array<struct<cost int, height int, first int, last int>>")
    return F.aggregate(F.sort_array(matches), initial, append_if_disjoint)


def _array_slice(array_col: str, start: Column, stop: Column) -> Column:
    """Return the elements in ``[start, stop)``. Inside a lambda, Spark's ``slice`` would copy the whole array."""
    elements = F.transform(F.sequence(start, stop - 1), lambda i: F.col(array_col)[i])
    return F.when(start < stop, elements).otherwise(F.array())


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, bound to a lambda variable so that it is evaluated only once."""
    return F.transform(F.array(value), func)[0]
