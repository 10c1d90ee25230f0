"""Score text quality with a weighted k-nearest-neighbours (k-NN) classifier in a latent semantic space.

Each text is a TF-IDF vector of word and word-shape features. A truncated SVD of the labelled examples
defines the latent space. The example embeddings are broadcast, and each batch of documents is multiplied
with all of them, so the neighbour search is exact and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
)
from tallyhouse.llm.tasks import with_text_columns
from tallyhouse.llm.texts import Texts

MAX_EXAMPLES = 8192
DIMENSIONS = 64
NEIGHBOURS = 15
# Exponent applied to cosine similarity to weight votes. All prose is fairly similar, so raw cosines barely differ.
SHARPNESS = 8
THRESHOLD = 0.3

# Each word contributes one term per feature group. Word-shape features provide a signal for unseen words.
_WORDS = 1772
_CHARACTERS = 128
_LENGTHS = 16
_ECHOES = 4
_FEATURE_GROUP_OFFSETS = lengths_to_offsets(
    [_WORDS, _CHARACTERS, _CHARACTERS, _LENGTHS, _ECHOES]
)
NUM_TERMS = int(_FEATURE_GROUP_OFFSETS[-1])
_BLOCK_ROWS = 64
_POWER_ITERATIONS = 4


def _character_shape(byte: int) -> int:
    """Map letters, digits and non-ASCII bytes to their character class, leaving other ASCII characters unchanged."""
    character = chr(byte) if byte < 128 else "z"
    if character.isalpha():
        return ord("a" if character.islower() else "A")
    return ord("0") if character.isdigit() else byte


_CHARACTER_SHAPES = bytes(map(_character_shape, range(256)))


def term_frequencies(texts: Texts) -> Iterator[np.ndarray]:
    """Yield batches of square-root-scaled term counts, with one row per text.

    A word's terms are its hash bucket, the shapes of its first and last characters, its length, and
    the distance to its previous occurrence if that is within the last few words.
    """
    words = texts.lower().words()
    shapes = texts.translated(_CHARACTER_SHAPES)
    text_ids = segment_ids(words.offsets)
    repeat_lag = np.zeros(len(text_ids), np.int64)
    for lag in range(_ECHOES - 1, 0, -1):
        repeat_lag[lag:][
            (words.hashes[lag:] == words.hashes[:-lag])
            & (text_ids[lag:] == text_ids[:-lag])
        ] = lag
    bucket = (words.hashes % _WORDS).view(np.int64)
    length = np.minimum(words.ends - words.starts, _LENGTHS) - 1
    terms = np.stack(
        [bucket, shapes[words.starts], shapes[words.ends - 1], length, repeat_lag]
    )
    terms += _FEATURE_GROUP_OFFSETS[:-1, None]
    terms += text_ids % _BLOCK_ROWS * NUM_TERMS
    for start in range(0, len(texts), _BLOCK_ROWS):
        stop = min(start + _BLOCK_ROWS, len(texts))
        flat_indices = terms[:, words.offsets[start] : words.offsets[stop]].ravel()
        yield np.sqrt(
            np.bincount(flat_indices, minlength=(stop - start) * NUM_TERMS)
        ).reshape(-1, NUM_TERMS)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged.

    Values are rounded to multiples of 2 ** -24, so dot products are exact in any summation order.
    """
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.rint(vectors / np.maximum(norms, 1e-9) * 2**24) / 2**24


@dataclass(frozen=True)
class QualityClassifier:
    """A k-NN model holding the latent-space projection and each distinct example's unit vector and label."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = NEIGHBOURS
    sharpness: float = SHARPNESS

    def embed(self, frequencies: np.ndarray) -> np.ndarray:
        return _normalize_rows(frequencies @ self.projection)

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the mean label of each row's nearest neighbours, weighted by similarity where it is positive."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        similarities = vectors @ self.vectors.T
        kth = max(len(self.labels) - self.neighbours, 0)
        min_similarity = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]], np.finfo(float).tiny
        )
        row, example = np.divmod(
            np.flatnonzero(similarities >= min_similarity), len(self.labels)
        )
        weight = similarities[row, example] ** self.sharpness
        weight_sums, votes = (
            np.bincount(row, x, len(vectors))
            for x in (weight, weight * self.labels[example])
        )
        return np.divide(
            votes,
            weight_sums,
            out=np.full(len(vectors), self.labels.mean()),
            where=weight_sums > 0,
        )

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, otherwise 0).

        The score depends only on the full text, so duplicates get the same score. All examples tied with
        the k-th neighbour vote. A text that is null, has no words or has no similar example gets the mean
        label, or 0.5 if there are no examples. Existing columns with these two names are replaced; all
        other columns and all rows are preserved.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def compute_scores(texts: Texts) -> dict:
            model = broadcast_model.value
            return {
                "score": np.concatenate(
                    [
                        model.vote(model.embed(batch))
                        for batch in term_frequencies(texts)
                    ]
                )
            }

        scored_df = with_text_columns(
            docs.drop("predicted"), compute_scores, "score double"
        )
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score at least ``threshold``, with their original columns unchanged."""
        scored_df = self.score(
            docs.select("text", F.struct("*").alias("row")), threshold
        )
        return scored_df.filter("predicted = 1").select("row.*")


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
    neighbours: int = NEIGHBOURS,
) -> QualityClassifier:
    """Fit a classifier on the documents whose ``quality`` in ``labels`` is 0 or 1.

    At most ``max_examples`` rows are sampled by a hash of ``doc_id``. This bounds memory, as each example takes
    ``4 * NUM_TERMS`` bytes to fit and ``8 * dimensions`` bytes to broadcast. Null ids, null labels and texts
    without words are ignored. Multiple labels for a document are averaged. Duplicate texts are merged into one
    example with their mean label, so they cannot dominate the nearest neighbours.
    """
    if min(max_examples, dimensions, neighbours) < 1:
        raise ValueError("examples, dimensions and neighbours must be positive")
    features, example_labels = _collect_examples(docs, labels, max_examples)
    batches = [
        features[start : start + _BLOCK_ROWS]
        for start in range(0, len(features), _BLOCK_ROWS)
    ]
    if not batches:
        return QualityClassifier(
            np.zeros((NUM_TERMS, 1)), np.zeros((0, 1)), example_labels, neighbours
        )
    idf = _term_weights(batches)
    for batch in batches:
        batch[:] = _normalize_rows(batch * idf)
    basis = _right_singular_vectors(features, dimensions).astype(float)
    vectors = np.concatenate([_normalize_rows(batch @ basis) for batch in batches])
    return QualityClassifier(idf[:, None] * basis, vectors, example_labels, neighbours)


def _collect_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the term frequencies and labels of the distinct examples, ordered by content hash."""

    def to_sparse_terms(texts: Texts) -> dict:
        parts = [
            (batch.astype(bool).sum(1), batch.nonzero()[1], batch[batch > 0])
            for batch in term_frequencies(texts)
        ]
        counts, terms, values = map(np.concatenate, zip(*parts, strict=True))
        return {
            "terms": to_list_array(terms, lengths_to_offsets(counts)),
            "values": to_list_array(values, lengths_to_offsets(counts)),
        }

    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels_df = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    labelled_df = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    # Keep one text per id, so duplicate ids cannot push the sample past max_examples.
    examples = (
        with_text_columns(
            labelled_df, to_sparse_terms, "terms array<smallint>, values array<float>"
        )
        .filter("size(terms) > 0")
        .groupBy("doc_id", "label")
        .agg(F.min(F.struct("terms", "values")).alias("example"))
        .groupBy("example")
        .agg(F.avg("label").alias("label"))
        .select("example.*", "label", F.xxhash64("example").alias("order"))
        .toArrow()
        .sort_by("order")
    )
    frequencies = np.zeros((len(examples), NUM_TERMS), np.float32)
    for row, terms, values in zip(
        frequencies, examples["terms"], examples["values"], strict=True
    ):
        row[terms.values.to_numpy()] = values.values.to_numpy()
    return frequencies, examples["label"].to_numpy()


def _term_weights(batches: list[np.ndarray]) -> np.ndarray:
    """Compute IDF weights, scaled so that all feature groups have equal weight.

    Document frequency is the effective number of examples over which a term's mass is spread. A term that
    appears in many texts but is concentrated in a few, such as a repeated word, therefore counts as rare.
    """
    mass, squared_mass = (
        sum(np.sum(_normalize_rows(batch) ** power, axis=0) for batch in batches)
        for power in (2, 4)
    )
    doc_freq = np.divide(
        mass**2, squared_mass, out=np.zeros(NUM_TERMS), where=squared_mass > 0
    )
    idf = 1 + np.log((1 + sum(map(len, batches))) / (1 + doc_freq))
    return (
        idf
        / np.sqrt(segment_sums(idf**2 * mass, _FEATURE_GROUP_OFFSETS))[
            segment_ids(_FEATURE_GROUP_OFFSETS)
        ]
    )


def _right_singular_vectors(matrix: np.ndarray, num_components: int) -> np.ndarray:
    """Return the top right singular vectors as columns.

    Uses randomised subspace iteration (Halko, Martinsson and Tropp, 2011).
    """
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], 2 * num_components), np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    return (
        basis @ np.linalg.svd(matrix @ basis, full_matrices=False).Vh[:num_components].T
    )
