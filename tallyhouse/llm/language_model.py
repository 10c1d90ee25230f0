"""Score texts with a smoothed n-gram model, implemented as a weighted backoff automaton.

Every context seen in training is a state. Its arcs are the words seen after it, and its failure arc leads
to the context without its first word. A text is scored in one left-to-right pass that tracks the state and
sums the arcs' log-probabilities.

The model retains every training n-gram, so it stays distributed. Each block of documents receives the corpus
counts of its own n-grams, which define exactly the part of the automaton that the block can reach.

Smoothing interpolates with the shorter context ``h'``, as in the Witten-Bell method::

    P(w | h) = (count(h w) + prior(h) * P(w | h')) / (count(h) + prior(h))

The Witten-Bell prior is the number of distinct words after ``h``. Here it is estimated with Heaps' law, as
``novelty * count(h) ** HEAPS_EXPONENT``, to avoid a second aggregation. Unigrams use add-one smoothing,
``(count + 1) / (N + V + 1)``, for ``N`` training tokens, a vocabulary of size ``V`` and one unknown word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    equal_run_offsets,
    concat_ranges,
    dense_ranks,
    segment_sums,
)
from tallyhouse.llm.texts import combine_hashes
from tallyhouse.llm.word_blocks import BLOCK_TOKENS, END, Block, WordBlocks

ORDER = 3
NOVELTY = 8.0
HEAPS_EXPONENT = 0.75

_LANE_TOKENS = 32
_SCORE_SCHEMA = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = ORDER,
    novelty: float = NOVELTY,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false, and score every row.

    Text is split on ASCII whitespace, with A to Z lowercased and an end token appended. A null or empty text
    has only the end token. The result has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (unigram log10 probability), ``score`` (log10 probability under
    the full model) and ``perplexity``. To score a corpus against a reference corpus, pass both and hold out
    the former.

    Rows where ``held_out`` is null are held out. Duplicate rows are counted and scored once per occurrence.
    With no training data, all scores are 0. Other columns are ignored, and empty input returns no rows.
    """
    if order < 1 or novelty <= 0:
        raise ValueError("the order and the novelty must be positive")
    rows = docs.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
        "text",
    )
    counts = WordBlocks(rows, block_tokens).count(
        partial(_get_ngram_keys, order), keys_per_token=order
    )
    mass = counts.odd_total + counts.odd_keys + 1
    return counts.apply(
        partial(_score_block, order, novelty, mass), _SCORE_SCHEMA
    ).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{counts.odd_total}L AS train_tokens",
        "base_score",
        "score",
        "pow(10, -score / n_tokens) AS perplexity",
    )


@dataclass(frozen=True)
class BackoffAutomaton:
    """A weighted automaton with arcs sorted by ``state * words + word`` and one failure arc per state.

    Weights are log10 probabilities. The last state is the empty context, which has an arc for every word.
    """

    order: int
    words: int
    arcs: np.ndarray
    weight: np.ndarray
    target: np.ndarray
    failure_weight: np.ndarray
    failure_target: np.ndarray

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state in place by its word, backing off until an arc matches, and return the summed weights."""
        log_probs = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arc_keys = states[pending] * self.words + words[pending]
            # Sort the lookups for better CPU cache locality.
            sort_idx = np.argsort(arc_keys)
            pending = pending[sort_idx]
            arc_keys = arc_keys[sort_idx]
            state = states[pending]
            arc_idx = np.minimum(
                np.searchsorted(self.arcs, arc_keys), len(self.arcs) - 1
            )
            found = self.arcs[arc_idx] == arc_keys
            log_probs[pending] += np.where(
                found, self.weight[arc_idx], self.failure_weight[state]
            )
            states[pending] = np.where(
                found, self.target[arc_idx], self.failure_target[state]
            )
            pending = pending[~found]
        return log_probs

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's log10 probability in concatenated texts, where end tokens reset to the start state.

        Tokens are split into lanes that advance in lockstep. A state depends only on the last ``order - 1``
        tokens, so warming up each lane on those gives exactly the same state as a sequential pass.
        """
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), len(self.failure_target) - 1)
        log_probs = [
            self.step(states, tokens.take(lane_starts + i, mode="wrap"))
            for i in range(1 - self.order, _LANE_TOKENS)
        ]
        return np.stack(log_probs[self.order - 1 :], axis=1).ravel()[: len(tokens)]


def _iter_ngrams(block: Block, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the end positions and keys of the n-grams of each length. Only unigrams have odd keys.

    The previous text's end token also serves as the start token; the first text wraps around to the last.
    """
    context_lengths = concat_ranges(1, np.diff(block.offsets))
    hashes = word_hashes = block.hashes[block.tokens]
    yield np.arange(len(word_hashes)), word_hashes | 1
    for length in range(2, order + 1):
        hashes = combine_hashes(np.roll(hashes, 1) + length, word_hashes)
        ends = np.flatnonzero(context_lengths >= length - 1)
        yield ends, hashes[ends] << 1


def _get_ngram_keys(order: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    is_train = np.repeat(
        ~block.rows.field("held_out").to_numpy(zero_copy_only=False),
        np.diff(block.offsets),
    )
    keys, train_masks = zip(
        *((keys, is_train[ends]) for ends, keys in _iter_ngrams(block, order)),
        strict=True,
    )
    return np.concatenate(keys), np.concatenate(train_masks)


def _index_ngrams(block: Block, order: int) -> np.ndarray:
    """Return each n-gram's index in the sorted keys, by length and end position, or -1 where there is none."""
    ngram_ids = np.full((order, len(block.tokens)), -1, np.int32)
    keys = []
    for row, (ends, level_keys) in zip(
        ngram_ids, _iter_ngrams(block, order), strict=True
    ):
        row[ends] = 0
        keys.append(level_keys)
    ngram_ids[ngram_ids == 0] = dense_ranks(np.concatenate(keys))
    return ngram_ids


def _build_automaton(
    block: Block, ngram_ids: np.ndarray, counts: np.ndarray, novelty: float, mass: int
) -> BackoffAutomaton:
    """Build the part of the automaton that a block can reach, using n-gram ids as state ids.

    An n-gram's context ends one position earlier and its suffix at the same position, so the arcs for each
    length are derived from the previous length with sequential array reads.
    """
    order = len(ngram_ids)
    root = len(counts)
    vocab_size = len(block.hashes)
    failure_weight = np.zeros(root + 1)
    failure_target = np.full(root + 1, root, np.int32)

    count = counts[ngram_ids[0]]
    probability = (count + 1) / mass
    target = np.where((count > 0) & (order > 1), ngram_ids[0], root)
    levels = [(root * vocab_size + block.tokens, probability, target)]
    for length, (suffix, ngram) in enumerate(pairwise(ngram_ids), 2):
        prior = novelty * np.maximum(count, 1) ** HEAPS_EXPONENT
        failure_weight[suffix] = np.log10(prior / (count + prior))
        context, context_total = np.roll(suffix, 1).astype(np.int64), np.roll(
            count + prior, 1
        )
        count = counts[ngram] * (ngram >= 0)
        probability = (count + np.roll(prior, 1) * probability) / context_total
        is_state = (count > 0) & (block.tokens != END) & (length < order)
        target = np.where(is_state, ngram, target)
        failure_target[ngram[is_state]] = suffix[is_state]
        levels.append(
            [
                column[count > 0]
                for column in (context * vocab_size + block.tokens, probability, target)
            ]
        )

    arcs, probability, target = map(np.concatenate, zip(*levels, strict=True))
    sort_idx = np.argsort(arcs)
    arcs = arcs[sort_idx]
    unique_idx = equal_run_offsets(arcs)[:-1]
    weight, target = (
        np.log10(probability[sort_idx[unique_idx]]),
        target[sort_idx[unique_idx]],
    )
    return BackoffAutomaton(
        order,
        vocab_size,
        arcs[unique_idx],
        weight,
        target,
        failure_weight,
        failure_target,
    )


def _score_block(
    order: int, novelty: float, mass: int, block: Block, counts: np.ndarray
) -> dict:
    ngram_ids = _index_ngrams(block, order)
    offsets = block.offsets
    word_counts = counts[ngram_ids[0]]
    return {
        "doc_id": block.rows.field("doc_id"),
        "held_out": block.rows.field("held_out"),
        "n_tokens": np.diff(offsets),
        "n_known": segment_sums(word_counts > 0, offsets),
        "base_score": segment_sums(np.log10((word_counts + 1) / mass), offsets),
        "score": segment_sums(
            _build_automaton(block, ngram_ids, counts, novelty, mass).traverse(
                block.tokens
            ),
            offsets,
        ),
    }
