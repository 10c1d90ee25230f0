import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import jobs, word_blocks
from tallyhouse.llm.language_model import HEAPS_EXPONENT, NOVELTY, score_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    perturb_text,
    lower,
    make_document_rows,
    prose,
    split_words,
)
from tests.support import collect_sorted_rows

BOUNDARY_TOKEN = " "


class InterpolatedModel:
    """Reference n-gram model that evaluates the smoothing formula for each token, without an automaton."""

    def __init__(self, texts, order: int):
        self.order = order
        longest_ngrams = [ngram for text in texts for ngram in self.longest_grams(text)]
        self.grams = Counter(
            ngram[start:] for ngram in longest_ngrams for start in range(len(ngram))
        )
        self.contexts = Counter()
        for ngram, count in self.grams.items():
            self.contexts[ngram[:-1]] += count
        self.mass = self.contexts[()] + sum(len(ngram) == 1 for ngram in self.grams) + 1

    def longest_grams(self, text: str | None) -> list[tuple]:
        tokens = (BOUNDARY_TOKEN, *split_words(lower(text)), BOUNDARY_TOKEN)
        return [
            tokens[max(i + 1 - self.order, 0) : i + 1] for i in range(1, len(tokens))
        ]

    def probability(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.grams[ngram] + 1) / self.mass
        context_count = self.contexts[ngram[:-1]]
        prior = NOVELTY * max(context_count, 1) ** HEAPS_EXPONENT
        return (self.grams[ngram] + prior * self.probability(ngram[1:])) / (
            context_count + prior
        )

    def figures(self, text: str | None) -> tuple:
        ngrams = self.longest_grams(text)
        base_score, score = (
            sum(math.log10(self.probability(ngram[start:])) for ngram in ngrams)
            for start in (-1, 0)
        )
        return (
            len(ngrams),
            sum(ngram[-1:] in self.grams for ngram in ngrams),
            self.contexts[()],
            base_score,
            score,
        )


@pytest.mark.parametrize(
    ("order", "block_tokens"), [(1, 2**20), (2, 2**20), (3, 2**20), (3, 500), (5, 2000)]
)
def test_automaton_scores_match_reference_model(
    documents, monkeypatch, order, block_tokens
):
    # With this limit, the smallest block size produces enough blocks to route lookups through cohorts.
    monkeypatch.setattr(word_blocks, "COHORT_BLOCKS", 8)
    texts = [
        *map(prose, range(40)),
        *(perturb_text(prose(seed % 4), seed, 9) for seed in range(20)),
    ]
    rows = (
        make_document_rows(texts)
        + EDGE_CASE_ROWS[: None if (order, block_tokens) == (3, 2**20) else -1]
    )
    held_out_mask = [doc_id is None or doc_id % 3 == 0 for doc_id, *_ in rows]
    model = InterpolatedModel(
        [
            row[1]
            for row, is_held_out in zip(rows, held_out_mask, strict=True)
            if not is_held_out
        ],
        order,
    )
    expected = [
        (row[0], is_held_out, *model.figures(row[1]))
        for row, is_held_out in zip(rows, held_out_mask, strict=True)
    ]

    scored_df = score_documents(
        documents(rows), F.col("doc_id") % 3 == 0, order, block_tokens=block_tokens
    )
    sorted_expected = sorted(expected, key=lambda row: (row[0] is None, *row))
    for actual_row, expected_row in zip(
        collect_sorted_rows(scored_df.drop("perplexity")), sorted_expected, strict=True
    ):
        assert actual_row[:5] == expected_row[:5] and actual_row[5:] == pytest.approx(
            expected_row[5:], rel=1e-10
        )


def test_probabilities_sum_to_one_in_every_context():
    model = InterpolatedModel(["a b a b c", "a b", "c", ""], 3)
    for context in [
        (BOUNDARY_TOKEN,),
        (BOUNDARY_TOKEN, "a"),
        ("a", "b"),
        ("c", "a"),
        ("unknown", "unknown"),
    ]:
        assert sum(
            model.probability((*context, word))
            for word in ["a", "b", "c", BOUNDARY_TOKEN, "unknown"]
        ) == pytest.approx(1)


def test_scores_match_hand_computed_example(documents):
    # The training set has 3 tokens, all distinct. With novelty=1, a context seen once gives the observed next token a weight of 1/2.
    scored_df = score_documents(
        documents(make_document_rows(["a b", "A z"])),
        F.col("doc_id") == 1,
        order=2,
        novelty=1,
    )
    row = scored_df.filter("held_out").first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 2, 3)
    assert 10**row.base_score == pytest.approx(2 / 7 * 1 / 7 * 2 / 7)
    assert (
        10**row.score
        == pytest.approx((1 / 2 + 1 / 7) * (1 / 2 * 1 / 7) * 2 / 7)
        == row.perplexity**-3
    )


def test_handles_empty_training_set_and_empty_input(documents):
    scored_df = score_documents(
        documents(make_document_rows(["a b", None])), F.lit(True)
    )
    assert collect_sorted_rows(scored_df) == [
        (0, True, 3, 0, 0, 0, 0, 1),
        (1, True, 1, 0, 0, 0, 0, 1),
    ]
    assert score_documents(documents([]), F.lit(False)).count() == 0


def test_ngram_model_outperforms_unigram_baseline_on_held_out_text(spark, data):
    held_out_df = jobs.language_model_scores(spark, str(data / "sf0.01")).filter(
        "held_out"
    )
    assert held_out_df.selectExpr("sum(score) > sum(base_score)").first()[0]
