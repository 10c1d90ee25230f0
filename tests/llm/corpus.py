"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
import string

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = [
    "an",
    "ber",
    "co",
    "dé",
    "el",
    "fi",
    "gu",
    "ha",
    "in",
    "ju",
    "ka",
    "lo",
    "mü",
    "ne",
    "or",
    "pa",
]
VOCABULARY = [
    a + b + c for a in ["", *_SYLLABLES] for b in ["", *_SYLLABLES] for c in _SYLLABLES
]


def prose(seed: int, words: int = 120) -> str:
    """Generate random sentences with occasional line breaks and a skewed word frequency distribution."""
    rng = random.Random(seed)
    sampled_words = [
        VOCABULARY[int(len(VOCABULARY) * rng.random() ** 3)] for _ in range(words)
    ]
    sentences = (
        " ".join(sampled_words[start : start + 12]).capitalize() + "."
        for start in range(0, words, 12)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def perturb_text(text: str, seed: int, num_edits: int) -> str:
    """Return the text with random words replaced, dropped or duplicated."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[rng.choice(VOCABULARY)], [], [words[pos]] * 2]
        )
    return " ".join(words)


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document_rows(texts, first: int = 0) -> list[tuple]:
    return [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts, first)]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One TWO",
    "one two",
    "a\x00b \x00 c\x7f",
    "ÄÖÜ äöü İ ß 😀 中文 no break\u0085 ﻿￿",
    "x" * 5000,
    "again " * 300,
    "line\nline\n\nline \nline\r\n \n \nline",
    "it's <|endoftext|> we'LL  \n\n they're   #1 | 50% <b>&",
]

# Nulls in each column, boundary and duplicate ids, duplicate rows, and a text that spans several slices.
EDGE_CASE_ROWS = [
    *make_document_rows(EDGE_CASE_TEXTS, first=1000),
    (None, prose(901), "en", "web"),
    (None, None, None, None),
    (-(2**63), prose(902), None, "web"),
    (2**63 - 1, prose(903), "en", None),
    (2000, prose(904), "en", "web"),
    (2000, prose(904), "en", "web"),
    (2000, prose(905), "de", "web"),
    (2001, prose(906, 180_000), "en", "web"),
]
