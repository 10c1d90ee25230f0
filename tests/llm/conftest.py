import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.tokenization import default_tokenizer_path
from tests.llm.corpus import DOCUMENT_SCHEMA

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """
    row size shard slot id_range first score predicted label computed found earlier key n_words spans kept distance
    vector group origin passage words license dice ids id_bytes decoded tokenizer n_tokens held_out block content node
    digest count stays serial checksum text_crc32 position end_byte
""".split()


@pytest.fixture
def documents(frame):
    """Build a multi-partition documents DataFrame with extra columns whose names collide with the operators' own."""
    return (
        lambda rows: frame(DOCUMENT_SCHEMA, rows)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
        .repartition(3)
    )


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="session")
def library_ids(library):
    return lambda text: library.encode(text or "", add_special_tokens=False).ids
