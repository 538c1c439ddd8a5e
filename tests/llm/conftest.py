"""Small test corpora for the text operators."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql.functions import create_map, lit

DOC_SCHEMA = "doc_id long, text string"


def generate_text(seed: int, n_words: int, vocabulary: int = 2000) -> str:
    """Generate text from synthetic words sampled independently from a long-tailed distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join("aeioulnrst"[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    )


# Synthetic test data: null and duplicate ids, duplicate rows, unusual whitespace and a very long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r"),
    (4, "One"),
    (
        5,
        "Émile's  CAFÉ\u00a0naïve\u2003ΟΔΟΣ 😀😀 e\u0301 中文 \x00\x1c\x85 1234567 <|endoftext|>\r\n\r\nend  ",
    ),
    (6, generate_text(6, 80)),
    (6, generate_text(6, 80)),
    (6, generate_text(7, 40)),
    (None, generate_text(8, 30)),
    (None, None),
    (-9, "a#b *$%& |<>\nsame line\n \nsame line\n \n" + "go on and on " * 9),
    (2**62, generate_text(9, 60_000) + " " + "ab" * 5_000),
]


@pytest.fixture(scope="session")
def odd_docs(frame):
    """Return ``EDGE_CASE_ROWS`` in three partitions, with extra columns whose names collide with operator columns."""
    colliding_names = "key row row_no n_words n_tokens score fingerprint kept word picks pii secrets license count".split()
    extra_columns = {name: lit(name) for name in colliding_names} | {
        "a.b": create_map(lit("k"), lit(1))
    }
    return frame(EDGE_CASE_ROWS, DOC_SCHEMA).repartition(3).withColumns(extra_columns)


@pytest.fixture(scope="session")
def no_docs(frame):
    return frame([], DOC_SCHEMA)


@pytest.fixture(scope="session")
def corpus_dir(data_dirs) -> str:
    return data_dirs["given"]


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
