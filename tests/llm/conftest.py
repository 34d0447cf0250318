import os

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def docs(spark):
    """Builds documents from (doc_id, text) pairs; the other columns are null."""

    def build(*rows):
        return spark.createDataFrame([(i, t, None, None, None) for i, t in rows], DOCS)

    return build


@pytest.fixture(scope="session")
def tokenizer():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(seed, n):
    """Made-up words, the same for each seed."""
    return [f"{chr(97 + (seed * 7 + k * k) % 26)}{chr(97 + (seed + 3 * k) % 26)}{seed * 1000 + k:x}" for k in range(n)]
