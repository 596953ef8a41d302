import os

import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """A function that makes a documents table of ``(doc_id, text)`` rows, with clashing extra columns."""

    def make(rows):
        full = [(i, t, None, 0, "x") for i, t in rows]
        return spark.createDataFrame(full, "doc_id long, text string, digest string, node int, score string")

    return make


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
