from __future__ import annotations

import os

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def vocabulary():
    """Path of a vocabulary file in the folder TOKENIZER_DIR."""
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def documents(spark):
    """Documents from a list of texts, numbered from 0; made-up source and language."""

    def make(texts, lang="en"):
        rows = [(n, text, lang, "made up", len(text or "")) for n, text in enumerate(texts)]
        return spark.createDataFrame(rows, DOCS)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, unusual and repeated texts, and a long one."""
    return [None, "", " \n\t ", "it's 12 o'clock\r\n\n  'll 've''re é漢字 🙂\0x", "  a　b ", "the same text", "the same text", "long " * 30_000, "x" * 5_000]
