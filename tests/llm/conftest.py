"""Small tables for the corpus tests."""

from __future__ import annotations

import os

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, size int, text_sha256 string, place string, key string, id string"


@pytest.fixture(scope="session")
def docs(spark):
    """Makes documents from (doc_id, text[, source, lang]); further columns have names that operators use themselves."""

    def make(rows):
        full = [(r[0], r[1], r[3] if len(r) > 3 else "en", r[2] if len(r) > 2 else "s", 0, "x", 1, "y", "z", "k", "i") for r in rows]
        return spark.createDataFrame(full, DOCS)

    return make


@pytest.fixture(scope="session")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


#: Invented texts: nulls, white space, control characters, several scripts, repeated lines, and one long word and text.
ODD_TEXTS = [
    None, "", " ", "\n", "\n\n \n", "one", "one two", "One  two\tthree\r\n", "ONE TWO THREE", "ß İ ÉCOLE école", "日本語のテキスト。", "a▁b ▁", "\x00\x01", "🙂🙂 🙂",
    "<|endoftext|>", "x<|endoftext|>y <|endof", "it's 'round we'll'", "same line of text, long enough\nother\nsame line of text, long enough", "w" * 5000, "many words here " * 3000,
]
