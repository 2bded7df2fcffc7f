"""Shared tokenizer and edge-case document fixtures for the corpus tests."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from scorewright.llm.queries import END_ID, default_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="session")
def plain_ids():
    """A reference encoder that calls the tokenizer directly and appends ``END_ID`` to the token ids."""
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


@pytest.fixture
def odd_docs(spark):
    return documents(spark, EDGE_CASE_TEXTS)


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])
