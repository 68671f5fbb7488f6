"""Shared tokenizer fixtures."""

import os

import pytest
from tokenizers import Tokenizer

from tillmart.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_file():
    return f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"


@pytest.fixture(scope="session")
def ids_of(tokenizer_file):
    """Return a function that encodes a full text to token IDs using the tokenizer directly."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
