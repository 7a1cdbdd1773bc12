"""Tokenizer vocabulary fixture for the corpus tests."""

import os

import pytest

from tillwatch.llm.corpus import tokenizer_file


@pytest.fixture(scope="session")
def vocabulary():
    """Return a function that resolves a vocabulary file name to its path."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("Set TOKENIZER_DIR to the folder that holds the vocabulary files.")
    return tokenizer_file
