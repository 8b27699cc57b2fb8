"""Shared tokenizer fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from marketweave.llm.jobs import load_default_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="session")
def tokenize(vocabulary):
    """Return a reference encoder that calls ``tokenizers`` directly and appends the EOS ID."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
