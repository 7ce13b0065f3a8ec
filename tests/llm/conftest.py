"""Fixtures for the corpus operator tests."""

import pytest
from tokenizers import Tokenizer

from wattloom.llm.bpe import BytePairCodec, get_tokenizer_path
from wattloom.llm.queries import TOKENIZER


@pytest.fixture(scope="session")
def codec() -> BytePairCodec:
    return BytePairCodec(get_tokenizer_path(TOKENIZER))


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    """Reference Hugging Face tokenizer whose output the codec must match."""
    return Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
