"""Fixtures for the BPE codec and the reference tokenizer it must match."""

import os

import pytest
from tokenizers import Tokenizer

from tillbook.llm.bpe import DEFAULT_VOCABULARY, BytePairCodec


@pytest.fixture(scope="session")
def codec():
    return BytePairCodec()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
