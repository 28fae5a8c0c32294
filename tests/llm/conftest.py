"""Fixtures for the test vocabulary and the reference tokenizer that defines its token ids."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from linklex.llm.queries import load_standard_vocabulary
from linklex.llm.vocabulary import resolve_tokenizer_file


@pytest.fixture(scope="session")
def vocabulary():
    return load_standard_vocabulary()


@pytest.fixture(scope="session")
def ids_of():
    """Return a function that encodes text to token ids with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file("byte_bpe_50k.json")))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
