"""Shared document and vocabulary fixtures for the corpus operator tests."""

import os
from collections.abc import Callable
from functools import cache

import pytest
from tokenizers import Tokenizer

from tests.llm.samples import Document, make_edge_case_documents


@pytest.fixture(params=["awkward", "none"])
def documents(request) -> list[Document]:
    """Parametrise a test over the edge-case documents and an empty corpus."""
    return make_edge_case_documents() if request.param == "awkward" else []


@pytest.fixture(scope="session")
def library_ids() -> Callable[[str, str | None], list[int]]:
    """Return a reference encoder that maps a vocabulary name and a full text to token IDs using ``tokenizers``."""
    load_tokenizer = cache(
        lambda name: Tokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], name)
        )
    )
    return (
        lambda name, text: load_tokenizer(name)
        .encode(text or "", add_special_tokens=False)
        .ids
    )
