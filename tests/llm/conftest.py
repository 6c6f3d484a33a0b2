"""Shared fixtures for corpus directories and the subword vocabulary."""

import pytest

from armslength.llm import corpus
from armslength.llm.vocabularies import load_vocabulary
from tests.llm import corpora


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory):
    return corpora.write_corpus(
        tmp_path_factory.mktemp("planted"), **corpora.make_synthetic_corpus()
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return corpora.write_corpus(tmp_path_factory.mktemp("nothing"))


@pytest.fixture(scope="session")
def pieces():
    return load_vocabulary(corpus.PIECE_VOCABULARY)
