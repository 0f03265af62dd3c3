import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Data directory with small tables containing nulls, duplicates, very long texts and colliding column names."""
    return corpus.write_corpus(
        tmp_path_factory.mktemp("odd"),
        corpus.make_edge_case_documents(),
        corpus.make_edge_case_benchmark(),
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return corpus.write_corpus(tmp_path_factory.mktemp("empty"), [], [])


@pytest.fixture(params=["odd_corpus", "medium_data", "empty_corpus"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)
