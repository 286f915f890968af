import pytest

from bookroute.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("local[*]", shuffle_partitions=4, app="bookroute-llm-tests",
                         extra={"spark.sql.adaptive.enabled": "true"})


@pytest.fixture
def docs_of(spark):
    """A documents table of the given texts, with doc_ids from 0 or as given."""
    def make(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        rows = [(i, t, "en", "web", len(t or "")) for i, t in zip(ids, texts, strict=True)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    return make
