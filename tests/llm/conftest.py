import pytest

DOCS = "doc_id long, text string, lang string, n_words long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents of given texts with ids from 0; the extra n_words column clashes with computed names."""
    def make(texts):
        return spark.createDataFrame([(i, t, "en", -1) for i, t in enumerate(texts)], DOCS).repartition(3)

    return make
