import pytest
from builders_text import DOCS


@pytest.fixture()
def docs(spark):
    """Makes documents from texts; ids count up, and one more column has a name that
    operators use themselves."""

    def make(*texts, sources=("a",)):
        rows = [(n, t, "en", sources[n % len(sources)], "own") for n, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCS)

    return make

