import pytest


@pytest.fixture
def texts(spark):
    """Build a documents table from texts, with columns that could clash with an operator's own."""

    def build(rows):
        rows = [(i, t, "en", f"s{i % 3}" if i % 4 else None, i, "x") for i, t in enumerate(rows)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long, id string")

    return build
