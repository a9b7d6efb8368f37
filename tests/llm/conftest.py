import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """A documents table from (doc_id, text) rows, with other columns whose names clash with results."""

    def make(rows):
        schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, copy int, kept string, score string, shard string"
        return spark.createDataFrame([(i, t, None, f"s{(i or 0) % 2}", None, 9, "x", "x", "x") for i, t in rows], schema)

    return make


ODD = [(None, None), (1, ""), (2, None), (3, " \t\n"), (4, "one"), (5, "one"), (6, "word " * 30_000), (7, "x" * 200_000), (None, "one"), (8, "é ñ 漢字")]


@pytest.fixture(scope="session")
def odd():
    """Nulls, empty and very long texts, and repeated ones."""
    return ODD
