"""Small corpora that the tests build; all texts are made up."""

from __future__ import annotations

import pytest
from odd_rows import ODD


@pytest.fixture(scope="session")
def corpus(spark):
    """Builds a documents table from (doc_id, text[, lang[, source]]) rows, with columns that operators use inside."""

    def build(rows):
        full = [(*r, *("en", "a")[len(r) - 2 :]) if len(r) < 4 else r for r in rows]
        named = [(*r, 1, "x", "y", 2.5) for r in full]
        kinds = "doc_id long, text string, lang string, source string, n_words int, k0 string, stratum string, shard double"
        return spark.createDataFrame(named, kinds)

    return build


@pytest.fixture(scope="session")
def odd_corpus(corpus):
    return corpus(ODD)
