import random
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from forecourt.llm import bm25


def test_query_multiplies_only_a_subset_of_dense_posting_lists(monkeypatch):
    rng = random.Random(1)
    vocabulary = [f"word{n}" for n in range(2 * bm25.DENSE_LISTS)]
    term_sets = [
        set(rng.sample(vocabulary, 30)) for _ in range(bm25.QUERIES_PER_STEP + 50)
    ]
    bags = bm25.build_bags_of_words(pa.array(map(" ".join, term_sets)))
    index = bm25.InvertedIndex(
        bags,
        30,
        pd.Series(
            np.float32(1),
            bm25.HashedTerms(pa.array(vocabulary)).hashes.astype(np.int32),
        ),
    )
    matmul_spy = Mock(wraps=np.matmul)
    monkeypatch.setattr(np, "matmul", matmul_spy)
    # Every document has the average length and every IDF is 1, so the score equals the number of shared terms.
    for query_terms, scores in zip(term_sets, index.scores(bags), strict=True):
        assert scores == pytest.approx(
            [len(query_terms & doc_terms) for doc_terms in term_sets], rel=1e-5
        )
    assert (
        max(len(call.args[1]) for call in matmul_spy.call_args_list)
        <= bm25.DENSE_LISTS // 8
    )
