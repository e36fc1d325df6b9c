"""Fixtures for the corpus operators."""

import pyarrow.parquet as pq
import pytest

from forecourt.llm import pii
from tests.llm.corpus import ODD_TEXTS
from tests.support import write_rows


@pytest.fixture(scope="session")
def corpus_dir(sample_root, tmp_path_factory) -> str:
    """Return a directory containing the sample documents and labels, plus edge-case documents."""
    output_dir = tmp_path_factory.mktemp("corpus")
    sample = pq.read_table(sample_root / "sf0.001" / "documents.parquet")
    edge_case_rows = [
        {"doc_id": 10_000 + i, "text": text} for i, text in enumerate(ODD_TEXTS)
    ]
    write_rows(
        output_dir / "documents.parquet",
        sample.to_pylist() + edge_case_rows,
        sample.schema,
    )
    pq.write_table(
        pq.read_table(sample_root / "sf0.001" / "labels.parquet"),
        output_dir / "labels.parquet",
    )
    return str(output_dir)


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir) -> dict[int, str]:
    """Return the texts in ``corpus_dir`` keyed by document ID, replacing nulls with empty strings."""
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def pii_model(spark) -> pii.PiiModel:
    return pii.default_model(spark)
