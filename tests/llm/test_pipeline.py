from collections import Counter

import corpus_pipeline
from forecourt.llm import licenses, line_chunks, winnowing
from forecourt.llm.queries import read_documents
from forecourt.runtime import stage
from tests.llm.corpus import make_documents, random_prose


def test_each_stage_processes_previous_stage_output(spark):
    passage = random_prose(0, 60, 30)
    long_text = random_prose(1, 6000, 3)
    texts = {
        1: f"{random_prose(2, 80)}\n{passage}",
        2: f"{passage}\n{random_prose(3, 80)}",
        3: long_text,
        4: long_text.replace("\n", " ") + " more",
        # Synthetic email address.
        5: f"{random_prose(4, 70)} ann@example.com",
        6: "buy now " * 100,
        7: None,
        8: passage,
        9: passage,
        10: f"{passage}\nOnly this stub is left.",
    }
    docs = make_documents(
        spark,
        [*texts.values(), texts[5]],
        [*texts, 5],
        n_chars=0,
        kept="k",
        spans="s",
        doc="d",
    )
    columns, ids_by_stage = docs.columns, []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, docs, ""))
        assert docs.columns == columns
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_by_stage == [
        [1, 2, 3, 4, 5, 5, 8, 9, 10],
        [1, 2, 3, 4, 5, 5],
        [1, 2, 3, 5],
        [1, 2, 3, 5],
    ]
    expected = {
        1: texts[1],
        2: random_prose(3, 80),
        3: long_text,
        5: f"{random_prose(4, 70)} [EMAIL]",
    }
    assert {row.doc_id: (row.text, row.n_chars) for row in docs.collect()} == {
        doc_id: (text, len(text)) for doc_id, text in expected.items()
    }
    assert {
        piece.doc_id
        for piece in corpus_pipeline.pack_sequences(spark, docs, "").collect()
    } == set(expected)


def test_pipeline_packs_most_sample_documents(spark, corpus_dir, corpus_texts):
    pieces = corpus_pipeline.run(spark, corpus_dir).collect()
    sequence_lengths = Counter()
    for piece in pieces:
        sequence_lengths[piece.sequence_id] += piece.length
    assert set(sorted(sequence_lengths.values())[1:]) == {2048}
    assert 0.6 < len({piece.doc_id for piece in pieces}) / len(corpus_texts) < 0.9


def test_empty_input_produces_empty_output(spark, corpus_dir, tmp_path):
    read_documents(spark, corpus_dir).limit(0).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_sql_operators_avoid_python_udfs_and_cross_joins(spark, corpus_dir, pii_model):
    docs = read_documents(spark, corpus_dir)
    for operator in (
        licenses.scan_licenses,
        pii_model.redact,
        winnowing.fingerprint,
        line_chunks.remove_duplicate_chunks,
    ):
        plan = operator(docs)._jdf.queryExecution().executedPlan().toString()
        assert not any(
            node in plan
            for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
        )
