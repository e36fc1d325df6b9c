import random

import pytest
import xxhash

from forecourt.llm import queries
from forecourt.llm.hamming_trie import find_spanning_edges
from forecourt.llm.simhash import remove_near_duplicates, find_near_duplicates
from tests.llm.corpus import collect_sorted_by_id, make_documents, random_prose


def simhash(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def min_id_per_component(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def close_pairs(values: dict, budget: int):
    return (
        (a, b)
        for a in values
        for b in values
        if a < b and ((values[a] ^ values[b]) % 2**64).bit_count() <= budget
    )


def test_query_matches_all_pairs_comparison(spark, corpus_dir, corpus_texts):
    fingerprints = {doc_id: simhash(text) for doc_id, text in corpus_texts.items()}
    component_ids = min_id_per_component(fingerprints, close_pairs(fingerprints, 3))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert (
        list(
            map(
                tuple,
                collect_sorted_by_id(queries.near_duplicate_groups(spark, corpus_dir)),
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "budget, keys_per_task", [(3, 100_000), (3, 60), (1, 100_000), (6, 100_000), (0, 2)]
)
def test_trie_join_preserves_connected_components(spark, budget, keys_per_task):
    rng = random.Random(budget)
    centres = [0, -1, -(2**63), *(rng.getrandbits(64) - 2**63 for _ in range(60))]
    fingerprints = set(centres)
    for centre in [centres[-1]] * 300 + centres * 8:
        flipped = centre ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, 7))
        )
        fingerprints.add((flipped + 2**63) % 2**64 - 2**63)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint BIGINT"
    )
    edges = find_spanning_edges(fingerprints_df, budget, keys_per_task).collect()
    assert min_id_per_component(fingerprints, edges) == min_id_per_component(
        fingerprints, close_pairs({v: v for v in fingerprints}, budget)
    )


def test_dense_component_yields_spanning_edges_instead_of_all_pairs(spark):
    edges = find_spanning_edges(spark.range(4096).toDF("fingerprint"), 3).collect()
    assert len(edges) < 4 * 4096
    assert set(min_id_per_component(range(4096), edges).values()) == {0}


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    long_text = random_prose(1, 200_000)
    short_text = random_prose(2, 80)
    texts = [
        long_text,
        long_text + " more",
        short_text,
        short_text,
        short_text.upper().replace("Ü", "ü").replace("É", "é"),
        None,
        " ",
        "no id",
    ]
    docs = make_documents(
        spark,
        texts,
        [2, 1, 3, 3, None, 4, 5, None],
        fingerprint="f",
        doc="d",
        copy="c",
        component="k",
    )
    actual = [
        (row.doc_id, row.component_id) for row in find_near_duplicates(docs).collect()
    ]
    expected = [(1, 1), (2, 1), (3, 3), (3, 3), (4, 4), (5, 4), (None, 3), (None, None)]
    assert sorted(actual, key=str) == expected
    deduplicated = collect_sorted_by_id(remove_near_duplicates(docs))
    assert [(row.doc_id, *row[2:]) for row in deduplicated] == [
        (doc_id, "f", "d", "c", "k") for doc_id in (1, 3, 4, None)
    ]


def test_deduplicates_heavily_skewed_input(spark, any_size):
    hot_text = random_prose(1, 60)
    other_text = random_prose(2, 60)
    docs = make_documents(
        spark,
        [hot_text] * 600 + [other_text] * 301 + [random_prose(3, 60)],
        [7] * 600 + [9] * 300 + [8, 10],
    )
    assert list(map(tuple, collect_sorted_by_id(remove_near_duplicates(docs)))) == [
        (7, hot_text),
        (8, other_text),
        (10, random_prose(3, 60)),
    ]


def test_empty_input_has_no_duplicate_groups(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []
