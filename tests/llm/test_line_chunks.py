import random
from collections import Counter

import xxhash

from forecourt.llm import queries
from forecourt.llm.line_chunks import (
    ChunkingConfig,
    remove_duplicate_chunks,
    deduplicate_and_filter,
)
from tests.llm.corpus import collect_sorted_by_id, make_documents, random_prose


def chunk_spans(lines: tuple[str, ...]) -> list[tuple[int, int]]:
    hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in lines]
    rolling_hashes = [
        ((a << 1 ^ b) + 2**63) % 2**64 for a, b in zip(hashes, hashes[1:])
    ]
    boundaries = [
        i + 2
        for i in range(len(rolling_hashes) - 2)
        if rolling_hashes[i] < rolling_hashes[i + 1]
        and (not i or rolling_hashes[i] < rolling_hashes[i - 1])
    ]
    spans = zip([0, *boundaries], [*boundaries, len(lines)])
    return [
        (start, end)
        for start, end in spans
        if sum(bool(line.encode().split()) for line in lines[start:end]) > 1
    ]


def brute_force(texts: list[str]) -> list[str]:
    """Find duplicate chunks by exact content, then scan every line offset in order and remove all but the first occurrence."""
    doc_lines = [tuple(text.split("\n")) for text in texts]
    chunk_counts = Counter(
        lines[start:end] for lines in doc_lines for start, end in chunk_spans(lines)
    )
    duplicate_lengths = {
        len(chunk) for chunk, count in chunk_counts.items() if count > 1
    }
    seen, deduplicated = set(), []
    for lines in doc_lines:
        candidate_spans = [
            (start, start + n)
            for n in duplicate_lengths
            for start in range(len(lines) - n + 1)
        ]
        removed_lines = set()
        for start, end in sorted({*chunk_spans(lines), *candidate_spans}):
            if lines[start:end] in seen:
                removed_lines.update(range(start, end))
            elif chunk_counts[lines[start:end]] > 1:
                seen.add(lines[start:end])
        deduplicated.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_lines)
        )
    return deduplicated


def test_deduplicated_lines_match_brute_force(spark, corpus_dir, corpus_texts):
    rows = collect_sorted_by_id(queries.deduplicated_lines(spark, corpus_dir))
    assert [row.text or "" for row in rows] == brute_force(
        [corpus_texts[doc_id] for doc_id in sorted(corpus_texts)]
    )
    assert 0 < sum(row.n_removed_lines > 0 for row in rows) < len(rows) / 3


def test_removes_frequent_block_at_any_offset(spark, any_size):
    block = random_prose(0, 240, 6)
    rng = random.Random(1)
    texts = [
        f"{random_prose(n, 5 * n, 5)}\n{block}\n{random_prose(100 + n, 20, 5)}"
        for n in range(1, 25)
    ]
    texts += ["\n".join(rng.choices(["a", "b", "", " "], k=20_000))]
    rows = collect_sorted_by_id(remove_duplicate_chunks(make_documents(spark, texts)))
    assert [row.text for row in rows] == brute_force(texts)
    assert rows[0].text == texts[0]
    for n, row in enumerate(rows[1:-1], 2):
        assert len(row.removed_lines) >= 30 and set(row.removed_lines) <= set(
            range(n, n + 40)
        )


def test_keeps_only_first_occurrence_of_short_block_despite_differing_boundaries(
    spark, any_size
):
    blocks = ["Share this\nPrint this", "Sign in\n\nAll rights reserved"]
    unique_parts = [
        (random_prose(n, 30, 5), random_prose(500 + n, 30, 5)) for n in range(120)
    ]
    texts = [
        f"{before}\n{blocks[n % 2]}\n{after}"
        for n, (before, after) in enumerate(unique_parts)
    ]
    # These texts match only a block's prefix, and the last two end before the full block could fit.
    partial_matches = [
        f"{random_prose(900 + n, 20, 5)}\nSign in\n{suffix}"
        for n, suffix in enumerate(["\n\nx", "\n\ny", "", ""])
    ]
    rows = collect_sorted_by_id(
        remove_duplicate_chunks(make_documents(spark, texts + partial_matches))
    )
    assert [row.text for row in rows] == texts[:2] + [
        "\n".join(parts) for parts in unique_parts[2:]
    ] + partial_matches


def test_removes_long_chunk_when_adjacent_lines_shift_boundaries(spark, any_size):
    block = "\n".join(["- - -"] * 12)
    unique_parts = [
        (random_prose(n, 30, 5), random_prose(500 + n, 30, 5)) for n in range(20)
    ]
    texts = [
        block,
        block,
        *(f"{before}\n{block}\n{after}" for before, after in unique_parts),
    ]
    rows = collect_sorted_by_id(remove_duplicate_chunks(make_documents(spark, texts)))
    assert [row.text for row in rows] == [block, "", *map("\n".join, unique_parts)]


def test_overlapping_long_chunks_match_brute_force(spark):
    rng = random.Random(2)
    texts = ["\n".join("a" * n) for n in (100, 13, 13, 32, 32)]
    texts += ["\n".join(rng.choices("abc", [30, 1, 1], k=300)) for _ in range(20)]
    assert [
        row.text
        for row in collect_sorted_by_id(
            remove_duplicate_chunks(make_documents(spark, texts))
        )
    ] == brute_force(texts)


def test_finds_very_long_chunk_in_document_of_identical_lines(spark):
    texts = ["\n".join("a" * n) for n in (20_000, 20_000, 50_000)]
    assert [
        row.text
        for row in collect_sorted_by_id(
            remove_duplicate_chunks(make_documents(spark, texts))
        )
    ] == [texts[0], "", ""]


def test_removes_all_lines_of_very_long_duplicate_document(spark):
    text = "\n".join(map(str, range(150_000)))
    assert [
        row.text
        for row in collect_sorted_by_id(
            remove_duplicate_chunks(make_documents(spark, [text, text]))
        )
    ] == [text, ""]


def test_text_column_is_shuffled_once(spark, corpus_dir):
    result_df = remove_duplicate_chunks(queries.read_documents(spark, corpus_dir))
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert (
        sum("FileScan" in line and "text#" in line for line in plan.splitlines()) == 1
    )


def test_hash_collisions_do_not_remove_distinct_chunks(spark):
    class ConstantHashConfig(ChunkingConfig):
        def chunks(self) -> str:
            return f"transform({super().chunks()}, chunk -> named_struct('span', chunk.span, 'hash', 0L))"

    rows = collect_sorted_by_id(
        remove_duplicate_chunks(
            make_documents(spark, ["a\nb", "c\nd", "a\nb", "a\nB"]),
            ConstantHashConfig(),
        )
    )
    assert [row.text for row in rows] == ["a\nb", "c\nd", "", "a\nB"]


def test_keeps_long_single_lines_and_applies_min_words_only_to_modified_documents(
    spark,
):
    line = random_prose(1, 200)
    block = "Share this\nPrint this"
    texts = [
        line,
        line,
        block,
        block,
        f"{block}\none two",
        f"{block}\none two three",
        "short",
    ]
    rows = collect_sorted_by_id(
        deduplicate_and_filter(make_documents(spark, texts), min_words=3)
    )
    assert [row.text for row in rows] == [line, line, block, "one two three", "short"]


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    passage = random_prose(1, 51)
    texts = [passage, passage, passage, f"Home\n{passage}", "Home", None, ""]
    docs_df = make_documents(
        spark,
        texts,
        [1, 1, None, 2, 3, 4, 5],
        doc="d",
        lines="l",
        spans="s",
        removed_lines="r",
    )
    deduplicated_df = deduplicate_and_filter(docs_df, ChunkingConfig(passage_words=50))
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (1, passage),
        (1, passage),
        (2, "Home"),
        (3, "Home"),
        (4, None),
        (5, ""),
    ]
    assert list(map(tuple, collect_sorted_by_id(deduplicated_df))) == [
        (*row, "d", "l", "s", "r") for row in expected
    ]
    assert remove_duplicate_chunks(make_documents(spark, [])).collect() == []
