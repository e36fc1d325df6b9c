"""Small test corpora and helpers. All texts here are synthetic."""

import random
import string
import zlib

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = ("ka", "lo", "mi", "ner", "os", "pu", "ri", "sta", "te", "vün", "zé")

ODD_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "word",
    "Two words",
    "Two words",
    "\n\nblank\n\nblank\n\n",
    "It's 2024: they'll say ÉTÉ, Straße and İstanbul...  K\x1c\x85end ",
    "日本語のテキスト 😀😀 é \u0301x\x00y \ufeff",
    "<|endoftext|> #*$%&|<> !!! 'S ''s",
]


def random_prose(seed: int, n_words: int, words_per_line: int = 0) -> str:
    """Generate sentences of random words, on a single line unless ``words_per_line`` is set."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        + rng.choice(("", "", "", "", ",", "."))
        for _ in range(n_words)
    ]
    width = words_per_line or max(n_words, 1)
    return "\n".join(" ".join(words[i : i + width]) for i in range(0, n_words, width))


def make_documents(spark, texts, ids=None, /, **extra_columns):
    """Create a documents DataFrame with constant ``extra_columns``. IDs start at 0 unless ``ids`` is given."""
    ids = range(len(texts)) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    constant_columns = {
        name: pa.repeat(value, len(texts)) for name, value in extra_columns.items()
    }
    return spark.createDataFrame(pa.table(columns | constant_columns))


def collect_sorted_by_id(df) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def split_words(text: str) -> list[str]:
    return [word.decode() for word in text.encode().split()]


def normalize_word(word: str) -> str:
    return "".join(char.lower()[0] for char in word).strip(
        f"{string.punctuation}¡«»¿‘’“”„…"
    )


def training_labels(data_dir: str, column: str) -> dict[int, int]:
    """Return labels keyed by document ID, excluding the holdout set."""
    rows = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    return {
        row["doc_id"]: row[column]
        for row in rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 != 1
    }
