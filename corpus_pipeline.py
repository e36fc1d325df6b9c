"""Pipeline that turns raw documents into packed training sequences: filter, deduplicate, redact and pack.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns, and
every stage accepts an empty DataFrame. Texts are processed in full, and extra columns may have any names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from forecourt.llm import line_chunks, packing, pii, repetition, simhash
from forecourt.llm.queries import WORD_TOKENIZER, read_documents, tokenizer_file
from forecourt.runtime import repartition_small_input, stage


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return repetition.filter_by_quality(repartition_small_input(docs, "doc_id"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks, then drop documents that this shortens below the minimum word count.

    The dropped documents are mostly remnants of near duplicates. Unchanged texts are kept, even if null or empty.
    """
    return _update_char_count(
        line_chunks.deduplicate_and_filter(
            docs, min_words=repetition.QualityRules.min_words
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Duplicate rows are also removed.

    Null and empty texts share a fingerprint, so only one of them is kept.
    """
    return simhash.remove_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. No rows are dropped, and null text stays null."""
    return _update_char_count(pii.default_model(spark).redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each segment with its token ids and position.

    Null or empty text yields only the separator token. Duplicate rows are packed separately.
    """
    return packing.pack_documents(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the text if the column exists. Rows with null text keep their current count."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )
