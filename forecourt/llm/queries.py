"""Predefined queries that apply each corpus operator to the ``documents`` table in a data directory."""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, sha2, size

from forecourt.functions.sql import sql_literals
from forecourt.llm import (
    best_fit,
    licenses,
    line_chunks,
    packing,
    pii,
    quality,
    repetition,
    simhash,
    toxicity,
)
from forecourt.llm.alignment import COUNT_COLUMNS, Aligner
from forecourt.llm.byte_bpe import ByteBpe
from forecourt.llm.pii_candidates import KINDS, VALIDATED_GENERATORS
from forecourt.runtime import repartition_small_input

# Hold out a third of the labels from training to evaluate accuracy.
HELD_OUT = "coalesce(crc32(CAST(doc_id AS STRING)) % 3 = 1, false)"
TOXIC_FROM, GOOD_FROM = 0.7, 0.5
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(tokenizer_dir, filename)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split."""
    docs = _read_texts(spark, data_dir)
    return _select_predictions(
        toxicity.fit(docs, _read_training_labels(spark, data_dir)).score(docs),
        TOXIC_FROM,
        "margin",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mention positions and the licenses detected from names and notices."""
    return licenses.scan_licenses(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(mentions) AS BIGINT) AS n_base",
        "CAST(array_min(mentions.word) AS BIGINT) AS first_word",
        "CAST(array_max(mentions.word) AS BIGINT) AS last_word",
        "array_join(sort_array(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicates(_read_texts(spark, data_dir))
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's validated PII spans, plus all spans as ``kind:start:end``."""

    def serialize_spans_sql(spans: str) -> str:
        kind_index = f"array_position(array({sql_literals(KINDS)}), s.kind)"
        sortable_spans = (
            f"transform({spans}, s -> struct({kind_index}, s.start, s.end, s.kind))"
        )
        return f"array_join(transform(sort_array({sortable_spans}), s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    spans_df = pii.default_model(spark).find(_read_texts(spark, data_dir))
    return spans_df.selectExpr(
        "doc_id", "spans", "filter(spans, s -> s.validated) AS validated"
    ).selectExpr(
        "doc_id",
        *(
            f"CAST(size(filter(validated, s -> s.kind = '{g.kind}')) AS BIGINT) AS n_{g.kind}"
            for g in VALIDATED_GENERATORS
        ),
        f"sha2({serialize_spans_sql('validated')}, 256) AS base_sha256",
        f"{serialize_spans_sql('spans')} AS spans",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""

    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in id_lists
            ],
            pa.string(),
        )

    tokenizer = ByteBpe.from_file(tokenizer_file(BYTE_RANKS, tokenizer_dir))
    return tokenizer.encode(_read_texts(spark, data_dir)).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        arrow_udf(hash_token_ids, "STRING")("ids").alias("ids_sha256"),
        sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces_df = packing.pack_documents(
        _read_texts(spark, data_dir), tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    )
    return pieces_df.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, whether it is too short or repetitive, and whether it passes all rules."""
    return repetition.evaluate_quality_rules(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('too_short', 'repeated_words')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using the high-quality documents in the training split as positives."""
    trusted_df = _read_training_labels(spark, data_dir).filter("quality = 1")
    return _select_predictions(
        quality.score_corpus(_read_texts(spark, data_dir), trusted_df), GOOD_FROM
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen line chunks from each document and report which lines were removed."""
    return line_chunks.remove_duplicate_chunks(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "text",
        "CAST(size(removed_lines) AS BIGINT) AS n_removed_lines",
        "array_join(CAST(removed_lines AS ARRAY<STRING>), ',') AS removed_lines",
    )


def best_fit_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position under best-fit packing, with a checksum of its token ids."""
    pieces_df = best_fit.split_documents(
        _read_texts(spark, data_dir), tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    )
    return best_fit.assign_sequences(
        pieces_df.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32")
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizations of each document and return counts, link frequency statistics and a digest of the groups."""
    aligner = Aligner(
        tokenizer_file(BYTE_TOKENIZER, tokenizer_dir),
        tokenizer_file(PIECE_MODEL, tokenizer_dir),
    )
    digest_expr = "IF(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256"
    aligned_df = aligner.align(_read_texts(spark, data_dir)).selectExpr(
        "doc_id", *COUNT_COLUMNS, digest_expr, "links"
    )
    return aligner.weigh(aligned_df).select(
        "doc_id", *COUNT_COLUMNS, "n_best", "count_sum", "groups_sha256"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        read_documents(spark, data_dir).select("doc_id", "text"), "doc_id"
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet").filter(f"NOT {HELD_OUT}")


def _select_predictions(
    scored_df: DataFrame, threshold: float, *extra_columns: str
) -> DataFrame:
    prediction_expr = f"CAST(score >= {threshold}D AS INT) AS predicted"
    return scored_df.selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "score", prediction_expr, *extra_columns
    )
