"""Filter a large table down to the rows a batch needs, at scan time and before any shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, get, lit, shiftright

from forecourt.functions.sql import name
from forecourt.operators.lookup import key_hash_sql
from forecourt.runtime import can_broadcast, coalesce_if_tiny, stage_observed

MAX_FILTER_BYTES_KEY = "spark.forecourt.maxFilterBytes"
DEFAULT_MAX_FILTER_BYTES = 64 << 20
BITS_SET_PER_KEY = 6
# With more keys per 64-bit word, most non-matching rows would pass as false positives.
MAX_KEYS_PER_WORD = 24
WORDS_PER_PAGE = 4096
MAX_RANGES = 128
# Ranges are built from at most 2**CELL_BITS + 1 buckets.
CELL_BITS = 14


class BloomFilter:
    """A blocked Bloom filter (Putze, Sanders and Singler, 2007) on ``keys``, built and probed in Spark SQL.

    Each key sets six bits in one of ``n_words`` 64-bit words, so a probe is one array access. The false positive
    rate is about 1 in 20,000 at one key per word, and 1 in 25 at eight keys per word.
    """

    def __init__(self, keys: DataFrame, n_words: int):
        self._key = keys.columns
        self._word = expr(
            f"int(shiftrightunsigned(_key_hash, {6 * BITS_SET_PER_KEY}) % {n_words})"
        )
        self._bits = expr(
            " | ".join(
                f"shiftleft(1L, int(_key_hash >> {6 * n} & 63))"
                for n in range(BITS_SET_PER_KEY)
            )
        )
        pages = (
            self._hashed(keys)
            .select(self._word.alias("word"), self._bits.alias("bits"))
            .union(keys.sparkSession.range(n_words).selectExpr("int(id)", "0L"))
            .groupBy("word")
            .agg(expr("bit_or(bits) AS bits"))
            .groupBy(expr(f"word DIV {WORDS_PER_PAGE} AS page"))
            .agg(expr("sort_array(collect_list(struct(word, bits))).bits AS words"))
        )
        self._words = pages.selectExpr(
            "flatten(sort_array(collect_list(struct(page, words))).words)"
        )

    def sieve(self, table: DataFrame) -> DataFrame:
        """Return all rows of ``table`` with a matching key, plus some false positives."""
        word = get(self._words.scalar(), self._word)
        return (
            self._hashed(table)
            .filter(word.bitwiseAND(self._bits) == self._bits)
            .drop("_key_hash")
        )

    def _hashed(self, df: DataFrame) -> DataFrame:
        # explode() stops the optimizer from inlining the hash into the filter and recomputing it for every bit.
        return df.withColumn(
            "_key_hash", expr(f"explode(array({key_hash_sql(self._key)}))")
        )


class KeyFilter:
    """A filter on the ``key`` values of a ``batch``, compact enough to fit in each task's memory.

    Key sets measured to be small are broadcast. Larger ones use a Bloom filter capped at
    ``spark.forecourt.maxFilterBytes``, with up to three keys per byte. Beyond that, only the semi join is used.
    """

    def __init__(self, batch: DataFrame, key: Sequence[str]):
        self.key = list(key)
        self.keys = batch.select(*key)
        self._bloom = None
        if not can_broadcast(self.keys):
            self.keys, metrics = stage_observed(self.keys.distinct(), n_keys="count(*)")
            max_words = (
                int(
                    batch.sparkSession.conf.get(
                        MAX_FILTER_BYTES_KEY, str(DEFAULT_MAX_FILTER_BYTES)
                    )
                )
                // 8
            )
            n_keys = max(metrics["n_keys"], 1)
            if n_keys <= MAX_KEYS_PER_WORD * max_words:
                self._bloom = BloomFilter(self.keys, min(n_keys, max_words))
        self.are_few = can_broadcast(self.keys)

    def sieve(self, table: DataFrame) -> DataFrame:
        """Prefilter ``table`` to candidate rows without a shuffle; exact if the keys are broadcast (``are_few``)."""
        if self.are_few:
            return table.join(broadcast(self.keys), self.key, "left_semi").select(
                *map(name, table.columns)
            )
        return self._bloom.sieve(table) if self._bloom else table

    def rows_of(self, table: DataFrame) -> DataFrame:
        """Return exactly the rows with a matching key. Null keys never match."""
        if self.are_few:
            return self.sieve(table)
        return (
            self.sieve(table)
            .join(self.keys, self.key, "left_semi")
            .select(*map(name, table.columns))
        )


def build_range_predicate(
    keys: DataFrame, column: str, lowest: int, highest: int
) -> Column:
    """Build a predicate covering all values of the integer ``column`` in ``keys``, from ``lowest`` to ``highest``.

    It combines at most ``MAX_RANGES`` ranges, split at the widest gaps. Unlike a join, it can be pushed down to a
    Parquet scan to skip row groups and pages using their min/max statistics.
    """
    bucket = shiftright(column, max((highest - lowest).bit_length() - CELL_BITS, 0))
    bucket_bounds = sorted(
        row[1:]
        for row in coalesce_if_tiny(keys)
        .groupBy(bucket)
        .agg(F.min(column), F.max(column))
        .collect()
    )
    if not bucket_bounds:
        return lit(False)
    indices_by_gap = sorted(
        range(1, len(bucket_bounds)),
        key=lambda i: bucket_bounds[i - 1][1] - bucket_bounds[i][0],
    )
    start_indices = sorted([0, *indices_by_gap[: MAX_RANGES - 1]])
    ranges = (
        (bucket_bounds[start][0], bucket_bounds[stop - 1][1])
        for start, stop in zip(start_indices, [*start_indices[1:], len(bucket_bounds)])
    )
    return expr(
        " OR ".join(
            f"{name(column)} >= {low}L AND {name(column)} <= {high}L"
            for low, high in ranges
        )
    )
