"""Helpers for processing Arrow text batches as flat NumPy arrays, for operators that run in Python workers."""

import gc
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from forecourt.llm.rows import TEXT_EXPR

# Intermediate arrays are tens of times larger than the input text, so texts are processed in slices of this size.
SLICE_BYTES = 1 << 20
SLICE_WORDS = 1 << 17


class Words(NamedTuple):
    """Flattened, dictionary-encoded words of several texts. The ``codes`` of text ``i`` start at ``offsets[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        return cls.coded(*split_words(texts))

    @classmethod
    def coded(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def in_slices(
        cls, texts: pa.Array, split: Callable[[pa.Array], "Words"]
    ) -> "Words":
        """Apply ``split`` slice by slice and merge the results, without materializing all words as strings."""
        parts = list(map(split, iter_text_slices([texts]))) or [split(texts)]
        merged = pa.concat_arrays(
            [part.vocabulary for part in parts]
        ).dictionary_encode()
        code_map = merged.indices.to_numpy()
        vocab_starts = sizes_to_offsets([len(part.vocabulary) for part in parts])
        codes = np.concatenate(
            [code_map[start + part.codes] for start, part in zip(vocab_starts, parts)]
        )
        return cls(
            merged.dictionary,
            codes,
            sizes_to_offsets(np.concatenate([np.diff(part.offsets) for part in parts])),
        )

    def spell(self, id_lists: pa.ListArray) -> pa.ListArray:
        """Given one int32 list per vocabulary entry, concatenate the lists of each text's words."""
        word_offsets = np.zeros(len(self.codes) + 1, np.int32)
        np.cumsum(id_lists.value_lengths().to_numpy()[self.codes], out=word_offsets[1:])
        values = np.empty(word_offsets[-1], np.int32)
        for start in range(0, len(self.codes), SLICE_WORDS):
            chunk = (
                id_lists.take(self.codes[start : start + SLICE_WORDS])
                .flatten()
                .to_numpy()
            )
            values[word_offsets[start] :][: len(chunk)] = chunk
        return pa.ListArray.from_arrays(word_offsets[self.offsets], values)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF. It is called per slice and never receives nulls."""

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Python workers are reused, so free any models left over from earlier tasks.
        gc.collect()
        yield from map(func, iter_text_slices(batches, slice_bytes))

    return arrow_udf(compute_slices, return_type)(expr(TEXT_EXPR))


def iter_text_slices(
    batches: Iterable[pa.Array], limit: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of about ``limit`` bytes each, without splitting any text."""
    for texts in batches:
        yield from (
            texts[chunk]
            for chunk in slice_by_size(pc.binary_length(texts).to_numpy(), limit)
        )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size, excluding the last item, stays within ``limit``."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened non-empty words and the offset of each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(non_empty),
        sizes_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing punctuation."""
    return pc.utf8_trim(
        pc.utf8_lower(words), "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡«»¿‘’“”„…"
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute an unsigned 64-bit hash of each string that is stable across processes."""
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, with the total size as the last element."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment."""
    return np.diff(sizes_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offset of each string."""
    raw = strings.cast(pa.large_binary())
    _, offsets, data = raw.buffers()
    offsets = np.frombuffer(offsets, np.int64)[raw.offset : raw.offset + len(raw) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each segment of ``values``."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
