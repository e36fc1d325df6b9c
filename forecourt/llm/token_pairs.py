"""Encode text with two tokenizers and align their tokens by overlapping byte ranges."""

import os
import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from forecourt.llm.batches import to_binary_array, sizes_to_offsets, utf8_bytes

# SentencePiece represents a space with this character.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# A byte-level vocabulary maps these bytes to their Latin-1 characters, and all others to U+0100 onwards.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Per-phrase encoding is used only if each tokenizer gives these phrases the same ids separately and concatenated.
PROBE_PHRASES = (
    " It's",
    "   THE",
    " café's\tStraße,",
    " \n\n(2024:",
    " x2!)",
    " <s>",
    " 日本語 done.  ",
)


class Overlaps(NamedTuple):
    """The alignment ``group`` of every token (A's tokens first) and the token indices of each overlapping pair."""

    group: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def coalesce_intervals(a_sizes: np.ndarray, b_sizes: np.ndarray) -> Overlaps:
    """Align two tokenizations of the same bytes, given their token sizes in bytes.

    Tokens are sorted by start offset. A token starts a new group if all earlier tokens end at or before its start.
    Otherwise it starts inside the most recent token of the other sequence and adds exactly that one overlap.
    """
    a_offsets = sizes_to_offsets(a_sizes)
    b_offsets = sizes_to_offsets(b_sizes)
    starts = np.append(a_offsets[:-1], b_offsets[:-1])
    ends = np.append(a_offsets[1:], b_offsets[1:])
    is_b = np.arange(len(starts)) >= len(a_sizes)
    order = np.lexsort((is_b, starts))
    is_group_start = (
        starts[order] >= np.append(0, np.maximum.accumulate(ends[order]))[:-1]
    )
    group_ids = np.empty_like(order)
    group_ids[order] = np.cumsum(is_group_start) - 1
    latest_a = np.cumsum(~is_b[order]) - 1
    latest_b = np.cumsum(is_b[order]) - 1
    return Overlaps(group_ids, latest_a[~is_group_start], latest_b[~is_group_start])


@dataclass(frozen=True)
class Vocabularies:
    """A byte-level ``tokenizers`` definition (A) and a SentencePiece model (B), with their id-to-bytes tables."""

    a_definition: str
    b_model: bytes
    a_bytes: pa.Array
    b_bytes: pa.Array

    @classmethod
    def from_files(cls, a_file: str, b_file: str) -> "Vocabularies":
        """Load both files on the driver, so executors do not need access to them."""
        definition = Path(a_file).read_text(encoding="utf-8")
        model = Path(b_file).read_bytes()
        a_bytes = _bpe_vocab_bytes(Tokenizer.from_str(definition))
        b_bytes = _sentencepiece_vocab_bytes(SentencePieceProcessor(model_proto=model))
        return cls(
            definition,
            model,
            pa.array(a_bytes, pa.binary()),
            pa.array(b_bytes, pa.binary()),
        )

    @property
    def id_bits(self) -> int:
        return 16 if max(len(self.a_bytes), len(self.b_bytes)) <= 1 << 16 else 32

    def break_at_spaces(self) -> bool:
        """Return whether both tokenizers encode a phrase independently of its context.

        Phrases are split just before each space that follows a word.
        """
        if any(
            map(
                re.compile(rb"[!-~] |\xc3. ", re.S).search,
                self.a_bytes.to_pylist() + self.b_bytes.to_pylist(),
            )
        ):
            return False
        pair = TokenizerPair(self)
        per_phrase, joined = (
            pair.encode(pa.array(texts))
            for texts in (PROBE_PHRASES, ["".join(PROBE_PHRASES)])
        )
        return all(
            len(ids.values) and ids.flatten() == joined_ids.flatten()
            for ids, joined_ids in zip(per_phrase, joined)
        )


class TokenizerPair:
    """Tokenizers A and B, loaded for use within a single task."""

    def __init__(self, vocabularies: Vocabularies):
        # Disable parallelism: a task has one core, and each library thread retains memory for every tokenizer it runs.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._spellings = vocabularies.a_bytes, vocabularies.b_bytes
        self._a = Tokenizer.from_str(vocabularies.a_definition)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        if hasattr(self._a.model, "_resize_cache"):
            # Disable the word cache, which would outlive the tokenizer in the worker process.
            self._a.model._resize_cache(0)
        self._b = SentencePieceProcessor(model_proto=vocabularies.b_model)

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the token ids from A and B. Each text must start with a space.

        Both id lists are empty for a text that either tokenizer fails to round-trip byte for byte.
        """
        strings = texts.to_pylist()
        token_ids = (
            _to_list_array(
                encoding.ids
                for encoding in self._a.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ),
            _to_list_array(
                self._b.encode([text[1:] for text in strings], num_threads=1)
            ),
        )
        matches = [
            pc.equal(_ids_to_bytes(ids, vocab_bytes), texts.cast(pa.binary()))
            for ids, vocab_bytes in zip(token_ids, self._spellings)
        ]
        is_lossless = pc.and_(*matches).to_numpy(zero_copy_only=False)
        sizes = (ids.value_lengths().to_numpy() * is_lossless for ids in token_ids)
        a_ids, b_ids = (
            pa.ListArray.from_arrays(
                sizes_to_offsets(n), ids.filter(is_lossless).flatten()
            )
            for n, ids in zip(sizes, token_ids)
        )
        return a_ids, b_ids


def _to_list_array(lists: Iterable[list[int]]) -> pa.ListArray:
    lists = list(lists)
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return pa.ListArray.from_arrays(
        sizes_to_offsets(sizes), np.fromiter(chain.from_iterable(lists), np.int32)
    )


def _ids_to_bytes(ids: pa.ListArray, vocab_bytes: pa.Array) -> pa.Array:
    raw, offsets = utf8_bytes(vocab_bytes.take(ids.values))
    return to_binary_array(raw, offsets[ids.offsets.to_numpy()])


def _bpe_vocab_bytes(tokenizer: Tokenizer) -> list[bytes]:
    non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    byte_decoder = dict(enumerate(non_printable, start=0x100))
    id_to_token = {
        token_id: token.translate(byte_decoder)
        for token, token_id in tokenizer.get_vocab().items()
    }
    return [
        id_to_token.get(token_id, "").encode("latin-1", "replace")
        for token_id in range(max(id_to_token) + 1)
    ]


def _sentencepiece_vocab_bytes(model: SentencePieceProcessor) -> list[bytes]:
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    return [
        (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x[0-9A-F]{2}>", piece)
            else piece.replace(SPACE_MARK, " ").encode()
        )
        for piece in pieces
    ]
