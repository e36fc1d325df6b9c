"""Encode texts to token ids with a ``tokenizers`` definition, encoding each distinct word once per batch."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from forecourt.llm.batches import Words, sizes_to_offsets, iter_text_slices

TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Lowercase Latin-1 letters, which normalization leaves unchanged.
LETTERS = "a-zß-öø-ÿ"
# ASCII punctuation at the end of a word, excluding the apostrophe because it may start a contraction.
TRAILING_PUNCTUATION_PATTERN = rf"([{LETTERS}])([!-&(-/:-@\[-`{{-~]+)$"
# Per-word encoding is used only if it produces the same ids as full-text encoding for this text.
PROBE_TEXT = "It's  THE café's Straße,\tthey'll say...\n(Été 2024: naïve x2!) <a b> Zürich?! 日本語 done.  "
# Limit the input size per call, because the library has a high memory overhead per returned token.
BYTES_PER_CALL = 1 << 16


class WordTokenizer:
    """Encodes texts without special tokens. Special-token strings in the input are treated as regular text.

    A lowercasing BPE with an end-of-word suffix encodes words independently of context, so it can run per word.
    Any other tokenizer falls back to full-text encoding, which is several times slower.
    """

    def __init__(self, definition: str):
        # Disable parallelism: a task has one core, and each library thread retains memory for every tokenizer it runs.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._whole = Tokenizer.from_str(definition)
        self._whole.encode_special_tokens = True
        self._whole.no_truncation()
        self._whole.no_padding()
        if hasattr(self._whole.model, "_resize_cache"):
            # Disable the word cache: it would outlive the tokenizer in the worker, and words are already deduplicated.
            self._whole.model._resize_cache(0)
        self._plain = Tokenizer(self._whole.model)
        self._plain.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.WhitespaceSplit(),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        suffix = getattr(self._whole.model, "end_of_word_suffix", None)
        self._word_ends = [
            token_id
            for token, token_id in self._whole.get_vocab().items()
            if suffix and token.endswith(suffix)
        ]
        probe = pa.array([PROBE_TEXT])
        self.by_word = bool(self._word_ends) and self._word_by_word(
            probe
        ) == _tokenize_texts(self._whole, probe)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return (
            self._word_by_word(texts)
            if self.by_word
            else _tokenize_texts(self._whole, texts)
        )

    def _word_by_word(self, texts: pa.Array) -> pa.ListArray:
        raw_words = Words.in_slices(
            texts, lambda text_slice: Words.of(pc.ascii_lower(text_slice))
        )
        words = Words.of(
            pc.replace_substring_regex(
                raw_words.vocabulary, TRAILING_PUNCTUATION_PATTERN, r"\1 \2"
            )
        )
        is_alphabetic = pc.match_substring_regex(
            words.vocabulary, f"^[{LETTERS}]+$"
        ).to_numpy(zero_copy_only=False)
        ids = pa.concat_arrays(
            [
                self._encode_plain(words.vocabulary.filter(is_alphabetic)),
                _tokenize_texts(self._whole, words.vocabulary.filter(~is_alphabetic)),
            ]
        )
        indices = (
            np.where(
                is_alphabetic,
                np.cumsum(is_alphabetic),
                is_alphabetic.sum() + np.cumsum(~is_alphabetic),
            )
            - 1
        )
        return raw_words.spell(words.spell(ids.take(indices)))

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode letter-only words without normalization, 100 per line, then split the ids at end-of-word tokens."""
        lines = pa.ListArray.from_arrays(
            np.append(np.arange(0, len(words), 100), len(words)), words
        )
        ids = _tokenize_texts(
            self._plain, pc.binary_join(lines, pa.scalar(" ", words.type))
        ).flatten()
        return pa.ListArray.from_arrays(
            np.append(0, np.flatnonzero(np.isin(ids, self._word_ends)) + 1), ids
        )


def _tokenize_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    chunks = []
    for text_slice in iter_text_slices([texts], BYTES_PER_CALL):
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                text_slice.to_pylist(), add_special_tokens=False
            )
        ]
        flat_ids = np.fromiter(chain.from_iterable(ids), np.int32)
        chunks.append(
            pa.ListArray.from_arrays(
                sizes_to_offsets(np.fromiter(map(len, ids), int)), flat_ids
            )
        )
    return pa.chunked_array(chunks, TOKEN_IDS_TYPE).combine_chunks()
