"""Batch tokenization of text using a Hugging Face `tokenizers` file."""

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gaugeline.llm.batches import Texts, split_by_size, build_list_array

MAX_REMEMBERED_BYTES = 48 << 20

_CALL_BYTES = 1 << 11
_SEPARATOR = "~"
_PROBE = " It's 12 o'clock,\n\n  said\tthe café's Owner.\r\n<b>x = 1.5</b>  unrelentingly, e.g.,so... "


class TextEncoder:
    """Encodes texts without special tokens.

    If the tokenizer drops whitespace and splits letters from punctuation, a text can be encoded word by word, so each
    distinct word is encoded once and cached. A probe string checks for this; otherwise texts are encoded whole.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._encode_each([_SEPARATOR])[0].as_py()
        self._words, self._word_ids = pa.array([], pa.string()), self._encode_each([])
        self.by_word = (
            self._encode_by_word(pa.array([_PROBE]))[0].tolist()
            == self._encode_each([_PROBE])[0].as_py()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count per text. Null texts are treated as empty."""
        if self.by_word:
            return self._encode_by_word(texts)
        ids = _encode_in_batches(self._encode_each, texts.fill_null(""))
        return ids.flatten().to_numpy(), np.diff(ids.offsets.to_numpy())

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, text_offsets = _pretokenize(Texts.of(texts))
        dict_encoded = words.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.flatten().to_numpy(), np.diff(ids.offsets.to_numpy()[text_offsets])

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words, encoding cache misses. A full cache evicts words not in this batch."""
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        is_plain = pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words)).to_numpy(
            zero_copy_only=False
        )
        plain_misses = np.flatnonzero((cache_indices < 0) & is_plain)
        other_misses = np.flatnonzero((cache_indices < 0) & ~is_plain)
        cache_indices[np.append(plain_misses, other_misses)] = len(
            self._words
        ) + np.arange(len(plain_misses) + len(other_misses))
        new_ids = [
            _encode_in_batches(self._encode_plain, words.take(plain_misses)),
            _encode_in_batches(self._encode_joined, words.take(other_misses)),
        ]
        self._words = pa.concat_arrays(
            [self._words, words.take(plain_misses), words.take(other_misses)]
        )
        self._word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        ids = self._word_ids.take(cache_indices)
        if self._words.nbytes + self._word_ids.nbytes > MAX_REMEMBERED_BYTES:
            self._words, self._word_ids = words, ids
        return ids

    def _encode_plain(self, words: list[str]) -> pa.ListArray:
        """Encode a-z words directly with the tokenizer's model, since they need no normalisation or splitting."""
        return _build_id_lists(
            [
                [token.id for token in tokens]
                for tokens in map(self._tokenizer.model.tokenize, words)
            ]
        )

    def _encode_joined(self, words: list[str]) -> pa.ListArray:
        """Encode words as one joined string, which is twice as fast, or individually if any contains the separator."""
        ids = self._encode_each([f" {_SEPARATOR} ".join(words)]).flatten().to_numpy()
        is_separator = np.isin(ids, self._separator)
        if len(self._separator) != 1 or is_separator.sum() != len(words) - 1:
            return self._encode_each(words)
        return build_list_array(
            np.diff(np.flatnonzero(is_separator), prepend=-1, append=len(ids)) - 1,
            ids[~is_separator],
        )

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        return _build_id_lists(
            [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        )


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """Return the per-process encoder, so that its word cache is reused across tasks."""
    return TextEncoder(definition)


def _pretokenize(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """Split on whitespace and before a `.` or `,` that follows a-z. Return the words and each text's word offset."""
    data, in_word = texts.data, texts.in_words()
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1] | (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    ) & (data[:-1] - ord("a") < 26)
    word_offsets = np.append(np.flatnonzero(is_word_start), len(data)).astype(np.int32)
    untrimmed_words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return pc.ascii_rtrim_whitespace(untrimmed_words), np.searchsorted(
        word_offsets, texts.offsets.astype(np.int32)
    )


def _encode_in_batches(
    encode: Callable[[list[str]], pa.ListArray], texts: pa.Array
) -> pa.ListArray:
    strings = texts.to_numpy(zero_copy_only=False).tolist()
    batch_ranges = split_by_size(pc.binary_length(texts).to_numpy(), _CALL_BYTES)
    return pa.concat_arrays(
        [
            _build_id_lists([]),
            *(encode(strings[first:stop]) for first, stop in batch_ranges),
        ]
    )


def _build_id_lists(ids: list[list[int]]) -> pa.ListArray:
    return build_list_array(
        np.fromiter(map(len, ids), np.int64),
        np.fromiter(chain.from_iterable(ids), np.uint32),
    )
