"""Encode Arrow batches of text as token ids using the ``tokenizers`` library."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MEMORY_BYTES = 64 * 2**20
WORDS_PER_CALL = 256
SEPARATOR = "~"


class Encoder:
    """Encodes texts without truncation, appending ``end_id`` to each and adding no other special tokens.

    Set ``by_word`` if the tokenizer discards whitespace and no token spans it. A text's ids are then the concatenated
    ids of its words, so each worker can cache them per word, which is several times faster.
    """

    def __init__(self, tokenizer_path: str | Path, end_id: int, by_word: bool = False):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self.end_id, self.by_word = end_id, by_word
        max_id = max(end_id, *Tokenizer.from_str(self._definition).get_vocab().values())
        self.id_type = "<u2" if max_id < 2**16 else "<u4"
        self._lists = pa.list_(pa.from_numpy_dtype(np.dtype(self.id_type)))
        self._tokenizer: Tokenizer | None = None
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the token count of each. Texts must not be null."""
        if self.by_word:
            words = pc.ascii_split_whitespace(texts.cast(pa.string()))
            dict_encoded = words.flatten().dictionary_encode()
            ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
            offsets = ids.offsets.to_numpy()[words.offsets.to_numpy()]
        else:
            ids = pa.array(map(self._tokenize, texts.to_pylist()), self._lists)
            offsets = ids.offsets.to_numpy()
        return (
            np.insert(ids.flatten().to_numpy(), offsets[1:], self.end_id),
            np.diff(offsets).astype(np.int64) + 1,
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the ids of distinct ``words``, cached in Arrow arrays, which use far less memory than a dict."""
        if self._words.nbytes + self._ids.nbytes > MEMORY_BYTES:
            self._forget()
        word_idx = pc.index_in(self._words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx.drop_null().to_numpy()] = np.flatnonzero(
            word_idx.is_valid().to_numpy(zero_copy_only=False)
        )
        is_miss = cache_idx < 0
        misses = words.filter(is_miss)
        cache_idx[is_miss] = len(self._words) + np.arange(len(misses))
        batches = (
            misses.slice(start, WORDS_PER_CALL).to_pylist()
            for start in range(0, len(misses), WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._tokenize_words, batches)])
        self._words = pa.concat_arrays([self._words, misses])
        return self._ids.take(cache_idx)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], self._lists)

    def _tokenize_words(self, words: list[str]) -> pa.Array:
        """Tokenize the words as one joined string for speed, or one at a time if the separator id is ambiguous."""
        ids = np.array(self._tokenize(f" {SEPARATOR} ".join(words)), self.id_type)
        sep_ids = self._tokenize(SEPARATOR)
        sep_positions = np.flatnonzero(np.isin(ids, sep_ids))
        if len(sep_ids) != 1 or len(sep_positions) != len(words) - 1:
            return pa.array(map(self._tokenize, words), self._lists)
        end_offsets = np.append(sep_positions, len(ids)) - np.arange(len(words))
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets).astype(np.int32), np.delete(ids, sep_positions)
        )

    def _tokenize(self, text: str) -> list[int]:
        if self._tokenizer is None:
            # Avoid oversubscribing the CPU: Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids
