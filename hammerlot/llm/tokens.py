"""Batch tokenization of text using a pretrained ``tokenizers`` definition."""

from functools import lru_cache
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hammerlot.llm.arrays import lengths_to_offsets, get_bytes_and_offsets

ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 48 << 20
_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
_WORDS_PER_CALL = 256
_SEPARATOR = "~"
_PROBE_TEXT = " It's 12  o'clock,\tÉmile!\r\n(end) "


class CachingEncoder:
    """Encodes text to the same token ids as the underlying tokenizer, without special tokens.

    If the tokenizer discards whitespace, a text can be encoded word by word. Most words repeat, so
    their ids are then served from a size-bounded cache. The cache is an Arrow table, which uses a
    quarter of the memory of a dict.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider = self._ids(_SEPARATOR)
        per_word_ids = np.concatenate([self._ids(word) for word in _PROBE_TEXT.split()])
        self._drops_spaces = np.array_equal(self._ids(_PROBE_TEXT), per_word_ids)
        self._cache = _CACHE_SCHEMA.empty_table()

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    def _encode_words(self, words: tuple[bytes, ...]) -> list[bytes]:
        """Encode ``words`` as one separator-delimited string to amortize per-call overhead."""
        ids = self._ids(f" {_SEPARATOR} ".encode().join(words).decode(errors="replace"))
        splits = np.flatnonzero(np.isin(ids, self._divider)).tolist()
        if len(self._divider) != 1 or len(splits) != len(words) - 1:
            return [
                self._ids(word.decode(errors="replace")).tobytes() for word in words
            ]
        packed, size = ids.tobytes(), ID_TYPE.itemsize
        return [
            packed[size * (a + 1) : size * b]
            for a, b in pairwise([-1, *splits, len(ids)])
        ]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, caching misses. ``words`` must be distinct."""
        if self._cache.nbytes > _MAX_CACHE_BYTES:
            # Evict all but the first batch, which holds the most frequent words.
            self._cache = pa.Table.from_batches(self._cache.to_batches()[:1])
        hits = pc.index_in(self._cache["word"], words)
        cached_ids = self._cache["ids"].filter(hits.is_valid())
        hits = hits.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)

        new_words = words.take(misses)
        batches = batched(new_words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        new_ids = pa.array(
            [ids for batch in batches for ids in self._encode_words(batch)], pa.binary()
        )
        if len(new_ids):
            self._cache = pa.concat_tables(
                [self._cache, pa.table([new_words, new_ids], schema=_CACHE_SCHEMA)]
            )
        order = np.empty(len(words), np.int64)
        order[np.concatenate([hits, misses])] = np.arange(len(words))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(order)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        texts = texts.fill_null("")
        if not self._drops_spaces:
            ids = [self._ids(text) for text in texts.to_pylist()]
            return np.concatenate(ids), lengths_to_offsets([*map(len, ids)])
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
        data, offsets = get_bytes_and_offsets(
            self._look_up(words.dictionary).take(words.indices)
        )
        word_offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        return data.view(ID_TYPE), offsets[word_offsets] // ID_TYPE.itemsize


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> CachingEncoder:
    """Return one encoder per worker process, so that its cache is reused across tasks."""
    return CachingEncoder(definition)
