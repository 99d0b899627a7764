"""Word-level caching for byte-level BPE tokenizers from the `tokenizers` library."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from maltlens.llm import flat

_CACHE_BYTES = 160 << 20
_ENTRY_OVERHEAD_BYTES = 120
_WORDS_PER_CALL = 200
_SPACES, _MARKS = " \n", ",."
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class CachedTokenizer:
    """A faster equivalent of `Tokenizer.encode(text, add_special_tokens=False)` that caches words.

    The byte-level pre-tokenizer never merges a space or line feed with a preceding visible
    character, nor a comma or period with a preceding letter, so splitting a text at these
    boundaries does not change its token ids. Padding and truncation are disabled.
    """

    def __init__(self, tokenizer_json: bytes):
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            config["normalizer"]
            or (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
            != ("ByteLevel", False)
            or not pre_tokenizer.get("use_regex", True)
            or any(token["lstrip"] or token["rstrip"] for token in added_tokens)
            or any(
                set(_SPACES + _MARKS) & set(token["content"]) for token in added_tokens
            )
        ):
            raise ValueError(
                "the tokenizer must be byte-level BPE that leaves text as it is"
            )
        self._library = Tokenizer.from_buffer(tokenizer_json)
        self._library.no_padding()
        self._library.no_truncation()
        vocabulary = self._library.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.size, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token in added_tokens:
            self._token_bytes[token["id"]] = len(token["content"].encode())
        self._known: dict[bytes, bytes] = {}
        self._additions: list[tuple[int, int]] = []

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text as packed uint32."""
        data, offsets = flat.to_flat(texts)
        spaces = np.flatnonzero(_is_one_of(data, _SPACES))
        punctuation = np.flatnonzero(_is_one_of(data, _MARKS))
        splits = (
            spaces[_ends_with_visible_char(data, spaces)],
            punctuation[_IS_LETTER[data[punctuation - 1]]],
        )
        return flat.map_words(data, offsets, np.concatenate(splits), self._look_up)

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._known.get, words)), pa.binary())
        is_miss = cached_ids.is_null()
        uncached_words = distinct_words.filter(is_miss)
        ids = self._tokenize(uncached_words)
        self._remember(
            words[is_miss.to_numpy(zero_copy_only=False)], ids, uncached_words.nbytes
        )
        return pc.replace_with_mask(cached_ids, is_miss, ids)

    def _remember(self, words: np.ndarray, ids: pa.Array, word_bytes: int) -> None:
        """Cache words. When full, evict the newest entries, since frequent words are seen early."""
        self._known.update(zip(words, ids.to_numpy(zero_copy_only=False)))
        self._additions.append(
            (len(words), word_bytes + ids.nbytes + _ENTRY_OVERHEAD_BYTES * len(words))
        )
        if sum(size for _, size in self._additions) > _CACHE_BYTES:
            for _ in range(len(self._additions) // 3 + 1):
                for _ in range(self._additions.pop()[0]):
                    self._known.popitem()

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Tokenize words in chunks, then map the ids back to each word by byte offset.

        Words are only concatenated where the pre-tokenizer will split them again.
        """
        data, offsets = flat.to_flat(words)
        starts = offsets[:-1]
        can_concat = _is_one_of(data[starts], _SPACES) & _ends_with_visible_char(
            data, starts
        )
        can_concat[::_WORDS_PER_CALL] = False
        chunks = flat.from_flat(data, np.append(starts[~can_concat], len(data))).cast(
            pa.string()
        )
        ids = []
        for chunk in chunks.to_pylist():
            ids += self._library.encode_batch_fast([chunk], add_special_tokens=False)[
                0
            ].ids
        ids = np.array(ids, "<u4")
        return flat.from_flat(
            ids,
            np.searchsorted(flat.lengths_to_bounds(self._token_bytes[ids]), offsets),
        )


def _is_one_of(data: np.ndarray, characters: str) -> np.ndarray:
    return np.logical_or.reduce([data == ord(character) for character in characters])


def _ends_with_visible_char(data: np.ndarray, end_offsets: np.ndarray) -> np.ndarray:
    """Check whether the character before each offset is visible ASCII or in U+00C0 to U+07FF."""
    last_byte = data.take(end_offsets - 1, mode="clip")
    lead_byte = data.take(end_offsets - 2, mode="clip")
    return (last_byte > 0x20) & (last_byte < 0x7F) | (lead_byte >= 0xC3) & (
        lead_byte <= 0xDF
    )
