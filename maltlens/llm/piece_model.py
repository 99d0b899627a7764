"""Vectorized SentencePiece BPE encoding and decoding for batches of texts.

The sentencepiece library supplies the vocabulary and text normalization. Merges are applied here,
in rounds over one flat array of symbols. Each round merges the leftmost best-ranked pair of every
word at once and compacts the array, until no word has a mergeable pair left.
"""

import codecs
import heapq
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from maltlens.llm import flat

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_NUM_CODE_POINTS = 0x110000
# Merging in rounds is quadratic in word length, so the rare longer words use a heap instead.
_MAX_WORD_LENGTH = 256


class SentencePieceModel:
    """Encoder and decoder matching the sentencepiece library for BPE models with byte fallback.

    A symbol is a piece id or, for an out-of-vocabulary character, its code point offset by the
    vocabulary size.
    """

    def __init__(self, model_proto: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        self.size = len(processor)
        self.begin_id = processor.bos_id()
        self.end_id = processor.eos_id()
        ids = list(range(self.size))
        pieces = processor.id_to_piece(ids)
        self._is_byte = np.array(processor.is_byte(ids))
        self._is_control = np.array(processor.is_control(ids))
        is_normal = ~(
            self._is_byte | self._is_control | np.array(processor.is_unknown(ids))
        )
        if self._is_byte.sum() != 256 or any(processor.is_unused(ids)):
            raise ValueError("the model must have byte fallback and no unused pieces")
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._index_merges(
            {pieces[id_]: id_ for id_ in np.flatnonzero(is_normal).tolist()}
        )

        # Decoded bytes for each id: mid-text at index `id`, as the first piece at `id + size`.
        inner_surfaces, leading_surfaces = [], []
        for id_, piece in enumerate(pieces):
            is_byte = self._is_byte[id_]
            surface = (
                bytes.fromhex(piece[3:5])
                if is_byte
                else processor.decode([id_]).encode()
            )
            inner_surfaces.append(
                piece.replace(_SPACE_MARKER, " ").encode()
                if is_normal[id_]
                else surface
            )
            leading_surfaces.append(surface)
        self._surfaces = pa.array(inner_surfaces + leading_surfaces, pa.binary())

        # The library exposes neither the model type nor user-defined pieces, so compare encodings.
        probe = " ".join(first + second for first, second in pairwise(pieces[:2000]))
        if flat.to_flat(self.encode([probe]), "<u4")[0].tolist() != processor.encode(
            probe
        ):
            raise ValueError("the model must be plain BPE, without user-defined pieces")

    def _index_merges(self, piece_to_id: dict[str, int]) -> None:
        """Build lookup tables of all symbol pairs that form a piece. Equal scores share a rank."""
        self._symbols = np.arange(
            self.size, self.size + _NUM_CODE_POINTS, dtype=np.int32
        )
        for piece, id_ in piece_to_id.items():
            if len(piece) == 1:
                self._symbols[ord(piece)] = id_
        symbols = {
            char: int(self._symbols[ord(char)])
            for piece in piece_to_id
            for char in piece
        } | piece_to_id
        merges = {
            _pair_key(symbols[piece[:split]], symbols[piece[split:]]): id_
            for piece, id_ in piece_to_id.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        scores = np.array(self._library.get_score(list(range(self.size))))
        self._pairs = pd.Index(list(merges), np.int64)
        # Trailing sentinels handle index -1, which marks a pair that cannot be merged.
        self._merged = np.array([*merges.values(), -1], np.int32)
        self._ranks = np.append(np.unique(-scores, return_inverse=True)[1], self.size)
        char_bigrams = {
            _pair_key(symbols[a], symbols[b])
            for piece in piece_to_id
            for a, b in pairwise(piece)
        }
        self._touching = pd.Index(sorted(char_bigrams), np.int64)
        self._before_space = np.zeros(_NUM_CODE_POINTS, bool)
        self._before_space[
            [ord(a) for p in piece_to_id for a, b in pairwise(p) if b == _SPACE_MARKER]
        ] = True

    def encode(self, texts: list[str], framed: bool = False) -> pa.Array:
        """Encode each text as packed uint32 token ids, adding BOS and EOS ids if `framed`."""
        normalized = [self._library.normalize(text) for text in texts]
        code_points = np.frombuffer("".join(normalized).encode("utf-32-le"), "<u4")
        pre_space_positions = np.flatnonzero(code_points[1:] == ord(_SPACE_MARKER))
        word_starts = (
            pre_space_positions[~self._before_space[code_points[pre_space_positions]]]
            + 1
        )
        bounds = flat.lengths_to_bounds(list(map(len, normalized)))
        packed_ids = flat.map_words(
            code_points, bounds, word_starts, self._encode_words
        )
        if not framed:
            return packed_ids
        ids, bounds = flat.to_flat(packed_ids, "<u4")
        bos_eos_ids = np.tile([self.begin_id, self.end_id], len(texts))
        ids = np.insert(ids, bounds.repeat(2)[1:-1], bos_eos_ids)
        return flat.from_flat(ids, bounds + 2 * np.arange(len(bounds)))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        code_points, bounds = flat.to_flat(words, "<u4")
        symbols = self._symbols[code_points]
        # Characters that are never adjacent in a piece cannot merge, so split between them.
        # This also segments text that has no spaces.
        is_boundary = np.zeros(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self._touching.get_indexer(_pair_key(symbols[:-1], symbols[1:])) < 0
        )
        is_boundary[bounds] = True
        segment_bounds = np.flatnonzero(is_boundary)
        starts = segment_bounds[:-1]
        stops = segment_bounds[1:]

        # Each piece is written at the position of its first character.
        output = np.full(len(symbols), -1, np.int32)
        is_short = stops - starts <= _MAX_WORD_LENGTH
        self._merge_in_rounds(symbols, starts[is_short], stops[is_short], output)
        for start, stop in zip(starts[~is_short], stops[~is_short]):
            output[start:stop] = self._merge_from_heap(symbols[start:stop].tolist())
        positions = np.flatnonzero(output >= 0)
        return self._fall_back_to_bytes(
            output[positions], np.searchsorted(positions, bounds)
        )

    def _piece_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.get_indexer(_pair_key(left, right))]

    def _merge_in_rounds(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        output: np.ndarray,
    ) -> None:
        positions = flat.concatenate_ranges(starts, stops)
        lengths = stops - starts
        symbols = symbols[positions]
        # The piece each symbol would form by merging with the next symbol in its word.
        pieces = self._piece_of(symbols, np.roll(symbols, -1))
        while len(lengths):
            bounds = flat.lengths_to_bounds(lengths)
            pieces[bounds[1:] - 1] = -1
            priority_keys = (self._ranks[pieces] << 32) + np.arange(len(pieces))
            best_indices = np.minimum.reduceat(priority_keys, bounds[:-1]) & 0xFFFFFFFF
            can_merge = pieces[best_indices] >= 0
            is_active = np.repeat(can_merge, lengths)
            finished_indices = np.flatnonzero(~is_active)
            output[positions[finished_indices]] = symbols[finished_indices]

            best_indices = best_indices[can_merge]
            lengths = lengths[can_merge] - 1
            symbols[best_indices] = pieces[best_indices]
            is_active[best_indices + 1] = False
            active_indices = np.flatnonzero(is_active)
            symbols = symbols[active_indices]
            pieces = pieces[active_indices]
            positions = positions[active_indices]
            merged_indices = (
                flat.lengths_to_bounds(lengths)[:-1]
                + best_indices
                - bounds[:-1][can_merge]
            )
            for left in (merged_indices - 1, merged_indices):
                pieces[left] = self._piece_of(
                    symbols[left], symbols.take(left + 1, mode="wrap")
                )

    def _merge_from_heap(self, symbols: list[int]) -> list[int]:
        """Merge one word in the same order as `_merge_in_rounds`; consumed symbols become -1."""
        end = len(symbols)
        prev_index = list(range(-1, end))
        next_index = list(range(1, end + 1))
        heap = []

        def push_candidate(left: int) -> None:
            if left >= 0 and next_index[left] < end:
                pair = _pair_key(symbols[left], symbols[next_index[left]])
                if pair in self._pairs:
                    piece = int(self._merged[self._pairs.get_loc(pair)])
                    heapq.heappush(heap, (int(self._ranks[piece]), left, pair, piece))

        for left in range(end):
            push_candidate(left)
        while heap:
            _, left, pair, piece = heapq.heappop(heap)
            right = next_index[left]
            if right < end and pair == _pair_key(symbols[left], symbols[right]):
                symbols[left], symbols[right] = piece, -1
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left])
                push_candidate(left)
        return symbols

    def _fall_back_to_bytes(self, symbols: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Pack symbols as ids, encoding out-of-vocabulary characters as UTF-8 byte pieces."""
        is_unknown = symbols >= self.size
        code_points = symbols[is_unknown] - self.size
        token_counts = np.ones(len(symbols), np.int64)
        token_counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        utf8_bytes = codecs.decode(
            code_points.astype("<u4").tobytes(), "utf-32-le"
        ).encode()
        ids = symbols.repeat(token_counts).astype("<u4")
        ids[ids >= self.size] = self._byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return flat.from_flat(ids, flat.lengths_to_bounds(token_counts)[bounds])

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed ids to text. Control ids produce no text."""
        ids, bounds = flat.to_flat(packed_ids, "<u4")
        ids = ids.astype(np.intp)
        content_indices = np.flatnonzero(~self._is_control[ids])
        content_ids = ids[content_indices]
        content_bounds = np.searchsorted(content_indices, bounds)
        is_byte = self._is_byte[content_ids]
        content_ids[content_bounds[:-1][np.diff(content_bounds) > 0]] += self.size
        texts = flat.concatenate_items(
            self._surfaces.take(content_ids), content_bounds
        ).to_pylist()

        # Encoding never yields byte pieces that are split by a control id or form invalid UTF-8,
        # but model output can. Fall back to the library for those rows.
        split_indices = (
            np.flatnonzero(is_byte[:-1] & is_byte[1:] & (np.diff(content_indices) > 1))
            + 1
        )
        split_indices = split_indices[~np.isin(split_indices, content_bounds)]
        fallback_rows = set(
            (np.searchsorted(content_bounds, split_indices) - 1).tolist()
        )
        for row, text in enumerate(texts):
            texts[row] = text.decode(errors="replace")
            if row in fallback_rows or (
                _REPLACEMENT_CHAR in texts[row] and texts[row].encode() != text
            ):
                texts[row] = self._library.decode(
                    ids[bounds[row] : bounds[row + 1]].tolist()
                )
        return pa.array(texts, pa.string())


def _pair_key(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    """Combine two symbols into one key. The multiplier exceeds every symbol, so keys are unique."""
    left_int64 = left.astype(np.int64) if isinstance(left, np.ndarray) else left
    return left_int64 * 2_654_435_761 + right
