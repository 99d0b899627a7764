"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards and builds a word-level FM-index for each shard. The
benchmark's n-grams are located by backward search, and the matched words are merged into spans.
The search does not shuffle the corpus. Instead, the benchmark is broadcast in blocks sized by
bytes, with one pass over the corpus per block.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    octet_length,
    size,
    substring,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from maltlens.llm import flat
from maltlens.llm.documents import (
    select_with_row_struct,
    doc_id,
    text_bytes,
    text_or_empty,
)
from maltlens.llm.fm_index import FMIndex
from maltlens.operators.ordered import iter_blocks
from maltlens.operators.sizing import spread
from maltlens.sources.scratch import IterationCheckpointer

# Words consist of ASCII letters, ASCII digits and any non-ASCII bytes.
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
# Symbol for words outside the benchmark vocabulary. Also used as the document separator.
_UNKNOWN_SYMBOL = 1
_SHARD_BYTES = 2 << 20
_BLOCK_BYTES = 8 << 20
_ITEM_OVERHEAD_BYTES = 8
_SPAN_FIELDS = ("start", "stop", "start_byte", "stop_byte")
_HITS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int64()))),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Flag the words in each document that match an n-gram of `window` words from the benchmark.

    A non-empty item shorter than `window` is treated as a single n-gram. Matching ignores ASCII
    case, and non-alphanumeric ASCII characters delimit words.

    Returns one row per input row, including duplicates, and preserves null ids. A null text has no
    words, and texts are never truncated. All items that share a matched n-gram are listed, with
    duplicate ids removed. Items with a null id still flag words but are not listed. Other columns
    are ignored. An empty benchmark produces no matches, and an empty corpus produces no rows.

    Args:
        benchmark: DataFrame with `item_id` and `text` columns.
        block_bytes: Size in bytes of each broadcast block of the benchmark.

    Returns:
        `doc_id`, `n_words`, `n_hit`, the sorted `item_ids` as strings, the maximal `spans` as
        half-open word and byte ranges, and the `text` with those spans removed.
    """
    texts = spread(docs.select(doc_id(), text_or_empty().alias("text")))
    hits_df = _with_hits(texts, benchmark, window, block_bytes).select(
        "row.*", "hits.*"
    )
    n_hit = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
    data = col("text").cast("binary")
    clean_segments = zip_with(
        array_prepend("spans.stop_byte", lit(0).cast("long")),
        array_append("spans.start_byte", length(data).cast("long")),
        lambda start, stop: substring(data, start + 1, stop - start).cast("string"),
    )
    clean_text = array_join(clean_segments, "").alias("text")
    return hits_df.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), "item_ids", "spans", clean_text
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Return the rows in which `find_contamination` finds no match, preserving all columns."""
    hits_df = _with_hits(spread(docs), benchmark, window, block_bytes)
    return hits_df.where(size("hits.spans") == 0).select("row.*")


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return each input `row` with its `hits`, accumulated over all benchmark blocks."""
    rows = select_with_row_struct(
        docs, hits=lit(None).cast(from_arrow_type(_HITS_TYPE))
    )
    checkpointer = IterationCheckpointer(docs.sparkSession)
    items = benchmark.select(col("item_id").cast("string"), text_bytes().alias("data"))
    item_bytes = (
        length("data") + zeroifnull(octet_length("item_id")) + _ITEM_OVERHEAD_BYTES
    )
    blocks = iter_blocks(items, [xxhash64("item_id", "data")], item_bytes, block_bytes)
    for block_idx, block in enumerate(blocks):
        ngram_index = docs.sparkSession.sparkContext.broadcast(
            _NgramIndex(block, window)
        )
        rows = (checkpointer.store(rows) if block_idx else rows).withColumn(
            "hits", _match_ngrams(ngram_index)
        )
    return rows


def _match_ngrams(ngram_index: Broadcast) -> Column:
    def search(texts: pa.Array, prior_hits: pa.Array) -> pa.Array:
        shards = flat.slice_by_bytes(texts, _SHARD_BYTES)
        hits = (
            ngram_index.value.search(texts[shard], prior_hits[shard].to_pylist())
            for shard in shards
        )
        return pa.array([row for shard_hits in hits for row in shard_hits], _HITS_TYPE)

    data = coalesce(col("row.text").cast("string"), lit("")).cast("binary")
    return arrow_udf(search, from_arrow_type(_HITS_TYPE))(data, "hits")


class _TokenizedTexts:
    """Lowercased words of a batch of texts, with flat `values`, per-text `bounds` and byte offsets."""

    def __init__(self, texts: pa.Array):
        data, byte_bounds = flat.to_flat(texts)
        # Insert a space before each text and after the last so that words never cross texts.
        data = np.frombuffer(
            np.insert(data, byte_bounds, ord(" ")).tobytes().lower(), np.uint8
        )
        self._origins = byte_bounds + np.arange(1, len(byte_bounds) + 1)
        in_word = _IS_WORD_BYTE.take(data)
        self._starts, self._stops = flat.run_bounds(in_word)[1:-1].reshape(-1, 2).T
        self.values = flat.from_flat(
            data[in_word], flat.lengths_to_bounds(self._stops - self._starts)
        )
        self.bounds = np.searchsorted(self._starts, self._origins)

    def span(self, row: int, start: int, stop: int) -> dict[str, int]:
        """Convert a batch-wide word range to word and byte offsets relative to text `row`."""
        first_word = self.bounds[row]
        first_byte = self._origins[row]
        byte_range = (
            self._starts[start] - first_byte,
            self._stops[stop - 1] - first_byte,
        )
        return dict(
            zip(_SPAN_FIELDS, (start - first_word, stop - first_word, *byte_range))
        )


class _NgramIndex:
    """Distinct, dictionary-encoded n-grams of a benchmark block, mapped to their source items."""

    def __init__(self, items: pa.Table, window: int):
        words = _TokenizedTexts(items["data"].combine_chunks())
        encoded = words.values.dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._item_ids = items["item_id"].to_pylist()

        item_starts = words.bounds[:-1]
        item_stops = words.bounds[1:]
        ngram_counts = np.where(
            item_stops > item_starts,
            np.maximum(item_stops - item_starts - window + 1, 1),
            0,
        )
        item_indices = np.arange(len(items)).repeat(ngram_counts)
        ngram_stops = flat.concatenate_ranges(
            item_stops - ngram_counts + 1, item_stops + 1
        )
        symbols = encoded.indices.to_numpy() + _UNKNOWN_SYMBOL + 1
        ngrams = np.zeros((len(ngram_stops), window), np.int32)
        for offset in range(1, window + 1):
            in_bounds = ngram_stops - offset >= item_starts[item_indices]
            ngrams[in_bounds, -offset] = symbols[ngram_stops[in_bounds] - offset]

        order = np.lexsort(ngrams.T)
        self._owners = item_indices[order]
        self._owner_bounds = flat.run_bounds(*ngrams[order].T)
        self._windows = ngrams[order[self._owner_bounds[:-1]]]

    def search(self, texts: pa.Array, prior_hits: list[dict | None]) -> list[dict]:
        """Return the hits for each text in a shard, merged with the hits from previous blocks."""
        words = _TokenizedTexts(texts)
        symbols = (
            pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
            + _UNKNOWN_SYMBOL
            + 1
        )
        alphabet_size = len(self._vocabulary) + _UNKNOWN_SYMBOL + 1
        index = FMIndex(
            np.insert(symbols, words.bounds[1:], _UNKNOWN_SYMBOL), alphabet_size
        )
        ngram_ids, starts = index.find(self._windows)
        stops = starts + np.count_nonzero(self._windows, axis=1)[ngram_ids]
        doc_offsets = words.bounds + np.arange(len(words.bounds))

        item_ids, prior_spans = defaultdict(set), []
        rows = np.searchsorted(doc_offsets, starts, "right") - 1
        for row, ngram_id in set(zip(rows.tolist(), ngram_ids.tolist())):
            item_indices = self._owners[
                self._owner_bounds[ngram_id] : self._owner_bounds[ngram_id + 1]
            ]
            item_ids[row].update(
                self._item_ids[item_idx] for item_idx in item_indices.tolist()
            )
        for row, hits in enumerate(prior_hits):
            if hits:
                item_ids[row].update(hits["item_ids"])
                prior_spans += [
                    doc_offsets[row] + (span["start"], span["stop"])
                    for span in hits["spans"]
                ]

        spans = defaultdict(list)
        starts, stops = flat.merge_spans(
            *np.vstack([np.column_stack([starts, stops]), *prior_spans]).T
        )
        for row, start, stop in zip(
            np.searchsorted(doc_offsets, starts, "right") - 1, starts, stops
        ):
            spans[row].append(words.span(row, start - row, stop - row))
        return [
            {
                "n_words": n_words,
                "item_ids": sorted(item_ids[row] - {None}),
                "spans": spans[row],
            }
            for row, n_words in enumerate(np.diff(words.bounds).tolist())
        ]
