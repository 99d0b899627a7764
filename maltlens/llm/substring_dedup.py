"""Remove later occurrences of repeated word sequences, using a count-min sketch as a prefilter.

Most word windows occur only once. The first pass adds all of them to a count-min sketch, at a few
bytes each. The second pass groups only the candidate duplicates, by a 128-bit BLAKE2 digest of
their words, and finds the first occurrence in each group. The sketch never underestimates, so no
duplicate is missed; a false positive is the first occurrence in its own group and is kept.

Every pass hash-partitions the texts into the same blocks by id and text, so the sketch does not
need to store positions. Each block emits a window only once, so even a passage that appears in a
third of all documents causes no skew.
"""

import hashlib
import math
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, struct, xxhash64

from maltlens.llm import flat
from maltlens.llm.count_min import PART_SCHEMA, ShardedSketch
from maltlens.llm.documents import doc_id, text_bytes, tie_breaker
from maltlens.operators.sizing import target_parallelism
from maltlens.sources.scratch import materialize

_BLOCKS_PER_TASK = 16
_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, text string"


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 20,
    counters_per_byte: float = 1.0,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also occurs earlier.

    Words are split on ASCII whitespace and compared without normalization. Earlier means a smaller
    id, or an earlier start in the same document; windows are compared before any removal. Produces
    one row per input row. Null ids sort first, and ties are broken by the text's CRC-32 and then
    the text, so only one of a set of duplicate rows keeps its words. A null text has no words, and
    texts are never truncated. Other columns are ignored, and empty input gives empty output.

    Args:
        counters_per_byte: the sketch width per byte of the corpus.
        block_bytes: the target mean text size of a block. A task processes at most 16 blocks, so a
            larger corpus uses more tasks. Neither size parameter affects the result.

    Returns:
        `doc_id`, `n_words`, `n_removed` and `text`, the kept words joined by single spaces.
    """
    texts = docs.select(doc_id(), text_bytes().alias("data")).select(
        "*", tie_breaker("data")
    )
    corpus_bytes = texts.agg(F.sum(octet_length("data"))).first()[0] or 0
    sketch = ShardedSketch(width=max(1, math.ceil(counters_per_byte * corpus_bytes)))
    min_blocks = corpus_bytes / block_bytes
    num_tasks = max(
        target_parallelism(docs.sparkSession), math.ceil(min_blocks / _BLOCKS_PER_TASK)
    )
    num_blocks = num_tasks * max(1, math.ceil(min_blocks / num_tasks))
    block_id = (
        pmod(xxhash64("doc_id", "tie"), lit(num_blocks)).cast("int").alias("block")
    )

    def group_by_block(df: DataFrame) -> GroupedData:
        return df.repartitionById(num_tasks, "block").groupBy("block")

    def sketch_block(key: tuple, rows: pa.Table) -> pa.Table:
        return sketch.parts(key[0].as_py(), _TokenizedBlock(rows, window).hashes)

    def digest_candidates(rows: pa.Table, estimates: pa.Table) -> pa.Table:
        tokenized = _TokenizedBlock(rows, window)
        return tokenized.digests(sketch.estimated_repeated(tokenized.hashes, estimates))

    def remove_duplicates(rows: pa.Table, dedup_info: pa.Table) -> pa.Table:
        tokenized = _TokenizedBlock(rows, window)
        estimates = dedup_info.filter(dedup_info["answer"].is_valid())
        is_duplicate = sketch.estimated_repeated(tokenized.hashes, estimates)
        is_duplicate[dedup_info["place"].drop_null().to_numpy()] = False
        return tokenized.without(is_duplicate)

    blocks = group_by_block(texts.select(block_id, "*"))
    estimates = materialize(
        sketch.merge(blocks.applyInArrow(sketch_block, PART_SCHEMA))
    )
    candidates = blocks.cogroup(group_by_block(estimates)).applyInArrow(
        digest_candidates,
        "high bigint, low bigint, doc_id bigint, tie bigint, place bigint",
    )
    first = F.min(struct("doc_id", "tie", "place")).alias("first")
    earliest = (
        candidates.groupBy("high", "low")
        .agg(first)
        .select("first.*")
        .select(block_id, "place")
    )
    dedup_info = estimates.unionByName(earliest, allowMissingColumns=True)
    return blocks.cogroup(group_by_block(dedup_info)).applyInArrow(
        remove_duplicates, _RESULT_SCHEMA
    )


class _TokenizedBlock:
    """The words and windows of a block, indexed deterministically across passes and retries."""

    def __init__(self, rows: pa.Table, window: int):
        sort_keys = [(name, "ascending") for name in ("named", "doc_id", "tie", "data")]
        rows = rows.append_column("named", rows["doc_id"].is_valid()).sort_by(sort_keys)
        words_by_doc = [text.split() for text in rows["data"].to_pylist()]
        self._window = window
        self._doc_ids = rows["doc_id"]
        self._ties = rows["tie"]
        self._words = list(chain.from_iterable(words_by_doc))
        self._bounds = flat.lengths_to_bounds(list(map(len, words_by_doc)))
        starts = self._bounds[:-1]
        stops = self._bounds[1:]
        self._starts = flat.concatenate_ranges(
            starts, np.maximum(starts, stops - window + 1)
        )
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self._words), np.uint64)
        self.hashes = flat.rolling_reduce(word_hashes, window, flat.mix)[self._starts]

    def digests(self, mask: np.ndarray) -> pa.Table:
        """Return each distinct selected window's digest and first index (`place`) in the block."""
        positions = np.flatnonzero(mask)[::-1]
        starts = self._starts[positions].tolist()
        ngrams = (
            b" ".join(self._words[start : start + self._window]) for start in starts
        )
        digests = (hashlib.blake2b(ngram, digest_size=16).digest() for ngram in ngrams)
        first_positions = dict(zip(digests, positions.tolist()))
        high, low = np.frombuffer(b"".join(first_positions), "<i8").reshape(-1, 2).T
        positions = np.fromiter(first_positions.values(), np.int64)
        rows = self._bounds.searchsorted(self._starts[positions], "right") - 1
        doc_keys = {"doc_id": self._doc_ids.take(rows), "tie": self._ties.take(rows)}
        return pa.table({"high": high, "low": low, **doc_keys, "place": positions})

    def without(self, mask: np.ndarray) -> pa.Table:
        """Return the documents after removing the words covered by the selected windows."""
        starts = self._starts[mask]
        is_kept = np.ones(len(self._words), bool)
        is_kept[
            flat.concatenate_ranges(*flat.merge_spans(starts, starts + self._window))
        ] = False
        kept_bounds = flat.lengths_to_bounds(is_kept)[self._bounds]
        kept_words = pa.array(self._words, pa.binary()).filter(is_kept)
        words = pa.ListArray.from_arrays(kept_bounds, kept_words)
        return pa.table(
            {
                "doc_id": self._doc_ids,
                "n_words": np.diff(self._bounds),
                "n_removed": np.diff(self._bounds - kept_bounds),
                "text": pc.binary_join(words, b" ").view(pa.string()),
            }
        )
