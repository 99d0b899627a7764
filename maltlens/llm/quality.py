"""A calibrated quality classifier using kernel ridge regression on document statistics.

Random Fourier features (Rahimi and Recht 2007) approximate a Gaussian kernel, so the fit is linear
and needs only the normal equations, summed across partitions. A second pass computes a
leave-one-out (LOO) score for each labelled document, and isotonic regression calibrates those
scores into probabilities. All labelled rows are used, and the amount of data collected to the
driver is bounded by the number of features.
"""

import math
import string
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, col

from maltlens.llm.documents import doc_id, text_bytes
from maltlens.operators.sizing import spread, limit_partitions
from maltlens.sources.scratch import materialize

# Character classes whose byte frequencies are measured. The last mask column is non-ASCII bytes.
_PROSE_PUNCTUATION = ".,"
_SYMBOLS = "".join(sorted(set(string.punctuation) - set(_PROSE_PUNCTUATION)))
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    _PROSE_PUNCTUATION,
    _SYMBOLS,
)
_CHAR_CLASS_MASK = np.array(
    [[chr(b) in chars for chars in _CHAR_CLASSES] + [b >= 0x80] for b in range(256)]
)
_SENTENCE_TERMINATORS = (b".", b"!", b"?", b'"')
_NUM_STATISTICS = 15
# Equal-width histogram bins for leave-one-out scores. Out-of-range scores go in the end bins.
_CALIBRATION_GRID = np.linspace(-0.5, 1.5, 401)


def statistics(text_col: Column) -> Column:
    """Compute statistics for non-null UTF-8 text in any whitespace-delimited language."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_text_statistics(text.as_py()) for text in texts],
            pa.list_(pa.float64()),
        )

    return arrow_udf(compute_batch, "array<double>")(text_col)


def _compute_text_statistics(text: bytes) -> list[float]:
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    word_counts = Counter(text.split())
    counts = np.fromiter(word_counts.values(), np.int64)
    lengths = np.fromiter(map(len, word_counts), np.int64)
    n_words = max(counts.sum(), 1)
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_lines = max(len(lines), 1)
    return [
        *np.sqrt(byte_freqs @ _CHAR_CLASS_MASK),
        -nonzero_freqs @ np.log2(nonzero_freqs),
        math.log1p(counts.sum()),
        math.log1p(counts @ lengths / n_words),
        counts[lengths <= 3].sum() / n_words,
        math.log1p(len(word_counts)) / math.log1p(n_words),
        counts.max(initial=0) / n_words,
        math.log1p(len(text) / n_lines),
        1 - len(set(lines)) / n_lines,
        sum(line.endswith(_SENTENCE_TERMINATORS) for line in lines) / n_lines,
    ]


def compute_statistics(docs_df: DataFrame) -> DataFrame:
    """Return `doc_id` and full-text `statistics` for each row, treating null text as empty."""
    texts_df = spread(docs_df.select(doc_id(), text_bytes().alias("data")))
    return texts_df.select("doc_id", statistics(col("data")).alias("statistics"))


@dataclass(frozen=True)
class QualityModel:
    """A fitted model that scores a document from 0 to 1 using only its statistics."""

    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, stats_col: Column) -> Column:
        """Return the probability that a document with these statistics has `quality` 1."""

        def score_batch(rows: pa.Array) -> pa.Array:
            raw_scores = (
                _fourier_features(
                    _to_statistics_matrix(rows), self.frequencies, self.phases
                )
                @ self.weights
            )
            # Round so that a score does not depend on the other rows in its batch.
            return pa.array(
                np.interp(raw_scores, self.knots, self.probabilities).round(9)
            )

        return arrow_udf(score_batch, "double")(stats_col)


def fit_model(
    stats_df: DataFrame,
    labels_df: DataFrame,
    n_features: int = 256,
    reg_param: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the documents in `stats_df` that have a `quality` of 0 or 1 in `labels_df`.

    Null labels and labels with a null id are ignored. Multiple labels for one id are averaged, and
    each duplicate document counts as a separate example. With no valid labels every document
    scores 1, since there is no evidence of low quality.
    """
    valid_labels_df = labels_df.filter(col("quality").cast("double").isin(0, 1))
    avg_labels_df = valid_labels_df.groupBy(doc_id()).agg(
        avg(col("quality").cast("double")).alias("label")
    )
    train_df = materialize(
        stats_df.join(avg_labels_df, "doc_id").select("statistics", "label")
    )

    moments = _sum_over_partitions(
        train_df, lambda x, _: [(x**n).sum(axis=0) for n in range(3)]
    )
    if len(moments) == 0:
        empty_frequencies = np.zeros((_NUM_STATISTICS, 0))
        return QualityModel(
            empty_frequencies, np.zeros(0), np.zeros(1), np.zeros(1), np.ones(1)
        )
    _, mean, mean_square = moments / moments[0]
    # The kernel bandwidth is sqrt(dimension), measured in standard deviations.
    bandwidth = np.sqrt(_NUM_STATISTICS * np.maximum(mean_square - mean**2, 1e-4))
    rng = np.random.default_rng(seed)
    frequencies = rng.normal(size=(_NUM_STATISTICS, n_features)) / bandwidth[:, None]
    phases = rng.uniform(0, 2 * np.pi, n_features)

    def compute_normal_equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = _fourier_features(x, frequencies, phases)
        return z.T @ np.column_stack([z, y])

    normal_equations = _sum_over_partitions(train_df, compute_normal_equations)
    # Avoid `inv`: OpenBLAS's threaded LU can deadlock in a process that has forked the JVM.
    inverse = np.linalg.pinv(
        normal_equations[:, :-1] + reg_param * np.eye(n_features + 1), hermitian=True
    )
    weights = inverse @ normal_equations[:, -1]

    def compute_loo_histograms(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        z = _fourier_features(x, frequencies, phases)
        leverage = ((z @ inverse) * z).sum(axis=1)
        loo_scores = (z @ weights - leverage * y) / (1 - leverage)
        bin_indices = np.searchsorted(_CALIBRATION_GRID[:-1], loo_scores)
        return [
            np.bincount(bin_indices, row_weights, len(_CALIBRATION_GRID))
            for row_weights in (None, y)
        ]

    knots, probabilities = fit_isotonic(
        _CALIBRATION_GRID, *_sum_over_partitions(train_df, compute_loo_histograms)
    )
    return QualityModel(frequencies, phases, weights, knots, probabilities)


def score_quality(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Fit on `labels_df` (`doc_id`, `quality`) and return `doc_id` and `score` for every row.

    Identical texts, including duplicate rows, get the same score, and null ids are preserved. Null
    text is scored as empty, and long texts are not truncated. Other columns are ignored, and empty
    input produces an empty result. See `fit_model` for invalid and duplicate labels.
    """
    stats_df = materialize(compute_statistics(docs_df))
    model = fit_model(stats_df, labels_df)
    return stats_df.select("doc_id", model.score(col("statistics")).alias("score"))


def drop_low_quality(
    docs_df: DataFrame, labels_df: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Return the rows whose `score_quality` score is at least `threshold`, with all columns.

    The texts are scanned twice to avoid the shuffle needed to join them with their scores.
    """
    model = fit_model(compute_statistics(docs_df), labels_df)
    return spread(docs_df).filter(model.score(statistics(text_bytes())) >= threshold)


def fit_isotonic(
    scores: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators, returning each pool's mean score and monotonic positive rate."""
    pools = []
    for pool in np.column_stack([counts * scores, positives, counts])[counts > 0]:
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, positive_sums, pool_sizes = np.transpose(pools)
    return score_sums / pool_sizes, positive_sums / pool_sizes


def _to_statistics_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(-1, _NUM_STATISTICS)


def _fourier_features(
    x: np.ndarray, frequencies: np.ndarray, phases: np.ndarray
) -> np.ndarray:
    """Return features whose dot products approximate the kernel, plus an intercept column."""
    features = np.cos(x @ frequencies + phases) * math.sqrt(2 / max(len(phases), 1))
    return np.column_stack([features, np.ones(len(x))])


def _sum_over_partitions(
    train_df: DataFrame, batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum `batch_fn(statistics, labels)` within each partition, then across them by matrix row."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (
            batch_fn(_to_statistics_matrix(b["statistics"]), b["label"].to_numpy())
            for b in batches
        )
        total = sum(np.asarray(matrix, float) for matrix in matrices)
        if np.ndim(total):
            yield pa.record_batch({"row": np.arange(len(total)), "values": list(total)})

    def sum_row(key: tuple, rows: pa.Table) -> pa.Table:
        return pa.table(
            {"row": [key[0].as_py()], "values": [rows["values"].to_numpy().sum()]}
        )

    schema = "row bigint, values array<double>"
    partial_sums_df = limit_partitions(train_df).mapInArrow(sum_partition, schema)
    sums = partial_sums_df.groupBy("row").applyInArrow(sum_row, schema).toArrow()
    return np.array(sums.sort_by("row")["values"].to_pylist())
