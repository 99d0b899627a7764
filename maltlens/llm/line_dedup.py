"""Remove later occurrences of repeated lines and runs of lines, with built-in functions only.

Winnowing (Schleimer, Wilkerson and Aiken 2003) selects the smallest line hash of every window of
lines as a fingerprint. Two equal runs as long as a window select the same line, so only positions
whose fingerprint occurs twice can lie in a repeat. Each is extended backwards and forwards to the
windows that selected it, and joined to the earliest position that extends in the same way.
Overlapping matches then add up to the whole repeated run.

Winnowing can't see a repeat shorter than its window, so the lines outside those runs are then
matched one by one. A line's first occurrence never lies in a later run, so it is always among them.

Joining to the earliest match, rather than to every other position, keeps the work linear when a
line is in a third of all documents. Texts move only in the last step, which deletes the lines.
Every table here grows with the corpus, so none is broadcast and the plan is the same at any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    inline_outer,
    lit,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from maltlens.llm.documents import row_key, text_or_empty
from maltlens.operators.joins import salted_join
from maltlens.operators.sizing import spread
from maltlens.sources.scratch import materialize

_TRIM_CHARS = " \t\v\f\r"


def remove_repeated_lines(docs: DataFrame, min_run: int = 3) -> DataFrame:
    """Delete every line that also stands earlier, whether alone or in a run of any length.

    Lines end at line feeds and are compared, by a 128-bit digest, without ASCII white space at
    their ends. Blank lines neither count nor break a run, and always stay. Earlier means a smaller
    id, or an earlier line of the same document; runs are judged on the input.

    Every input row gives one row. Null ids come first, and texts that tie in their id go by a
    hash. Repeated rows are one document and get the same result. A null text is empty, and a text
    of any length counts whole. Other columns are ignored, and an empty table gives an empty one.

    Args:
        min_run: the winnowing window. It decides which pass finds a repeat, never the result.

    Returns:
        `doc_id`, the numbers `n_lines` and `n_removed` of non-blank lines, and the `text` left.
    """
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    hashed = materialize(_hash_lines(spread(texts)))
    seeds = materialize(_winnow_fingerprints(hashed, min_run))
    shared = (
        seeds.groupBy("fingerprint").count().filter("count > 1").select("fingerprint")
    )
    matching = salted_join(seeds, shared, ["fingerprint"], "left_semi", "merge")
    runs = materialize(_extend_seeds(matching, min_run))
    in_runs = materialize(_group_removals_by_doc(_find_duplicate_runs(runs)))

    singles = materialize(_outside_runs(hashed, in_runs))
    by_text = materialize(
        _group_removals_by_doc(_find_duplicate_runs(singles).unionByName(in_runs))
    )
    return _remove_marked_lines(texts.join(by_text.hint("shuffle_hash"), "key", "left"))


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(_TRIM_CHARS))


def _short_digest(value: Column) -> Column:
    return substring(unhex(sha2(value, 256)), 1, 16)


def _index_range(count: Column) -> Column:
    """The numbers from 0 to below `count`."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def _hash_lines(texts: DataFrame) -> DataFrame:
    """The `hash` and `number` of each text's `lines`, with a null in the place of a blank one."""

    def hashed(line: Column, number: Column) -> Column:
        entry = struct(
            _short_digest(_trim_line(line)).alias("hash"), number.alias("number")
        )
        return when(_trim_line(line) != "", entry)

    return texts.select("key", transform(F.split("text", "\n"), hashed).alias("lines"))


def _winnow_fingerprints(hashed: DataFrame, window: int) -> DataFrame:
    """One row for each selected line, with the lines `around` it that its windows cover.

    Among equal hashes the rightmost is selected, so a line's windows are consecutive.
    """

    def minimum_of(start: Column) -> Column:
        hashes = (
            struct(lines[start + n].hash.alias("hash"), lit(-n)) for n in range(window)
        )
        return start - array_min(array(*hashes))["col2"]

    def seed_at(pick: Column, start: Column) -> Column:
        windows = size(
            F.filter(F.slice(picks, start + 1, window), lambda other: other == pick)
        )
        around = F.slice(lines, start + 1, windows + window - 1).alias("around")
        seed = struct(xxhash64(lines[pick].hash).alias("fingerprint"), around)
        return when(~pick.eqNullSafe(get(picks, start - 1)), seed)

    lines, picks = col("lines"), col("picks")
    return (
        hashed.withColumn("lines", array_compact(lines))
        .withColumn(
            "picks", transform(_index_range(size(lines) - window + 1), minimum_of)
        )
        # A plain `inline` would add a filter that computes the arrays a second time.
        .select("key", inline_outer(array_compact(transform(picks, seed_at))))
        .filter(col("fingerprint").isNotNull())
    )


def _extend_seeds(seeds: DataFrame, window: int) -> DataFrame:
    """Every extension of a seed, back and forth, to a whole window: digest `run` and `lines`."""
    start = explode(_index_range(size("around") - window + 1)).alias("start")
    extent = F.slice("around", col("start") + 1, window)
    run = _short_digest(concat(*(extent[n].hash for n in range(window)))).alias("run")
    return seeds.select("*", start).select("key", run, extent.number.alias("lines"))


def _outside_runs(hashed: DataFrame, in_runs: DataFrame) -> DataFrame:
    """Every non-blank line that no repeated run covers, as a `run` of one."""
    marked = hashed.join(in_runs.hint("shuffle_hash"), "key", "left")
    left = marked.select(
        "key", inline_outer(_exclude_lines(col("lines"), _removed_line_numbers()))
    )
    filled = left.filter(col("hash").isNotNull())
    return filled.select(
        "key", col("hash").alias("run"), array("number").alias("lines")
    )


def _find_duplicate_runs(runs: DataFrame) -> DataFrame:
    """The lines to be `removed` for each occurrence of a `run` but its earliest."""
    place = struct("key", col("lines")[0].alias("line"))
    repeated = runs.groupBy("run").agg(
        F.min(place).alias("earliest"), F.count("*").alias("count")
    )
    earliest = repeated.filter("count > 1").drop("count")
    later = salted_join(runs, earliest, ["run"], "inner", "merge").filter(
        place > col("earliest")
    )
    return later.select("key", col("lines").alias("removed"))


def _group_removals_by_doc(later: DataFrame) -> DataFrame:
    removed = array_distinct(flatten(collect_set("removed"))).alias("removed")
    return later.groupBy("key").agg(removed)


def _removed_line_numbers() -> Column:
    return coalesce("removed", array().cast("array<int>"))


def _exclude_lines(lines: Column, numbers: Column) -> Column:
    return transform(
        array_except(_index_range(size(lines)), numbers), lambda n: lines[n]
    )


def _remove_marked_lines(marked: DataFrame) -> DataFrame:
    split = marked.select(
        "key",
        F.split("text", "\n").alias("lines"),
        _removed_line_numbers().alias("removed"),
    )
    lines = col("lines")
    kept = _exclude_lines(lines, col("removed"))
    return split.select(
        col("key.high").alias("doc_id"),
        size(F.filter(lines, lambda line: _trim_line(line) != ""))
        .cast("long")
        .alias("n_lines"),
        size("removed").cast("long").alias("n_removed"),
        array_join(kept, "\n").alias("text"),
    )
