import random
import re

import pytest

from maltlens.llm import line_dedup
from maltlens.llm.line_dedup import remove_repeated_lines
from tests.llm.support import EDGE_CASE_ROWS, documents, random_text
from tests.support.compare import assert_rows_equal, get_query_plan
from tests.support.tables import records

RNG = random.Random(0)
RANDOM_LINE_TEXTS = [
    "\n".join(RNG.choices(["a", "b", "c", " a\r", "d", "", " "], k=14))
    for _ in range(60)
]
MANY_LINES_TEXT = "\n".join(f"line {n % 25_000}" for n in range(30_000))
ROWS = [
    *enumerate([*RANDOM_LINE_TEXTS, "x\n" * 9, MANY_LINES_TEXT]),
    (59, RANDOM_LINE_TEXTS[59]),
    *EDGE_CASE_ROWS,
]


def brute_force_line_dedup(rows, *run_lengths):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        lines, removed = (text or "").encode().split(b"\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for run_length in run_lengths:
            for run_indices in zip(*(non_blank_indices[n:] for n in range(run_length))):
                run = tuple(lines[i].strip() for i in run_indices)
                if run in seen:
                    removed.update(run_indices)
                seen.add(run)
        deduped_text = b"\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = (
            doc_id,
            len(non_blank_indices),
            len(removed),
            deduped_text.decode(),
        )
    return [results[row] for row in rows]


@pytest.mark.parametrize("min_run", [1, 3, 5])
def test_removes_repeated_runs_after_first_occurrence(
    spark_without_broadcasts, min_run
):
    result = remove_repeated_lines(documents(spark_without_broadcasts, ROWS), min_run)
    assert_rows_equal(
        records(result), brute_force_line_dedup(ROWS, *range(1, min_run + 1))
    )


@pytest.mark.parametrize("min_run", [1, 3, 5])
def test_winnowing_alone_finds_every_long_run(
    spark_without_broadcasts, monkeypatch, min_run
):
    original_outside_runs = line_dedup._outside_runs
    monkeypatch.setattr(
        line_dedup, "_outside_runs", lambda *args: original_outside_runs(*args).limit(0)
    )
    result = remove_repeated_lines(documents(spark_without_broadcasts, ROWS), min_run)
    assert_rows_equal(records(result), brute_force_line_dedup(ROWS, min_run))


def test_removes_repeats_shorter_than_window(spark):
    long_line = random_text(1, 2000)
    cases = [
        (1, long_line, 1, 0, long_line),
        (2, long_line, 1, 1, ""),
        (3, "a\nb\nfooter", 3, 0, "a\nb\nfooter"),
        (4, "c\n\n footer\r\nd", 3, 1, "c\n\nd"),
        (5, "a\nb", 2, 2, ""),
        (6, "e\nf\ne", 3, 1, "e\nf"),
        (7, "a\nb\nfooter\ng\nd", 5, 4, "g"),
    ]
    result = remove_repeated_lines(documents(spark, [case[:2] for case in cases]))
    assert_rows_equal(records(result), [(case[0], *case[2:]) for case in cases])


def test_empty_input_returns_empty_result(spark):
    assert records(remove_repeated_lines(documents(spark, []))) == []


def test_plan_has_no_python_udfs_or_cross_joins(sample, monkeypatch):
    monkeypatch.setattr(line_dedup, "materialize", lambda df: df)
    plan = get_query_plan(remove_repeated_lines(sample.tables.read("documents")))
    assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plan)
