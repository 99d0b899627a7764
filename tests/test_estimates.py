"""Test that the sketch-based reports stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

from maltlens.plans.reviews.queries import approx_review_summary
from maltlens.plans.reviews.sql import REVIEW_FOOTERS
from maltlens.plans.text.queries import approx_vocabulary
from maltlens.plans.text.sql import TEXT_CTES
from tests.support.compare import values


def test_approx_vocabulary_within_error_bounds(dataset):
    term_counts_sql = (
        f"{TEXT_CTES} SELECT term, sum(n)::BIGINT FROM counts GROUP BY term"
    )
    exact = dict(values(dataset.sql(term_counts_sql)))
    estimated = dict(values(dataset.run(approx_vocabulary)))
    max_error = math.ceil(sum(exact.values()) / 100_000)
    assert len(estimated) == min(7500, len(exact))
    assert all(
        count > 0 and abs(count - exact[term]) <= max_error
        for term, count in estimated.items()
    )
    max_omitted_count = max(
        (exact[term] for term in exact.keys() - estimated.keys()), default=0
    )
    assert max_omitted_count <= min(exact[term] for term in estimated) + 2 * max_error


def test_approx_review_summary_within_error_bounds(dataset):
    groups = defaultdict(list)
    for row in dataset.sql(
        f"FROM beer_reviews JOIN ({REVIEW_FOOTERS}) USING (review_id)"
    ):
        state, style = row["state"], row["beer_style"]
        for key in (
            ("all", None, None),
            ("state", state, None),
            ("style", state, style),
        ):
            groups[key].append(row)

    summary = {row[:3]: row[3:] for row in values(dataset.run(approx_review_summary))}
    assert summary.keys() == groups.keys()
    for key, (count, approx_reviewers, *quantiles) in summary.items():
        exact_reviewers = len({row["reviewer"] for row in groups[key]} - {None})
        scores = sorted(
            row["ba_score"] for row in groups[key] if 1 <= (row["ba_score"] or 0) <= 5
        )
        assert count == len(groups[key])
        assert abs(approx_reviewers - exact_reviewers) <= max(2, 0.05 * exact_reviewers)
        for probability, value in zip((0.5, 0.9), quantiles):
            assert value in scores if scores else value is None
            rank_tolerance = 0.01 * len(scores) + 1
            min_rank = bisect_left(scores, value) + 1
            max_rank = bisect_right(scores, value)
            assert (
                min_rank - rank_tolerance
                <= probability * len(scores)
                <= max_rank + rank_tolerance
            )
