import shutil

import pytest

import corpus_pipeline
from maltlens.llm import queries, sql
from maltlens.sources.scratch import materialize
from tests.llm import test_exact_dedup, test_simhash
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support.compare import values
from tests.support.tables import records

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_filters_previous_stage_output(
    sample, sample_texts, corpus_sql, tmp_path
):
    # Add synthetic near-duplicates of the longest texts.
    longest_rows = sorted(sample_texts, key=lambda row: -len(row[1]))[:10]
    rows = sample_texts + [
        (10**6 + doc_id, f"{text} postscript") for doc_id, text in longest_rows
    ]
    documents(sample.spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels.parquet", "benchmark.parquet"):
        shutil.copyfile(f"{sample.folder}/{name}", tmp_path / name)

    def run_query(query):
        return records(query(sample.spark, str(tmp_path)))

    quality_ids = {
        row["doc_id"]
        for row in run_query(queries.quality_classifier)
        if row["predicted"]
    }
    quality_rows = [row for row in rows if row[0] in quality_ids]
    distinct_rows = [
        row
        for row, group in zip(
            quality_rows, test_exact_dedup.brute_force_exact_dedup(quality_rows)
        )
        if group[3]
    ]
    canonical_ids = {
        canonical_id
        for _, _, canonical_id in test_simhash.brute_force_simhash_dedup(distinct_rows)
    }
    contamination_rows = corpus_sql(sql.BENCHMARK_DECONTAMINATION)
    contaminated_ids = {
        row["doc_id"] for row in contamination_rows if row["contaminated"]
    }
    clean_ids = {
        doc_id for doc_id in canonical_ids if doc_id % 10**6 not in contaminated_ids
    }
    assert (
        len(rows)
        > len(quality_rows)
        > len(distinct_rows)
        > len(canonical_ids)
        > len(clean_ids)
        > 0
    )
    assert sorted(row["doc_id"] for row in run_query(corpus_pipeline.run)) == sorted(
        clean_ids
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_filter_stages_preserve_schema_and_return_subset_of_input(sample, name, rows):
    docs_df = materialize(documents(sample.spark, rows))
    filtered_df = STAGES[name](sample.spark, docs_df, sample.folder)
    assert filtered_df.dtypes == docs_df.dtypes
    assert set(values(records(filtered_df), "doc_id", "text")) <= set(rows)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_tokenize_stage_encodes_every_row(sample, rows):
    encoded_df = corpus_pipeline.tokenize(
        sample.spark, documents(sample.spark, rows), sample.folder
    )
    assert [row["n_tokens"] >= 2 for row in records(encoded_df)] == [True] * len(rows)
