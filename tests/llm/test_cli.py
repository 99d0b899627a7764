from maltlens.llm.cli import main
from maltlens.llm.token_files import read_token_files
from maltlens.sources.snapshots import SnapshotTable
from tests.support.compare import assert_rows_equal
from tests.support.tables import records


def test_subcommands_can_be_chained(spark, sample, tmp_path):
    articles_dir, decontaminated_dir, tokens_dir = (
        str(tmp_path / name) for name in ("articles", "cut", "tokens")
    )
    main(["extract-html", "--data", sample.folder, "--output", articles_dir])
    main(
        [
            "cut-benchmark",
            "--data",
            sample.folder,
            "--documents",
            articles_dir,
            "--output",
            decontaminated_dir,
        ]
    )
    main(
        ["write-token-files", "--documents", decontaminated_dir, "--output", tokens_dir]
    )

    assert (
        not SnapshotTable(spark, decontaminated_dir)
        .read()
        .filter("n_hit > 0")
        .isEmpty()
    )
    expected_ids = sample.tables.read("pages").select("page_id").toDF("doc_id")
    assert_rows_equal(
        records(read_token_files(spark, tokens_dir).select("doc_id")),
        records(expected_ids),
    )
