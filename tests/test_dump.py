from maltlens.plans.reviews import queries
from maltlens.plans.reviews.dump import load_dump
from maltlens.plans.reviews.flatten import flatten_documents
from maltlens.plans.reviews.merge import merge_dump
from maltlens.sources.schemas import REVIEW_FIELDS
from maltlens.sources.snapshots import SnapshotTable
from maltlens.sources.tables import Tables
from tests.support import awkward, plain_dump
from tests.support.compare import assert_rows_equal, values
from tests.support.tables import create_dataframe, records


def test_load_matches_reference(dataset):
    expected = plain_dump.load(dataset.rows("review_dump"))
    assert_rows_equal(dataset.run(queries.load_review_dump), expected)


def test_flatten_matches_reference(dataset):
    expected = plain_dump.cells(dataset.rows("review_dump"))
    assert_rows_equal(dataset.run(queries.flatten_review_documents), expected)


def test_merge_matches_reference(dataset):
    expected = plain_dump.merge(
        dataset.rows("beer_reviews"), dataset.rows("review_dump")
    )
    assert_rows_equal(dataset.run(queries.merge_recrawled_reviews), expected)


def test_load_preserves_file_order_and_is_idempotent(spark, tmp_path):
    # Synthetic JSON lines; one is deliberately truncated.
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump/2.json").write_bytes(b'{"_id":{"$oid":"c"}}\r\n{"_id":')
    (tmp_path / "dump/1.json").write_bytes(
        b'{"_id":{"$oid":"a"}}\n\n{"_id":{"$oid":"b"}}\n'
    )
    lines_df = Tables(spark, review_dump=f"{tmp_path}/dump").read_dump("json")
    for _ in range(2):
        load_dump(lines_df, str(tmp_path))

    reviews_df = (
        SnapshotTable(spark, f"{tmp_path}/reviews").read().select("line_id", "doc_id")
    )
    assert_rows_equal(records(reviews_df), [(1, "a"), (3, "b"), (4, "c")])
    quarantine_df = SnapshotTable(spark, f"{tmp_path}/quarantine").read()
    assert_rows_equal(records(quarantine_df), [(5, "2.json", "malformed", '{"_id":')])


def test_wide_table_has_typed_column_per_field(spark, tmp_path):
    documents = [
        '{"look":"4","Look":1,"a.b":{"c":"d"}}',
        '{"look":5,"line_id":2.5}',
        "[]",
    ]
    lines_df = create_dataframe(
        spark, "review_dump", [(n, "f", line) for n, line in enumerate(documents)]
    )
    flatten_documents(lines_df, str(tmp_path))

    wide_df = SnapshotTable(spark, str(tmp_path)).read()
    assert wide_df.columns == ["line_id", "look_", "a_b", "line_id_", "look"]
    assert wide_df.schema["look_"].metadata == {"field": "Look"}
    assert_rows_equal(
        records(wide_df), [(0, 1.0, '{"c":"d"}', None, "4"), (1, None, None, 2.5, "5")]
    )


def test_flatten_splits_fields_across_tables_above_column_limit(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.pivotMaxValues", "2")
    lines_df = create_dataframe(
        session, "review_dump", [(1, "f", '{"a":1,"b":2,"c":3}'), (2, "f", '{"c":4}')]
    )
    cells_df = flatten_documents(lines_df, str(tmp_path), fields_per_table=2)
    assert_rows_equal(records(cells_df), plain_dump.cells(records(lines_df)))

    main_df, overflow_df = (
        SnapshotTable(spark, f"{tmp_path}/{part}").read() for part in ("", "part1")
    )
    assert (main_df.columns, overflow_df.columns) == (
        ["line_id", "a", "c"],
        ["line_id", "b"],
    )
    joined_rows = records(main_df.join(overflow_df, "line_id"))
    assert_rows_equal(joined_rows, [(1, 1.0, 3.0, 2.0), (2, None, 4.0, None)])


def test_merge_is_idempotent(spark, tmp_path):
    existing_df = create_dataframe(spark, "beer_reviews", awkward.BEER_REVIEWS)
    lines_df = create_dataframe(spark, "review_dump", awkward.REVIEW_DUMP)
    first_df, second_df = (
        merge_dump(existing_df, lines_df, str(tmp_path)) for _ in range(2)
    )

    columns = ("review_id", *REVIEW_FIELDS, "scraped_at")
    assert_rows_equal(
        records(second_df.select(*columns)), records(first_df.select(*columns))
    )
    quarantine = records(SnapshotTable(spark, f"{tmp_path}/quarantine").read())
    expected_statuses = {("malformed",), ("no_id",), ("bad_score",), ("no_text",)}
    assert set(values(quarantine, "status")) == expected_statuses
