"""Load a JSON-lines export of the review store and quarantine invalid lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from maltlens.functions import strict_json
from maltlens.operators.sizing import spread
from maltlens.sources.schemas import REVIEW_FIELDS
from maltlens.sources.scratch import materialize
from maltlens.sources.snapshots import publish

LOADED_COLUMNS = ("doc_id", "line_id", *REVIEW_FIELDS)
QUARANTINE_COLUMNS = ("line_id", "dump_file", "status", "line")


def parse_dump(lines: DataFrame, require_text: bool = False) -> DataFrame:
    """Parse and validate each non-blank line, and materialize the result.

    `status` is the first of these that applies:
        malformed: The line is not exactly one standard JSON object.
        no_id: There is no string at `_id.$oid`.
        bad_score: `ba_score` is neither a number nor null.
        no_text: `require_text` is set and the text is null or empty.
        ok: The line is valid.

    Valid rows have `doc_id` and the review fields; rejected rows keep the raw `line` instead.
    """
    document = strict_json.parse_fields(col("line"), ["_id", *REVIEW_FIELDS])
    parsed = spread(lines.filter(col("line").rlike(r"\S"))).withColumn(
        "document", document
    )

    def get_token(name: str) -> Column:
        return strict_json.field_token(col("document"), name)

    parsed = parsed.withColumn(
        "id_token", strict_json.nested_token(get_token("_id"), "$oid")
    )
    values = {
        "doc_id": strict_json.string_value(col("id_token")),
        **{name: strict_json.text_value(get_token(name)) for name in REVIEW_FIELDS},
        "ba_score": strict_json.number_value(get_token("ba_score")),
    }
    status = (
        when(col("document").isNull(), "malformed")
        .when(values["doc_id"].isNull(), "no_id")
        .when(
            ~strict_json.token_kind(get_token("ba_score")).isin("number", "null"),
            "bad_score",
        )
        .when(lit(require_text) & (coalesce(values["text"], lit("")) == ""), "no_text")
        .otherwise("ok")
    )
    is_valid = col("status") == "ok"
    return materialize(
        parsed.withColumn("status", status).select(
            "line_id",
            "dump_file",
            "status",
            when(~is_valid, col("line")).alias("line"),
            *(when(is_valid, value).alias(name) for name, value in values.items()),
        )
    )


def filter_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid reviews from the output of `parse_dump`."""
    return parsed.filter(col("status") == "ok").select(*LOADED_COLUMNS)


def filter_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected rows from the output of `parse_dump`, with their raw text."""
    return parsed.filter(col("status") != "ok").select(*QUARANTINE_COLUMNS)


def load_dump(lines: DataFrame, output: str) -> DataFrame:
    """Overwrite the `reviews` and `quarantine` tables in `output` and return each line's status."""
    parsed = parse_dump(lines)
    quarantine = publish(filter_rejected_lines(parsed), f"{output}/quarantine")
    reviews = publish(filter_accepted_lines(parsed), f"{output}/reviews")
    loaded = reviews.select(
        "line_id", lit("ok").alias("status"), "doc_id", *REVIEW_FIELDS
    )
    return loaded.unionByName(
        quarantine.select("line_id", "status"), allowMissingColumns=True
    )
