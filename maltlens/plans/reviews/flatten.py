"""Flatten JSON documents with varying schemas into a wide table with one column per field."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    arrays_zip,
    bool_and,
    col,
    count,
    desc,
    explode,
    floor,
    get,
    inline,
    lit,
    reverse,
    sequence,
    when,
)

from maltlens.functions import strict_json
from maltlens.operators.joins import join_dimension
from maltlens.operators.ordered import add_row_number
from maltlens.operators.sizing import spread
from maltlens.sources.scratch import materialize
from maltlens.sources.snapshots import publish

_FIELDS_PER_TABLE = 500


def _discover_fields(documents: DataFrame, fields_per_table: int) -> DataFrame:
    """Infer the schema, returning each `field` with its `is_numeric` flag and output table `part`.

    A field is numeric if all its non-null values are numbers. Part 0 has the most frequent fields.
    """
    is_numeric = strict_json.token_kind(col("token")).isin("number", "null")
    members = documents.select(inline(arrays_zip("fields", "tokens"))).toDF(
        "field", "token"
    )
    field_stats = members.groupBy("field").agg(
        bool_and(is_numeric).alias("is_numeric"), count("*").alias("occurrences")
    )
    ranked = add_row_number(field_stats, [desc("occurrences"), "field"], "place")
    return ranked.withColumn("part", floor(col("place") / fields_per_table)).drop(
        "place"
    )


def _build_column_names(fields: list[str]) -> dict[str, str]:
    """Map fields to sanitized, case-insensitively unique column names (`Look` may become `look_`)."""
    sanitized = {
        field: re.sub(r"\W", "_", field.lower(), flags=re.ASCII) or "_"
        for field in fields
    }
    column_names, used_names = {}, {"line_id"}
    for field in sorted(fields, key=lambda field: sanitized[field] != field):
        name = sanitized[field]
        while name in used_names:
            name += "_"
        column_names[field] = name
        used_names.add(name)
    return column_names


def _get_field_token(field: Column) -> Column:
    return get("tokens", (array_position("fields", field) - 1).cast("int"))


def _build_wide_table(documents: DataFrame, is_numeric: dict[str, bool]) -> DataFrame:
    column_names = _build_column_names(list(is_numeric))

    def parse_field(field: str) -> Column:
        parse = (
            strict_json.number_value if is_numeric[field] else strict_json.text_value
        )
        return parse(col(column_names[field])).alias(
            column_names[field], metadata={"field": field}
        )

    tokens = (
        _get_field_token(lit(field)).alias(column_names[field]) for field in is_numeric
    )
    return documents.select("line_id", *tokens).select(
        "line_id", *map(parse_field, is_numeric)
    )


def flatten_documents(
    lines: DataFrame, output: str, fields_per_table: int = _FIELDS_PER_TABLE
) -> DataFrame:
    """Publish the documents as a wide table at `output` and return its cells in long format.

    Lines that are not JSON objects are skipped. Numeric fields become double columns and all others
    become strings, with the original field name stored in the column metadata. In the returned
    rows, `kind` distinguishes an absent field from an explicit null.

    The number of fields is unbounded. Those beyond the `fields_per_table` most frequent overflow
    into tables `part1`, `part2`, etc. under `output`, keyed by `line_id`. The `fields` table maps
    each field to its part.
    """
    members = col("members")
    parsed = spread(lines).withColumn("members", strict_json.parse_members(col("line")))
    # Reverse the arrays so that lookups return the last occurrence of a duplicate key.
    documents = materialize(
        parsed.select(
            "line_id",
            reverse(strict_json.member_names(members)).alias("fields"),
            reverse(strict_json.member_tokens(members)).alias("tokens"),
        )
    ).dropna(subset="fields")
    fields = _discover_fields(documents, fields_per_table)
    last_part = fields.agg(F.max("part")).first()[0] or 0
    for part in range(last_part + 1):
        part_fields = (
            fields.filter(col("part") == part).select("field", "is_numeric").collect()
        )
        path = f"{output}/part{part}" if part else output
        publish(_build_wide_table(documents, dict(sorted(part_fields))), path)
    fields = publish(fields, f"{output}/fields")

    field, token = col("field"), col("token")
    exploded = documents.withColumn("part", explode(sequence(lit(0), lit(last_part))))
    cells = join_dimension(exploded, fields.select("part", "field"), "part", "inner")
    cells = cells.withColumn("token", _get_field_token(field))
    kind = when(array_contains("fields", field), strict_json.token_kind(token))
    return cells.select(
        "line_id",
        field,
        kind.otherwise("absent").alias("kind"),
        strict_json.string_value(token).alias("text_value"),
        strict_json.number_value(token).alias("number_value"),
    )
