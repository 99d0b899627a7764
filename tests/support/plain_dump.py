"""Pure-Python reference implementation of the review dump queries, built on `json`."""

import json
import string

from maltlens.sources.schemas import BEER_KEY, REVIEW_FIELDS

REFRESHED_COLUMNS = ("avg_rating", "num_ratings", "ba_score")
JSON_TYPE_NAMES = {type(None): "null", str: "string", int: "number", float: "number"}


def parse_json_object(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def _get_validation_status(document):
    if document is None:
        return "malformed"
    if (
        not isinstance(document.get("_id"), dict)
        or type(document["_id"].get("$oid")) is not str
    ):
        return "no_id"
    return (
        "ok"
        if JSON_TYPE_NAMES.get(type(document.get("ba_score"))) in ("null", "number")
        else "bad_score"
    )


def load(lines):
    for row in lines:
        if row["line"].strip(string.whitespace):
            document = parse_json_object(row["line"])
            fields = dict.fromkeys(("doc_id", *REVIEW_FIELDS))
            if _get_validation_status(document) == "ok":
                fields["doc_id"] = document["_id"]["$oid"]
                for name in (
                    name for name in REVIEW_FIELDS if document.get(name) is not None
                ):
                    fields[name] = (float if name == "ba_score" else str)(
                        document[name]
                    )
            yield {
                "line_id": row["line_id"],
                "status": _get_validation_status(document),
                **fields,
            }


def cells(lines):
    parsed = {row["line_id"]: parse_json_object(row["line"]) for row in lines}
    documents = {
        line_id: document
        for line_id, document in parsed.items()
        if document is not None
    }
    for field in set().union(*documents.values()):
        for line_id, document in documents.items():
            value = document.get(field)
            json_type = (
                JSON_TYPE_NAMES.get(type(value), "other")
                if field in document
                else "absent"
            )
            number = float(value) if json_type == "number" else None
            yield line_id, field, json_type, (
                value if json_type == "string" else None
            ), number


def merge(existing_rows, lines):
    def get_merge_key(row):
        return tuple(row[name] for name in (*BEER_KEY, "text"))

    def merge_row(row, update, action):
        metadata = {
            "review_id": row.get("review_id"),
            "line_id": update.get("line_id"),
            "action": action,
        }
        beer_key = {name: row[name] for name in BEER_KEY}
        return (
            metadata
            | beer_key
            | {name: update[name] for name in REFRESHED_COLUMNS}
            | {"text": row["text"]}
        )

    loaded_rows = sorted(load(lines), key=lambda row: row["line_id"])
    incoming = {get_merge_key(row): row for row in loaded_rows if row["text"]}
    for row in existing_rows:
        update = incoming.get(get_merge_key(row))
        yield merge_row(row, update or row, "matched" if update else "kept")
    for new_key in incoming.keys() - set(map(get_merge_key, existing_rows)):
        yield merge_row(incoming[new_key], incoming[new_key], "inserted")
