"""Fuzz tests that compare column functions with pure-Python reference implementations.

All input text is synthetic, and most of it is deliberately corrupted.
"""

import random
import re
from datetime import datetime

from pyspark.sql.functions import col

from maltlens.functions import labels
from maltlens.functions.text import SEPARATORS, normalize_for_splitting, split_words
from maltlens.plans.reviews.dump import parse_dump
from maltlens.plans.reviews.flatten import flatten_documents
from tests.support import plain_dump
from tests.support.awkward import NBSP
from tests.support.compare import assert_rows_equal, values
from tests.support.tables import create_dataframe, records


def generate_corrupted_texts(text, insertions, count):
    """Yield copies of `text` with one or two random substrings replaced from `insertions`."""
    rng = random.Random(len(text))
    for _ in range(count):
        corrupted = text
        for _ in range(rng.randint(1, 2)):
            start = rng.randint(0, len(corrupted))
            corrupted = (
                corrupted[:start]
                + rng.choice(insertions)
                + corrupted[start + rng.randrange(3) :]
            )
        yield corrupted


def test_corrupted_json(spark, tmp_path):
    line = '{"_id":{"$oid":"a"},"ba_score":-4.5e1,"x":[1,{"y":"\\""}],"text":"b\\\\","z":null}'
    insertions = [
        *"\"\\{}[],:~ \t\n\f01-+.e/'",
        "",
        "true",
        "//",
        "/**/",
        "1e999",
        "\\u0041",
        NBSP,
    ]
    texts = enumerate(generate_corrupted_texts(line, insertions, 3000))
    rows = [{"line_id": line_id, "line": text} for line_id, text in texts]
    columns = ("line_id", "status", "doc_id", "ba_score")
    parsed_df = parse_dump(create_dataframe(spark, "review_dump", rows)).select(
        *columns
    )
    assert_rows_equal(records(parsed_df), values(plain_dump.load(rows), *columns))

    flattened_df = flatten_documents(
        create_dataframe(spark, "review_dump", rows[:300]), str(tmp_path)
    )
    assert_rows_equal(records(flattened_df), plain_dump.cells(rows[:300]))


def test_lowercases_only_ascii_letters_in_ascii_and_unicode_text(spark):
    insertions = [*"IZ,\t É\N{KELVIN SIGN}İΣ😀", "", NBSP]
    texts = [
        None,
        "",
        *generate_corrupted_texts(
            f"Dark MALT, thin head{NBSP}12 charactersIan", insertions, 500
        ),
    ]

    def tokenize(text):
        return re.findall(
            f"[^{re.escape(SEPARATORS)}]+", (text or "").encode().lower().decode()
        )

    texts_df = create_dataframe(spark, "id int, text string", list(enumerate(texts)))
    words_df = texts_df.select(
        "id", split_words(normalize_for_splitting(col("text"))).alias("words")
    )
    assert dict(values(records(words_df))) == dict(enumerate(map(tokenize, texts)))


def parse_footer(text):
    def parse_date(date_text):
        try:
            matches_format = re.fullmatch(
                "[A-Z][a-z]{2} [0-9]{1,2}, [0-9]{4}", date_text
            )
            return (
                datetime.strptime(date_text, "%b %d, %Y").date()
                if matches_format
                else None
            )
        except ValueError:
            return None

    _, has_nbsp, footer = text.rpartition(NBSP)
    full_match = re.fullmatch(
        "([0-9][0-9,]{0,8}) characters([^, ]+), (.*)", footer, re.DOTALL
    )
    if has_nbsp and full_match:
        return (
            full_match[2],
            int(full_match[1].replace(",", "")),
            parse_date(full_match[3]),
        )
    short_match = re.fullmatch("([^, ]+), (.*)", text, re.DOTALL)
    if not has_nbsp and short_match and parse_date(short_match[2]):
        return short_match[1], None, parse_date(short_match[2])
    return None, None, None


def test_match_tier_and_highlight_handle_unicode_and_regex_metacharacters(spark):
    rng = random.Random(1)
    alphabets = [
        "aA b",
        "aA\\$.*[^",
        "\\QE",
        "éÉßẞ",
        "σςΣ α",
        "kK\N{KELVIN SIGN}ſs",
        "🍺a\n",
    ]
    pairs = [
        tuple("".join(rng.choices(alphabet, k=size)) for size in (12, 1 + i % 3))
        for alphabet in alphabets
        for i in range(300)
    ]
    expected = []
    for label, query in (pair for pair in pairs if pair[1].lower() in pair[0].lower()):
        highlighted = label
        for match in reversed(
            list(re.finditer(re.escape(query.lower()), label.lower()))
        ):
            start, end = match.span()
            highlighted = f"{highlighted[:start]}<strong>{highlighted[start:end]}</strong>{highlighted[end:]}"
        tier = (
            1 if label.lower().startswith(query.lower()) else 2 if query in label else 3
        )
        expected.append((label, query, tier, highlighted))

    columns = col("label"), col("typed")
    match_position = labels.locate_ignore_case(*columns)
    matches_df = create_dataframe(spark, "label string, typed string", pairs).filter(
        match_position > 0
    )
    ranked_df = matches_df.select(
        "*", labels.match_tier(*columns, match_position), labels.highlight(*columns)
    )
    assert_rows_equal(records(ranked_df), expected)
