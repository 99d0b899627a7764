"""Small input tables covering edge cases.

All names, usernames, reviews, pages and corrupted text are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support.awkward_site import CAPTURES

NBSP = "\N{NO-BREAK SPACE}"
FOOTER = f"{NBSP}12 charactersann, Apr 2, 2020"
# Just before the daylight saving time transition (2:00 to 3:00) in the test time zone.
START_TIME = datetime(2025, 3, 9, 1, 59, 30)


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


STOP_WORDS = [(word,) for word in "a and didn is isn it of off t the was".split()]

NOUN_LEXICON = [
    *((noun, None) for noun in "berry box glass hop leaf malt peach wa woman".split()),
    ("ax", []),
    ("axe", [None]),
    ("axis", ["axes"]),
    ("base", ["bases"]),
    ("basis", ["bases"]),
    ("foot", ["feet", "feet"]),
    ("glasses", []),
    ("it", ["its"]),
    ("oat", ["oats"]),
    ("oaf", ["oats"]),
]

WORD_STEMS = [
    ("hoppy", "hoppi"),
    ("hoppi", "hop"),
    ("malts", "malt"),
    ("the", "th"),
    ("7", "vii"),
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "one two three four five",
    "ann, Apr 2, 2020",
    "ann, Feb 30, 2020",
    "ann, apr 2, 2020",
    "ann, Apr 2, 2020\n",
    f"Bright MALTS, 12oz pour; 7 of 100, 07!{NBSP}575 charactersBo_b.1, Apr 02, 2020",
    f"Dry{NBSP}finish.{NBSP}1,204 characterscy, Yesterday at 09:14 PM",
    f"Too long{NBSP}1,234,567,890 characterscy, May 9, 2021",
    f"No handle{NBSP}9 characters, May 9, 2021",
    f"Éclair CAFÉ 麦酒 🍺 thin\N{THIN SPACE}gap{FOOTER}",
    f"It isn't off-white, didn't fade; its axes, bases, oats was{FOOTER}",
    f"berries glasses boxes feet leaves women peaches s{FOOTER}",
    f' "quoted", back\\slash\\", tab\t, line\nfeed, return\r, both\r\n\v\f# {FOOTER}',
    '""',
    "\\N",
    "null",
    "\r",
    f"{'pine resin ' * 3000}{FOOTER}",
]


def _build_reviews() -> list[dict]:
    rng = random.Random(7)
    flavours = [f"flavour{i}" for i in range(60)]
    rows = []

    def add_reviews(beer_key: tuple, texts: list, ratings: tuple = ("4.10",)) -> None:
        for index, text in enumerate(texts):
            subscores = [rng.choice(["2", "3.5", " 4 ", "4.25", "5"]) for _ in range(5)]
            rows.append(
                dict(
                    zip(("brewery_name", "beer_name", "state", "beer_style"), beer_key)
                )
                | dict(zip(("look", "smell", "taste", "feel", "overall"), subscores))
                | {
                    "review_id": 3 * len(rows) - 30,
                    "abv": rng.choice(
                        ["5.5", "?", None, "", "Stout", "1e3", "5.", "4\n"]
                    ),
                    "avg_rating": ratings[index % len(ratings)],
                    "num_ratings": rng.choice(["1,204", "7", "-", ","]),
                    "ba_score": rng.choice(
                        [1.0, 3.5, 4.0, 4.5, 5.0, 0.0, None, float("nan")]
                    ),
                    "text": text,
                    "scraped_at": at(len(rows) * 7.000001),
                }
            )

    def generate_texts(count: int, flavour_offset: int) -> list[str]:
        vocabulary = flavours[flavour_offset : flavour_offset + 12]
        return [
            f"{' '.join(rng.choices(vocabulary, k=6))}{NBSP}40 charactersuser{rng.randrange(60)}"
            ", Jan 5, 2019"
            for _ in range(count)
        ]

    for i in range(10):
        style = ("Porter", "Stout", None)[i % 3]
        add_reviews(
            ("Works", f"Ale {i}", "North", style), generate_texts(21 + i, 4 * i)
        )
    shared_texts = generate_texts(22, 45)
    add_reviews(("Twin", "Same", "North", "Lager"), shared_texts)
    add_reviews(("Twin", "Same", "South", "Lager"), shared_texts)
    add_reviews(("Busy", "Hot", "North", "Porter"), generate_texts(600, 10))
    add_reviews(("Busy", "Hot", "North", "Stout"), generate_texts(3, 10))
    add_reviews(
        (None, None, None, None),
        EDGE_CASE_TEXTS + generate_texts(3, 20),
        ("3.50", "-", "NaN", "3,9", None),
    )
    add_reviews(("", "ale 1", "North", "Porter"), generate_texts(21, 30), (" 3.00 ",))
    add_reviews(
        ("Works", "Thirds", "North", "Porter"),
        generate_texts(21, 2),
        ("2.9", "3.0", "3.1"),
    )
    add_reviews(("Works", "Silent", "North", "Mute"), [None] * 21)
    add_reviews(("Works", "Copied", "North", "Stout"), generate_texts(7, 40) * 3)
    add_reviews(("Works", "Twenty", "North", "Stout"), generate_texts(20, 8))
    add_reviews(("Works", "Poor", "North", "Stout"), generate_texts(21, 8), ("2.99",))
    add_reviews(("Works", "Unrated", "North", "Stout"), generate_texts(21, 8), ("-",))
    add_reviews(("Works", "Strange", None, "Stout"), [f"unheard words{FOOTER}", "", ""])
    return rows


BEER_REVIEWS = _build_reviews()


def _build_dump_lines() -> list[str]:
    def make_line(oid: object = "a", **fields: object) -> str:
        return json.dumps({"_id": {"$oid": oid}, **fields})

    def make_recrawl_line(row: dict, oid: str, **extra_fields: object) -> str:
        key_columns = ("brewery_name", "beer_name", "state", "beer_style", "text")
        return make_line(
            oid, **{name: row[name] for name in key_columns}, **extra_fields
        )

    null_key_review = next(
        row for row in BEER_REVIEWS if row["text"] == EDGE_CASE_TEXTS[8]
    )
    duplicated_review = next(
        row for row in BEER_REVIEWS if row["beer_name"] == "Copied"
    )
    twenty_review_beer = {
        "brewery_name": "Works",
        "beer_name": "Twenty",
        "state": "North",
    }
    id_prefix = '{"_id":{"$oid":"z"},'
    return [
        make_recrawl_line(BEER_REVIEWS[0], "b", avg_rating="1.0", ba_score=2),
        make_recrawl_line(BEER_REVIEWS[0], "b", avg_rating="4.9"),
        make_recrawl_line(null_key_review, "c", num_ratings=12, ba_score=None),
        make_recrawl_line(duplicated_review, "d", avg_rating="4.4"),
        make_line(
            "e",
            **twenty_review_beer,
            beer_style="Stout",
            avg_rating="4",
            text=f"flavour1 more{FOOTER}",
        ),
        make_line(
            "f",
            text=' ~ "é" \\ \n 🍺: ',
            Look="4",
            look="~5",
            line_id=1,
            **{"taste.v2": 1.5},
        ),
        make_line(
            "f",
            text="",
            abv=12345678901234567890123,
            ba_score=1e-3,
            end="",
            corrupt="x",
        ),
        make_line("", mouthfeel=[1, {"a": "b"}], flag=True, **{"": None, "`": "tick"}),
        *(
            make_line(ba_score=invalid_score)
            for invalid_score in ("4.5", "NaN", "", True, [4], {})
        ),
        *(make_line(invalid_oid) for invalid_oid in (None, 7, {"$oid": "x"})),
        '{"_id": "{\\"$oid\\": \\"x\\"}"}',
        '{"_id": [{"$oid": "x"}]}',
        '{"_id":{"$oid":1,"$oid":"last"},"state":"a","state":"b","bros":"1","bros":null}',
        id_prefix + '"ba_score":"bad","ba_score":4,"te\\u0078t":"escaped name"}',
        " \t{}\r",
        *(
            id_prefix + suffix
            for suffix in ('"a":NaN}', '"a":01}', '"a":1,}', "'a':1}", '"a":"\t"}')
        ),
        *(
            make_line() + suffix
            for suffix in (" x", ",{}", "]}", "{}", ',{"end":""}]}')
        ),
        *(
            id_prefix + '"text":"cut',
            id_prefix + '"a":"\\q"}',
            f"[{make_line()}]",
            "export interrupted",
        ),
        *("null", "42", '"text"', "", " \t", NBSP),
    ]


REVIEW_DUMP = [
    (2 * index, "dump.json", line) for index, line in enumerate(_build_dump_lines())
]


def _make_catalog_record(
    beer_id: int,
    beer_name: str | None,
    brewery_name: str | None,
    *similar_ids: int | None,
) -> dict:
    similar_fields = {
        f"similar{rank}": similar_id for rank, similar_id in enumerate(similar_ids, 1)
    }
    beer_fields = {
        "beer_name": beer_name,
        "brewery_name": brewery_name,
        "state": "North",
        "beer_style": "Porter",
    }
    return {
        "beer_id": beer_id,
        **beer_fields,
        "top1": f"word{beer_id}",
        "top2": "",
        **similar_fields,
    }


BEER_CATALOG = [
    _make_catalog_record(-4, "Below Zero", "Works", 2),
    _make_catalog_record(2, "Amber Ale", "Zed Works", 3, 3, 2, 99, None),
    _make_catalog_record(3, "Pale Ale", "Alder Works", 2, 4, 99, 99, 5),
    _make_catalog_record(4, "Ale One", "Ale House", 3, None, 5),
    _make_catalog_record(5, "Ale One", "Ale House", 4, 2),
    _make_catalog_record(8, "Kale Sour", None, 9),
    _make_catalog_record(9, None, "a (b) [c] 50% $1 \\E.*", 8),
    _make_catalog_record(10, None, None) | {"state": None, "beer_style": None},
    _make_catalog_record(11, "Weiße - Bräu", "aaaaa ÄÄÄÄ 🍺🍺🍺", 2),
    _make_catalog_record(12, "Ale 0", "Works", 2),
    _make_catalog_record(13, "Ale 0", "Works", 12),
    _make_catalog_record(14, "\N{FULLWIDTH LATIN SMALL LETTER A}le", "", 2),
    *(
        _make_catalog_record(20 + n, f"Ale No. {n % 12}", "Chain", 19 + n, 21 + n, 2)
        for n in range(25)
    ),
    _make_catalog_record(10**12, "Far", "Away", 2),
]


def _make_catalog_update(update_id: int, offset_seconds: float, record: dict) -> dict:
    return {"update_id": update_id, "published_at": at(offset_seconds), **record}


CATALOG_UPDATES = [
    _make_catalog_update(1, 100, _make_catalog_record(2, "Other Beer", None)),
    _make_catalog_update(2, 100, _make_catalog_record(2, "Tie Winner", "Zed Works", 3)),
    _make_catalog_update(2, 100, _make_catalog_record(2, "Tie Winner", "Zed Works", 3)),
    _make_catalog_update(3, 400, BEER_CATALOG[1]),
    _make_catalog_update(4, 50, _make_catalog_record(2, "Late And Old", "Zed Works")),
    _make_catalog_update(5, 200, _make_catalog_record(6, "New Id", "Works", 2)),
    _make_catalog_update(6, 0, _make_catalog_record(10, None, None)),
]

_SEARCH_TEXTS = [
    *(
        None,
        "",
        " ",
        "a",
        "Al",
        "Ale",
        "ale",
        "ALE",
        "Ale ",
        " Ale",
        "Pal",
        "Ale No. 1",
        "zzz",
    ),
    *(
        "aaa",
        "äää",
        "ÄÄ",
        "Weiß",
        "🍺🍺",
        "🍺🍺🍺",
        "a (b",
        ".*",
        "\\E.",
        "50%",
        "$1 ",
        "e - A",
    ),
    *("Works", "orks", "Ale One - Ale House", "Ale One - Ale House!", "x" * 500),
]
SEARCH_QUERIES = [
    *(
        (100 + n, n % 3 or None, at(1000 + 11 * n), q, None)
        for n, q in enumerate(_SEARCH_TEXTS)
    ),
    (1, 7, at(0), "Ale", None),
    (2, 7, at(30), "Ale O", "Ale One - Ale House"),
    (2, 7, at(30), "Ale O", "Ale One - Ale House"),
    (3, 7, at(60.000001), "Kal", "Kale Sour"),
    (4, 7, at(120), "Kale", None),
    (5, 7, at(120), None, None),
    (6, 8, at(0), "x", ""),
    (7, None, at(0), "x", "kale sour"),
    (8, 7, at(90), "late", None),
]

RESULT_REQUESTS = [
    (1, 7, at(29.999999), 2),
    (2, 7, at(30), 4),
    (2, 7, at(30), 4),
    (3, 7, at(100), 2),
    (4, 7, at(330), 5),
    (5, 7, at(330.000001), 8),
    (6, None, at(1), None),
    (7, None, at(199), 6),
    (8, 9, at(200), 6),
    (9, 8, at(5), None),
    (10, 8, at(-1), 10),
    (11, 9, at(75), -1),
    *((100 + n, n % 4 or None, at(9 * n), 2) for n in range(600)),
]

_TASTE_QUERY_TEXTS = [
    None,
    "",
    "the and",
    "unheard",
    "flavour3",
    "FLAVOUR3 flavour3",
    "Berries, flavour50",
]
TASTE_QUERIES = list(enumerate(_TASTE_QUERY_TEXTS))


def _build_embeddings() -> list[tuple]:
    rng = random.Random(3)
    base_vectors = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(12)]
    scaled_vectors = [
        [value * factor for value in base_vectors[0]] for factor in (1, 2**-60, 2**60)
    ]
    invalid_vectors = [
        None,
        [],
        base_vectors[1][:63],
        *(
            [invalid_value, *base_vectors[1][1:]]
            for invalid_value in (None, float("nan"))
        ),
    ]
    vectors = [
        *base_vectors,
        *scaled_vectors,
        [0.0] * 64,
        [float("inf")] * 64,
        *invalid_vectors,
    ]
    return [(vector_id, vector, 0) for vector_id, vector in enumerate(vectors)]


TABLES = {
    "beer_reviews": BEER_REVIEWS,
    "review_dump": REVIEW_DUMP,
    "site_pages": CAPTURES,
    "beer_catalog": BEER_CATALOG,
    "catalog_updates": CATALOG_UPDATES,
    "search_queries": SEARCH_QUERIES,
    "result_requests": RESULT_REQUESTS,
    "taste_queries": TASTE_QUERIES,
    "stop_words": STOP_WORDS,
    "noun_lexicon": NOUN_LEXICON,
    "word_stems": WORD_STEMS,
    "embeddings": _build_embeddings(),
}
