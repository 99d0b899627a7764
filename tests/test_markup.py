import random

from maltlens.operators.markup import (
    TEXT,
    TEXT_NODES,
    attribute,
    every,
    fields,
    extract_html_fields,
)
from tests.support.plain_crawl import parse_html
from tests.support.tables import create_dataframe, records

# Synthetic fragments, concatenated at random to produce deliberately malformed HTML.
HTML_FRAGMENTS = [
    *(
        "<div class='break'>",
        '<DIV CLASS="a break">',
        "<div class=breaker>",
        "</div>",
        "</DIV >",
    ),
    *(
        "<span>",
        "</span>",
        "<p>",
        "<br>",
        "<br />",
        "</br>",
        "<a href=/x?a&amp;b>",
        "</a>",
    ),
    *("<a title='>' href = \"y\">", "<!-- <span> -->", "<script>'<span>'</script>"),
    *("word", " ", "&amp;", "&#9733;", "é\n"),
]


def read(spark, extractor, pages):
    rows = [(index, "k", html) for index, html in enumerate(pages)]
    pages_df = create_dataframe(spark, "n int, kind string, html string", rows)
    return [
        row["part"]
        for row in records(
            extract_html_fields(pages_df, {"part": ("k", extractor)}).orderBy("n")
        )
    ]


def test_malformed_html_parsing_matches_standard_parser(spark):
    rng = random.Random(8)
    pages = ["".join(rng.choices(HTML_FRAGMENTS, k=40)) for _ in range(400)]
    expected = [
        [
            {
                "href": anchor.attributes["href"],
                "text": anchor.text().replace("'<span>'", ""),
            }
            for anchor in parse_html(page).in_boxes("a")
        ]
        for page in pages
    ]
    link_extractor = every("div.break a", fields(href=attribute("href"), text=TEXT))
    assert read(spark, link_extractor, pages) == expected


def test_table_cells_and_rows_are_closed_implicitly(spark):
    page = (
        "<table><tr><td>a<td>b<b>c</b><tr><td><table><tr><td>d</table>e<td>cut <a hre"
    )
    expected_cells = [[["a"], ["b", "c"]], [["d", "e"], ["d"], ["cut "]], [["d"]]]
    assert read(spark, every("tr", every("td", TEXT_NODES)), [page, ""]) == [
        expected_cells,
        [],
    ]


def test_url_query_parameters_are_not_decoded_as_html_entities(spark):
    raw_href = "/d/?c=US&region=CA&section=2&copy=1&amp;a=&#38;&notit;&lt;b&gt &amp"
    decoded_href = "/d/?c=US&region=CA&section=2&copy=1&a=&&notit;<b> &"
    assert read(spark, every("a", attribute("href")), [f'<a href="{raw_href}">']) == [
        [decoded_href]
    ]
