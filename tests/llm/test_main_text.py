import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from maltlens.llm import queries
from maltlens.llm.main_text import extract_main_text, main_text
from tests.llm.support import random_text
from tests.support.compare import assert_rows_equal
from tests.support.tables import create_dataframe, records

# All pages, including their notices and reader comments, are synthetic.
BLOCKS = ["Title", random_text(1, 60), "Short.", random_text(2, 80)]
ARTICLE_HTML = "<h1>{}</h1><p>{}<p>{}</p><blockquote>{}</blockquote>".format(*BLOCKS)
LINKS_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{random_text(n, 2)}</a>" for n in range(9))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<article><p>{random_text(n, 150)}</p></article>" for n in range(3)
)
MALFORMED_HTML_FRAGMENTS = (
    "<p> </p> <a href> </a> <div </b> <li> <td> <![x <!-- &# > x".split()
)
LAYOUTS = {
    "tags": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}<aside>See also"
    f"</aside></article><section id=comments>{COMMENTS_HTML}</section><footer>Imprint</footer>",
    "names": f"<div class='cookieNotice'>{random_text(3, 200)}</div><div class='page has-sidebar'><div>"
    f"{ARTICLE_HTML}<div class='ad-slot'>Buy</div></div><div id=SIDEBAR>{random_text(4, 99)}</div></div>",
    "density alone": f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}{LINKS_HTML}</div><div><h3>More</h3>{LINKS_HTML}"
    "</div></div><div>Made by <a href=/>us</a></div>",
    "unnamed notice": f"<div>{random_text(8, 20)}</div><div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div class=x>"
    f"{random_text(9, 60)}</div>",
    "headline outside": f"<div><h1>Title</h1><div>{ARTICLE_HTML.partition('</h1>')[2]}</div>{LINKS_HTML}</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td><a href=/>Home</a></table>",
    "wrapping form": f"<FORM><DIV>{LINKS_HTML}</DIV><DIV>{ARTICLE_HTML}</DIV></FORM><form>Your mail?</form>",
    "hidden": f"<title>Tab</title><script>'</p>'</script><main>{ARTICLE_HTML}<p hidden>a"
    "<p style='display: none'>b</p><!-- <p>c --><style>p{}</style><noscript>d</noscript></main>",
    "bare": ARTICLE_HTML,
}
LONG, SHORT = (
    "".join(f"<p>{random_text(n, 60)}</p>" for n in seeds)
    for seeds in (range(10, 20), range(20, 22))
)
UNBALANCED_LAYOUTS = {
    "sections": f"<main><section>{LONG}</section><section>{SHORT}</section></main>",
    "lead": f"<div><div class=lead>{SHORT}</div><div class=body>{LONG}</div></div>",
    "one word": f"<div><div>{LONG}</div><section><h2>End</h2><p>Yes.</p></section></div>",
    "wrapped body": f"<div><div class=lead>In short.</div><div><div>{LONG}</div></div></div>",
    "loose text": f"<main>By <a href=/>us</a>, today.<div><h2>A</h2><div>{LONG}</div></div></main>",
    "headed sections": f"<div><section><h2>A</h2><div>{LONG}</div></section>"
    f"<section><h2>B</h2><div>{SHORT}</div></section></div>",
    "further out": f"<div><div class=lead>{SHORT}</div><div><h2>A</h2><div>{LONG}</div></div>"
    "</div>",
}


def _words(page):
    return re.sub("<[^>]*>", " ", page.replace("</a>", "")).split()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]) == " ".join(BLOCKS)


def test_includes_all_containers_above_threshold():
    page = "".join(
        f"<div><p>{random_text(n, 50)}<p>{random_text(n, 70 + n)}</div>{LINKS_HTML}"
        for n in (5, 6)
    )
    assert main_text(page) == " ".join(
        f"{random_text(n, 50)} {random_text(n, 70 + n)}" for n in (5, 6)
    )


@pytest.mark.parametrize("layout", UNBALANCED_LAYOUTS)
def test_keeps_sections_regardless_of_size_or_class(layout):
    assert main_text(UNBALANCED_LAYOUTS[layout]).split() == _words(
        UNBALANCED_LAYOUTS[layout]
    )


def test_removes_links_and_boilerplate_around_unbalanced_sections():
    sections = f"<section>{LONG}</section><div><h3>More</h3>{LINKS_HTML}</div><section>{SHORT}</section>"
    page = f"<div>{random_text(8, 20)}</div><main><a href=/>Back</a>{sections}</main><div>Made by us</div>"
    assert main_text(page).split() == _words(LONG + SHORT)


def test_decodes_entities_once_and_splits_words_only_at_block_and_br_tags():
    page = "<p> un<b>break</b>able &amp;lt; &#x41;&eacute;\n\t<a href=/>link</a>,<br>on<p>next "
    assert main_text(page) == "unbreakable &lt; Aé link, on next"


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(MALFORMED_HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    text = main_text(" ".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    ("ending", "text"),
    [
        ("<a " * 20_000, ""),
        ("<!-- x " * 20_000, ""),
        ("<i><div>" + "<b>" * 9000 + "</i>" * 9000, ""),
        ("&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
        (" &amp", " &"),
    ],
    ids=[
        "open tags",
        "open comments",
        "stray end tags",
        "endless number",
        "cut entity",
    ],
)
def test_preserves_text_before_malformed_trailing_markup(ending, text):
    assert main_text(f"<p>kept{ending}") == f"kept{text}"


def test_extract_main_text_handles_edge_cases(spark):
    long_text = random_text(7, 60_000)
    cases = [
        (1, None, None, ""),
        (2, "u", "", ""),
        (
            3,
            "u",
            f"<nav>{LINKS_HTML}</nav><article></article><footer>Imprint</footer>",
            "",
        ),
        (4, "u", "<div>" * 20_000 + long_text, long_text),
        (None, "u", "plain", "plain"),
        (None, "u", "plain", "plain"),
    ]
    pages_df = create_dataframe(spark, "page_id bigint, url string, html string", cases)
    pages_df = pages_df.withColumn("text", lit(1))
    assert_rows_equal(
        records(extract_main_text(pages_df)), [(*case[:2], case[3]) for case in cases]
    )
    assert records(extract_main_text(pages_df.limit(0))) == []


def test_sample_page_text_matches_article_element(sample, corpus_sql):
    expected = []
    for page in corpus_sql("SELECT * FROM pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(sample.run(queries.html_extraction), expected)
