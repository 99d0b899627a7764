"""Synthetic page captures for a small test site, covering malformed HTML and crawl edge cases."""

from datetime import datetime, timedelta

BASE_URL = "https://reviews.example"
OFFSET_QUERY = "?view=beer&sort=&start="
DECOY_HTML = (
    "<!DOCTYPE html><!-- <table><tr><td><a href='/brewery/0/'>Old</a></td></tr></table> -->"
    "<SCRIPT>if (a < b) ad = '<div class=\"user-comment\"><br></div>';</SCRIPT>"
    '<ul><li><a href="/directory/US/">All</a><li>1 < 2</ul></span>'
    '<div class="breaker user-comments"><span>9</span><a href="/directory/US/9/">No</a></div>'
)


def link(path: str, text: str = "link") -> str:
    return f'<a href="{path}">{text}</a>'


def table(*rows: str) -> str:
    return f"<table>{''.join(f'<tr>{row}</tr>' for row in rows)}</table>"


def directory(anchor: str) -> str:
    return table(
        f"<td>{link('/forum/')}{table(f'<td>{anchor}</td>', link('/list/bars/'))}</td>"
    )


def listing(next_path: str | None, *rows: str) -> str:
    pagination = (
        f"{link('/list/first/')}{link(next_path)}{link('/list/last/')}"
        if next_path
        else ""
    )
    return table(
        "<th>Breweries</th>",
        f"<td>{pagination}</td>",
        "<th>Name</th>",
        *rows,
        link("/forum/"),
    )


def make_brewery_rows(brewery_id: int, name: str) -> tuple[str, str]:
    address = f'<td>map</td><td class="x hr_bottom_dark">{brewery_id} Road<br><b>Town</b>\n</td>'
    return f"<td>{link(f'/brewery/{brewery_id}/', name)}</td>", address


def brewery(*rows: str, figures: str = "") -> str:
    return figures + table("<th>Beers</th>", link("?sort"), "<th>Name</th>", *rows)


def make_beer_row(beer_id: int, name: str, *cells: str) -> str:
    cells = cells or ("Porter", " 5.5", "&nbsp;4.10\n", "1,204", "-")
    return "".join(
        f"<td>{cell}</td>" for cell in (link(f"/beer/{beer_id}/", name), *cells)
    )


def block(
    score: str = "4.5", line: str = "look: 4 | smell: 3.5", body: str = "Fine."
) -> str:
    return (
        f'<div class="user-comment top"><div><img src="/f.png"></div>'
        f'<span class="BAscore_norm">{score}</span><br><span>{line}</span><BR/>{body}</div>'
    )


def beer(*review_blocks: str) -> str:
    spans = "".join(
        f"<span>{text}</span>" for text in (" 91 ", "score", "4.2", "1,204", "7", "8")
    )
    return f'<div class="wide break">{spans}</div><div>{"".join(review_blocks)}</div><p>Bye'


def _make_review_page(num_reviews: int, review_text: str) -> str:
    return beer(
        *[block(body=f"{review_text}&nbsp;9 charactersann, Apr 2, 2020")] * num_reviews
    )


_HOME_HTML = (
    f'<div class="break">{link("/directory/US/old/", "North")}'
    f'<div class="break">{link("/directory/US/1/", "North")}</div>'
    "<A class=go title='a > b' HREF='/directory/US/2/?a=1&amp;b=2'><b>South</b> &amp; Co </A>"
    f'<a name="more">More</a>{link("/directory/us/3/", "Lower")}{link("/forum/US/", "Talk")}'
    f'{link("/directory/US/4/", "Unfetched")}{link("/directory/US/5/", "Cut")}'
    f'{link("/directory/US/6/", "")}</div>'
)
_MALFORMED_BLOCKS = [
    block(" 4 ", "look:&nbsp;4:9 | Look: 1 | look : 5|feel:|:x|other: 1|other: 2", ""),
    block(body="One<br>two &lt;3<!-- no --> <i>it</i>&#9733; Helpful? \N{BLACK STAR}"),
    *(block(score) for score in ("", "4,5", "NaN", "4.")),
    *(block(line=line) for line in ("", "look: 4 |", "look: 4 | smell", "|look: 4")),
    '<div class="user-comment"><br>look: 4<br>No score</div>',
    '<div class="user-comment"><span class="BAscore_norm">3</span><br>look</div>',
]
_BREWERY_STATS_HTML = (
    '<div class="break"><span>Beers</span><span> 4.2 </span><span>1,204</span>'
    '<div class="break"><span>7</span></div></div><div class="break"><span>3</span></div>'
)
_PAGES = {
    "/home/1/": _HOME_HTML,
    "/home/2/": f'<div class="break">{link("/directory/US/7/", "North")}',
    "/directory/US/1/": directory(link("/list/1/0/", "&nbsp;Breweries (3)")),
    "/directory/US/2/?a=1&b=2": directory(link("/list/2/", " ")),
    "/directory/US/5/": "<table><tr><td><a href='/list/1/0/'>Outer</a><table>",
    "/directory/US/6/": directory(link("/list/unfetched/")),
    "/directory/US/7/": directory(link("/list/1/17/")),
    "/directory/US/8/": directory("<a>No target</a>"),
    **{f"/list/1/{n}/": listing(f"/list/1/{n + 1}/") for n in range(1, 20)},
    "/list/1/0/": listing(
        "/list/1/1/",
        *make_brewery_rows(1, "Old Name"),
        *("<td>No link</td>", "<td>None</td>"),
        *make_brewery_rows(1, " One &amp; Only"),
        *make_brewery_rows(4, "Unfetched"),
        make_brewery_rows(2, "Two")[0],
    ),
    "/list/1/20/": listing(
        "/list/1/0/", *make_brewery_rows(2, "Two"), *make_brewery_rows(3, "Three")
    ),
    "/list/2/": listing("/forum/", *make_brewery_rows(2, "Two")),
    "/list/orphan/": listing("/list/orphan/", *make_brewery_rows(5, "Orphan")),
    "/list/empty/": "No table",
    "/brewery/1/": brewery(
        make_beer_row(1, "Replaced"),
        make_beer_row(1, "<b>Ale</b>, Strong"),
        "<td colspan='6'>Retired</td>",
        make_beer_row(2, "Short", "Stout"),
        *(make_beer_row(beer_id, f"Beer {beer_id}") for beer_id in (3, 4, 5, 6)),
        figures=_BREWERY_STATS_HTML,
    ),
    "/brewery/2/": brewery(make_beer_row(7, "Shared"), make_beer_row(8, "Plain")),
    "/brewery/3/": "<p>Closed",
    "/brewery/5/": brewery(make_beer_row(9, "Unreached")),
    "/beer/1/": _make_review_page(25, "pine resin"),
    f"/beer/1/{OFFSET_QUERY}25": beer(*_MALFORMED_BLOCKS),
    f"/beer/1/{OFFSET_QUERY}50": beer(block(), block())[:-30],
    f"/beer/1/{OFFSET_QUERY}100": beer(block()),
    f"/beer/1/{OFFSET_QUERY}075": beer(block()),
    f"/beer/1/{OFFSET_QUERY}0": beer(block()),
    "/beer/2/": beer(block()),
    f"/beer/2/{OFFSET_QUERY}25": beer(),
    f"/beer/2/{OFFSET_QUERY}50": beer(block()),
    "/beer/3/": "<div class='break'></div><div class='break'><span>1</span></div>",
    f"/beer/3/{OFFSET_QUERY}25": beer(block()),
    f"/beer/4/{OFFSET_QUERY}25": beer(block()),
    "/beer/6/": _make_review_page(21, "roast pine coffee"),
    "/beer/7/": _make_review_page(22, "roast malts"),
    "/beer/8/": _make_review_page(23, "peaches resin"),
    "/beer/9/": beer(block("bad")),
    "/forum/": beer(block()),
}


def _build_captures() -> list[tuple]:
    stale_brewery_html = brewery(
        make_beer_row(7, "Shared", "Porter", "5.5", "3.9"), make_beer_row(10, "Gone")
    )
    responses = [
        *((path, 5, 200, DECOY_HTML + html) for path, html in _PAGES.items()),
        ("/brewery/2/", 1, 200, brewery()),
        ("/brewery/2/", 4, 200, stale_brewery_html),
        ("/brewery/5/", 5, 200, _PAGES["/brewery/5/"]),
        ("/beer/2/", 4, 200, beer(block(), block("1"), block("2"))),
        ("/beer/2/", 9, 503, "Busy"),
        ("/beer/2/", 9, 200, None),
        ("/beer/9/", 5, 200, beer()),
        ("/beer/4/", 2, 404, "Gone"),
        ("/beer/5/", 2, None, None),
        ("/beer/5/", 1, 500, "Error"),
    ]
    start_time = datetime(2025, 3, 1)
    return [
        (
            capture_id,
            BASE_URL + path,
            start_time + timedelta(days=day_offset),
            status,
            html,
        )
        for capture_id, (path, day_offset, status, html) in enumerate(responses)
    ]


CAPTURES = _build_captures()
