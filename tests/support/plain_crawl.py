"""Pure-Python reference implementation of the crawl queries, built on `html.parser`."""

import re
from collections import defaultdict
from html.parser import HTMLParser
from itertools import count

from tests.support.awkward_site import BASE_URL, OFFSET_QUERY

SUBSCORES = ("look", "smell", "taste", "feel", "overall")


class Element:
    def __init__(self, tag=None, attributes=()):
        self.tag = tag
        self.attributes = dict(attributes)
        self.children = []

    def nodes(self):
        for child in self.children:
            yield child
            if isinstance(child, Element):
                yield from child.nodes()

    def all(self, tag, css_class=None):
        matches = [
            node
            for node in self.nodes()
            if isinstance(node, Element) and node.tag == tag
        ]
        return [
            e
            for e in matches
            if css_class in (None, *e.attributes.get("class", "").split())
        ]

    def first(self, tag, css_class=None):
        """Return the first matching descendant, or an empty element with no tag if none match."""
        return next(iter(self.all(tag, css_class)), Element())

    def in_boxes(self, tag):
        return list(
            dict.fromkeys(e for div in self.all("div", "break") for e in div.all(tag))
        )

    def text(self, separator=""):
        return self.tag and separator.join(
            node for node in self.nodes() if isinstance(node, str)
        )

    def url(self):
        return BASE_URL + self.attributes["href"] if "href" in self.attributes else None


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("page")]

    def handle_starttag(self, tag, attributes):
        element = Element(tag, attributes)
        self.path[-1].children.append(element)
        if tag not in ("br", "img", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        self.path[-1].children.append(data)


def parse_html(html):
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.path[0]


def extract_numbers(spans):
    texts = [(span.text() or "").strip() for span in spans]
    return [float(text) for text in texts if re.fullmatch(r"[0-9]+(\.[0-9]+)?", text)]


def pad_to_length(items, length):
    return (*items, *[None] * length)[:length]


def beers_on(page):
    rows = [row for row in page.first("table").all("tr")[3:] if row.first("a").url()]
    return {
        r.first("a").url(): pad_to_length([c.text().strip() for c in r.all("td")], 6)
        for r in rows
    }


def parse_review_block(block):
    """Return the review's column values as a tuple, or the rejection reason as a string."""
    lines = [""]
    for node in block.nodes():
        if isinstance(node, str):
            lines[-1] += node
        elif node.tag == "br":
            lines.append("")
    score = extract_numbers([block.first("span", "BAscore_norm")])
    if not score:
        return "bad_score"
    if len(lines) < 3:
        return "no_body"
    pairs = [field.split(":") for field in lines[1].split("|")]
    if min(map(len, pairs)) < 2:
        return "bad_subscores"
    subscores = {name.strip(): value.strip() for name, value, *_ in pairs}
    text = "".join(lines[2:]).partition("\N{BLACK STAR}")[0]
    return (
        *score,
        *map(subscores.get, SUBSCORES),
        len(subscores.keys() - set(SUBSCORES)),
        text,
    )


class PlainSite:
    """Reference crawl whose public methods produce the expected rows for the same-named queries."""

    def __init__(self, captures):
        self.history = defaultdict(list)
        self.usable = defaultdict(list)
        for capture in sorted(
            captures, key=lambda c: (c["fetched_at"], c["capture_id"])
        ):
            self.history[capture["url"]].append(capture["http_status"])
            if capture["http_status"] == 200 and capture["html"] is not None:
                self.usable[capture["url"]].append(capture["html"])
        self.pages = {
            url: parse_html(versions[-1]) for url, versions in self.usable.items()
        }

    def _pages(self, page_type):
        return {
            url: page
            for url, page in self.pages.items()
            if url.startswith(f"{BASE_URL}/{page_type}/")
        }

    def _blocks(self):
        for url, page in self._pages("beer").items():
            for block_no, block in enumerate(page.all("div", "user-comment")):
                yield url, block_no, parse_review_block(block)

    def extract_region_links(self):
        for url, page in self._pages("home").items():
            links = [
                (anchor.text(), anchor.url() or "") for anchor in page.in_boxes("a")
            ]
            state_urls = {
                text: href
                for text, href in links
                if "directory" in href and "US" in href
            }
            yield from ((url, *link) for link in state_urls.items())

    def extract_category_links(self):
        for url, page in self._pages("directory").items():
            anchor = page.first("table").first("table").first("a")
            if anchor.url():
                yield url, *pad_to_length(anchor.text().split(), 1), anchor.url()

    def extract_next_page(self):
        for url, page in self._pages("list").items():
            anchors = [
                a for row in page.first("table").all("tr")[1:2] for a in row.all("a")
            ]
            yield url, anchors[-2].url() if len(anchors) > 1 else None

    def _starts(self):
        listing_urls = {
            region: listing for region, _, listing in self.extract_category_links()
        }
        return {
            (state, listing_urls[url])
            for _, state, url in self.extract_region_links()
            if url in listing_urls
        }

    def follow_listing_pages(self):
        next_urls = dict(self.extract_next_page())
        depths = {}
        for state, url in self._starts():
            for depth in count():
                if url not in next_urls or depths.get((state, url), depth + 1) <= depth:
                    break
                depths[state, url], url = depth, next_urls[url]
        return [
            (state, url, depth, next_urls[url])
            for (state, url), depth in depths.items()
        ]

    def extract_breweries(self):
        for url, page in self._pages("list").items():
            rows, breweries = [*page.first("table").all("tr")[:-1], Element()], {}
            for row_no in range(3, len(rows) - 1, 2):
                anchor = rows[row_no].first("a")
                cell = rows[row_no + 1].first("td", "hr_bottom_dark")
                breweries[anchor.url()] = (row_no, anchor.text(), cell.text(" "))
            yield from (
                (url, brewery_url, *details)
                for brewery_url, details in breweries.items()
                if brewery_url
            )

    def build_brewery_directory(self):
        for url, details in {
            row[1]: row[3:] for row in sorted(self.extract_breweries())
        }.items():
            stats = extract_numbers(self.pages.get(url, Element()).in_boxes("span"))
            yield url, *details, *pad_to_length(stats, 5)

    def extract_beers(self):
        for url, page in self._pages("brewery").items():
            yield from (
                (url, beer_url, *cells) for beer_url, cells in beers_on(page).items()
            )

    def beer_listing_changes(self):
        for url in self._pages("brewery"):
            if len(self.usable[url]) > 1:
                old, new = (
                    beers_on(parse_html(html)) for html in self.usable[url][-2:]
                )
                for beer_url, cells in (old | new).items():
                    change = (
                        "added"
                        if beer_url not in old
                        else "changed" if beer_url in new else "removed"
                    )
                    ratings = (
                        version[beer_url][3] if beer_url in version else None
                        for version in (old, new)
                    )
                    if old.get(beer_url) != new.get(beer_url):
                        yield url, beer_url, change, cells[0], *ratings

    def extract_beer_page_stats(self):
        for url, page in self._pages("beer").items():
            if "?" not in url:
                score = page.first("div", "break").first("span").text()
                stats = extract_numbers(
                    s for div in page.all("div", "break") for s in div.all("span")[:-2]
                )
                yield from (
                    (url, *stat, score)
                    for stat in [*enumerate(stats)] or [(None, None)]
                )

    def extract_reviews(self):
        return [
            (*key, *parsed)
            for *key, parsed in self._blocks()
            if isinstance(parsed, tuple)
        ]

    def rejected_review_blocks(self):
        return [row for row in self._blocks() if isinstance(row[2], str)]

    def review_page_runs(self):
        for beer_url in (url for url in self._pages("beer") if "?" not in url):
            for offset in count(0, 25):
                url = f"{beer_url}{OFFSET_QUERY}{offset}" if offset else beer_url
                num_blocks = len(
                    self.pages.get(url, Element()).all("div", "user-comment")
                )
                if not num_blocks:
                    break
                yield beer_url, offset, url, num_blocks

    def _reached_breweries(self):
        breweries = group_by_first_column(self.extract_breweries())
        listings = self.follow_listing_pages()
        return {
            (state, brewery_url, name)
            for state, url, *_ in listings
            for brewery_url, _, name, _ in breweries[url]
        }

    def crawl_to_review_store(self):
        beers = group_by_first_column(self.extract_beers())
        review_pages = group_by_first_column(self.review_page_runs())
        reviews = group_by_first_column(self.extract_reviews())
        stats = group_by_first_column(self.extract_beer_page_stats())
        for state, brewery_url, brewery in self._reached_breweries():
            for beer_url, name, *cells in beers[brewery_url]:
                for _, page_url, _ in review_pages[beer_url]:
                    beer_fields = (brewery, name, state, *cells, stats[beer_url][0][-1])
                    for block_no, *scores, _, text in reviews[page_url]:
                        yield brewery_url, page_url, block_no, *beer_fields, *scores, text

    def crawl_frontier(self):
        beers = group_by_first_column(self.extract_beers())
        review_pages = group_by_first_column(self.review_page_runs())
        brewery_urls = {url for _, url, _ in self._reached_breweries()}
        beer_urls = {row[0] for url in brewery_urls for row in beers[url]}
        urls_by_stage = {
            "region": {row[-1] for row in self.extract_region_links()},
            "listing": {
                row[-1] for row in (*self._starts(), *self.follow_listing_pages())
            },
            "brewery": brewery_urls,
            "beer": beer_urls,
            "reviews": {
                f"{url}{OFFSET_QUERY}{25 * len(review_pages[url])}"
                for url in beer_urls
                if review_pages[url]
            },
        }
        for stage, urls in urls_by_stage.items():
            for url in urls - {None, *self.pages}:
                yield url, stage, len(self.history[url]), *pad_to_length(
                    self.history[url][-1:], 1
                )


def group_by_first_column(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(rest)
    return groups
