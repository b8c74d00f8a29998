"""Reference page parser built on Python's HTMLParser, used to verify regex-based extraction."""

import re
import string
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

INDEX_URL = "http://www.startups.example/companies?c="
VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}
INLINE_TAGS = {"a", "b", "i", "span", "p"}


@dataclass
class Node:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def find_all(self, tag, **attributes):
        for child in self.children:
            if isinstance(child, Node):
                if child.tag == tag and attributes.items() <= child.attributes.items():
                    yield child
                yield from child.find_all(tag, **attributes)

    def find(self, tag, **attributes):
        return next(self.find_all(tag, **attributes), None)

    def raw_text(self):
        if self.tag in ("script", "style"):
            return ""
        return "".join(c if isinstance(c, str) else c.raw_text() for c in self.children)

    def text(self):
        return re.sub("[\t\n\f\r ]+", " ", self.raw_text()).strip(" ")


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Node("", {})]

    def close_innermost(self, tags, can_close_implicitly):
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                del self.open[depth:]
                return
            if not can_close_implicitly(self.open[depth].tag):
                return

    def handle_starttag(self, tag, attrs):
        if tag in ("li", "a"):
            self.close_innermost({tag}, lambda name: name in INLINE_TAGS | {"div"})
        if tag in ("td", "tr"):
            if not any(node.tag == "table" for node in self.open):
                return
            self.close_innermost({"td"}, lambda name: name != "table")
        node = Node(tag, {name: value or "" for name, value in reversed(attrs)})
        self.open[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.open.append(node)

    def handle_endtag(self, tag):
        boundary_tags = {"table"} if tag in ("table", "tr", "td") else {"table", "td"}
        boundary_tags |= {"ul", "ol"} if tag == "li" else set()
        self.close_innermost({tag}, lambda name: name not in boundary_tags)

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html):
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.open[0]


def target(anchor, base_url):
    if anchor is None or "href" not in anchor.attributes:
        return None
    link = anchor.attributes["href"].strip()
    has_origin = base_url and urlsplit(base_url).scheme and urlsplit(base_url).netloc
    return (
        link
        if urlsplit(link).scheme
        else urljoin(base_url, link) if has_origin else None
    )


def items(html, url, tag, **attributes):
    container = parse(html or "").find(tag, **attributes)
    list_items = container.find_all("li") if container else []
    return [
        (n, item.text(), target(item.find("a"), url))
        for n, item in enumerate(list_items, 1)
    ]


def sort_fetches(fetches):
    return sorted(fetches, key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"]))


def get_latest_pages(fetches):
    return {f["url"]: f["html"] for f in sort_fetches(fetches) if f["html"] is not None}


def is_index(url):
    return re.fullmatch(re.escape(INDEX_URL) + "[a-z](&page=[0-9]+)?", url)


def listing(fetches):
    return [
        (url, *item)
        for url, html in get_latest_pages(fetches).items()
        if is_index(url)
        for item in items(html, url, "table", **{"class": "col2_table_listing"})
        if item[2] is not None
    ]


def json_links(fetches):
    pages = get_latest_pages(fetches)
    for _, _, name, url in listing(fetches):
        yield from (
            (name, url, link) for link in extract_json_links(pages.get(url, ""), url)
        )


def extract_json_links(html, url):
    container = parse(html).find("div", id="col3")
    for anchor in container.find_all("a") if container else []:
        if "JSON" in anchor.text() and (link := target(anchor, url)):
            yield link


def get_page_outcomes(fetches):
    pages = get_latest_pages(fetches)
    for url in filter(is_index, pages):
        table = parse(pages[url]).find("table", **{"class": "col2_table_listing"})
        if table is None:
            yield "companies", "no_listing"
        for item in table.find_all("li") if table else []:
            yield "companies", "kept" if target(item.find("a"), url) else "no_link"

    link_counts = Counter(url for _, url, _ in json_links(fetches))
    yield from [("links", "kept")] * link_counts.total()
    for *_, url in listing(fetches):
        if url not in pages:
            yield "links", "missing_page"
        elif url not in link_counts:
            yield "links", (
                "no_link" if parse(pages[url]).find("div", id="col3") else "no_link_box"
            )


def missing_pages(fetches):
    refs = Counter(("index", INDEX_URL + letter) for letter in string.ascii_lowercase)
    refs += Counter(("company", row[3]) for row in listing(fetches))
    refs += Counter(("document", row[2]) for row in json_links(fetches))
    pages = get_latest_pages(fetches)
    attempts = Counter(fetch["url"] for fetch in fetches)
    return [
        (stage, url, n, attempts[url])
        for (stage, url), n in refs.items()
        if url not in pages
    ]


def get_url_states(fetches):
    successful_fetches = (
        f
        for f in sort_fetches(fetches)
        if (f["html"], f["redirect_url"]) != (None, None)
    )
    return {fetch["url"]: fetch for fetch in successful_fetches}


def redirects(fetches):
    states = get_url_states(fetches)
    targets = {
        url: f["redirect_url"]
        for url, f in states.items()
        if f["redirect_url"] is not None
    }
    for start in targets:
        url, hops = start, 0
        while url in targets and hops <= len(targets):
            url, hops = targets[url], hops + 1
        outcome = "page" if url in states else "missing"
        yield (
            (start, "loop", None, None)
            if url in targets
            else (start, outcome, url, hops)
        )


def link_depths(fetches):
    states = get_url_states(fetches)

    def get_outgoing_links(url):
        if states[url]["redirect_url"] is not None:
            return [states[url]["redirect_url"]]
        anchors = (
            [] if url.endswith(".js") else parse(states[url]["html"]).find_all("a")
        )
        return [link.partition("#")[0] for a in anchors if (link := target(a, url))]

    visited = {url: (0, None) for url in states if is_index(url)}
    frontier = sorted(visited)
    while frontier:
        discovered = {}
        for url in frontier:
            for link in get_outgoing_links(url):
                if link in states and link not in visited:
                    discovered.setdefault(link, (visited[url][0] + 1, url))
        visited |= discovered
        frontier = sorted(discovered)
    return [(url, *depth_and_parent) for url, depth_and_parent in visited.items()]
