"""Extraction jobs agree with a plain Python reading of the same stored pages (html.parser, ast)."""

import ast
import re
from collections import Counter
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow.parquet as pq
import pytest

from lightplan.operators import extract as X
from lightplan.plans import queries as Q


class _Tree(HTMLParser):
    """A minimal element tree: (tag, attrs, children, text parts) nodes."""

    VOID = {"br", "img", "hr", "meta", "link", "input"}

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = {"tag": None, "attrs": {}, "kids": [], "text": []}
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = {"tag": tag, "attrs": dict(attrs), "kids": [], "text": []}
        self.stack[-1]["kids"].append(node)
        if tag not in self.VOID:
            self.stack.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i]["tag"] == tag:
                del self.stack[i:]
                break

    def handle_data(self, data):
        self.stack[-1]["kids"].append(data)


def parse(html):
    t = _Tree()
    t.feed(html)
    t.close()
    return t.root


def walk(node):
    for k in node["kids"]:
        if isinstance(k, dict):
            yield k
            yield from walk(k)


def text(node):
    return "".join(k if isinstance(k, str) else text(k) for k in node["kids"])


def has_class(node, cls):
    return cls in (node["attrs"].get("class") or "").split()


def pages(folder, feed, table="feed_pages"):
    t = pq.read_table(folder / f"{table}.parquet").to_pandas()
    return t[t.feed == feed].to_dict("records")


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def odd(request, data_root):
    return data_root / request.param


def test_price_pages(spark, odd):
    want = Counter()
    for p in pages(odd, "prices"):
        blocks = [n for n in walk(parse(p["html"])) if n["tag"] == "div" and has_class(n, "price-hour")]
        for i, b in enumerate(blocks, 1):
            spans = [n for n in walk(b) if n["tag"] == "span"]
            if len(spans) >= 2:
                want[(p["page_id"], i, text(spans[0]).strip(), text(spans[1]).strip())] += 1
    got = Counter((r.page_id, r.pos, r.hour_range, r.price_text) for r in Q.extract_price_pages(spark, str(odd)).collect())
    assert got == want


def test_weather_history_pages(spark, odd):
    want = Counter()
    for p in pages(odd, "weather_history"):
        tree = parse(p["html"])
        for box in (n for n in walk(tree) if n["tag"] == "lib-city-history-observation"):
            rows = [n for n in walk(box) if n["tag"] == "tr" and has_class(n, "ng-star-inserted")]
            for i, r in enumerate(rows, 1):
                cells = [text(c).strip() for c in walk(r) if c["tag"] == "td"]
                if len(cells) == 10:
                    want[(p["page_id"], i, *cells)] += 1
    got = Counter(
        (r.page_id, r.pos, r.hour_text, r.temp_text, r.dew_point_text, r.humidity_text, r.wind_dir,
         r.wind_speed_text, r.wind_gust_text, r.pressure_text, r.precip_text, r.condition)
        for r in Q.extract_weather_history_pages(spark, str(odd)).collect()
    )
    assert got == want and sum(want.values()) > 0


def test_weather_forecast_pages_of_both_tables(spark, odd):
    want = Counter()
    for p in pages(odd, "weather_forecast") + pages(odd, "weather_forecast", "portal_pages"):
        for box in (n for n in walk(parse(p["html"])) if n["tag"] == "lib-city-hourly-forecast"):
            rows = [n for n in walk(box) if n["tag"] == "tr" and has_class(n, "ng-star-inserted")]
            for i, r in enumerate(rows, 1):
                cells = [text(c).strip() for c in walk(r) if c["tag"] == "td"]
                if len(cells) == 11:
                    want[(p["page_id"], i, *cells)] += 1
    got = Counter((r.page_id, r.pos, *r[4:]) for r in Q.extract_weather_forecast_pages(spark, str(odd)).collect())
    assert got == want and sum(want.values()) > 0


def test_event_table(spark, odd):
    want = Counter()
    for p in pages(odd, "event_table"):
        for table in (n for n in walk(parse(p["html"])) if n["tag"] == "table" and has_class(n, "eventtable")):
            rows = [n for n in walk(table) if n["tag"] == "tr" and any(c["tag"] == "td" for c in walk(n))]
            for i, r in enumerate(rows, 1):
                cells = [c for c in walk(r) if c["tag"] == "td"]
                if len(cells) != 4:
                    continue

                def link(c):
                    a = [n for n in walk(c) if n["tag"] == "a"]
                    return text(a[0]).strip() if a else None

                want[(p["page_id"], i, text(cells[0]).strip(), text(cells[1]).strip(), link(cells[2]), link(cells[3]))] += 1
    got = Counter(
        (r.page_id, r.pos, r.date_text, r.event, r.location, r.category)
        for r in Q.extract_event_table(spark, str(odd)).collect()
    )
    assert got == want


def test_dataset_links(spark, odd):
    want = {}
    for p in pages(odd, "catalogue"):
        a = [n for n in walk(parse(p["html"])) if n["tag"] == "a" and has_class(n, "download")]
        if a:
            link = urljoin(p["url"], a[0]["attrs"]["href"])
            want[p["page_id"]] = (link, link.split("?")[0].split("#")[0].rsplit("/", 1)[-1])
    got = {r.page_id: (r.link, r.file_name) for r in Q.extract_dataset_links(spark, str(odd)).collect()}
    assert got == want


def test_calendar_feed(spark, odd):
    want = Counter()
    for p in pages(odd, "calendar"):
        links = [n for n in walk(parse(p["html"])) if n["tag"] == "a" and has_class(n, "cal-link")]
        for i, a in enumerate(links, 1):
            title = re.sub(r"<[^>]*>", "", a["attrs"].get("title") or "")
            parts = title.split("::")
            if len(parts) < 2:
                continue
            pieces = [s.strip() for s in re.split(r"(?<=[a-zà-ÿ])(?=[A-ZÀ-Þ])", parts[1]) if s.strip()]
            for j, s in enumerate(pieces, 1):
                want[(p["page_id"], i, j, s)] += 1
    got = Counter((r.page_id, r.link_pos, r.sub, r.title) for r in Q.extract_calendar_feed(spark, str(odd)).collect())
    assert got == want


def test_event_records(spark, odd):
    want, bad = {}, set()
    for p in pages(odd, "event_text"):
        raw = p["html"]
        if not raw.strip().startswith("{"):
            continue
        try:
            rec = ast.literal_eval(raw.replace("\\", ""))
            ok = isinstance(rec, dict) and set(rec) == {"Title", "Location", "Schedule", "Description"}
        except (ValueError, SyntaxError):
            ok = False
        if ok:
            want[p["page_id"]] = (rec["Title"], rec["Location"], rec["Schedule"], rec["Description"])
        else:
            bad.add(p["page_id"])
    got = {r.page_id: (r.title, r.location, r.schedule, r.description)
           for r in Q.parse_event_records(spark, str(odd)).collect()}
    assert got == want and bad and not (bad & set(got))


# The pages below are made up for the tests.
def _page(spark, feed, html, url="https://town.example/data/list/index.html"):
    return spark.createDataFrame([(1, 7, feed, url, html)], "page_id long, site_id long, feed string, url string, html string").selectExpr("*", "date'2024-02-10' as page_date")


def test_calendar_title_without_separator_or_with_entities(spark):
    html = '<a class="cal-link" title="no separator">3</a><a class="cal-link" title="x::&lt;b&gt;F&eacute;sta&lt;/b&gt;::y">4</a>'
    rows = X.extract_calendar_feed(_page(spark, "calendar", html)).collect()
    assert [(r.title, r.event_date.day) for r in rows] == [("Fésta", 4)]


def test_every_event_table_and_agenda_section_is_read(spark):
    row = "<tr><td>1 Feb</td><td>{}</td><td><a>p</a></td><td><a>c</a></td></tr>"
    html = "".join(f'<table class="eventtable">{row.format(e)}</table>' for e in ("one", "two"))
    assert [r.event for r in X.extract_event_table(_page(spark, "event_table", html))[0].orderBy("pos").collect()] == ["one", "two"]
    block = '<section class="agenda-recomenada"><article><h3>{}</h3><div class="dades"><div>in</div>out</div><div>later</div></article></section>'
    rows = X.extract_agenda_blocks(_page(spark, "agenda", block.format("a") + block.format("b"))).orderBy("pos").collect()
    assert [r.properes for r in rows] == ["<h3>a</h3>", "<h3>b</h3>"]
    assert rows[0].dades == '<div class="dades"><div>in</div>out</div>'


def test_download_link_is_resolved(spark):
    rows = X.extract_dataset_links(_page(spark, "catalogue", "<a class='download' href='../f.csv?x=1&amp;y=2'>f</a>")).collect()
    assert [(r.link, r.file_name) for r in rows] == [("https://town.example/data/f.csv?x=1&y=2", "f.csv")]


def test_event_record_after_a_line_break(spark):
    html = "\n {'Title': 'a', 'Location': 'b', 'Schedule': 'c', 'Description': 'd'}"
    assert X.parse_event_records(_page(spark, "event_text", html))[0].first().title == "a"
