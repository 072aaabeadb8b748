"""Event cards and sky tables agree with an XML reading of the same stored pages; odd markup is made up here."""

import datetime as dt
import html as entities
import re
import xml.etree.ElementTree as ET
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lightplan.functions.markup import parse
from lightplan.operators import extract, portal
from lightplan.plans import queries as Q

SKY = {"sun_times": (portal.SUN_COLUMNS, 12), "moon_times": (portal.MOON_COLUMNS, 7), "moon_phases": (portal.PHASE_COLUMNS, 6)}


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return data_root / request.param


def pages(folder, feed):
    for page in pq.read_table(folder / "portal_pages.parquet").to_pylist():
        if page["feed"] == feed:
            markup = re.sub("&(?!(lt|gt|amp|quot);)[^;]+;", lambda m: entities.unescape(m[0]), page["html"]).replace("<br>", "<br/>")
            yield page, ET.fromstring(markup)


def test_event_cards(spark, folder):
    want = Counter()
    for page, tree in pages(folder, "event_listing"):
        cards = [e for e in tree.iter() if "event-card" in e.get("class", "").split()]
        for i, card in enumerate(cards, 1):
            found = {c: "".join(e.itertext()).strip() or None for e in reversed(list(card.iter())) for c in e.get("class", "").split()}
            want[page["page_id"], i, *(found.get(c) for c in portal.CARD_FIELDS.values())] += 1
    got = Counter((r.page_id, r.pos, r.title, r.schedule, r.location, r.description) for r in Q.extract_event_cards(spark, str(folder)).collect())
    assert got == want and any(None in row for row in want)


def test_sky_tables(spark, folder):
    want = Counter()
    for feed, (columns, width) in SKY.items():
        for page, tree in pages(folder, feed):
            for row in tree.iterfind(".//tbody/tr"):
                first = row.find("th").text
                cells = [(cell.text or "").strip() or None for cell in row.iterfind("td")]
                if len(cells) != width - 1:
                    continue
                day = page["page_date"]
                key = (int(first), day.year) if feed == "moon_phases" else day.replace(day=int(first))
                want[feed, page["page_id"], key, *cells[: len(columns)]] += 1
    got = Counter()
    for r in Q.extract_sky_pages(spark, str(folder)).collect():
        key = (r.lunation_no, r.year) if r.feed == "moon_phases" else r.day
        got[r.feed, r.page_id, key, *(r[c] for c in SKY[r.feed][0])] += 1
    assert got == want and {row[0] for row in want} == set(SKY)


def test_misaligned_moon_rows_are_rejected(spark, folder):
    want = sum(len(row) != 7 for _, tree in pages(folder, "moon_times") for row in tree.iterfind(".//tbody/tr"))
    rejects = portal.extract_moon_times(spark.read.parquet(f"{folder}/portal_pages.parquet"))[1]
    assert rejects.count() == want > 0


def page(spark, feed, html, day="2023-01-01"):
    """A made-up page."""
    return spark.createDataFrame([(1, 7, feed, dt.date.fromisoformat(day), html)], "page_id long, site_id long, feed string, page_date date, html string").withColumn("fetched_at", F.lit("2024-01-01").cast("timestamp_ntz"))


def test_a_lunar_cycle_over_new_year_gives_a_row_per_year(spark):
    heads = "".join(f"<th>{h}" for h in ("Lunation", "New Moon", "First Quarter", "Full Moon", "Third Quarter", "Duration"))
    rows = "<tr><th>1<td>12 Nov<td>20 Nov<td><td>5 Dec<td>x<tr><th>2<td>12 Dec<br>1:00<td>19 Dec<td>27 Dec<td>4 Jan<td>x<tr><th>3<td>11 Jan<td><td><td><td>x"
    table = f'<table class="tb-sm zebra fw"><thead><tr><th colspan=6>Phases<tr>{heads}</thead><tbody>{rows}</table>'
    got = {tuple(r[2:]) for r in portal.extract_moon_phases(page(spark, "moon_phases", table))[0].collect()}
    assert got == {(1, 2023, "12 Nov", "20 Nov", None, "5 Dec"), (2, 2023, "12 Dec", "19 Dec", "27 Dec", None), (2, 2024, None, None, None, "4 Jan"), (3, 2024, "11 Jan", None, None, None)}


def test_cards_at_any_depth_and_inside_one_another(spark):
    deep = "<div>" * 3000
    card = f'{deep}<div class="event-card"><b class="event-title">a<i>b</i></b>{deep}<p class="x event-place"> c &amp; d<div class="event-card"><div class="event-title">in</div></div>'
    got = [tuple(r[3:]) for r in portal.extract_event_cards(page(spark, "event_listing", card)).orderBy("pos").collect()]
    assert got == [(1, "ab", None, "c & din", None), (2, "in", None, None, None)]


def test_agenda_details_at_any_depth(spark):
    inner = "<div>" * 40 + "in" + "</div>" * 40
    markup = f'<section class="agenda-recomenada"><article>\n<section>s</section><div class="dades">{inner}out</div><h3>h</h3></article></section>'
    (row,) = extract.extract_agenda_blocks(page(spark, "agenda", markup)).collect()
    assert (row.properes, row.resum, row.dades) == ("<h3>h</h3>", None, f'<div class="dades">{inner}out</div>')


def test_elements_know_their_place():
    html = '<p>a\n<ul><li>b<li class="x y">c<br/>d</ul></b><i>e'
    tree = parse(html)
    assert [html[e.start : e.end] for e in tree.find()] == [html, "<ul><li>b<li class=\"x y\">c<br/>d</ul>", "<li>b", '<li class="x y">c<br/>d', "<br/>", "<i>e"]
    assert [e.text() for e in tree.find("li", "y")] == ["cd"] and tree.texts() == ["a", "b", "c", "d", "e"]


def test_pages_without_items(spark):
    for html in ("", "<p>notice", "<table id='tb-7dmn'></table>"):
        for read in (portal.extract_event_cards, lambda p: portal.extract_moon_times(p)[0], lambda p: portal.extract_moon_phases(p)[0]):
            for feed in ("event_listing", "moon_times", "moon_phases"):
                assert read(page(spark, feed, html)).count() == 0


def test_sun_times_of_pages_fill_days_that_the_feed_lacks(spark):
    day, times = lambda d: dt.date(2024, 2, d), ["7:30", "18:10", "10:40:00", "+2", *["6:00"] * 7]
    runs = spark.createDataFrame([(1, day(10)), (1, day(11))], "site_id long, run_date date")
    columns = ", ".join(f"{c} string" for c in portal.SUN_COLUMNS)
    sun = spark.createDataFrame([(1, day(10), *times)] * 2, f"site_id long, day date, {columns}")
    rows = [(7, 1, 1, day(11), "7:00"), (8, 1, 2, day(11), "7:02"), (8, 1, 1, day(11), "7:01"), (9, 0, 1, day(11), "7:03"), (9, 2, 1, day(10), "1:00"), (9, 2, 1, None, "1:00")]
    pages = spark.createDataFrame([(p, 1, dt.datetime(2024, 3, 1 + f), pos, d, rise, *times[1:]) for p, f, pos, d, rise in rows], f"page_id long, site_id long, fetched_at timestamp_ntz, pos int, day date, {columns}")
    got = sorted((r.day.day, r.sunrise_min, r.source) for r in portal.fill_missing_sun_times(runs, sun, pages).collect())
    assert got == [(10, 450, "feed"), (11, 421, "page"), (12, None, "missing")]
