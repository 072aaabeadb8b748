"""Extraction jobs that read stored pages back into raw feed rows.

Most jobs are a projection over ``feed_pages`` with built-in regular
expression functions: isolate the container, split it into repeated items
with ``regexp_extract_all`` and ``posexplode``, then read each item's cells.
Markup that nests is read from an element tree.
Pages are independent, so the work spreads over the page table's partitions
with no shuffle; a very large page costs one task its own length, never a
group of pages. Items with the wrong shape go to a rejects frame instead of
being dropped silently.
"""

from __future__ import annotations

import html
import urllib.parse

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lightplan.functions.markup import Element, read_elements
from lightplan.functions.parsing import trim_space
from lightplan.functions.places import with_first_place

# Item patterns. (?s) lets '.' cross line breaks; (?i) tolerates upper-case tags.
_ATTR_Q = r"""(?:"[^"]*"|'[^']*')"""
_TR = r"(?is)<tr\b[^>]*>(.*?)</tr>"
_TD = r"(?is)<td\b[^>]*>(.*?)</td>"
_SPAN = r"(?is)<span\b[^>]*>(.*?)</span>"
_LINK_TEXT = r"(?is)<a\b[^>]*>(.*?)</a>"


def _class_re(tag: str, cls: str) -> str:
    """An opening ``tag`` whose class attribute holds ``cls`` (either quote style)."""
    return rf"""<{tag}\b[^>]*\bclass\s*=\s*["'](?:[^"']*\s)?{cls}(?:\s[^"']*)?["'][^>]*>"""


def strip_tags(c: Column) -> Column:
    """Text of a markup fragment: tags removed, basic entities decoded, trimmed."""
    text = F.regexp_replace(c, r"(?s)<[^>]*>", "")
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&apos;", "'"), ("&nbsp;", " ")):
        text = F.replace(text, F.lit(ent), F.lit(ch))
    text = F.replace(text, F.lit("&amp;"), F.lit("&"))
    return trim_space(text)


def unescape(c: Column) -> Column:
    """Text with every named and numeric entity decoded."""

    def decode(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: html.unescape(t) if t else t)

    return F.pandas_udf(decode, "string")(c)


def resolve_link(page_url: Column, href: Column) -> Column:
    """A link as a browser follows it from its page: entities decoded, dot segments resolved."""

    def join(bases: pd.Series, links: pd.Series) -> pd.Series:
        return pd.Series([urllib.parse.urljoin(b or "", html.unescape(x)) if x is not None else None for b, x in zip(bases, links)], dtype=object)

    return F.pandas_udf(join, "string")(page_url, href)


def all_inside(markup: str, pattern: str) -> Column:
    """The contents of every match of ``pattern`` in a page, one after another."""
    return F.array_join(F.regexp_extract_all(markup, F.lit(pattern), 1), "\n")


def _pages(pages: DataFrame, feed: str) -> DataFrame:
    return pages.filter(F.col("feed") == feed)


def _items(pages: DataFrame, container: Column, item_re: str, keep: list[str]) -> DataFrame:
    """One row per ``item_re`` match inside ``container``, numbered ``pos`` 1, 2, ... in document order."""
    return pages.select(
        *keep, F.posexplode(F.regexp_extract_all(container, F.lit(item_re), 1)).alias("_p", "item")
    ).select(*keep, (F.col("_p") + 1).cast("int").alias("pos"), "item")


def _cells(item: Column, cell_re: str = _TD) -> Column:
    return F.transform(F.regexp_extract_all(item, F.lit(cell_re), 1), strip_tags)


# ---------------------------------------------------------------------------
# Weather history and forecast tables
# ---------------------------------------------------------------------------

HISTORY_FIELDS = (
    "hour_text", "temp_text", "dew_point_text", "humidity_text", "wind_dir", "wind_speed_text",
    "wind_gust_text", "pressure_text", "precip_text", "condition",
)
FORECAST_FIELDS = (
    "hour_text", "condition", "temp_text", "feels_like_text", "precip_chance_text", "precip_text",
    "cloud_cover_text", "dew_point_text", "humidity_text", "wind_speed_text", "pressure_text",
)


def _table_rows(pages: DataFrame, feed: str, element: str, fields: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    keep = ["page_id", "site_id", "page_date"]
    container = F.regexp_extract(F.col("html"), rf"(?is)<{element}\b[^>]*>(.*)</{element}>", 1)
    rows = _items(_pages(pages, feed), container, r"(?is)" + _class_re("tr", "ng-star-inserted") + r"(.*?)</tr>", keep)
    rows = rows.withColumn("cells", _cells(F.col("item")))
    ok = F.size("cells") == len(fields)
    good = rows.filter(ok).select(
        *keep, "pos", *[F.col("cells")[i].alias(name) for i, name in enumerate(fields)]
    )
    bad = rows.filter(~ok).select("page_id", "site_id", "pos", F.size("cells").alias("cell_count"), "item")
    return good, bad


def extract_weather_history(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(observation rows of weather-history pages, rows without exactly 10 cells)."""
    return _table_rows(pages, "weather_history", "lib-city-history-observation", HISTORY_FIELDS)


def extract_weather_forecast(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(hourly rows of forecast pages, rows without exactly 11 cells)."""
    return _table_rows(pages, "weather_forecast", "lib-city-hourly-forecast", FORECAST_FIELDS)


# ---------------------------------------------------------------------------
# Prices
# ---------------------------------------------------------------------------

def extract_prices(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(hour range and price text of each price block, blocks with fewer than two spans)."""
    keep = ["page_id", "site_id", "page_date"]
    blocks = _items(
        _pages(pages, "prices"), F.col("html"), r"(?is)" + _class_re("div", "price-hour") + r"(.*?)</div>", keep
    ).withColumn("spans", _cells(F.col("item"), _SPAN))
    ok = F.size("spans") >= 2
    good = blocks.filter(ok).select(
        *keep, "pos", F.col("spans")[0].alias("hour_range"), F.col("spans")[1].alias("price_text")
    )
    bad = blocks.filter(~ok).select("page_id", "site_id", "pos", "item")
    return good, bad


# ---------------------------------------------------------------------------
# Event pages
# ---------------------------------------------------------------------------

_A_TAG = rf"(?is)<a((?:\s+[\w:-]+\s*=\s*{_ATTR_Q})*)\s*>(.*?)</a>"


def _attr(attrs: Column, name: str) -> Column:
    """Value of attribute ``name`` in an attribute string, NULL when absent."""
    dq = F.regexp_extract(attrs, rf"""(?i)\b{name}\s*=\s*"([^"]*)\"""", 1)
    sq = F.regexp_extract(attrs, rf"""(?i)\b{name}\s*=\s*'([^']*)'""", 1)
    has_dq = attrs.rlike(rf"""(?i)\b{name}\s*=\s*\"""")
    has_sq = attrs.rlike(rf"""(?i)\b{name}\s*=\s*'""")
    return F.when(has_dq, dq).when(has_sq, sq)


def extract_calendar_feed(pages: DataFrame) -> DataFrame:
    """Titles and days of calendar links; titles glued together are split at a lower-to-upper case change."""
    keep = ["page_id", "site_id", "page_date"]
    links = _pages(pages, "calendar").select(
        *keep,
        F.posexplode(F.regexp_extract_all("html", F.lit(_A_TAG), 0)).alias("_p", "a"),
    )
    links = links.select(
        *keep, "_p",
        F.regexp_extract("a", _A_TAG, 1).alias("attrs"),
        F.regexp_extract("a", _A_TAG, 2).alias("text"),
    ).filter(F.coalesce(_attr(F.col("attrs"), "class"), F.lit("")).rlike(r"(^|\s)cal-link(\s|$)"))
    # Calendar links are numbered among themselves, other links skipped.
    links = links.withColumn(
        "link_pos", F.row_number().over(Window.partitionBy("page_id").orderBy("_p")).cast("int")
    )
    title = trim_space(F.regexp_replace(unescape(_attr(F.col("attrs"), "title")), r"(?s)<[^>]*>", ""))
    second = F.get(F.split(title, "::"), F.lit(1))
    pieces = F.split(second, r"(?<=\p{Ll})(?=\p{Lu})")
    day = F.regexp_extract(strip_tags(F.col("text")), r"^\s*(\d{1,2})\s*$", 1)
    date_text = F.format_string("%04d-%02d-", F.year("page_date"), F.month("page_date"))
    return (
        links.select(
            *keep, "link_pos",
            F.posexplode(F.coalesce(pieces, F.array())).alias("_s", "piece"),
            F.try_to_date(F.concat(date_text, day), "yyyy-MM-d").alias("event_date"),
        )
        .withColumn("title", trim_space(F.col("piece")))
        .filter(F.col("title") != "")
        .select(
            "page_id", "site_id", "link_pos",
            F.row_number().over(Window.partitionBy("page_id", "link_pos").orderBy("_s")).cast("int").alias("sub"),
            "title", "event_date",
        )
    )


def extract_event_table(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(date, event, place and category of each event-table row, rows without exactly 4 cells)."""
    keep = ["page_id", "site_id"]
    table = all_inside("html", r"(?is)" + _class_re("table", "eventtable") + r"(.*?)</table>")
    rows = _items(_pages(pages, "event_table"), table, _TR, keep).filter(
        F.col("item").rlike(r"(?i)<td\b")
    )
    rows = rows.withColumn("raw", F.regexp_extract_all("item", F.lit(_TD), 1))
    def link(i: int) -> Column:
        cell = F.col("raw")[i]
        return F.when(cell.rlike(r"(?i)<a\b"), strip_tags(F.regexp_extract(cell, _LINK_TEXT, 1)))

    ok = F.size("raw") == 4
    # Rows are numbered among the data rows of the table, header rows skipped.
    numbered = rows.withColumn("pos", F.row_number().over(Window.partitionBy("page_id").orderBy("pos")).cast("int"))
    good = numbered.filter(ok).select(
        *keep, "pos",
        strip_tags(F.col("raw")[0]).alias("date_text"),
        strip_tags(F.col("raw")[1]).alias("event"),
        link(2).alias("location"),
        link(3).alias("category"),
    )
    bad = numbered.filter(~ok).select(*keep, "pos", "item")
    return good, bad


def extract_agenda_blocks(pages: DataFrame) -> DataFrame:
    """Every article of the recommended-agenda sections: its heading, summary and details markup, as stored."""

    def read(page: Element, html: str) -> list[list[str | None]]:
        articles = {a.start: a for section in page.find("section", "agenda-recomenada") for a in section.find("article")}
        outer = lambda e: html[e.start : e.end] if e else None
        return [[outer(next(a.find(*kind), None)) for kind in (("h3",), ("p", "resum"), ("div", "dades"))] for a in articles.values()]

    return read_elements(_pages(pages, "agenda"), ["page_id", "site_id"], ["properes", "resum", "dades"], read)


def extract_dataset_links(pages: DataFrame) -> DataFrame:
    """The first download link of each catalogue page, made absolute, and its file name."""
    href = _attr(
        F.regexp_extract(
            F.col("html"),
            rf"(?is)<a((?:\s+[\w:-]+\s*=\s*{_ATTR_Q})*?\s+class\s*=\s*[\"'](?:[^\"']*\s)?download(?:\s[^\"']*)?[\"'](?:\s+[\w:-]+\s*=\s*{_ATTR_Q})*)\s*>",
            1,
        ),
        "href",
    )
    link = resolve_link(F.col("url"), href)
    path = F.regexp_extract(F.col("link"), r"^[^?#]*", 0)
    return (
        _pages(pages, "catalogue")
        .select("page_id", "site_id", link.alias("link"))
        .filter(F.col("link").isNotNull())
        .select("page_id", "site_id", "link", F.substring_index(path, "/", -1).alias("file_name"))
    )


# ---------------------------------------------------------------------------
# Free-text and dict-like event records
# ---------------------------------------------------------------------------

_KEYS = ("Title", "Location", "Schedule", "Description")
_PAIR = r"\s*'([^']*)'\s*:\s*'([^']*)'\s*"
_RECORD = r"(?s)^\s*\{" + ",".join([_PAIR] * 4) + r"\}\s*$"


def parse_event_records(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records parsed into title, location, schedule and description, malformed records).

    A record is a dict literal of single-quoted strings with exactly the four
    keys; backslashes are removed first. A quote inside a value or a cut-off
    record does not fit the literal and is rejected.
    """
    recs = _pages(pages, "event_text").filter(trim_space(F.col("html")).startswith("{"))
    text = F.replace(F.col("html"), F.lit("\\"), F.lit(""))
    parts = [F.regexp_extract(F.col("_t"), _RECORD, i) for i in range(1, 9)]
    parsed = recs.select("page_id", "site_id", text.alias("_t")).select(
        "page_id", "site_id", F.col("_t").rlike(_RECORD).alias("_fits"), F.array(*parts).alias("_kv"),
    )
    keys = F.array(*[F.col("_kv")[i] for i in (0, 2, 4, 6)])
    ok = F.col("_fits") & (F.array_sort(keys) == F.array_sort(F.array(*[F.lit(k) for k in _KEYS])))

    def value(name: str) -> Column:
        return F.coalesce(*[F.when(F.col("_kv")[i] == name, F.col("_kv")[i + 1]) for i in (0, 2, 4, 6)])

    good = parsed.filter(ok).select(
        "page_id", "site_id", value("Title").alias("title"), value("Location").alias("location"),
        value("Schedule").alias("schedule"), value("Description").alias("description"),
    )
    bad = parsed.filter(~ok).select("page_id", "site_id")
    return good, bad


def extract_event_fields(pages: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Title, location, schedule and description pulled from free-text event pages by rules.

    The title is the first sentence; the location is the first gazetteer
    place of the site named in the text (by priority), else the phrase after
    a leading "A"/"En"/"At" up to the comma; the schedule is the first two
    clock times as ``HH:MM-HH:MM``; the description is the text after the
    sentence that holds the schedule.
    """
    free = _pages(pages, "event_text").filter(~trim_space(F.col("html")).startswith("{"))
    text = F.regexp_replace(F.col("html"), r"(?U)\s+", " ")
    base = free.select("page_id", "site_id", F.trim(text).alias("text"))
    j = with_first_place(base, F.lower("text"), gazetteer, "page_id")
    said = F.regexp_extract("text", r"(?:^|[.!?]\s+)(?:A|En|At|a|en|at)\s+([^,.]+),", 1)
    times = F.regexp_extract_all("text", F.lit(r"\b(\d{1,2}):(\d{2})\b"), 0)

    def hhmm(t: Column) -> Column:
        return F.concat(F.lpad(F.split(t, ":")[0], 2, "0"), F.lit(":"), F.split(t, ":")[1])

    schedule = F.when(F.size(times) >= 2, F.concat(hhmm(times[0]), F.lit("-"), hhmm(times[1])))
    title = F.trim(F.regexp_extract("text", r"^([^.!?]*)", 1))
    after_times = F.trim(F.regexp_extract("text", r"\d{1,2}:\d{2}[^.]*\.\s*(.*)$", 1))
    rest = F.trim(F.regexp_extract("text", r"^[^.!?]*[.!?]\s*(.*)$", 1))
    return j.select(
        "page_id", "site_id",
        title.alias("title"),
        F.coalesce("geo_place", F.when(said != "", F.trim(said))).alias("location"),
        schedule.alias("schedule"),
        F.when(F.size(times) >= 2, after_times).otherwise(rest).alias("description"),
    )
