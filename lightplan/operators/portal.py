"""Event cards and sky tables of stored pages, read back into raw feed rows.

The sky tables repeat headers (three pairs of Start and End, two Moonrise
columns), so a column is known by its header and by how often that header came
before. Cells are matched to headers by column: an empty cell shifts nothing,
and rows with another number of cells go to the rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lightplan.functions.markup import Element, read_elements
from lightplan.operators.clean import clean_sun_times
from lightplan.operators.context import horizon_days

PAGE = ["page_id", "site_id", "page_date"]
CARD_FIELDS = {"title": "event-title", "schedule": "event-when", "location": "event-place", "description": "event-about"}

# Feed column by header and its occurrence. Sun tables list the twilights from the darkest on.
SUN_COLUMNS = {
    "sunrise": "Sunrise 1", "sunset": "Sunset 1", "length": "Length 1", "diff": "Diff. 1",
    "start_astronomical_twilight": "Start 1", "end_astronomical_twilight": "End 1",
    "start_nautical_twilight": "Start 2", "end_nautical_twilight": "End 2",
    "start_civil_twilight": "Start 3", "end_civil_twilight": "End 3", "solar_noon_time": "Time 1",
}
MOON_COLUMNS = {
    "moonrise_left": "Moonrise 1", "moonset": "Moonset 1", "moonrise_right": "Moonrise 2", "meridian_time": "Time 1",
    "distance_km": "Distance (km) 1", "illumination": "Illumination 1",
}
PHASE_COLUMNS = {"new_moon": "New Moon 1", "first_quarter": "First Quarter 1", "full_moon": "Full Moon 1", "third_quarter": "Third Quarter 1"}
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def extract_event_cards(pages: DataFrame) -> DataFrame:
    """Title, schedule, location and description of every event card of listing pages, null where absent or blank.

    A card inside another one is a card of its own; its fields are not the outer card's.
    """
    classes = list(CARD_FIELDS.values())

    def read(page: Element, _html: str) -> list[list[str | None]]:
        cards = []
        for card in page.find(cls="event-card"):
            inner = [(c.start, c.end) for c in card.find(cls="event-card")]
            own = [e for e in card.find() if not any(a <= e.start < b for a, b in inner)]
            fields = [next((e for e in own if e.has_class(name)), None) for name in classes]
            cards.append([e and e.text() for e in fields])
        return cards

    return read_elements(pages.where("feed = 'event_listing'"), PAGE, list(CARD_FIELDS), read)


def _sky_rows(pages: DataFrame, feed: str, columns: dict[str, str], **table: str) -> tuple[DataFrame, DataFrame]:
    """(body rows with the first word of each cell, its row header as ``name``; rows whose cells don't match the headers).

    ``table`` names the attributes that tell the table from others. Of the texts in a
    cell, directions and angles are left out.
    """
    wanted = list(columns.values())

    def read(page: Element, html: str) -> list[list[str | None]]:
        rows = []
        for found in page.find("table", **table):
            lines = [[cell for cell in line.parts if isinstance(cell, Element) and cell.tag in ("th", "td")] for line in found.find("tr")]
            # The last line of headers names the columns; lines above it group them.
            heads = [i for i, line in enumerate(lines) if line and all(cell.tag == "th" for cell in line)]
            if not heads:
                continue
            names: list[str] = []
            for cell in lines[heads[-1]]:
                name = cell.text() or ""
                names.append(f"{name} {sum(n.rpartition(' ')[0] == name for n in names) + 1}")
            for line in lines[heads[-1] + 1 :]:
                texts = [[t for t in cell.texts() if not any(sign in t for sign in "↑↓°")] for cell in line]
                cells = dict(zip(names, [t[0] if t else None for t in texts])) if len(line) == len(names) else {}
                fits = cells and set(wanted) <= set(names)
                rows.append([texts[0][0] if texts and texts[0] else None, None if fits else "".join(html[c.start : c.end] for c in line), *map(cells.get, wanted)])
        return rows

    rows = read_elements(pages.where(F.col("feed") == feed), [*PAGE, "fetched_at"], ["name", "misfit", *columns], read)
    return rows.where("misfit IS NULL").drop("misfit"), rows.where("misfit IS NOT NULL").select("page_id", "site_id", "pos", "misfit")


def _day(name: Column) -> Column:
    """The day of a month's page that a row header names; null where there is no such day."""
    return F.try_to_date(F.concat(F.date_format("page_date", "yyyy-MM-"), name), "yyyy-MM-d")


def extract_sun_times(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of monthly sunrise tables in the layout of ``sun_days`` after the page's own facts, misaligned rows)."""
    rows, misfits = _sky_rows(pages, "sun_times", SUN_COLUMNS, id="as-monthsun")
    return rows.select("page_id", "site_id", "fetched_at", "pos", _day(F.col("name")).alias("day"), *SUN_COLUMNS), misfits


def extract_moon_times(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of monthly moonrise tables in the layout of ``moon_days`` after the page's own facts, misaligned rows)."""
    rows, misfits = _sky_rows(pages, "moon_times", MOON_COLUMNS, id="tb-7dmn")
    return rows.select("page_id", "site_id", "fetched_at", "pos", _day(F.col("name")).alias("day"), *MOON_COLUMNS), misfits


def extract_moon_phases(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of lunar-cycle tables in the layout of ``lunations`` after the page's own facts, misaligned rows).

    A page starts with the year of its date. A cycle that runs past New Year's Eve
    gives a row for each of its years, as a row of the feed has one year; later
    cycles of the page are in the new year too. A cycle without any phase gives no row.
    """
    rows, misfits = _sky_rows(pages, "moon_phases", PHASE_COLUMNS, **{"class": "tb-sm zebra fw"})
    month = lambda c: F.array_position(F.array(*map(F.lit, MONTHS)), F.regexp_extract(c, r"([A-Z][a-z]{2})", 1)).cast("int")
    cells = rows.select("page_id", "site_id", "page_date", "pos", F.col("name").try_cast("int").alias("lunation_no"), F.posexplode(F.array(*PHASE_COLUMNS)).alias("phase", "text"))
    cells = cells.where("text IS NOT NULL").withColumn("month", month(F.col("text")))
    # Phases follow one another in time, so a new year begins where the month falls back.
    in_page = Window.partitionBy("page_id").orderBy("pos", "phase")
    cells = cells.withColumn("turn", (F.col("month") < F.lag("month", 1, 0).over(in_page)).cast("int"))
    cells = cells.withColumn("year", F.year("page_date") + F.sum("turn").over(in_page).cast("int"))
    phases = [F.max(F.when(F.col("phase") == i, F.col("text"))).alias(name) for i, name in enumerate(PHASE_COLUMNS)]
    years = cells.groupBy("page_id", "site_id", "pos", "lunation_no", "year").agg(*phases)
    return years.select("page_id", "site_id", "lunation_no", "year", *PHASE_COLUMNS), misfits


def fill_missing_sun_times(runs: DataFrame, sun: DataFrame, sun_rows: DataFrame) -> DataFrame:
    """Clean sun times of every run date and the day after it, from the feed, else from stored pages, as ``source`` says.

    ``sun_rows`` come from ``extract_sun_times``; of several rows for a day the one
    fetched last counts. Days that neither has are ``missing``, with null times.
    """
    key = ["site_id", "day"]
    days = horizon_days(runs).select(*key).distinct()
    fed = clean_sun_times(sun).distinct().withColumn("source", F.lit("feed"))
    found = days.join(fed, key, "left")
    newest = F.max_by(F.struct(*SUN_COLUMNS), F.struct("fetched_at", "page_id", -F.col("pos"))).alias("row")
    paged = clean_sun_times(sun_rows.where("day IS NOT NULL").groupBy(*key).agg(newest).select(*key, "row.*")).withColumn("source", F.lit("page"))
    rest = found.where("source IS NULL").select(*key).join(paged, key, "left").fillna({"source": "missing"})
    return found.where("source IS NOT NULL").unionByName(rest)
