"""Public events: source choice, day filter, schedules, geocoding, zoning and hourly slots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lightplan.functions.joins import lookup_join
from lightplan.functions.parsing import trim_space
from lightplan.functions.places import with_first_place
from lightplan.operators.geo import nearest_lamp

EVENT_SOURCES = ("listing", "generated")
_THIN_SPACES = "\u2009\u202f"  # thin space, narrow no-break space
_CLOCK = r"(\d{1,2}):(\d{2})"


def combine_event_sources(cards: DataFrame, sources=EVENT_SOURCES) -> DataFrame:
    """Cards of the chosen sources; repeated cards under new ids stay separate rows."""
    chosen = list(sources)
    unknown = [s for s in chosen if s not in EVENT_SOURCES]
    if unknown:
        raise ValueError(f"unknown event sources {unknown}; known: {EVENT_SOURCES}")
    cols = ["card_id", "site_id", "listing_date", "source", "title", "schedule", "location", "lat", "lon", "description"]
    if not chosen:
        return cards.select(*cols).limit(0)
    return cards.filter(F.col("source").isin(chosen)).select(*cols)


def clean_calendar_events(calendar: DataFrame, runs: DataFrame) -> DataFrame:
    """Calendar entries (from ``extract_calendar_feed``) of each run: those dated on its run date or the next day.

    An entry can belong to two runs or to none; repeated entries stay.
    """
    fan = calendar.withColumn("run_date", F.explode(F.array("event_date", F.date_sub("event_date", 1))))
    return fan.join(runs.select("site_id", "run_date").distinct(), ["site_id", "run_date"]).select(
        "site_id", "run_date", "page_id", "link_pos", "sub", "event_date", F.col("title").alias("event_title")
    )


def schedule_tokens(schedule) -> F.Column:
    s = F.translate(schedule, _THIN_SPACES, "")
    return F.filter(F.split(s, r"(?U)\s+"), lambda t: t != "")


def on_listing_day(cards: DataFrame) -> F.Column:
    """The listing's day-of-month filter; cards not scraped from a listing pass."""
    toks = schedule_tokens(F.col("schedule"))
    d = F.dayofmonth("listing_date").cast("string")
    d1 = F.dayofmonth(F.date_add("listing_date", 1)).cast("string")
    keep = F.array_contains(toks, d) & (F.array_contains(toks, d1) | (F.size(toks) < 5))
    return (F.col("source") != "listing") | F.coalesce(keep, F.lit(False))


def filter_events_on_day(cards: DataFrame) -> DataFrame:
    return cards.filter(on_listing_day(cards))


def normalize_event_schedules(cards: DataFrame) -> DataFrame:
    """Cards whose schedule holds exactly two valid clock times, as ``HH:MM-HH:MM`` and minutes."""
    m = F.regexp_extract_all("schedule", F.lit(_CLOCK), 0)
    parts = F.transform(m, lambda x: F.split(x, ":"))
    hours = F.transform(parts, lambda p: p[0].cast("int"))
    mins = F.transform(parts, lambda p: p[1].cast("int"))
    valid = F.forall(hours, lambda h: h <= 23) & F.forall(mins, lambda x: x <= 59)
    out = cards.withColumns({"_h": hours, "_m": mins}).filter((F.size(m) == 2) & valid)

    def hhmm(i):
        return F.concat(F.lpad(F.col("_h")[i].cast("string"), 2, "0"), F.lit(":"), F.lpad(F.col("_m")[i].cast("string"), 2, "0"))

    return out.withColumns(
        {
            "time_range": F.concat(hhmm(0), F.lit("-"), hhmm(1)),
            "start_min": (F.col("_h")[0] * 60 + F.col("_m")[0]).cast("int"),
            "end_min": (F.col("_h")[1] * 60 + F.col("_m")[1]).cast("int"),
        }
    ).drop("_h", "_m")


def geocode_events(cards: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """The lowest-priority gazetteer place of the card's site named anywhere in its text."""
    record = F.lower(F.concat_ws(" ", "title", "schedule", "location", "description"))
    return with_first_place(cards, record, gazetteer, "card_id")


def locate_events(scheduled: DataFrame, gazetteer: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(located cards with ``lat``/``lon`` from the gazetteer or the card, cards without any position)."""
    g = geocode_events(scheduled, gazetteer)
    use_geo = F.col("geo_place").isNotNull()
    has_own = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    pos = g.withColumns(
        {
            "lat": F.when(use_geo, F.col("geo_lat")).when(has_own, F.col("lat")),
            "lon": F.when(use_geo, F.col("geo_lon")).when(has_own, F.col("lon")),
        }
    )
    located = pos.filter(F.col("lat").isNotNull())
    unlocated = pos.filter(F.col("lat").isNull())
    return located, unlocated


def zoned_events(located: DataFrame, lamps: DataFrame, found: DataFrame | None = None) -> DataFrame:
    """Located cards with their nearest lamp's node_id and zone; ``found`` may supply the lamps of their places."""
    near = nearest_lamp(located.select(F.col("card_id").alias("pid"), "site_id", "lat", "lon"), lamps, found)
    return located.join(near.withColumnRenamed("pid", "card_id"), "card_id", "left")


def sample_events_per_zone(zoned: DataFrame, k: int | None = 2, seed: int = 7) -> DataFrame:
    """At most ``k`` cards per (site, listing day, zone), chosen by a seeded hash of the card id.

    ``k`` None or 0 keeps all; a negative ``k`` keeps none. The choice depends
    only on the seed and the card ids, never on partitioning.
    """
    z = zoned.filter(F.col("zone").isNotNull())
    if k is None or k == 0:
        return z
    if k < 0:
        return z.limit(0)
    w = Window.partitionBy("site_id", "listing_date", "zone").orderBy(
        F.xxhash64(F.lit(seed), F.col("card_id")), "card_id"
    )
    return z.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k).drop("_rn")


def event_hours(zoned: DataFrame) -> DataFrame:
    """One row per card and hourly slot; slots follow the duration and roll past midnight."""
    z = zoned.filter(F.col("zone").isNotNull())
    n = F.floor(F.pmod(F.col("end_min") - F.col("start_min"), F.lit(1440)) / 60) + 1
    start_hour = F.floor(F.col("start_min") / 60).cast("int")
    first_day = F.when(start_hour == 0, F.date_add("listing_date", 1)).otherwise(F.col("listing_date"))
    first = F.timestamp_add("HOUR", start_hour, first_day.cast("timestamp_ntz"))
    return z.select(
        "*",
        F.col("listing_date").alias("run_date"),
        F.explode(F.sequence(F.lit(0), (n - 1).cast("int"))).alias("_k"),
    ).withColumn("ts", F.timestamp_add("HOUR", F.col("_k"), first)).drop("_k")


def events_per_zone_hour(hours: DataFrame) -> DataFrame:
    """Per run, zone and hour: the count and the card-ordered list of events there."""
    return hours.groupBy("site_id", "run_date", "zone", "ts").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.array_sort(
            F.collect_list(F.struct("card_id", "title", "location", "description", "lat", "lon"))
        ).alias("events"),
    )


def event_counts_per_zone_hour(hours: DataFrame) -> DataFrame:
    """Event count per (site, run, zone, hour), all that the intensity needs."""
    return hours.groupBy("site_id", "run_date", "zone", "ts").agg(F.count(F.lit(1)).alias("event_count"))


# ---------------------------------------------------------------------------
# Translation
# ---------------------------------------------------------------------------

def _translations(phrases: DataFrame, prefix: str) -> DataFrame:
    return phrases.select(F.col("source_text").alias(f"{prefix}_src"), F.col("english_text").alias(f"{prefix}_en"))


def translate_events(cards: DataFrame, phrases: DataFrame) -> DataFrame:
    """Titles and descriptions replaced by their English text where the table has them."""
    base = cards.select(
        "card_id", "title", "description",
        trim_space(F.col("title")).alias("t_src"), trim_space(F.col("description")).alias("d_src"),
    )
    j = lookup_join(base, _translations(phrases, "t"), on=["t_src"], how="left")
    j = lookup_join(j, _translations(phrases, "d"), on=["d_src"], how="left")
    return j.select(
        "card_id",
        F.coalesce("t_en", "title").alias("title"),
        F.coalesce("d_en", "description").alias("description"),
        F.col("t_en").isNotNull().alias("translated_title"),
        F.col("d_en").isNotNull().alias("translated_description"),
    )


def missing_translations(cards: DataFrame, phrases: DataFrame) -> DataFrame:
    """Distinct trimmed titles and descriptions the table lacks, with how many cards use each.

    Counting first (with map-side partial aggregation) keeps a text shared by
    many cards from piling up in one task before the anti-join.
    """
    texts = cards.select(
        F.explode(
            F.array(
                F.struct(F.lit("title").alias("field"), trim_space(F.col("title")).alias("text")),
                F.struct(F.lit("description").alias("field"), trim_space(F.col("description")).alias("text")),
            )
        ).alias("x")
    ).select("x.field", "x.text")
    counted = texts.filter(F.col("text").isNotNull()).groupBy("field", "text").agg(F.count(F.lit(1)).alias("cards"))
    src = phrases.select(F.col("source_text").alias("text")).distinct()
    return counted.join(src, "text", "left_anti").select("field", "text", "cards")


# ---------------------------------------------------------------------------
# Language of event texts
# ---------------------------------------------------------------------------

LANGUAGES = ("ca", "es", "en")
# Added to the count of every letter group, so that one unseen group doesn't rule out a language.
SMOOTHING = 0.5


def letter_groups(text: Column) -> Column:
    """Every three letters in a row of the lower-case text, with a blank at the ends of each word."""
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}]+", " "), F.lit(" "))
    return F.filter(F.regexp_extract_all(words, F.lit(r"(?=(.{3}))"), 1), lambda g: F.length(F.trim(g)) > 0)


def language_profiles(phrases: DataFrame) -> DataFrame:
    """Per letter group its smoothed log-probability in each language; the group null stands for all others.

    Source phrases are Catalan and Spanish, their translations English. What a
    translation leaves in brackets is untranslated and not counted.
    """
    english = F.regexp_replace("english_text", r"\([^)]*\)", " ")
    texts = phrases.select(F.col("source_lang").alias("lang"), F.col("source_text").alias("text")).unionByName(phrases.select(F.lit("en").alias("lang"), english.alias("text")))
    groups = texts.select("lang", F.explode(letter_groups(F.col("text"))).alias("letters"))
    counts = groups.groupBy("letters").agg(*[F.count(F.when(F.col("lang") == lang, 1)).alias(lang) for lang in LANGUAGES])
    total = counts.agg(F.count("*").alias("kinds"), *[F.sum(lang).alias(f"all_{lang}") for lang in LANGUAGES])
    others = total.select(F.lit(None).cast("string").alias("letters"), *[F.lit(0).cast("bigint").alias(lang) for lang in LANGUAGES])
    share = lambda lang: (F.col(lang) + SMOOTHING) / (F.coalesce(f"all_{lang}", F.lit(0)) + SMOOTHING * (F.col("kinds") + 1))
    # The totals are one row.
    return counts.unionByName(others).join(F.broadcast(total)).select("letters", *[F.log(share(lang)).alias(lang) for lang in LANGUAGES])


def text_languages(rows: DataFrame, key: str, text: Column, profiles: DataFrame) -> DataFrame:
    """``key``, ``language`` and its ``probability`` for each text that holds letters; ``profiles`` come from ``language_profiles``.

    Letter groups are counted per text before they meet the profiles, whose size
    is bounded by the alphabet.
    """
    groups = rows.select(key, F.explode(letter_groups(text)).alias("letters")).groupBy(key, "letters").agg(F.count("*").alias("n"))
    known = profiles.where("letters IS NOT NULL")
    rest = profiles.where("letters IS NULL").select(*[F.col(lang).alias(f"rest_{lang}") for lang in LANGUAGES])
    scored = groups.join(known, "letters", "left").join(F.broadcast(rest))
    sums = scored.groupBy(key).agg(*[F.sum(F.col("n") * F.coalesce(lang, f"rest_{lang}")).alias(lang) for lang in LANGUAGES])
    best = F.array_max(F.array(*[F.struct(F.col(lang).alias("log"), F.lit(lang).alias("lang")) for lang in LANGUAGES]))
    odds = sum((F.exp(F.col(lang) - F.col("best.log")) for lang in LANGUAGES), F.lit(0.0))
    return sums.withColumn("best", best).select(key, F.col("best.lang").alias("language"), (1 / odds).alias("probability"))


def detect_event_language(cards: DataFrame, phrases: DataFrame) -> DataFrame:
    """Language of each card's title and description, ``unknown`` for cards without letters, to decide what needs translating."""
    found = text_languages(cards, "card_id", F.concat_ws(" ", "title", "description"), language_profiles(phrases))
    language = F.coalesce("language", F.lit("unknown"))
    return cards.select("card_id", "site_id").join(found, "card_id", "left").select(
        "card_id", "site_id", language.alias("language"), "probability", (language != "en").alias("needs_translation")
    )
