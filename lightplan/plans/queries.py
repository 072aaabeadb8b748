"""Named jobs of the planner, each a function of (spark, feeds_dir) returning a DataFrame.

``feeds_dir`` is a folder holding one Parquet table per raw feed
(``lamp_nodes.parquet``, ``weather_fcst.parquet``, ...). Every job reads only
the feeds it needs and returns the columns documented on it, in that order.
"""

from __future__ import annotations

import uuid
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lightplan.config import PlanConfig
from lightplan.operators import clean, context, events, extract, forecast, geo, portal, quality, scoring
from lightplan.plans.daily import DailyPlan
from lightplan.plans.scope import rows_in_time, runs_with_late_rows
from lightplan.session import shared_dir
from lightplan.sources.tables import Feeds

RUN_HOUR = ["site_id", "run_date", "ts"]
ZONE_HOUR = ["site_id", "run_date", "zone", "ts"]


def _plan(spark: SparkSession, feeds_dir: str) -> DailyPlan:
    return DailyPlan(spark, feeds_dir, PlanConfig())


# -- cleaning -------------------------------------------------------------------

def clean_weather_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Typed metric observations (°C, %, mm, hPa) per site and timestamp; repeats kept."""
    return clean.clean_weather_history(Feeds(spark, feeds_dir).weather_obs)


def clean_weather_forecast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Typed hourly forecast per run with rain chance and cloud cover."""
    return clean.clean_weather_forecast(Feeds(spark, feeds_dir).weather_fcst)


def clean_prices(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Price in €/kWh per site and hour start."""
    return clean.clean_prices(Feeds(spark, feeds_dir).price_quotes)


def clean_sun_times(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sunrise, sunset and civil twilight in minutes, day length in hours."""
    return clean.clean_sun_times(Feeds(spark, feeds_dir).sun_days)


def clean_moon_times(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Moonrise, moonset, their clock difference, illumination and distance per day."""
    return clean.clean_moon_times(Feeds(spark, feeds_dir).moon_days)


def moon_phase_days(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The lunar phase in force on every day between the first and last marker."""
    return clean.moon_phase_days(Feeds(spark, feeds_dir).lunations)


# -- lamps and zones --------------------------------------------------------------

def zone_rectangles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One rectangle per site and zone with its precedence and exclusions."""
    return _plan(spark, feeds_dir).zone_rectangles


def classify_lamps(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Street lamps with the zone each lies in."""
    return _plan(spark, feeds_dir).lamps


def active_zones(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Zones per site holding at least one lamp, ``Unknown`` included."""
    return _plan(spark, feeds_dir).active_zones


def zone_roster(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per zone, its lamp count and the ordered list of its lamps."""
    return _plan(spark, feeds_dir).zone_roster.select("site_id", "zone", "lamp_count", "lamps")


def zone_point_layer(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per zone, its lamps as one GeoJSON MultiPoint feature."""
    return geo.zone_point_layer(_plan(spark, feeds_dir).lamps)


# -- runs, hourly context and scores -------------------------------------------------

def plan_runs(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Planning runs (site, run date with a forecast) and their data cut-off."""
    return _plan(spark, feeds_dir).runs


def hourly_context(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each run's forecast hours joined with the price of the same hour."""
    return _plan(spark, feeds_dir).hourly_context


def flag_high_price(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Run hours priced strictly above the run's mean price."""
    return _plan(spark, feeds_dir).priced_context.select(
        *RUN_HOUR, "price_kwh", "mean_price", "upper_light_price_mean"
    )


def price_score(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Where each run hour's price sits between the run's mean and maximum."""
    return _plan(spark, feeds_dir).priced_context.select(*RUN_HOUR, "price_score")


def daily_sky(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sun, moon and phase facts for both horizon days of every run."""
    return _plan(spark, feeds_dir).daily_sky


def sky_flags(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Artificial-light need, moon-down night, the as-written day flag and the phase multiplier."""
    return _plan(spark, feeds_dir).sky_flags.select(
        *RUN_HOUR, "needs_artif_light", "is_night", "is_day", "moon_phase_mult"
    )


def moon_score(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Moonlight score of each run hour."""
    return _plan(spark, feeds_dir).sky_flags.select(*RUN_HOUR, context.moon_score().alias("moon_score"))


def rain_score(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rainfall band score of each run hour."""
    return _plan(spark, feeds_dir).hourly_context.select(*RUN_HOUR, context.rain_score("precip_mm").alias("rain_score"))


def cloud_score(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Cloud cover score of each run hour."""
    return _plan(spark, feeds_dir).hourly_context.select(
        *RUN_HOUR, context.cloud_score("cloud_cover_percent").alias("cloud_score")
    )


def weather_timeline(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Recent observations then forecast hours of each run, numbered in order."""
    return _plan(spark, feeds_dir).weather_timeline.select(
        "site_id", "run_date", "pos", "source", "ts", "condition", "temp_celsius"
    )


def snow_cover(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Snow score of each forecast hour from the timeline rows before it."""
    return _plan(spark, feeds_dir).snow_cover.select(*RUN_HOUR, "snow_score")


# -- events -----------------------------------------------------------------------

def combine_event_sources(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Event cards of the listing and generated sources."""
    return events.combine_event_sources(Feeds(spark, feeds_dir).city_events, ("listing", "generated"))


def filter_events_on_day(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Listing cards whose schedule mentions the listing day; other sources pass."""
    return events.filter_events_on_day(Feeds(spark, feeds_dir).city_events).select(
        "card_id", "site_id", "listing_date", "source", "schedule"
    )


def normalize_event_schedules(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Cards with exactly two clock times, as a padded range and minutes."""
    return _plan(spark, feeds_dir).scheduled_events.select(
        "card_id", "site_id", "listing_date", "time_range", "start_min", "end_min"
    )


def geocode_events(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each card's first gazetteer place named in its text, with coordinates."""
    f = Feeds(spark, feeds_dir)
    return events.geocode_events(f.city_events, f.gazetteer).select(
        "card_id", "site_id", "geo_place", "geo_lat", "geo_lon"
    )


def nearest_lamp_zone(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each located, scheduled card with its nearest lamp and that lamp's zone."""
    return _plan(spark, feeds_dir).zoned_events.select("card_id", "site_id", "lat", "lon", "node_id", "zone")


def sample_events_per_zone(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """At most two cards per site, listing day and zone, chosen by a seeded hash."""
    return events.sample_events_per_zone(_plan(spark, feeds_dir).zoned_events, k=2, seed=7).select(
        "card_id", "site_id", "listing_date", "zone"
    )


def event_hours(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Hourly slots of every zoned event."""
    return _plan(spark, feeds_dir).event_hours.select("card_id", "site_id", "run_date", "zone", "ts")


def events_per_zone_hour(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per run, zone and hour, the count and aligned list of events there."""
    return _plan(spark, feeds_dir).events_per_zone_hour.select(*ZONE_HOUR, "event_count", "events")


def translate_events(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Titles and descriptions in English where the phrase table covers them."""
    f = Feeds(spark, feeds_dir)
    return events.translate_events(f.city_events, f.phrase_translations)


def missing_translations(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Event texts the phrase table lacks, with how many cards use each."""
    f = Feeds(spark, feeds_dir)
    return events.missing_translations(f.city_events, f.phrase_translations)


# -- zone-hours, recommendations and reports -------------------------------------------

def zone_hour_grid(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every run hour crossed with the lamp-bearing zones of its site."""
    return _plan(spark, feeds_dir).zone_hour_grid.select(*ZONE_HOUR, "lamp_count")


def attach_events(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Zone-hours with their event count, NULL where there are none."""
    return _plan(spark, feeds_dir).zone_hours.select(*ZONE_HOUR, "event_count")


def recommend_intensity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Real and recommended intensity of every zone and hour of every run."""
    return _plan(spark, feeds_dir).recommendations.select(*ZONE_HOUR, "real_intensity", "recommended_intensity")


def explain_recommendation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The factors behind each recommendation, in a fixed order, with a readable line."""
    p = _plan(spark, feeds_dir)
    return scoring.explain_recommendation(p.recommendations, p.cfg).select(*ZONE_HOUR, "factors", "explanation")


def hourly_savings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Percentage points of intensity saved per zone and hour."""
    return _plan(spark, feeds_dir).savings.select(*ZONE_HOUR, "savings")


def savings_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Savings per run and zone plus a run total."""
    return _plan(spark, feeds_dir).savings_summary


def factor_savings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each site's total savings, with all factors and with each one switched off."""
    return scoring.factor_savings(_plan(spark, feeds_dir).zone_hours)


def monthly_savings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Energy, money and CO2 that each site's plans save per month."""
    p = _plan(spark, feeds_dir)
    return scoring.monthly_savings(p.recommendations, p.clean_prices)


def co2_by_zone_hour(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """CO2 of one lamp at the real and recommended intensity per zone and hour."""
    return _plan(spark, feeds_dir).co2.select(*ZONE_HOUR, "real_co2", "recommended_co2", "co2_saved")


def co2_savings_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """CO2 saved per run and zone, for one lamp and for all its lamps, plus a run total."""
    return _plan(spark, feeds_dir).co2_savings_summary


def intensity_series(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Mean real and recommended intensity per site, zone and clock hour."""
    return scoring.intensity_series(_plan(spark, feeds_dir).recommendations)


def lighting_plan(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The whole daily job: intensities, savings, CO2 and explanations per run, zone and hour."""
    return _plan(spark, feeds_dir).lighting_plan


# -- feed health ----------------------------------------------------------------------

def late_rows_by_run(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows fetched after a run's cut-off that bear on it."""
    return _plan(spark, feeds_dir).late_rows_by_run


def weather_feed_quality(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Profile of the raw weather history feed per site."""
    return quality.weather_feed_quality(Feeds(spark, feeds_dir).weather_obs)


def missing_pages(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Pages each run needs that the archive lacks."""
    p = _plan(spark, feeds_dir)
    return quality.missing_pages(p.runs, p.feeds.feed_pages)


def lamp_feed_issues(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Lamps that plans lose or misplace through faults of the device export."""
    f = Feeds(spark, feeds_dir)
    return quality.lamp_feed_issues(f.lamp_nodes, f.zone_maps)


def plan_gaps(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Days without a complete plan per site, and the hours that each feed gave."""
    p = _plan(spark, feeds_dir)
    lamps, fcst, sun = geo.select_lamps(p.feeds.lamp_nodes), clean_weather_forecast(spark, feeds_dir), clean_sun_times(spark, feeds_dir)
    return quality.plan_gaps(lamps, p.runs, fcst, p.clean_prices, p.hourly_context, sun)


def weather_forecast_check(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """How far forecast temperature and rain were right, per site and hours ahead."""
    return quality.weather_forecast_check(clean_weather_forecast(spark, feeds_dir), clean_weather_history(spark, feeds_dir))


def plan_revisions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Zone-hours whose recommendation changed, or first became possible, through rows that arrived after the run's cut-off.

    Only runs with late rows are planned twice. Their list is written once to the session's shared folder, and so are
    the events with their places and the lamps nearest to these, which both plans share.
    """
    cfg = PlanConfig()
    folder = f"{shared_dir(spark).rstrip('/')}/late-runs-{uuid.uuid4().hex}"

    def written(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    late = written("runs", runs_with_late_rows(Feeds(spark, feeds_dir), cfg.run_time))
    planned = DailyPlan(spark, feeds_dir, cfg, runs=late)
    located = written("events", planned.located_events.select("card_id", "site_id", "listing_date", "start_min", "end_min", "lat", "lon", "scraped_at"))
    lamps = written("event_lamps", geo.lamps_of_places(located, planned.lamps))
    after = DailyPlan(spark, feeds_dir, cfg, runs=late, stored={"located_events": located, "event_lamps": lamps})
    in_time = rows_in_time("city_events", located, cfg.run_time)
    before = DailyPlan(spark, feeds_dir, replace(cfg, in_time=True), runs=late, stored={"located_events": in_time, "event_lamps": lamps})
    return scoring.plan_revisions(before.hour_intensities, after.hour_intensities, after.zone_lamp_counts)


# -- extraction from stored pages -------------------------------------------------------

def extract_price_pages(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Hour range and price text of every price block of stored price pages."""
    return extract.extract_prices(Feeds(spark, feeds_dir).feed_pages)[0]


def extract_weather_history_pages(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Raw observation rows of stored weather-history pages (misaligned rows are rejected)."""
    return extract.extract_weather_history(Feeds(spark, feeds_dir).feed_pages)[0]


def extract_weather_forecast_pages(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Raw hourly rows of forecast pages stored in either page table (misaligned rows are rejected)."""
    f = Feeds(spark, feeds_dir)
    return extract.extract_weather_forecast(f.feed_pages.unionByName(f.portal_pages))[0]


def extract_event_cards(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Title, schedule, location and description of every event card on stored listing pages."""
    return portal.extract_event_cards(Feeds(spark, feeds_dir).portal_pages)


def extract_sky_pages(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows of stored sunrise, moonrise and moon phase tables, as ``feed`` says; columns of the other feeds are null."""
    pages = Feeds(spark, feeds_dir).portal_pages
    sky = {"sun_times": portal.extract_sun_times, "moon_times": portal.extract_moon_times, "moon_phases": portal.extract_moon_phases}
    parts = [read(pages)[0].withColumn("feed", F.lit(feed)) for feed, read in sky.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def fill_missing_sun_times(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sun times of every day that a run plans, from stored pages where the feed lacks them."""
    p = _plan(spark, feeds_dir)
    return portal.fill_missing_sun_times(p.runs, p.feeds.sun_days, portal.extract_sun_times(p.feeds.portal_pages)[0])


def extract_calendar_feed(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Event titles and days from calendar links, glued titles split apart."""
    return extract.extract_calendar_feed(Feeds(spark, feeds_dir).feed_pages)


def clean_calendar_events(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Calendar entries of every run: those dated on its run date or the next day."""
    p = _plan(spark, feeds_dir)
    return events.clean_calendar_events(extract.extract_calendar_feed(p.feeds.feed_pages), p.runs)


def extract_event_table(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Date, event, place and category of every event-table row."""
    return extract.extract_event_table(Feeds(spark, feeds_dir).feed_pages)[0]


def extract_agenda_blocks(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Heading, summary and details markup of every recommended agenda item."""
    return extract.extract_agenda_blocks(Feeds(spark, feeds_dir).feed_pages)


def extract_dataset_links(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """First download link of every open-data catalogue page, made absolute."""
    return extract.extract_dataset_links(Feeds(spark, feeds_dir).feed_pages)


def parse_event_records(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Dict-like event records parsed into columns (malformed ones are rejected)."""
    return extract.parse_event_records(Feeds(spark, feeds_dir).feed_pages)[0]


def extract_event_fields(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Title, location, schedule and description of free-text event pages."""
    f = Feeds(spark, feeds_dir)
    return extract.extract_event_fields(f.feed_pages, f.gazetteer)


# -- price forecast -------------------------------------------------------------------

def price_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each run's last 30 days of hourly prices, in date and hour order."""
    return _plan(spark, feeds_dir).price_history.drop("month").orderBy("site_id", "run_date", "price_date", "hour_start")


def price_features(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Training rows of the price model: hour and day features, signed price label."""
    return forecast.price_features(_plan(spark, feeds_dir).price_history).drop("month")


def price_split(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Training rows marked train or test, about 80/20, by a seeded hash."""
    return _plan(spark, feeds_dir).price_split.select(
        "site_id", "run_date", "price_date", "hour_feature", "is_test"
    )


def select_price_model(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per run, the price model with the lowest test RMSE."""
    return forecast.select_price_model(_plan(spark, feeds_dir).price_models)


def tune_price_model(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per run, the chosen model's cross-validated settings and scores."""
    return forecast.tune_price_model(_plan(spark, feeds_dir).price_models)


def forecast_prices(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Predicted hourly prices of the day after each run."""
    return _plan(spark, feeds_dir).price_forecast


def fill_missing_prices(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each run's horizon prices, forecast where a day has none published."""
    p = _plan(spark, feeds_dir)
    return forecast.fill_missing_prices(p.runs, p.clean_prices, p.price_forecast)


# -- nightly plan and incremental refresh ----------------------------------------------------------------

def latest_runs(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The last run of each site."""
    return _plan(spark, feeds_dir).runs.groupBy("site_id").agg(F.max("run_date").alias("run_date"))


def detect_event_language(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Language of every event card, from letter profiles built out of the phrase table."""
    f = Feeds(spark, feeds_dir)
    return events.detect_event_language(f.city_events, f.phrase_translations)
