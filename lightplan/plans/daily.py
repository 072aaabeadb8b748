"""The daily lighting plan as one lazy DataFrame graph over the raw feeds.

``DailyPlan`` names every intermediate table of the job (lamps, runs, hourly
context, sky facts, scores, zoned events, the zone-hour grid,
recommendations) and builds each once, on first use. Nothing but the number
of forecast rows is computed until an action runs, so a query that needs only the lamps reads only the
lamp and zone feeds, and Catalyst prunes every column it does not use.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lightplan.config import PlanConfig
from lightplan.functions.joins import gather
from lightplan.operators import clean, context, events, forecast, geo, quality, scoring
from lightplan.plans.scope import rows_in_time, rows_of_runs
from lightplan.sources.tables import Feeds

# A run has a few dozen forecast rows, and some hundred observations and prices that it
# reads; those of the runs that so many forecast rows make up fit easily in a task's memory.
FORECAST_ROWS_PER_TASK = 50_000


class DailyPlan:
    """The runs under one feed folder, planned together: all of them, or those chosen."""

    def __init__(
        self,
        spark: SparkSession,
        feeds_dir: str,
        cfg: PlanConfig = PlanConfig(),
        lamps: DataFrame | None = None,
        runs: DataFrame | None = None,
        stored: dict[str, DataFrame] | None = None,
    ):
        """``lamps`` may supply an already written lamp table, so the lamps are not classified again.

        ``runs`` (``site_id``, ``run_date``) chooses the runs to plan; every feed is then
        restricted to their sites and dates before anything is joined. ``stored`` may supply
        other tables of the plan, by name, that are already written.
        """
        self.spark = spark

        def narrow(feed: str, rows: DataFrame) -> DataFrame:
            if runs is not None:
                rows = rows_of_runs(feed, rows, runs, cfg.price_history_days)
            return rows_in_time(feed, rows, cfg.run_time) if cfg.in_time else rows

        self.feeds = Feeds(spark, feeds_dir, narrow)
        self.cfg = cfg
        if lamps is not None:
            self.__dict__["lamps"] = lamps
        self.__dict__.update(stored or {})

    # -- lamps and zones ---------------------------------------------------
    @cached_property
    def zone_rectangles(self) -> DataFrame:
        return geo.zone_rectangles(self.feeds.zone_maps)

    @cached_property
    def lamps(self) -> DataFrame:
        return geo.classify_lamps(self.feeds.lamp_nodes, self.feeds.zone_maps)

    @cached_property
    def active_zones(self) -> DataFrame:
        return geo.active_zones(self.lamps)

    @cached_property
    def zone_roster(self) -> DataFrame:
        return geo.zone_roster(self.lamps)

    @cached_property
    def zone_lamp_counts(self) -> DataFrame:
        return geo.zone_lamp_counts(self.lamps)

    # -- runs and hourly context -------------------------------------------
    @cached_property
    def tasks(self) -> int:
        """Tasks over which the rows of all runs are dealt: more runs make more tasks, not larger ones."""
        return self.feeds.tasks("weather_fcst", FORECAST_ROWS_PER_TASK)

    @cached_property
    def runs(self) -> DataFrame:
        return context.plan_runs(self.feeds.weather_fcst, self.cfg.run_time)

    @cached_property
    def hourly_context(self) -> DataFrame:
        in_time = self.cfg.run_time if self.cfg.in_time else None
        return context.hourly_context(self.feeds.weather_fcst, self.feeds.price_quotes, in_time, self.tasks)

    @cached_property
    def priced_context(self) -> DataFrame:
        hours = gather(self.hourly_context, *context.RUN, tasks=self.tasks)
        return context.with_run_pos(context.with_price_stats(hours))

    @cached_property
    def daily_sky(self) -> DataFrame:
        f = self.feeds
        return context.daily_sky(self.runs, f.sun_days, f.moon_days, f.lunations)

    @cached_property
    def sky_flags(self) -> DataFrame:
        moon_up = clean.moon_up_spans(self.feeds.moon_days) if self.cfg.moon_rule == "above_horizon" else None
        return context.with_sky_flags(self.priced_context, self.daily_sky, moon_up)

    @cached_property
    def weather_timeline(self) -> DataFrame:
        hist = context.run_history(self.feeds.weather_obs, self.runs, self.cfg.in_time, self.tasks)
        return context.weather_timeline(hist, self.priced_context)

    @cached_property
    def snow_cover(self) -> DataFrame:
        return context.snow_cover(self.weather_timeline, self.cfg)

    @cached_property
    def hour_scores(self) -> DataFrame:
        """Every run hour with its flags and all factor scores, before the fan-out to zones."""
        return context.with_scores(self.sky_flags, self.snow_cover, self.cfg)

    # -- events ------------------------------------------------------------
    @cached_property
    def scheduled_events(self) -> DataFrame:
        return events.normalize_event_schedules(events.filter_events_on_day(self.feeds.city_events))

    @cached_property
    def _placed(self) -> tuple[DataFrame, DataFrame]:
        return events.locate_events(self.scheduled_events, self.feeds.gazetteer)

    @cached_property
    def located_events(self) -> DataFrame:
        return self._placed[0]

    @property
    def unlocated_events(self) -> DataFrame:
        return self._placed[1]

    @cached_property
    def event_lamps(self) -> DataFrame:
        """The nearest lamp of every place where events are."""
        return geo.lamps_of_places(self.located_events, self.lamps)

    @cached_property
    def zoned_events(self) -> DataFrame:
        return events.zoned_events(self.located_events, self.lamps, self.event_lamps)

    @cached_property
    def event_hours(self) -> DataFrame:
        chosen = events.sample_events_per_zone(self.zoned_events, self.cfg.sample_k, self.cfg.sample_seed)
        return events.event_hours(chosen)

    @cached_property
    def events_per_zone_hour(self) -> DataFrame:
        return events.events_per_zone_hour(self.event_hours)

    # -- zone-hours and recommendations --------------------------------------
    @cached_property
    def zone_hour_grid(self) -> DataFrame:
        return scoring.zone_hour_grid(self.hour_scores, self.zone_lamp_counts)

    @cached_property
    def zone_hours(self) -> DataFrame:
        counts = events.event_counts_per_zone_hour(self.event_hours)
        return scoring.attach_events(self.zone_hour_grid, counts)

    @cached_property
    def recommendations(self) -> DataFrame:
        return scoring.recommend_intensity(self.zone_hours, self.cfg)

    @cached_property
    def hour_intensities(self) -> DataFrame:
        return scoring.hour_intensities(self.hour_scores, self.event_hours, self.cfg)

    @cached_property
    def savings(self) -> DataFrame:
        return scoring.hourly_savings(self.recommendations)

    @cached_property
    def co2(self) -> DataFrame:
        return scoring.co2_by_zone_hour(self.recommendations, self.cfg)

    @cached_property
    def savings_summary(self) -> DataFrame:
        return scoring.savings_summary(self.savings)

    @cached_property
    def co2_savings_summary(self) -> DataFrame:
        return scoring.co2_savings_summary(self.co2)

    @cached_property
    def lamp_schedules(self) -> DataFrame:
        return scoring.lamp_schedules(self.recommendations, self.lamps)

    @cached_property
    def lighting_plan(self) -> DataFrame:
        """One row per run, zone and hour: intensities, savings, CO2 and the explanation."""
        recs = scoring.explain_recommendation(self.savings, self.cfg)
        recs = scoring.co2_by_zone_hour(recs, self.cfg)
        return recs.select(
            "site_id", "run_date", "zone", "ts", "lamp_count",
            F.coalesce("event_count", F.lit(0)).cast("bigint").alias("event_count"),
            "real_intensity", "recommended_intensity", "savings",
            "real_co2", "recommended_co2", "co2_saved", "factors", "explanation",
        )

    # -- feed health ---------------------------------------------------------
    @cached_property
    def late_rows_by_run(self) -> DataFrame:
        f = self.feeds
        return quality.late_rows_by_run(self.runs, f.weather_obs, f.price_quotes, f.city_events)

    @cached_property
    def clean_prices(self) -> DataFrame:
        return clean.clean_prices(self.feeds.price_quotes)

    # -- price forecast ------------------------------------------------------
    @cached_property
    def price_history(self) -> DataFrame:
        return forecast.price_history(self.runs, self.clean_prices, self.cfg.price_history_days, self.tasks)

    @cached_property
    def price_split(self) -> DataFrame:
        feats = forecast.price_features(self.price_history)
        return forecast.price_split(feats, self.cfg.price_split_seed, self.cfg.price_test_share)

    @cached_property
    def price_models(self) -> DataFrame:
        return forecast.fit_price_models(self.price_split)

    @cached_property
    def price_forecast(self) -> DataFrame:
        return forecast.forecast_prices(self.price_models)
