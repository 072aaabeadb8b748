"""Thresholds, white space, readers and labels that must not depend on rounding, file order or the session's zone."""

import pytest

from lightplan.operators import context, events, scoring
from lightplan.sources.exchange import read_feed_csv
from lightplan.sources.tables import read_table


def test_price_barely_above_the_mean_is_flagged(spark):
    rows = [(1, "2024-02-10", p) for p in (0.10000001, 0.10000002, 0.10000003)]
    ctx = spark.createDataFrame(rows, "site_id long, run_date string, price_kwh double")
    out = {r.price_kwh: r for r in context.with_price_stats(ctx).collect()}
    assert [out[p].upper_light_price_mean for p in sorted(out)] == [False, False, True]
    assert out[0.10000003].price_score == pytest.approx(1.0)


def test_title_ending_in_a_line_break_is_translated(spark):
    cards = spark.createDataFrame([(1, "Fira\n", "x")], "card_id long, title string, description string")
    phrases = spark.createDataFrame([("Fira", "ca", "Fair")], "source_text string, source_lang string, english_text string")
    assert events.translate_events(cards, phrases).first().title == "Fair"


def test_hour_label_in_another_zone(spark):
    recs = spark.sql("select 1 site_id, 'a' zone, timestamp_ntz'2024-03-31 02:00:00' ts, 100.0 real_intensity, 50.0 recommended_intensity")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        assert scoring.intensity_series(recs).first().hour_label == "2024-03-31 02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_files_with_another_column_order_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("site_id,priority,place,lat,lon\n1,1,a,41.5,2.5\n")
    assert read_feed_csv(spark, str(tmp_path), "gazetteer").first().lat == 41.5
    (tmp_path / "b.csv").write_text("site_id,priority,place,lon,lat\n1,1,b,2.5,41.5\n")
    with pytest.raises(Exception, match="header"):
        read_feed_csv(spark, str(tmp_path), "gazetteer").collect()


def test_renamed_column_is_refused(spark, tmp_path):
    spark.sql("select 1L site, '{}' zones_json").write.parquet(str(tmp_path / "zone_maps.parquet"))
    with pytest.raises(ValueError, match="site_id"):
        read_table(spark, str(tmp_path), "zone_maps")
