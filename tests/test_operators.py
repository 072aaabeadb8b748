"""Hand-worked cases for the scoring rule, event slots, zones and the nearest-lamp join."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from lightplan.operators import events, geo, scoring
from lightplan.plans import queries as Q

D = dt.date(2024, 2, 16)


def test_four_hour_check(spark):
    """Top price, full moon at 99 %, snow, dry and clear: 70.1 without an event, 90.1 with one."""
    rows = [(n, True, True, 1.0, True, 0.99, 1, 0.0, 0.0) for n in (None, 1)]
    df = spark.createDataFrame(
        rows,
        "event_count long, needs_artif_light boolean, upper_light_price_mean boolean, price_score double, "
        "is_night boolean, moon_score double, snow_score int, rain_score double, cloud_score double",
    )
    got = sorted(round(r.recommended_intensity, 6) for r in scoring.recommend_intensity(df).collect())
    assert got == [70.1, 90.1]
    text = {r.explanation for r in scoring.explain_recommendation(scoring.recommend_intensity(df)).collect()}
    assert "light_price -10.00; moon -9.90; snow -10.00" in text
    assert "event +20.00; light_price -10.00; moon -9.90; snow -10.00" in text


def test_daylight_and_cap(spark):
    df = spark.createDataFrame(
        [(3, False, True, 1.0, True, 0.5, 1, 1.0, 1.0), (3, True, False, 0.0, False, 0.0, 0, 1.0, 1.0)],
        "event_count long, needs_artif_light boolean, upper_light_price_mean boolean, price_score double, "
        "is_night boolean, moon_score double, snow_score int, rain_score double, cloud_score double",
    )
    out = scoring.explain_recommendation(scoring.recommend_intensity(df)).collect()
    dark = [r for r in out if r.real_intensity == 0.0][0]
    assert dark.recommended_intensity == 0.0 and [tuple(f) for f in dark.factors] == [("daylight", 0.0)]
    lit = [r for r in out if r.real_intensity == 100.0][0]
    assert lit.recommended_intensity == 100.0
    assert [f.factor for f in lit.factors] == ["event", "rain", "cloud"]


@pytest.mark.parametrize(
    "start,end,expected",
    [
        ("20:00", "22:00", ["2024-02-16 20", "2024-02-16 21", "2024-02-16 22"]),
        ("20:45", "22:15", ["2024-02-16 20", "2024-02-16 21"]),
        ("10:00", "10:00", ["2024-02-16 10"]),
        ("23:00", "01:00", ["2024-02-16 23", "2024-02-17 00", "2024-02-17 01"]),
        ("00:30", "02:00", ["2024-02-17 00", "2024-02-17 01"]),
    ],
)
def test_event_slots(spark, start, end, expected):
    def m(t):
        h, mm = t.split(":")
        return int(h) * 60 + int(mm)

    df = spark.createDataFrame([(1, 1, D, "z", m(start), m(end))],
                               "card_id long, site_id long, listing_date date, zone string, start_min int, end_min int")
    got = [r.h for r in events.event_hours(df).select(F.date_format("ts", "yyyy-MM-dd HH").alias("h")).orderBy("h").collect()]
    assert got == expected


def test_schedule_needs_exactly_two_valid_times(spark):
    # Made-up schedule texts for the test.
    texts = ["Fri, 16 Feb, 19:00 – 23:00", "9:00 to 13:30", "10:00, 12:00, 14:00", "25:00 - 26:00", "no times"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "card_id long, schedule string")
    out = {r.card_id: (r.time_range, r.start_min, r.end_min) for r in events.normalize_event_schedules(df).collect()}
    assert out == {0: ("19:00-23:00", 1140, 1380), 1: ("09:00-13:30", 540, 810)}


def test_zone_precedence_exclusions_and_edges(spark):
    zones = (
        '{"north": {"tl": {"lat": 2, "lon": 0}, "ll": {"lat": 0, "lon": 0}, "tr": {"lat": 2, "lon": 2},'
        ' "lr": {"lat": 9, "lon": 9}},'
        ' "park": {"tl": {"lat": 1, "lon": 0}, "ll": {"lat": 0, "lon": 0}, "tr": {"lat": 1, "lon": 1}},'
        ' "south": {"tl": {"lat": 2, "lon": 0}, "ll": {"lat": 0, "lon": 0}, "tr": {"lat": 2, "lon": 2},'
        ' "excludes": ["park"]}}'
    )
    zm = spark.createDataFrame([(1, zones)], "site_id long, zones_json string")
    nodes = spark.createDataFrame(
        [(1, 1, "light", None, 0.5, 0.5), (2, 1, "light", None, 1.5, 1.5), (3, 1, "light", None, 2.0, 2.0),
         (4, 1, "light", None, 5.0, 5.0), (5, 1, "light", None, None, 1.0), (6, 1, "light ", None, 1.5, 1.5),
         (7, 2, "light", None, 0.5, 0.5)],
        "node_id long, site_id long, node_type string, ebox_id long, lat double, lon double",
    )
    got = {r.node_id: r.zone for r in geo.classify_lamps(nodes, zm).collect()}
    assert got == {1: "park", 2: "south", 3: "south", 4: "Unknown", 5: "Unknown", 7: "Unknown"}


def test_nearest_lamp_equals_brute_force(spark):
    rnd = random.Random(5)
    lamps = [(i, 1, f"z{i % 3}", rnd.uniform(41.0, 41.1), rnd.uniform(2.0, 2.1)) for i in range(400)]
    lamps += [(1000, 1, "far", 0.0, 0.0), (1001, 1, "dup", lamps[0][3], lamps[0][4])]
    lamps += [(2000 + i, 2, "s2", rnd.uniform(10, 10.01), rnd.uniform(10, 10.01)) for i in range(30)]
    pts = [(i, 1, rnd.uniform(40.9, 41.2), rnd.uniform(1.9, 2.2)) for i in range(300)]
    pts += [(900, 1, 50.0, 50.0), (901, 1, 0.01, 0.0), (902, 1, lamps[0][3], lamps[0][4]), (903, 3, 1.0, 1.0)]
    pts += [(950 + i, 2, rnd.uniform(9, 11), rnd.uniform(9, 11)) for i in range(20)]
    ldf = spark.createDataFrame(lamps, "node_id long, site_id long, zone string, lat double, lon double")
    pdf = spark.createDataFrame(pts, "pid long, site_id long, lat double, lon double")
    got = {r.pid: r.node_id for r in geo.nearest_lamp(pdf, ldf).collect()}
    for pid, site, la, lo in pts:
        cands = [(((la - a) ** 2 + (lo - b) ** 2), n) for n, s, _, a, b in lamps if s == site]
        assert got[pid] == (min(cands)[1] if cands else None), pid


def test_boxes_per_place_do_not_grow_with_the_lamps(spark):
    places = spark.range(200).select(F.lit(1).cast("long").alias("site_id"), (F.rand(1) * 3).alias("lat"), (F.rand(2) * 3).alias("lon"))
    most = []
    for n in (50_000, 400_000):
        lamps = spark.range(n).select(
            F.lit(1).cast("long").alias("site_id"), F.col("id").alias("node_id"), F.lit("z").alias("zone"),
            (1 + F.rand(3)).alias("llat"), (1 + F.rand(4)).alias("llon"),
        )
        boxed = geo._boxed(lamps.join(geo._site_grid(lamps), "site_id"))
        most.append(geo.near_boxes(places, boxed).groupBy(*geo.PLACE).count().agg(F.max("count")).first()[0])
    assert max(most) < 100, most


def test_zone_point_layer_matches_lamps(spark, data_root):
    import json

    from lightplan.plans import queries as Q

    d = str(data_root / "odd")
    lamps = Q.classify_lamps(spark, d).collect()
    layer = {(r.site_id, r.zone): r for r in Q.zone_point_layer(spark, d).collect()}
    assert set(layer) == {(r.site_id, r.zone) for r in lamps}
    for (site, zone), row in layer.items():
        pts = sorted(
            ((r.node_id, r.lat, r.lon) for r in lamps
             if r.site_id == site and r.zone == zone and r.lat is not None and r.lon is not None),
        )
        feature = json.loads(row.feature)
        assert feature["geometry"]["type"] == "MultiPoint"
        assert feature["properties"] == {"zone": zone, "lamps": len(pts)}
        assert feature["geometry"]["coordinates"] == [[lo, la] for _, la, lo in pts]
        assert row.lamp_count == len(pts)


def test_sample_keeps_min_k_n_whatever_the_partitioning(spark, data_root):
    from lightplan.plans import queries as Q

    d = str(data_root / "sf0.01")
    zoned = Q.nearest_lamp_zone(spark, d).filter("zone IS NOT NULL")
    sample = Q.sample_events_per_zone(spark, d)
    cards = Q.normalize_event_schedules(spark, d).select("card_id", "listing_date")
    n = zoned.join(cards, "card_id").groupBy("site_id", "listing_date", "zone").count()
    k = sample.groupBy("site_id", "listing_date", "zone").count().withColumnRenamed("count", "kept")
    bad = n.join(k, ["site_id", "listing_date", "zone"], "left").filter(
        "coalesce(kept, 0) != least(count, 2)"
    )
    assert bad.count() == 0
    again = events.sample_events_per_zone(
        Q._plan(spark, d).zoned_events.repartition(7, "card_id"), k=2, seed=7
    ).select("card_id")
    assert {r.card_id for r in again.collect()} == {r.card_id for r in sample.collect()}


def test_revisions_read_the_lamps_once_for_both_plans(spark, data_root):
    plan = Q.plan_revisions(spark, str(data_root / "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[node_id#", plan)) == 1
