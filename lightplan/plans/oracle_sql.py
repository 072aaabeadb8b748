"""Reference SQL (DuckDB dialect) stating what each job returns, for tests.

Each statement reads the raw feed tables as views named like the tables
(``weather_fcst``, ``price_quotes``, ...) and computes the job's result by
the plainest route: correlated subqueries, brute-force nearest neighbours,
no grid or fan-out tricks. Statements are composed from shared common table
expressions so each rule is written once.
"""

from __future__ import annotations

# Unicode whitespace as in the cleaners: ASCII whitespace, VT, NEL and every space separator.
_WS = r"[\s\x0B\x85\p{Z}]"
_NOT_WS = r"[^\s\x0B\x85\p{Z}]"


def _num(col: str) -> str:
    """First whitespace-separated token of a text cell read as a double, else NULL."""
    return f"TRY_CAST(NULLIF(regexp_extract({col}, '^{_WS}*({_NOT_WS}+)', 1), '') AS DOUBLE)"


def _clock24(col: str) -> str:
    """Minutes since midnight of an H:MM / HH:MM cell, else NULL."""
    pat = r"^\s*(\d{1,2}):(\d{2})\s*$"
    h = f"TRY_CAST(NULLIF(regexp_extract({col}, '{pat}', 1), '') AS INTEGER)"
    m = f"TRY_CAST(NULLIF(regexp_extract({col}, '{pat}', 2), '') AS INTEGER)"
    return f"(CASE WHEN {h} BETWEEN 0 AND 23 AND {m} BETWEEN 0 AND 59 THEN {h} * 60 + {m} END)"


def _clock12_ts(day: str, col: str) -> str:
    """``day`` at a 12-hour clock text (either case), as a timestamp, else NULL."""
    t = f"try_strptime(upper(trim({col})), '%I:%M %p')"
    return f"(CAST({day} AS TIMESTAMP) + to_minutes(CAST(hour({t}) * 60 + minute({t}) AS BIGINT)))"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


OBS = f"""obs AS (
  SELECT * FROM (
    SELECT site_id, {_clock12_ts('page_date', 'hour_text')} AS ts,
      round(({_num('temp_text')} - 32) * 5 / 9, 2) AS temp_celsius,
      {_num('humidity_text')} AS humidity_percent,
      {_num('precip_text')} * 25.4 AS precip_mm,
      round({_num('pressure_text')} * 33.863889532610884, 2) AS pressure_hpa,
      lower(condition) AS condition, fetched_at
    FROM weather_obs) WHERE ts IS NOT NULL)"""

FCST = f"""fcst AS (
  SELECT * FROM (
    SELECT site_id, run_date, {_clock12_ts('page_date', 'hour_text')} AS ts, lower(condition) AS condition,
      round(({_num('temp_text')} - 32) * 5 / 9, 2) AS temp_celsius,
      {_num('humidity_text')} AS humidity_percent,
      {_num('precip_text')} * 25.4 AS precip_mm,
      {_num('precip_chance_text')} AS precip_percent,
      {_num('cloud_cover_text')} AS cloud_cover_percent,
      round({_num('pressure_text')} * 33.863889532610884, 2) AS pressure_hpa
    FROM weather_fcst) WHERE ts IS NOT NULL)"""

_START = f"regexp_extract(hour_range, '^{_WS}*({_NOT_WS}+)', 1)"
PRICES = f"""prices AS (
  SELECT * FROM (
    SELECT site_id, CAST(price_date AS TIMESTAMP) + to_minutes(CAST({_clock24(_START)} AS BIGINT)) AS ts,
      {_num('price_text')} AS price_kwh, fetched_at
    FROM price_quotes) WHERE ts IS NOT NULL)"""

SUN = f"""sun AS (
  SELECT site_id, day,
    {_clock24('sunrise')} AS sunrise_min, {_clock24('sunset')} AS sunset_min,
    {_clock24('start_civil_twilight')} AS civil_start_min, {_clock24('end_civil_twilight')} AS civil_end_min,
    round(TRY_CAST(NULLIF(regexp_extract(length, '^\\s*(\\d{{1,2}}):(\\d{{2}}):(\\d{{2}})\\s*$', 1), '') AS INTEGER)
      + TRY_CAST(NULLIF(regexp_extract(length, '^\\s*(\\d{{1,2}}):(\\d{{2}}):(\\d{{2}})\\s*$', 2), '') AS INTEGER) / 60.0
      + TRY_CAST(NULLIF(regexp_extract(length, '^\\s*(\\d{{1,2}}):(\\d{{2}}):(\\d{{2}})\\s*$', 3), '') AS INTEGER) / 3600.0, 4)
      AS sun_hours
  FROM sun_days)"""

_RISE = "coalesce(NULLIF(trim(moonrise_left), '-'), NULLIF(trim(moonrise_right), '-'))"
_SET = "NULLIF(trim(moonset), '-')"
MOON = f"""moon AS (
  SELECT * FROM (
    SELECT site_id, day, {_clock24(_RISE)} AS moonrise_min, {_clock24(_SET)} AS moonset_min,
      abs({_clock24(_RISE)} - {_clock24(_SET)}) / 60.0 AS moon_hours,
      TRY_CAST(NULLIF(trim(regexp_extract(illumination, '^\\s*([^%]*?)\\s*%', 1)), '') AS DOUBLE)
        AS moon_illumination_percent,
      TRY_CAST(replace(trim(distance_km), ',', '.') AS DOUBLE) AS moon_distance
    FROM moon_days)
  WHERE moonrise_min IS NOT NULL AND moonset_min IS NOT NULL)"""

PHASES = """markers AS (
  SELECT DISTINCT CAST(try_strptime(trim(txt) || ' ' || CAST(year AS VARCHAR), '%d %b %Y') AS DATE) AS day,
    CASE col WHEN 'new_moon' THEN 'New Moon' WHEN 'first_quarter' THEN 'First Quarter'
             WHEN 'full_moon' THEN 'Full Moon' ELSE 'Third Quarter' END AS moon_phase
  FROM (UNPIVOT lunations ON new_moon, first_quarter, full_moon, third_quarter INTO NAME col VALUE txt)),
marker_days AS (
  SELECT day, arg_min(moon_phase, list_position(['New Moon', 'First Quarter', 'Full Moon', 'Third Quarter'], moon_phase)) AS moon_phase
  FROM markers WHERE day IS NOT NULL GROUP BY day),
all_days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM marker_days),
phase_days AS (
  SELECT d.day, (SELECT m.moon_phase FROM marker_days m WHERE m.day <= d.day ORDER BY m.day DESC LIMIT 1)
    AS moon_phase
  FROM all_days d)"""

RECTS = """rect_keys AS (
  SELECT site_id, zones_json, unnest(json_keys(zones_json)) AS zone,
    unnest(range(1, len(json_keys(zones_json)) + 1)) AS priority
  FROM zone_maps),
rects AS (
  SELECT site_id, zone, CAST(priority AS INTEGER) AS priority,
    CAST(json_extract(zones_json, '$."' || zone || '".ll.lat') AS DOUBLE) AS lat_min,
    CAST(json_extract(zones_json, '$."' || zone || '".tl.lat') AS DOUBLE) AS lat_max,
    CAST(json_extract(zones_json, '$."' || zone || '".tl.lon') AS DOUBLE) AS lon_min,
    CAST(json_extract(zones_json, '$."' || zone || '".tr.lon') AS DOUBLE) AS lon_max,
    coalesce(CAST(json_extract(zones_json, '$."' || zone || '".excludes') AS VARCHAR[]), []::VARCHAR[])
      AS excludes
  FROM rect_keys)"""

LAMPS = """lam AS (
  SELECT row_number() OVER () AS rid, node_id, site_id, ebox_id, lat, lon
  FROM lamp_nodes WHERE node_type = 'light'),
hits AS (
  SELECT l.rid, r.zone, r.priority, r.excludes FROM lam l JOIN rects r
    ON l.site_id = r.site_id AND l.lat BETWEEN r.lat_min AND r.lat_max AND l.lon BETWEEN r.lon_min AND r.lon_max),
valid AS (
  SELECT h.* FROM hits h
  WHERE NOT EXISTS (SELECT 1 FROM hits h2 WHERE h2.rid = h.rid AND list_contains(h.excludes, h2.zone))),
best_zone AS (SELECT rid, arg_max(zone, priority) AS zone FROM valid GROUP BY rid),
lamps AS (
  SELECT l.node_id, l.site_id, l.ebox_id, l.lat, l.lon, coalesce(b.zone, 'Unknown') AS zone
  FROM lam l LEFT JOIN best_zone b USING (rid)),
zone_counts AS (SELECT site_id, zone, count(*) AS lamp_count FROM lamps GROUP BY site_id, zone)"""

RUNS = """runs AS (
  SELECT DISTINCT site_id, run_date, CAST(run_date AS TIMESTAMP) + INTERVAL 20 HOUR + INTERVAL 30 MINUTE AS as_of
  FROM weather_fcst)"""

CTX = """ctx0 AS (
  SELECT f.site_id, f.run_date, f.ts, f.condition, f.temp_celsius, f.precip_mm, f.precip_percent,
    f.cloud_cover_percent, p.price_kwh
  FROM (SELECT DISTINCT * FROM fcst) f JOIN (SELECT DISTINCT * FROM prices) p ON f.site_id = p.site_id AND f.ts = p.ts
  WHERE CAST(f.ts AS DATE) BETWEEN f.run_date AND f.run_date + 1),
ctx AS (
  SELECT *, row_number() OVER (PARTITION BY site_id, run_date ORDER BY ts, condition NULLS FIRST,
    temp_celsius NULLS FIRST, precip_mm NULLS FIRST, precip_percent NULLS FIRST,
    cloud_cover_percent NULLS FIRST, price_kwh NULLS FIRST) AS rid
  FROM ctx0)"""

PRICED = """priced AS (
  SELECT *,
    (CAST(price_kwh AS DECIMAL(38, 10)) * n - s) AS num, (x * n - s) AS den,
    coalesce(CAST(price_kwh AS DECIMAL(38, 10)) * n > s, false) AS upper_light_price_mean
  FROM (
    SELECT *, avg(price_kwh) OVER w AS mean_price, count(price_kwh) OVER w AS n,
      sum(CAST(price_kwh AS DECIMAL(38, 10))) OVER w AS s, max(CAST(price_kwh AS DECIMAL(38, 10))) OVER w AS x
    FROM ctx WINDOW w AS (PARTITION BY site_id, run_date))),
scored AS (
  SELECT *, CASE WHEN den > 0 AND price_kwh IS NOT NULL
    THEN greatest(0.0, CAST(num AS DOUBLE) / CAST(den AS DOUBLE)) ELSE 0.0 END AS price_score
  FROM priced)"""

SKY = """horizon AS (
  SELECT site_id, run_date, run_date AS day FROM runs
  UNION ALL SELECT site_id, run_date, CAST(run_date + 1 AS DATE) FROM runs),
sky AS (
  SELECT h.site_id, h.run_date, h.day, s.sunrise_min, s.sunset_min, s.civil_start_min, s.civil_end_min,
    s.sun_hours, m.moonrise_min, m.moonset_min, m.moon_hours, m.moon_illumination_percent, m.moon_distance,
    ph.moon_phase
  FROM horizon h
  LEFT JOIN (SELECT DISTINCT * FROM sun) s ON s.site_id = h.site_id AND s.day = h.day
  LEFT JOIN (SELECT DISTINCT * FROM moon) m ON m.site_id = h.site_id AND m.day = h.day
  LEFT JOIN phase_days ph ON ph.day = h.day)"""

FLAGS = """flags AS (
  SELECT *,
    coalesce(NOT (civil_start_min <= t AND t < civil_end_min), true) AS needs_artif_light,
    coalesce(moonset_min < t AND t < moonrise_min, false) AS is_night,
    coalesce(sunset_min < t AND t < sunrise_min, false) AS is_day,
    CASE moon_phase WHEN 'New Moon' THEN 1 WHEN 'First Quarter' THEN 2 WHEN 'Third Quarter' THEN 2
      WHEN 'Full Moon' THEN 3 END AS moon_phase_mult
  FROM (
    SELECT c.*, hour(c.ts) * 60 + minute(c.ts) AS t, k.sunrise_min, k.sunset_min, k.civil_start_min,
      k.civil_end_min, k.moonrise_min, k.moonset_min, k.moon_illumination_percent, k.moon_phase
    FROM scored c LEFT JOIN sky k ON k.site_id = c.site_id AND k.run_date = c.run_date AND k.day = CAST(c.ts AS DATE)))"""

TIMELINE = """hist AS (
  SELECT r.site_id, r.run_date, 'history' AS source, 0 AS rk, h.ts, h.condition, h.temp_celsius, NULL::BIGINT AS rid
  FROM runs r JOIN (SELECT DISTINCT * FROM obs) h ON h.site_id = r.site_id
    AND CAST(h.ts AS DATE) BETWEEN r.run_date - 2 AND r.run_date AND h.ts <= r.as_of),
timeline AS (
  SELECT *, row_number() OVER (PARTITION BY site_id, run_date ORDER BY rk, ts, condition NULLS FIRST,
    temp_celsius NULLS FIRST, rid) AS pos
  FROM (SELECT * FROM hist UNION ALL
        SELECT site_id, run_date, 'forecast', 1, ts, condition, temp_celsius, rid FROM ctx)),
snow_first AS (
  SELECT c.site_id, c.run_date, c.ts, c.rid, c.pos,
    (SELECT min(t.pos) FROM timeline t WHERE t.site_id = c.site_id AND t.run_date = c.run_date
       AND t.pos BETWEEN c.pos - 72 AND c.pos - 1 AND lower(t.condition) LIKE '%snow%') AS fpos
  FROM timeline c WHERE c.source = 'forecast'),
snow AS (
  SELECT s.site_id, s.run_date, s.ts, s.rid,
    CASE WHEN s.fpos IS NULL THEN 0 ELSE (
      SELECT CASE WHEN count(t.temp_celsius) > 0
                   AND sum(CAST(t.temp_celsius AS DECIMAL(38, 10))) < 10 * count(t.temp_celsius) THEN 1 ELSE 0 END
      FROM timeline t WHERE t.site_id = s.site_id AND t.run_date = s.run_date AND t.pos BETWEEN s.fpos AND s.pos - 1)
    END AS snow_score
  FROM snow_first s)"""

SCORES = """hour_scores AS (
  SELECT f.*, coalesce(sn.snow_score, 0) AS snow_score,
    coalesce(f.moon_illumination_percent * 0.33 * f.moon_phase_mult / 100, 0.0) AS moon_score,
    CASE WHEN f.precip_mm IS NULL THEN 0.0 WHEN f.precip_mm < 0.5 THEN 0.0 WHEN f.precip_mm < 2.5 THEN 0.2
         WHEN f.precip_mm < 7.6 THEN 0.4 WHEN f.precip_mm < 15 THEN 0.6 WHEN f.precip_mm < 30 THEN 0.8
         ELSE 1.0 END AS rain_score,
    coalesce(f.cloud_cover_percent * 0.01, 0.0) AS cloud_score
  FROM flags f LEFT JOIN snow sn ON sn.site_id = f.site_id AND sn.run_date = f.run_date AND sn.rid = f.rid)"""

EVENTS = f"""day_cards AS (
  SELECT * FROM (
    SELECT *, list_filter(string_split_regex(regexp_replace(schedule, '[\u2009\u202f]', '', 'g'), '{_WS}+'),
      lambda x: x <> '') AS toks
    FROM city_events)
  WHERE source <> 'listing' OR (
    list_contains(toks, CAST(day(listing_date) AS VARCHAR))
    AND (list_contains(toks, CAST(day(listing_date + 1) AS VARCHAR)) OR len(toks) < 5))),
sched0 AS (
  SELECT *, regexp_extract_all(schedule, '(\\d{{1,2}}):(\\d{{2}})') AS times FROM day_cards),
sched AS (
  SELECT *,
    lpad(CAST(h1 AS VARCHAR), 2, '0') || ':' || lpad(CAST(m1 AS VARCHAR), 2, '0') || '-'
      || lpad(CAST(h2 AS VARCHAR), 2, '0') || ':' || lpad(CAST(m2 AS VARCHAR), 2, '0') AS time_range,
    CAST(h1 * 60 + m1 AS INTEGER) AS start_min, CAST(h2 * 60 + m2 AS INTEGER) AS end_min
  FROM (
    SELECT *,
      CAST(split_part(times[1], ':', 1) AS INTEGER) AS h1, CAST(split_part(times[1], ':', 2) AS INTEGER) AS m1,
      CAST(split_part(times[2], ':', 1) AS INTEGER) AS h2, CAST(split_part(times[2], ':', 2) AS INTEGER) AS m2
    FROM sched0 WHERE len(times) = 2)
  WHERE h1 <= 23 AND h2 <= 23 AND m1 <= 59 AND m2 <= 59),
records AS (
  SELECT card_id, site_id, lower(concat_ws(' ', title, schedule, location, description)) AS record FROM city_events),
geo AS (
  SELECT r.card_id, arg_min(struct_pack(place := lower(z.place), lat := z.lat, lon := z.lon), z.priority) AS g
  FROM records r JOIN gazetteer z ON z.site_id = r.site_id AND contains(r.record, lower(z.place))
  GROUP BY r.card_id),
geocoded AS (
  SELECT r.card_id, r.site_id, g.g.place AS geo_place, g.g.lat AS geo_lat, g.g.lon AS geo_lon
  FROM records r LEFT JOIN geo g USING (card_id)),
located AS (
  SELECT s.*,
    CASE WHEN g.geo_place IS NOT NULL THEN g.geo_lat WHEN s.lat IS NOT NULL AND s.lon IS NOT NULL THEN s.lat END AS plat,
    CASE WHEN g.geo_place IS NOT NULL THEN g.geo_lon WHEN s.lat IS NOT NULL AND s.lon IS NOT NULL THEN s.lon END AS plon
  FROM sched s JOIN geocoded g USING (card_id)),
nearest AS (
  SELECT l.card_id, l.site_id, l.listing_date, l.title, l.location, l.description, l.start_min, l.end_min,
    l.plat AS lat, l.plon AS lon,
    (SELECT c.node_id FROM lamps c WHERE c.site_id = l.site_id AND c.lat IS NOT NULL AND c.lon IS NOT NULL
       ORDER BY (l.plat - c.lat) ** 2 + (l.plon - c.lon) ** 2, c.node_id LIMIT 1) AS node_id
  FROM located l WHERE l.plat IS NOT NULL),
zoned AS (
  SELECT n.*, (SELECT c.zone FROM lamps c WHERE c.site_id = n.site_id AND c.node_id = n.node_id LIMIT 1) AS zone
  FROM nearest n),
event_hours AS (
  SELECT card_id, site_id, run_date, zone, title, location, description, lat, lon,
    CAST(CASE WHEN start_min // 60 = 0 THEN listing_date + 1 ELSE listing_date END AS TIMESTAMP)
      + to_hours(CAST(start_min // 60 + k AS BIGINT)) AS ts
  FROM (
    SELECT *, listing_date AS run_date,
      unnest(range(0, CAST(((end_min - start_min + 1440) % 1440) // 60 + 1 AS BIGINT))) AS k
    FROM zoned WHERE zone IS NOT NULL)),
epzh AS (
  SELECT site_id, run_date, zone, ts, count(*) AS event_count,
    list(struct_pack(card_id := card_id, title := title, location := location, description := description,
                     lat := lat, lon := lon) ORDER BY card_id) AS events
  FROM event_hours GROUP BY site_id, run_date, zone, ts)"""

GRID = """grid AS (
  SELECT s.*, z.zone, z.lamp_count, e.event_count
  FROM hour_scores s JOIN zone_counts z ON z.site_id = s.site_id
  LEFT JOIN epzh e ON e.site_id = s.site_id AND e.run_date = s.run_date AND e.zone = z.zone AND e.ts = s.ts),
recs AS (
  SELECT *,
    CASE WHEN needs_artif_light THEN 100.0 ELSE 0.0 END AS real_intensity,
    CASE WHEN needs_artif_light THEN least(100.0,
      100.0 + (CASE WHEN event_count > 0 THEN 20.0 ELSE 0.0 END)
      + (CASE WHEN upper_light_price_mean THEN -10.0 * price_score + 0.0 ELSE 0.0 END)
      + (CASE WHEN is_night THEN -10.0 * moon_score + 0.0 ELSE 0.0 END)
      + (CASE WHEN snow_score <> 0 THEN -10.0 * snow_score + 0.0 ELSE 0.0 END)
      + (CASE WHEN rain_score <> 0 THEN 10.0 * rain_score + 0.0 ELSE 0.0 END)
      + (CASE WHEN cloud_score <> 0 THEN 10.0 * cloud_score + 0.0 ELSE 0.0 END)) ELSE 0.0 END
      AS recommended_intensity
  FROM grid),
co2 AS (
  SELECT *, real_co2 - recommended_co2 AS co2_saved FROM (
    SELECT *, 1.0 * 0.1 * real_intensity / 100.0 * 1.0 * 0.5 AS real_co2,
      1.0 * 0.1 * recommended_intensity / 100.0 * 1.0 * 0.5 AS recommended_co2
    FROM recs))"""

_BASE_CONTEXT = (FCST, PRICES, CTX)
_FULL = (OBS, FCST, PRICES, SUN, MOON, PHASES, RECTS, LAMPS, RUNS, CTX, PRICED, SKY, FLAGS, TIMELINE, SCORES)

CLEAN_WEATHER_HISTORY_SQL = _with(OBS) + """SELECT site_id, ts, temp_celsius, humidity_percent, precip_mm, pressure_hpa,
  condition, fetched_at FROM obs"""

CLEAN_WEATHER_FORECAST_SQL = _with(FCST) + "SELECT * FROM fcst"

CLEAN_PRICES_SQL = _with(PRICES) + "SELECT * FROM prices"

CLEAN_SUN_TIMES_SQL = _with(SUN) + "SELECT * FROM sun"

CLEAN_MOON_TIMES_SQL = _with(MOON) + "SELECT * FROM moon"

MOON_PHASE_DAYS_SQL = _with(PHASES) + "SELECT day, moon_phase FROM phase_days"

ZONE_RECTANGLES_SQL = _with(RECTS) + "SELECT * FROM rects"

CLASSIFY_LAMPS_SQL = _with(RECTS, LAMPS) + "SELECT * FROM lamps"

ACTIVE_ZONES_SQL = _with(RECTS, LAMPS) + "SELECT DISTINCT site_id, zone FROM lamps"

ZONE_ROSTER_SQL = _with(RECTS, LAMPS) + """SELECT site_id, zone, count(*) AS lamp_count,
  list(struct_pack(node_id := node_id, ebox_id := ebox_id, lat := lat, lon := lon)
       ORDER BY node_id, ebox_id NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST) AS lamps
FROM lamps GROUP BY site_id, zone"""

PLAN_RUNS_SQL = _with(RUNS) + "SELECT * FROM runs"

HOURLY_CONTEXT_SQL = _with(*_BASE_CONTEXT) + """SELECT site_id, run_date, ts, condition, temp_celsius, precip_mm,
  precip_percent, cloud_cover_percent, price_kwh FROM ctx"""

FLAG_HIGH_PRICE_SQL = _with(*_BASE_CONTEXT, PRICED) + """SELECT site_id, run_date, ts, price_kwh, mean_price,
  upper_light_price_mean FROM scored"""

PRICE_SCORE_SQL = _with(*_BASE_CONTEXT, PRICED) + "SELECT site_id, run_date, ts, price_score FROM scored"

DAILY_SKY_SQL = _with(SUN, MOON, PHASES, RUNS, SKY) + "SELECT * FROM sky"

SKY_FLAGS_SQL = _with(SUN, MOON, PHASES, RUNS, *_BASE_CONTEXT, PRICED, SKY, FLAGS) + """SELECT site_id, run_date, ts,
  needs_artif_light, is_night, is_day, moon_phase_mult FROM flags"""

MOON_SCORE_SQL = _with(SUN, MOON, PHASES, RUNS, *_BASE_CONTEXT, PRICED, SKY, FLAGS) + """SELECT site_id, run_date, ts,
  coalesce(moon_illumination_percent * 0.33 * moon_phase_mult / 100, 0.0) AS moon_score FROM flags"""

RAIN_SCORE_SQL = _with(*_BASE_CONTEXT) + """SELECT site_id, run_date, ts,
  CASE WHEN precip_mm IS NULL THEN 0.0 WHEN precip_mm < 0.5 THEN 0.0 WHEN precip_mm < 2.5 THEN 0.2
       WHEN precip_mm < 7.6 THEN 0.4 WHEN precip_mm < 15 THEN 0.6 WHEN precip_mm < 30 THEN 0.8 ELSE 1.0 END
  AS rain_score FROM ctx"""

CLOUD_SCORE_SQL = _with(*_BASE_CONTEXT) + """SELECT site_id, run_date, ts,
  coalesce(cloud_cover_percent * 0.01, 0.0) AS cloud_score FROM ctx"""

WEATHER_TIMELINE_SQL = _with(OBS, RUNS, *_BASE_CONTEXT, TIMELINE) + """SELECT site_id, run_date, CAST(pos AS INTEGER) AS pos,
  source, ts, condition, temp_celsius FROM timeline"""

SNOW_COVER_SQL = _with(OBS, RUNS, *_BASE_CONTEXT, TIMELINE) + """SELECT site_id, run_date, ts,
  CAST(snow_score AS INTEGER) AS snow_score FROM snow"""

COMBINE_EVENT_SOURCES_SQL = """SELECT card_id, site_id, listing_date, source, title, schedule, location, lat, lon,
  description FROM city_events WHERE source IN ('listing', 'generated')"""

FILTER_EVENTS_ON_DAY_SQL = _with(EVENTS.split(",\nsched0 AS")[0]) + """SELECT card_id, site_id, listing_date, source,
  schedule FROM day_cards"""

NORMALIZE_EVENT_SCHEDULES_SQL = _with(EVENTS.split(",\nrecords AS")[0]) + """SELECT card_id, site_id, listing_date,
  time_range, start_min, end_min FROM sched"""

GEOCODE_EVENTS_SQL = _with(EVENTS.split(",\nlocated AS")[0]) + "SELECT * FROM geocoded"

_EVENT_INPUTS = (RECTS, LAMPS, EVENTS)

NEAREST_LAMP_ZONE_SQL = _with(*_EVENT_INPUTS) + "SELECT card_id, site_id, lat, lon, node_id, zone FROM zoned"

EVENT_HOURS_SQL = _with(*_EVENT_INPUTS) + "SELECT card_id, site_id, run_date, zone, ts FROM event_hours"

EVENTS_PER_ZONE_HOUR_SQL = _with(*_EVENT_INPUTS) + "SELECT * FROM epzh"

TRANSLATE_EVENTS_SQL = """SELECT c.card_id, coalesce(t.english_text, c.title) AS title,
  coalesce(d.english_text, c.description) AS description,
  t.english_text IS NOT NULL AS translated_title, d.english_text IS NOT NULL AS translated_description
FROM city_events c
LEFT JOIN phrase_translations t ON t.source_text = trim(c.title)
LEFT JOIN phrase_translations d ON d.source_text = trim(c.description)"""

MISSING_TRANSLATIONS_SQL = """SELECT field, text, count(*) AS cards FROM (
  SELECT 'title' AS field, trim(title) AS text FROM city_events
  UNION ALL SELECT 'description', trim(description) FROM city_events) x
WHERE text IS NOT NULL AND text NOT IN (SELECT source_text FROM phrase_translations)
GROUP BY field, text"""

_ZONE_HOUR = "site_id, run_date, zone, ts"

ZONE_HOUR_GRID_SQL = _with(*_FULL, EVENTS, GRID) + f"SELECT {_ZONE_HOUR}, lamp_count FROM grid"

ATTACH_EVENTS_SQL = _with(*_FULL, EVENTS, GRID) + f"SELECT {_ZONE_HOUR}, event_count FROM grid"

RECOMMEND_INTENSITY_SQL = _with(*_FULL, EVENTS, GRID) + f"""SELECT {_ZONE_HOUR}, real_intensity,
  recommended_intensity FROM recs"""

EXPLAIN_RECOMMENDATION_SQL = _with(*_FULL, EVENTS, GRID) + f"""SELECT {_ZONE_HOUR}, factors,
  array_to_string(list_transform(factors, lambda x: struct_extract(x, 'factor') || ' ' || printf('%+.2f', round(struct_extract(x, 'delta'), 2))), '; ')
    AS explanation
FROM (
  SELECT *, CASE WHEN NOT needs_artif_light THEN [struct_pack(factor := 'daylight', delta := 0.0)]
    ELSE list_filter([
      CASE WHEN event_count > 0 THEN struct_pack(factor := 'event', delta := 20.0) END,
      CASE WHEN upper_light_price_mean THEN struct_pack(factor := 'light_price', delta := -10.0 * price_score + 0.0) END,
      CASE WHEN is_night THEN struct_pack(factor := 'moon', delta := -10.0 * moon_score + 0.0) END,
      CASE WHEN snow_score <> 0 THEN struct_pack(factor := 'snow', delta := -10.0 * snow_score + 0.0) END,
      CASE WHEN rain_score <> 0 THEN struct_pack(factor := 'rain', delta := 10.0 * rain_score + 0.0) END,
      CASE WHEN cloud_score <> 0 THEN struct_pack(factor := 'cloud', delta := 10.0 * cloud_score + 0.0) END
    ], lambda x: x IS NOT NULL) END AS factors
  FROM recs)"""

HOURLY_SAVINGS_SQL = _with(*_FULL, EVENTS, GRID) + f"""SELECT {_ZONE_HOUR},
  real_intensity - recommended_intensity AS savings FROM recs"""

SAVINGS_SUMMARY_SQL = _with(*_FULL, EVENTS, GRID) + """SELECT site_id, run_date, 'zone' AS level, zone,
  sum(real_intensity - recommended_intensity) AS zone_savings FROM recs GROUP BY site_id, run_date, zone
UNION ALL
SELECT site_id, run_date, 'total', NULL, sum(real_intensity - recommended_intensity) FROM recs GROUP BY site_id, run_date"""

_TERMS = {
    "light_price": "CASE WHEN upper_light_price_mean THEN -10.0 * price_score ELSE 0.0 END",
    "moon": "CASE WHEN is_night THEN -10.0 * moon_score ELSE 0.0 END",
    "snow": "-10.0 * snow_score",
    "rain": "10.0 * rain_score",
    "cloud": "10.0 * cloud_score",
}
_EVENT_TERM = "CASE WHEN event_count > 0 THEN 20.0 ELSE 0.0 END"
FACTOR_SAVINGS_SQL = _with(*_FULL, EVENTS, GRID) + "\nUNION ALL\n".join(
    f"""SELECT site_id, '{name}' AS factor, sum(real_intensity - recommended_intensity) AS savings,
  sum(CASE WHEN needs_artif_light THEN 100.0 - least(100.0, 100.0 + {' + '.join([_EVENT_TERM, *(t for n, t in _TERMS.items() if n != name)])})
    ELSE 0.0 END) AS savings_without FROM recs GROUP BY site_id"""
    for name in _TERMS
)

MONTHLY_SAVINGS_SQL = _with(*_FULL, EVENTS, GRID) + """, latest AS (
  SELECT * FROM recs QUALIFY run_date = max(run_date) OVER (PARTITION BY site_id, zone, ts)),
hours AS (
  SELECT site_id, ts, any_value(lamp_count) * 0.1 * avg(real_intensity) / 100 AS real_kwh,
    any_value(lamp_count) * 0.1 * avg(recommended_intensity) / 100 AS recommended_kwh
  FROM latest GROUP BY site_id, zone, ts),
hour_prices AS (SELECT site_id, ts, avg(price_kwh) AS price FROM (SELECT DISTINCT * FROM prices) GROUP BY site_id, ts)
SELECT site_id, CAST(date_trunc('month', ts) AS DATE) AS month, sum(real_kwh) AS real_kwh, sum(recommended_kwh) AS recommended_kwh,
  sum((real_kwh - recommended_kwh) * coalesce(price, 0)) AS cost_saved, sum((real_kwh - recommended_kwh) * 0.5) AS co2_saved
FROM hours LEFT JOIN hour_prices USING (site_id, ts) GROUP BY 1, 2"""

CO2_BY_ZONE_HOUR_SQL = _with(*_FULL, EVENTS, GRID) + f"""SELECT {_ZONE_HOUR}, real_co2, recommended_co2, co2_saved
FROM co2"""

CO2_SAVINGS_SUMMARY_SQL = _with(*_FULL, EVENTS, GRID) + """SELECT site_id, run_date, 'zone' AS level, zone,
  sum(co2_saved) AS co2_saved_one_lamp, sum(co2_saved * lamp_count) AS co2_saved_all_lamps
FROM co2 GROUP BY site_id, run_date, zone
UNION ALL
SELECT site_id, run_date, 'total', NULL, sum(co2_saved), sum(co2_saved * lamp_count) FROM co2 GROUP BY site_id, run_date"""

INTENSITY_SERIES_SQL = _with(*_FULL, EVENTS, GRID) + """SELECT site_id, zone, ts, strftime(ts, '%Y-%m-%d %H') AS hour_label,
  avg(real_intensity) AS mean_real, avg(recommended_intensity) AS mean_recommended
FROM recs GROUP BY site_id, zone, ts"""

LATE_ROWS_BY_RUN_SQL = _with(OBS, RUNS) + """, counts AS (
  SELECT r.site_id, r.run_date,
    (SELECT count(*) FROM obs o WHERE o.site_id = r.site_id AND CAST(o.ts AS DATE) >= r.run_date - 2
       AND o.ts <= r.as_of AND o.fetched_at > r.as_of) AS late_history,
    (SELECT count(*) FROM price_quotes p WHERE p.site_id = r.site_id
       AND p.price_date BETWEEN r.run_date AND r.run_date + 1 AND p.fetched_at > r.as_of) AS late_prices,
    (SELECT count(*) FROM city_events e WHERE e.site_id = r.site_id AND e.listing_date = r.run_date
       AND e.scraped_at > r.as_of) AS late_events
  FROM runs r)
SELECT site_id, run_date, late_history, late_prices, late_events FROM counts
WHERE late_history + late_prices + late_events > 0"""

WEATHER_FEED_QUALITY_SQL = _with(OBS.replace("WHERE ts IS NOT NULL", "")) + """, raw AS (
  SELECT site_id, count(*) AS rows FROM weather_obs GROUP BY site_id),
uniq AS (SELECT site_id, count(*) AS n FROM (SELECT DISTINCT * FROM weather_obs) GROUP BY site_id)
SELECT r.site_id, r.rows, r.rows - u.n AS repeated_rows,
  (SELECT count(*) FROM obs o WHERE o.site_id = r.site_id AND o.ts IS NOT NULL AND o.temp_celsius IS NULL) AS missing_temp,
  (SELECT count(*) FROM obs o WHERE o.site_id = r.site_id AND o.ts IS NOT NULL AND o.precip_mm IS NULL) AS missing_precip,
  (SELECT count(*) FROM obs o WHERE o.site_id = r.site_id AND o.ts IS NOT NULL AND o.humidity_percent IS NULL)
    AS missing_humidity,
  (SELECT count(*) FROM obs o WHERE o.site_id = r.site_id AND o.fetched_at > o.ts + INTERVAL 1 DAY) AS late_rows
FROM raw r JOIN uniq u USING (site_id)"""

_KIND = f"lower(regexp_replace(node_type, '^{_WS}+|{_WS}+$', '', 'g'))"
LAMP_FEED_ISSUES_SQL = _with(RECTS, LAMPS.replace("node_type = 'light'", f"{_KIND} = 'light'")) + f""", faults AS (
  SELECT l.*, n.node_type, coalesce(l.lat <> 0 AND l.lon <> 0, false) AS placed,
    EXISTS (SELECT 1 FROM lamp_nodes b WHERE b.site_id = l.site_id AND b.node_id = l.ebox_id AND {_KIND.replace('node_type', 'b.node_type')} = 'box') AS boxed
  FROM lamps l JOIN lamp_nodes n USING (node_id))
SELECT site_id, node_id, 'type' AS issue FROM faults WHERE node_type <> 'light'
UNION SELECT site_id, node_id, 'position' FROM faults WHERE NOT placed
UNION SELECT site_id, node_id, 'zone' FROM faults WHERE placed AND zone = 'Unknown'
UNION SELECT site_id, node_id, 'box' FROM faults WHERE NOT boxed"""

PLAN_GAPS_SQL = _with(FCST, PRICES, SUN, RUNS, CTX) + """, days AS (
  SELECT s.site_id, CAST(d AS DATE) AS day FROM (SELECT DISTINCT site_id FROM lamp_nodes WHERE node_type = 'light') s,
    (SELECT unnest(generate_series(min(run_date) + 1, max(run_date) + 1, INTERVAL 1 DAY)) AS d FROM runs)),
counts AS (
  SELECT d.site_id, d.day,
    (SELECT count(DISTINCT ts) FROM fcst f WHERE f.site_id = d.site_id AND f.run_date = d.day - 1 AND CAST(f.ts AS DATE) = d.day) AS forecast_hours,
    (SELECT count(DISTINCT ts) FROM prices p WHERE p.site_id = d.site_id AND CAST(p.ts AS DATE) = d.day) AS price_hours,
    (SELECT count(DISTINCT ts) FROM ctx c WHERE c.site_id = d.site_id AND c.run_date = d.day - 1 AND CAST(c.ts AS DATE) = d.day) AS planned_hours,
    EXISTS (SELECT 1 FROM sun s WHERE s.site_id = d.site_id AND s.day = d.day AND civil_start_min IS NOT NULL AND civil_end_min IS NOT NULL) AS has_sun
  FROM days d)
SELECT * FROM counts WHERE planned_hours < 24 OR NOT has_sun"""

WEATHER_FORECAST_CHECK_SQL = _with(OBS, FCST) + """, numbered AS (SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT * FROM fcst)),
hours AS (
  SELECT any_value(f.site_id) AS site_id, CAST(floor(epoch(any_value(f.ts) - any_value(f.run_date) - INTERVAL 20 HOUR) / 3600) AS INTEGER) AS hours_ahead,
    any_value(f.temp_celsius) AS said, avg(o.temp_celsius) AS seen, coalesce(any_value(f.precip_mm) > 0, false) AS promised,
    coalesce(bool_or(o.precip_mm > 0), false) AS rained
  FROM numbered f JOIN (SELECT DISTINCT * FROM obs) o ON o.site_id = f.site_id AND o.ts >= f.ts AND o.ts < f.ts + INTERVAL 1 HOUR GROUP BY f.n)
SELECT site_id, hours_ahead, count(*) AS hours, avg(said) FILTER (seen IS NOT NULL) AS forecast_temp,
  avg(seen) FILTER (said IS NOT NULL) AS observed_temp, avg(abs(said - seen)) AS temp_abs_error,
  count(*) FILTER (promised AND rained) AS rain_hit, count(*) FILTER (NOT promised AND rained) AS rain_missed,
  count(*) FILTER (promised AND NOT rained) AS rain_false
FROM hours GROUP BY site_id, hours_ahead"""

LAMP_SCHEDULES_SQL = _with(*_FULL, EVENTS, GRID) + """, hours AS (
  SELECT site_id, run_date, zone, ts, round(avg(recommended_intensity), 6) AS intensity
  FROM recs r WHERE run_date = (SELECT max(run_date) FROM runs x WHERE x.site_id = r.site_id) GROUP BY ALL),
-- Hours of one intensity that follow one another are equally far from their own number.
periods AS (
  SELECT site_id, run_date, zone, intensity, min(ts) AS start_ts, max(ts) + INTERVAL 1 HOUR AS end_ts
  FROM (SELECT *, ts - to_hours(row_number() OVER (PARTITION BY site_id, run_date, zone, intensity ORDER BY ts)) AS apart FROM hours)
  GROUP BY site_id, run_date, zone, intensity, apart)
SELECT p.site_id, p.run_date, l.node_id, l.ebox_id, p.zone, p.start_ts, p.end_ts, p.intensity
FROM periods p JOIN (SELECT DISTINCT site_id, node_id, ebox_id, zone FROM lamps) l ON l.site_id = p.site_id AND l.zone = p.zone"""


def _in_time(statement: str) -> str:
    """The statement with each run seeing only the rows that had arrived by its cut-off."""
    by = "CAST({} AS TIMESTAMP) + INTERVAL 20 HOUR + INTERVAL 30 MINUTE"
    for old, new in (
        ("FROM weather_fcst) WHERE ts", f"FROM weather_fcst WHERE fetched_at <= {by.format('run_date')}) WHERE ts"),
        ("FROM city_events)\n  WHERE source", f"FROM city_events WHERE scraped_at <= {by.format('listing_date')})\n  WHERE source"),
        ("AND f.ts = p.ts\n", f"AND f.ts = p.ts AND p.fetched_at <= {by.format('f.run_date')}\n"),
        ("AND h.ts <= r.as_of", "AND h.ts <= r.as_of AND h.fetched_at <= r.as_of"),
    ):
        assert statement.count(old) == 1, old
        statement = statement.replace(old, new)
    return statement


_MEANS = _with(*_FULL, EVENTS, GRID) + "SELECT site_id, run_date, zone, ts, avg(recommended_intensity) AS intensity FROM recs GROUP BY ALL"
PLAN_REVISIONS_SQL = f"""WITH known AS ({_in_time(_MEANS)}), whole AS ({_MEANS})
SELECT w.site_id, w.run_date, w.zone, w.ts, k.intensity AS intensity_before, w.intensity AS intensity_after
FROM whole w LEFT JOIN known k ON k.site_id = w.site_id AND k.run_date = w.run_date AND k.zone = w.zone AND k.ts = w.ts
WHERE k.intensity IS NULL OR abs(w.intensity - k.intensity) > 0.000001"""

MISSING_PAGES_SQL = _with(RUNS) + """, required AS (
  SELECT site_id, run_date, 'prices' AS feed, run_date AS page_date FROM runs
  UNION ALL SELECT site_id, run_date, 'prices', CAST(run_date + 1 AS DATE) FROM runs
  UNION ALL SELECT site_id, run_date, 'weather_history', CAST(run_date - 2 AS DATE) FROM runs
  UNION ALL SELECT site_id, run_date, 'weather_history', CAST(run_date - 1 AS DATE) FROM runs
  UNION ALL SELECT site_id, run_date, 'weather_history', run_date FROM runs)
SELECT q.* FROM required q WHERE NOT EXISTS (
  SELECT 1 FROM feed_pages p WHERE p.site_id = q.site_id AND p.feed = q.feed AND p.page_date = q.page_date)"""


def reference_sql() -> dict[str, str]:
    """Job name to its reference statement, for every job defined above."""
    return {
        name[: -len("_SQL")].lower(): text
        for name, text in globals().items()
        if name.endswith("_SQL") and isinstance(text, str)
    }
