"""Places named in event texts against a plain scan, and languages of phrases that the profiles never saw."""

import random

from pyspark.sql import functions as F

from lightplan.operators import events


def test_first_place_equals_a_scan_and_a_hot_site_is_spread(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcé ") for _ in range(rng.randint(1, 6)))
    places = [(site, rng.randint(1, 400), rng.choice([word(), word().upper()]), float(i), 0.0) for site in (1, 2, 3) for i in range(300)]
    places += [(3, 500, "", 5.0, 5.0), (2, 1, None, 6.0, 6.0), places[0]]
    cards = [(i, 1 if i % 10 else i % 7, word() + word(), rng.choice([None, word()]), word(), rng.choice([None, "x" * 2000 + word()])) for i in range(3000)]
    gazetteer = spark.createDataFrame(places, "site_id long, priority int, place string, lat double, lon double")
    located = events.geocode_events(spark.createDataFrame(cards, "card_id long, site_id long, title string, schedule string, location string, description string"), gazetteer)
    want = {}
    for card, site, *texts in cards:
        record = " ".join(t for t in texts if t is not None).lower()
        hits = [(p, name.lower(), lat, lon) for s, p, name, lat, lon in places if s == site and name is not None and name.lower() in record]
        want[card] = min(hits)[1:] if hits else (None, None, None)
    # Small tables would be gathered in one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = located.withColumn("task", F.spark_partition_id()).collect()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    assert {r.card_id: (r.geo_place, r.geo_lat, r.geo_lon) for r in rows} == want and len(rows) == len(cards)
    assert None in {v[0] for v in want.values()}
    per_task = [sum(r.task == t and r.site_id == 1 for r in rows) for t in {r.task for r in rows}]
    assert max(per_task) < 0.5 * sum(per_task)


def test_language_of_phrases_left_out_of_the_profiles(spark, data_root):
    phrases = spark.read.parquet(f"{data_root}/sf0.01/phrase_translations.parquet")
    left_out = F.crc32("source_text") % 4 == 0
    texts = phrases.where(left_out).select(F.col("source_text").alias("text"), F.col("source_lang").alias("lang"))
    english = phrases.where(left_out & ~F.col("english_text").contains("(")).select(F.col("english_text").alias("text"), F.lit("en").alias("lang"))
    texts = texts.union(english).where("text RLIKE '[a-z]{3}'").distinct()
    found = texts.join(events.text_languages(texts, "text", F.col("text"), events.language_profiles(phrases.where(~left_out))), "text").collect()
    right = sum(r.language == r.lang for r in found) / len(found)
    assert len(found) > 40 and right > 0.8, right


def test_cards_without_letters_or_with_unseen_words(spark):
    phrases = spark.createDataFrame([("Festa de la castanyada", "ca", "Chestnut party"), ("Fiesta de la cerveza", "es", "Beer party (fiesta)")], "source_text string, source_lang string, english_text string")
    cards = spark.createDataFrame([(1, 1, "12 :30", None), (2, 1, "castanyades", ""), (3, 1, None, "Party chest")], "card_id long, site_id long, title string, description string")
    got = {r.card_id: (r.language, r.needs_translation) for r in events.detect_event_language(cards, phrases).collect()}
    assert got == {1: ("unknown", True), 2: ("ca", True), 3: ("en", False)}
    assert events.detect_event_language(cards, phrases.limit(0)).count() == 3
