"""What each document filter removes, in every order in which the filters could run.

A document's fate under all orders depends only on which filters it fails: its
mask. Each mask stands for one wide integer with a 64-bit field for every
outcome of every step of every order. Adding up the integers of a part's
documents counts all outcomes at once; no field can overflow into the next
one, as no table has 2^63 rows.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lightplan.llm.cluster import ship_code

SPACES = " \t\n\x0b\x0c\r"
# The filter that removes later copies of a text.
COPIES = "E"
# Outcomes of a step, each a field of the wide integers.
OUTCOMES = ("kept", "removed", "redundant", "unique_fails")


def text_failures(text: Column) -> dict[str, Column]:
    """When a text fails: A under 100 words, B many repeated words, C many capitals, D signs of markup or code."""
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.split(trimmed, r"[\x20\x09-\x0D]+")
    return {
        "A": (trimmed == "") | (F.size(words) < 100),
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
        "C": F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long") * 100 > F.length(text).cast("long") * 10,
        "D": text.rlike("[#$%&*|]"),
    }


def count_masks(docs: DataFrame, key: str, text: str, part: str, labels: DataFrame) -> DataFrame:
    """Documents by ``part``, ``mask`` and labels: ``n``, and how many of them are ``good`` and ``toxic``.

    Bit i of a mask is set for documents that fail the i-th filter. Texts travel as
    digests, and copies are counted before they meet, so a text that a third of
    all documents share is a few rows. Of equal texts, those with the least ``key``
    are no copies; neither is a row without a key.
    """
    failures = text_failures(F.col("text"))
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures.values())), F.lit(0))
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"))
    rows = rows.select("key", "part", F.sha2("text", 256).alias("digest"), mask.alias("mask"))
    marks = labels.groupBy(F.col(key).alias("key")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    flag = lambda name: F.coalesce(F.col(name) == 1, F.lit(False)).alias(name)
    rows = rows.join(marks, "key", "left").select("key", "part", "digest", "mask", flag("quality"), flag("toxic"))
    kind = ["part", "mask", "quality", "toxic"]
    per_key = rows.groupBy("key", "digest", *kind).agg(F.count("*").alias("n"))
    least = F.min(F.when(F.col("key").isNotNull(), F.struct("key", "n"))).alias("least")
    texts = per_key.groupBy("digest", *kind).agg(F.sum("n").alias("n"), F.sum(F.when(F.col("key").isNull(), F.col("n")).otherwise(0)).alias("no_key"), least)
    first = F.min("least.key").over(Window.partitionBy("digest"))
    originals = F.col("no_key") + F.when(F.col("least.key") == first, F.col("least.n")).otherwise(0)
    texts = texts.select(*kind, "n", originals.alias("originals"))
    copy = F.struct((F.col("mask") + (1 << len(failures))).alias("mask"), (F.col("n") - F.col("originals")).alias("n"))
    split = texts.select("part", "quality", "toxic", F.explode(F.array(F.struct("mask", F.col("originals").alias("n")), copy)).alias("of"))
    of = lambda name: F.sum(F.when(F.col(name), F.col("of.n")).otherwise(0))
    return split.groupBy("part", "of.mask").agg(F.sum("of.n").alias("n"), of("quality").alias("good"), of("toxic").alias("toxic"))


@lru_cache(maxsize=2)
def mask_numbers(filters: str) -> tuple[list[str], list[int]]:
    """All orders of the filters, and the wide integer of every mask."""
    orders = ["".join(p) for p in permutations(filters)]
    numbers = []
    for mask in range(1 << len(filters)):
        fields = np.zeros((len(orders), len(filters), len(OUTCOMES)), "<u8")
        for i, order in enumerate(orders):
            gone = False
            for step, name in enumerate(order):
                own = 1 << filters.index(name)
                fails = bool(mask & own)
                fields[i, step] = not (gone or fails), fails and not gone, fails and gone, mask == own
                gone |= fails
        numbers.append(int.from_bytes(fields.tobytes(), "little"))
    return orders, numbers


def audit_filters(docs: DataFrame, key: str, text: str, part: str, labels: DataFrame) -> DataFrame:
    """Per part, order of the five filters and step: how many documents the step keeps, removes and repeats.

    ``labels`` has ``key``, ``quality`` and ``toxic``; of a key's repeated labels the
    largest count. A null text is empty, a null part is the empty string. No
    documents give no rows. Other columns of ``docs`` are not used.
    """
    ship_code(docs.sparkSession)
    filters = "".join(text_failures(F.lit(""))) + COPIES
    counts = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")

    def run(of, table):
        orders, numbers = mask_numbers(filters)
        masks = table.column("mask").to_pylist()

        def unpack(column: str) -> np.ndarray:
            total = sum(n * numbers[mask] for mask, n in zip(masks, table.column(column).to_pylist()))
            size = len(orders) * len(filters) * len(OUTCOMES)
            return np.frombuffer(total.to_bytes(8 * size, "little"), "<i8").reshape(-1, len(OUTCOMES))

        names = np.array([name for order in orders for name in order])
        every, removed = unpack("n"), OUTCOMES.index("removed")
        share = {name: every[names == name, removed].sum() for name in filters}
        columns = [*every.T, unpack("good")[:, removed], unpack("toxic")[:, removed], np.array([share[name] for name in names])]
        return pa.table({
            "part": pa.array([of[0].as_py()] * len(names), pa.string()),
            "filter_order": np.repeat(orders, len(filters)).tolist(),
            "step": pa.array(np.tile(np.arange(1, len(filters) + 1), len(orders)), pa.int32()),
            **{name: pa.array(np.ascontiguousarray(values), pa.int64()) for name, values in zip(counts, columns)},
        })

    schema = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in counts)
    return count_masks(docs, key, text, part, labels).groupBy("part").applyInArrow(run, schema)
