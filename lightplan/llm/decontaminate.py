"""Finding benchmark items in documents, with a budget of edits.

With k edits allowed, an item cut into k + 1 pieces must have a piece that the
edits missed. All pieces of all items go into one automaton, which finds their
exact hits in a document in one pass; around each hit the whole item is
compared by Myers' bit-parallel edit distance. Texts are compared without
case, white space and ASCII punctuation. Short items are only found as the same
whole words in a row.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lightplan.llm.cluster import ship_code, slices, tidy

# ASCII but for digits and lower-case letters.
DROPPED = bytes(c for c in range(128) if not (48 <= c <= 57 or 97 <= c <= 122))


def squeeze(text: str | None) -> str:
    """What is compared of a text: lower-case UTF-8 bytes, one character each."""
    return (text or "").lower().encode().translate(None, DROPPED).decode("latin-1")


def spaced_words(text: str | None) -> str:
    """The lower-case words of a text, with one space before and after each."""
    return f" {' '.join(re.findall(r'[^\W_]+', (text or '').lower()))} "


def best_distance(item: str, window: str) -> int:
    """Least edit distance between ``item`` and any part of ``window`` (Myers, with Python's long integers as bit vectors)."""
    size = len(item)
    bits: dict[str, int] = {}
    for i, c in enumerate(item):
        bits[c] = bits.get(c, 0) | 1 << i
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, score = full, 0, size
    best = size
    for c in window:
        match = bits.get(c, 0)
        zero = (((match & up) + up) ^ up) | match | down
        right, left = down | ~(zero | up) & full, up & zero
        if right & top:
            score += 1
        elif left & top:
            score -= 1
            best = min(best, score)
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(zero | right) & full, right & zero
    return best


class ItemFinder:
    """Benchmark items ready to be found; ``rate`` is the share of an item's characters that may be edited.

    Items of fewer than ``least_chars`` characters may not be edited and are found as whole words.
    """

    def __init__(self, items: list[tuple[int, str]], rate: float, least_chars: int):
        self.items, self.pieces = [], ahocorasick.Automaton()
        starts: dict[str, list[tuple[int, int]]] = {}
        short: dict[str, list[int]] = {}
        for key, raw in items:
            text = squeeze(raw)
            if len(text) < least_chars:
                if (words := spaced_words(raw)).strip():
                    short.setdefault(words, []).append(key)
            else:
                edits = int(len(text) * rate)
                cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
                for a, b in zip(cuts, cuts[1:]):
                    starts.setdefault(text[a:b], []).append((len(self.items), a))
                self.items.append((key, text, edits))
        for piece, places in starts.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()
        self.short = ahocorasick.Automaton() if short else None
        for words, keys in short.items():
            self.short.add_word(words, keys)
        if short:
            self.short.make_automaton()

    def find(self, raw: str | None) -> dict[int, int]:
        """Item keys found in a text, with their least distance."""
        found: dict[int, int] = {}
        if self.short:
            found = {key: 0 for _, keys in self.short.iter(spaced_words(raw)) for key in keys}
        if not self.items:
            return found
        text = squeeze(raw)
        seen: dict[int, int] = {}  # per item, where it was last compared
        for end, (size, places) in self.pieces.iter(text):
            for i, at in places:
                key, item, edits = self.items[i]
                start = end + 1 - size - at
                if found.get(key) == 0 or abs(start - seen.get(i, -1 << 60)) <= edits:
                    continue
                if start >= 0 and text.startswith(item, start):
                    found[key] = 0
                    continue
                # Edits shift a passage by up to ``edits``, and so may those of a hit that this comparison answers as well.
                window = text[max(0, start - 2 * edits) : start + len(item) + 3 * edits]
                seen[i] = start
                distance = best_distance(item, window)
                if distance <= edits:
                    found[key] = min(distance, found.get(key, distance))
        return found


def find_items(docs: DataFrame, key: str, text: str, benchmark: DataFrame, item_key: str, item_text: str, rate: float = 0.08, least_chars: int = 30, part_items: int = 20_000) -> DataFrame:
    """One row per document and benchmark item that it holds: ``key``, ``item_key`` and ``distance``.

    An item counts as held when some passage is within ``rate`` of its
    characters in edits. Items with fewer than ``least_chars`` letters and digits
    are only held where all their words stand in a row unedited. Null or empty
    items and texts are never found. Equal items are each reported, repeated rows give the
    same row once. The items are compared in parts of ``part_items``, each of
    which fits a worker, whatever the size of the benchmark.
    """
    spark = docs.sparkSession
    ship_code(spark)
    kind, item_kind = docs.schema[key].dataType.simpleString(), benchmark.schema[item_key].dataType.simpleString()
    items = benchmark.where(F.col(item_text).isNotNull()).select(F.col(item_key).alias("item"), F.col(item_text).alias("text"))
    n_parts = -(-items.count() // part_items)
    named = docs.where(F.octet_length(text) > 0).select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {kind}, item {item_kind}, distance int"

    def run_with(part: list[tuple[int, str]]):
        def run(batches):
            finder = ItemFinder(part, rate, least_chars)
            for batch in batches:
                for piece in slices(batch, 1):
                    rows = [(k, i, d) for k, t in zip(*(c.to_pylist() for c in piece.columns)) for i, d in finder.find(t).items()]
                    if rows:
                        keys, found, distances = zip(*rows)
                        yield pa.RecordBatch.from_arrays([pa.array(keys, piece.schema[0].type), pa.array(found), pa.array(distances, pa.int32())], ["key", "item", "distance"])

        return tidy(run)

    out = spark.createDataFrame([], schema)
    for i in range(n_parts):
        of_part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_parts)) == i)
        out = out.union(named.mapInArrow(run_with([(r.item, r.text) for r in of_part.collect()]), schema))
    return out.groupBy("key", "item").agg(F.min("distance").alias("distance")).toDF(key, item_key, "distance")
