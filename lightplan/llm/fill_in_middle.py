"""Fill-in-the-middle: texts cut at two random places and reordered, so that a model learns to fill the gap.

The cuts lie between units: runs of the letters A to Z, and single other
characters. Where the unit of a given rank ends is looked up in a skip list
whose links know how many units and code points they pass.
"""

from __future__ import annotations

import hashlib
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lightplan.llm.cluster import ship_code, slices, tidy

UNIT = regex.compile(r"[A-Za-z]+|[^A-Za-z]")
# What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Nodes that a link of one lane passes on the lane below.
STEP = 32
# Code points that are looked at together while the lanes are built.
BLOCK = 1 << 20


class TextLanes:
    """An indexable skip list over the units of a text.

    The bottom lane is the text itself. Every ``STEP``-th unit also stands on the
    first express lane, every ``STEP``-th of those on the next one, and so on up to
    a lane of few nodes. Each link of an express lane carries its width in units
    and its width in code points.
    """

    def __init__(self, text: str):
        self.text, self.n_units = text, 0
        places, in_word = [np.zeros(0, np.int64)], False
        for at in range(0, len(text), BLOCK):
            codes = np.frombuffer(text[at : at + BLOCK].encode("utf-32-le"), "<u4")
            letter = (codes | 32) - np.uint32(97) < 26
            starts = ~letter
            starts[1:] |= ~letter[:-1]
            starts[0] |= not in_word
            in_word = letter[-1]
            units = np.flatnonzero(starts)
            places.append(units[-self.n_units % STEP :: STEP] + at)
            self.n_units += len(units)
        units = np.diff(np.arange(0, self.n_units, STEP), append=self.n_units)
        points = np.diff(np.concatenate(places), append=len(text))
        self.lanes = [(units, points)]
        while len(units) > STEP:
            firsts = np.arange(0, len(units), STEP)
            units, points = np.add.reduceat(units, firsts), np.add.reduceat(points, firsts)
            self.lanes.append((units, points))

    def end_of(self, rank: int) -> int:
        """The code points that the first ``rank`` units take."""
        node = passed = at = 0
        for units, points in reversed(self.lanes):
            node *= STEP
            while node < len(units) and passed + units[node] <= rank:
                passed, at, node = passed + int(units[node]), at + int(points[node]), node + 1
        for unit in islice(UNIT.finditer(self.text, at), rank - passed):
            at = unit.end()
        return at


def rearrange(text: str, numbers: list[int], plain_percent: int, spm_percent: int) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, length of prefix and middle, and the new text, as four random ``numbers`` decide."""
    lanes = TextLanes(text)
    first, second, plain, order = numbers
    if not text or PREFIX in text or SUFFIX in text or MIDDLE in text or plain % 100 >= 100 - plain_percent:
        return lanes.n_units, "plain", None, None, text
    a, b = (lanes.end_of(rank) for rank in sorted((first % (lanes.n_units + 1), second % (lanes.n_units + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < spm_percent:
        return lanes.n_units, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return lanes.n_units, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, key: str, text: str, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """``key``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every text.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) for
    ``spm_percent`` of the reordered texts, or ``plain`` for ``plain_percent`` of
    all texts, for empty and null ones and for those that hold a mark already;
    plain texts stay as they are and have no lengths. Key and ``seed`` alone
    decide, so repeated rows get equal results; a null key counts as an empty one.
    Other columns are not carried.
    """
    ship_code(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for part in slices(batch, 1):
                rows = []
                for k, t in zip(part.column(2).to_pylist(), part.column(1).to_pylist()):
                    digest = hashlib.sha256(f"{seed}:{k}".encode()).digest()
                    numbers = [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]
                    rows.append(rearrange(t or "", numbers, plain_percent, spm_percent))
                types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
                columns = [pa.array(values, of) for values, of in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["key", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(F.col(key).cast("string"), F.lit("")).alias("name"))
    out = rows.mapInArrow(tidy(run), f"key {kind}, n long, form string, prefix_chars long, middle_chars long, output string")
    return out.withColumnRenamed("key", key)


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from. A reordered text holds each mark once."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    join = lambda *order: F.concat(*(F.get(parts, F.lit(i)) for i in order))
    return F.when(form == "psm", join(1, 3, 2)).when(form == "spm", join(2, 3, 1)).otherwise(output)
