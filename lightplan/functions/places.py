"""Finding which known place a text names, for many places and texts per site.

All places of a site are searched for at once, in a single pass over each text,
by an automaton built from them. A site's texts are dealt over several tasks.
Each task first gets the site's places and then streams the texts past them,
so it holds one site's places and one batch of texts at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lightplan.functions.joins import PARTS

# Workers get this module with each job, so they need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PlaceIndex:
    """The places of one site, added from the most to the least preferred."""

    def __init__(self):
        self.found = ahocorasick.Automaton()
        self.places: list[dict] = []
        self.anywhere: int | None = None
        self.ready = False

    def add(self, place: dict) -> None:
        name, rank = place["place"], len(self.places)
        self.places.append(place)
        if name == "":
            # An empty name is part of every text.
            self.anywhere = rank if self.anywhere is None else self.anywhere
        elif name is not None and name not in self.found:
            self.found.add_word(name, rank)

    def first_in(self, text: str) -> dict | None:
        if not self.ready:
            self.found.make_automaton()
            self.ready = True
        ranks = [rank for _, rank in self.found.iter(text)] if len(self.found) else []
        if self.anywhere is not None:
            ranks.append(self.anywhere)
        return self.places[min(ranks)] if ranks else None


def with_first_place(rows: DataFrame, text: Column, gazetteer: DataFrame, spread_by: str) -> DataFrame:
    """Adds ``geo_place``, ``geo_lat`` and ``geo_lon``: the site's place of least priority whose lower-cased name is part of ``text``.

    All three are null when no place is. Of equal priorities the first name counts.
    """
    place = F.struct("priority", F.lower("place").alias("place"), "lat", "lon")
    known = gazetteer.select("site_id", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"), place.alias("place"))
    part = F.pmod(F.xxhash64(spread_by), F.lit(PARTS)).cast("int")
    texts = rows.select("site_id", part.alias("part"), F.coalesce(text, F.lit("")).alias("text"), F.struct(*rows.columns).alias("row"))
    both = known.unionByName(texts, allowMissingColumns=True).repartition("site_id", "part")
    # Places have no text, so a site's places come before its texts.
    both = both.sortWithinPartitions("site_id", "part", F.col("text").isNotNull(), "place").select("site_id", "part", "place", "text", "row")
    found = T.StructType([f for f in known.schema["place"].dataType if f.name != "priority"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, index = None, PlaceIndex()
        for batch in batches:
            hits, kept = [], []
            for i, (site, part, place, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in range(4)))):
                if (site, part) != group:
                    group, index = (site, part), PlaceIndex()
                if text is None:
                    index.add(place)
                else:
                    hit = index.first_in(text)
                    hits.append(hit and {k: hit[k] for k in ("place", "lat", "lon")})
                    kept.append(i)
            place_type = pa.struct([f for f in batch.schema.field("place").type if f.name != "priority"])
            yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(kept, pa.int64())), pa.array(hits, place_type)], ["row", "geo"])

    schema = T.StructType([T.StructField("row", rows.schema), T.StructField("geo", found)])
    return both.mapInArrow(search, schema).select("row.*", *[F.col(f"geo.{c}").alias(f"geo_{c}") for c in ("place", "lat", "lon")])
