"""Documents whose sets of word shingles overlap: an exact Jaccard join by index lists.

Two sets that are alike enough share one of their rarest shingles, so only
those are indexed (a prefix of each set, ordered from rare to frequent). The
prefix is a little longer than one shared shingle needs, so linked sets share
several of its positions, and a set that shares fewer, such as one that merely
quotes a common passage, is skipped without a comparison. What would still be a
square of work, a large group of near copies, is settled through relations
between sets:

* each index list is compared with one member of it, its leader; most members
  of a group of copies are linked to it, and their links to each other add nothing;
* for the others, how any two members differ follows from how each differs
  from the leader, so whole blocks of a list are skipped when these
  differences are too large or too much their own, and the remaining pairs
  are decided from the differences alone.

Only shingle hashes of 64 bits are compared, never texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lightplan.llm.cluster import drop_stored, free_shuffles, ship_code, slices, stored, tidy
from lightplan.llm.components import components
from lightplan.llm.shingles import ShingleHasher, mix

# Frequencies are kept for so many groups of shingles, whatever the size of the corpus (4 bytes each).
FREQUENCY_GROUPS = 1 << 22
BLOCKS = 32
# One in so many shingles of a set is indexed beyond what one shared shingle needs.
SPARE = 20


def shingle_frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """How often shingles occur in the whole corpus, summed over hash groups; the result has a fixed size."""

    def pack(counts: np.ndarray) -> bytes:
        return zstandard.ZstdCompressor(level=1).compress(counts.astype("<i8").tobytes())

    def unpack(packed: bytes) -> np.ndarray:
        return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), "<i8")

    def count(batches):
        hasher, total = ShingleHasher(width), np.zeros(FREQUENCY_GROUPS, np.uint32)
        for batch in batches:
            for part in slices(batch, 1):
                found = list(hasher.column(part.column(1)))
                if found:
                    np.add.at(total, (np.concatenate(found) % np.uint64(FREQUENCY_GROUPS)).astype(np.int64), np.uint32(1))
        if total.any():
            rows = [pack(x) for x in np.split(total, BLOCKS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array([int(total.sum()) % 64] * BLOCKS, pa.int32()), pa.array(rows)], ["block", "part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(unpack(x.as_py()) for x in table["counts"])
        return pa.table({"block": table["block"][:1], "part": table["part"][:1], "counts": pa.array([pack(total)], pa.binary())})

    schema = "block int, part int, counts binary"
    sums = texts.mapInArrow(tidy(count), schema).groupBy("block", "part").applyInArrow(add, schema).groupBy("block").applyInArrow(add, schema)
    total = np.zeros((BLOCKS, FREQUENCY_GROUPS // BLOCKS), np.int64)
    for row in sums.collect():
        total[row.block] = unpack(row.counts)
    return np.minimum(total.ravel(), 2**32 - 1).astype(np.uint32)


def rare_shingles(texts: DataFrame, width: int, percent: int, frequencies: np.ndarray) -> DataFrame:
    """Per text the size of its shingle set, a 128-bit digest of it and its rarest shingles, one of which any linked set shares."""
    shared = texts.sparkSession.sparkContext.broadcast(frequencies)

    def run(batches):
        hasher, often = ShingleHasher(width), shared.value
        for batch in batches:
            for part in slices(batch, 1):
                sizes, first, second, rare = [], [], [], []
                for found in hasher.column(part.column(1)):
                    own = np.unique(found)
                    n = len(own)
                    sizes.append(n)
                    first.append(mix(own).sum())
                    second.append(mix(own ^ np.uint64(0x5851F42D4C957F2D)).sum())
                    own = own[np.argsort(often[own % np.uint64(FREQUENCY_GROUPS)], kind="stable")]
                    rare.append(own[: n - -(-percent * n // 100) + 1 + n // SPARE if n else 0])
                ends = np.cumsum([0, *map(len, rare)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rare).view(np.int64)))
                digests = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (first, second)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), *digests, lists], ["key", "n", "d1", "d2", "rare"])

    return texts.mapInArrow(tidy(run), "key long, n long, d1 long, d2 long, rare array<long>")


def whole_sets(texts: DataFrame, width: int) -> DataFrame:
    def run(batches):
        hasher = ShingleHasher(width)
        for batch in batches:
            for part in slices(batch, 1):
                own = [np.unique(x) for x in hasher.column(part.column(1))]
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, own)]), pa.int32()), pa.array(np.concatenate(own).view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], ["key", "shingles"])

    return texts.mapInArrow(tidy(run), "key long, shingles array<long>")


def similar_sets(docs: DataFrame, key: str, text: str, width: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked when the Jaccard similarity of their sets of
    ``width``-word shingles is at least ``percent`` in a hundred;
    ``component_id`` is the least key that links lead to, the document's own
    included. Texts of fewer words have their whole word sequence as their only
    shingle; null, empty and blank texts have none and are linked with nothing.
    Repeated rows stay repeated, and rows that share a key count as one
    document in links. Keys are integers and not null. Other columns are not carried.
    """
    ship_code(docs.sparkSession)
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    rare = stored(rare_shingles(texts, width, percent, shingle_frequencies(texts, width)), "rare-shingles")
    all_sets = stored(rare.drop("rare"), "set-digests")
    classes = rare.where("n > 0").groupBy("n", "d1", "d2").agg(F.min("key").alias("id"), F.first("rare").alias("rare"))
    classes = stored(classes, "distinct-sets")
    drop_stored(rare)
    free_shuffles(docs.sparkSession)
    named = stored(classes.drop("rare"), "set-names")
    links = set_links(texts, classes, width, percent)
    found = components(links)
    classes = named.join(found, F.col("id") == F.col("node"), "left")
    classes = stored(classes.select("n", "d1", "d2", F.coalesce("component", "id").alias("component")), "set-classes")
    placed = all_sets.select("key", "n", "d1", "d2").join(classes, ["n", "d1", "d2"], "left")
    return placed.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "key").alias("component_id"))


def set_links(texts: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect every component of distinct sets (``id``, ``n``, ``rare``).

    The stored files of ``classes`` are deleted once the sets that may have links are known.
    """

    def most(n: Column, m: Column) -> Column:
        """In how many shingles two linked sets of these sizes differ at most."""
        return F.floor((100 - percent) * (n + m) / (100 + percent))

    def indexed(sets: DataFrame) -> DataFrame:
        return sets.select("id", "n", F.posexplode("rare").alias("at", "shingle"))

    # Of two linked sets, the one whose indexed shingles end first misses at most (100 - percent) % of its shingles in the
    # other, so they share more than its spare ones; and it has at least ``percent`` % of the other's size.
    least = F.floor(F.ceil(percent * F.col("n") / 100) / SPARE) + 1
    shared = stored(indexed(classes).groupBy("shingle").count().where("count > 1").select("shingle"), "shared-shingles")
    free_shuffles(texts.sparkSession)
    active = indexed(classes).join(shared, "shingle", "left_semi").groupBy("id", "n").count().where(F.col("count") >= least)
    active = stored(classes.join(stored(active.select("id"), "active-names"), "id", "left_semi"), "active-sets")
    drop_stored(shared)
    drop_stored(classes)
    free_shuffles(texts.sparkSession)

    # The member with the fewest rarer shingles of its own leads a list.
    entries = indexed(active)
    lists = entries.groupBy("shingle").agg(F.count("*").alias("members"), F.min(F.struct("at", "id", "n")).alias("leader")).where("members > 1")
    led = entries.join(lists, "shingle").where("id != leader.id")
    # What two sets have before a shingle that they share, and what they have after it, can only be shared with each other.
    apart = F.abs(F.col("at") - F.col("leader.at")) + F.abs(F.col("n") - F.col("at") - F.col("leader.n") + F.col("leader.at"))
    near = apart <= most(F.col("n"), F.col("leader.n"))
    led = stored(led.groupBy("id", "n", F.col("leader.id").alias("leader")).agg(F.min(near).alias("near"), F.count_if(F.col("members") > 2).alias("among")), "led-sets")
    # Two linked sets of which neither leads the other share that many positions of lists that others lead.
    unsettled = led.groupBy("id", "n").agg(F.sum("among").alias("among")).where(F.col("among") >= least).select("id", F.lit(True).alias("unsettled"))
    pairs = led.join(unsettled, "id", "left").select("id", "leader", "near", (F.col("unsettled").isNotNull() & (F.col("among") > 0)).alias("more"))
    pairs = stored(pairs.where("near or more").select("id", "leader", "more"), "led-pairs")
    free_shuffles(texts.sparkSession)

    named = stored(pairs.select("id").union(pairs.select("leader")).distinct(), "compared-sets")
    sets = stored(whole_sets(texts.join(named, texts["key"] == named["id"], "left_semi"), width), "shingle-sets")
    free_shuffles(texts.sparkSession)
    members, leaders = sets.toDF("id", "own"), sets.toDF("leader", "lead")
    differ = F.concat(F.array_except("own", "lead"), F.array_except("lead", "own"))
    both = pairs.join(members, "id").join(leaders, "leader")
    compared = both.select("id", "leader", "more", F.size("own").alias("n"), F.size("lead").alias("m"), differ.alias("differ"))
    compared = compared.withColumn("d", F.size("differ")).withColumn("linked", F.col("d") <= most(F.col("n"), F.col("m")))
    compared = stored(compared.withColumn("differ", F.when(F.col("more"), F.col("differ"))), "differences")
    drop_stored(sets)
    free_shuffles(texts.sparkSession)
    links = compared.where("linked").select(F.col("id").alias("a"), F.col("leader").alias("b"))

    # Members that are not linked to their leader may be linked to each other or to its other members.
    open_lists = compared.where("more").groupBy("leader").agg(F.min("linked").alias("all"), F.count("*").alias("k")).where("not all and k > 1").select("leader")
    open_sets = compared.where("more").join(stored(open_lists, "open-lists"), "leader")
    alone = open_sets.select("leader", "id", F.explode("differ").alias("e")).groupBy("leader", "e").agg(F.count("*").alias("k"), F.min("id").alias("id")).where("k = 1")
    alone = stored(alone.groupBy("leader", "id").agg(F.count("*").alias("alone")), "own-differences")
    # Of its d differences from the leader, another set can share those that are not the member's alone:
    # two members differ by at least d + d' - 2 min(d - alone, d' - alone').
    member = open_sets.join(alone, ["leader", "id"], "left").fillna(0, ["alone"]).withColumn("spare", F.col("d") - 2 * F.col("alone"))
    member = stored(member.withColumn("beyond", F.col("d") - most(F.col("n"), F.col("n") * 100 / percent)), "members")
    apart = F.when(~F.col("linked"), F.struct("spare", "beyond"))
    reach = member.groupBy("leader").agg(
        F.max("spare").alias("spare_most"), F.min("beyond").alias("beyond_least"), F.max(apart["spare"]).alias("apart_spare"), F.min(apart["beyond"]).alias("apart_beyond")
    )
    member = member.join(stored(reach, "reach"), "leader")
    x = member.where("not linked and spare_most >= beyond and spare >= beyond_least").alias("x")
    y = member.where("apart_spare >= beyond and spare >= apart_beyond").alias("y")
    limit = most(F.col("x.n"), F.col("y.n"))
    possible = (F.col("x.leader") == F.col("y.leader")) & (F.col("x.id") != F.col("y.id")) & (F.col("x.spare") >= F.col("y.d") - limit) & (F.col("y.spare") >= F.col("x.d") - limit)
    same = F.size(F.array_intersect("x.differ", "y.differ"))
    more = x.join(y, possible & (F.col("x.d") + F.col("y.d") - 2 * same <= limit)).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    return links.union(more)
