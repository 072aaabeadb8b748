"""Near-duplicate embeddings by a refined neighbour graph (NN-descent).

Equal vectors are folded into one first, with their number. Every vector then
starts with a short list of neighbours found among vectors that
lie on the same sides of a few random planes. The lists are then refined: the
neighbours of a vector are compared with each other, since they are likely to
be close, and better ones take the place of worse ones. Links have lists of
their own, so a vector with many copies still has other neighbours. A list that
is full of links may hide some more, so it gets more room and the search around
its vector goes on. Whatever is compared at a time is tied together along all its
links, so groups too large for any list hold together. The groups are then compared in whole,
in blocks of bounded size, to count their links. A sample of vectors is searched
exhaustively to measure which share of its links the average vector has within
the groups found, and further planes are drawn until that share is high enough,
also among vectors with few links; should it stay too low, all vectors are compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lightplan.llm.cluster import ship_code, stored
from lightplan.llm.components import components

# Neighbours kept per vector, of those linked with it and of the others each, and vectors that are compared all with all at a time.
NEIGHBOURS = 8
BLOCK = 512
# Room that a list full of links grows to at most; the links of larger groups are found by comparing the whole group.
MOST_NEIGHBOURS = 64
# Sets of planes drawn at a time, rounds of refinement after each, and how often more are drawn at most than are likely to do.
DRAWS, ROUNDS, RETRIES = 8, 2, 4
# Vectors searched exhaustively to measure the recall: so many at first, and more where too few of them have few links.
AUDITED, EVIDENCE = (2000, 16000), 200
# The share of its links that must be found of the average vector.
LEAST_RECALL = 0.99
# Rounding that may keep a pair from counting as linked while groups are sought.
SLACK = 1e-9


def matrix(lists: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors in double precision from a column of equally long lists."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    rows = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    largest = np.abs(rows).max(axis=1, keepdims=True)
    rows = rows / largest
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def best_columns(ids: np.ndarray, near: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row of a similarity matrix its ``k`` best columns above -2, as (a, b, similarity)."""
    k = min(k, len(ids) - 1)
    best = np.argpartition(-near, k - 1, axis=1)[:, :k] if k else np.zeros((len(ids), 0), int)
    a, b, c = np.repeat(ids, k), ids[best].ravel(), np.take_along_axis(near, best, 1).ravel()
    return a[c > -2], b[c > -2], c[c > -2]


def tied(ids: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector that links lead from to a lesser one, with the least they lead to, given the matrix of links."""
    order = np.argsort(ids)
    ids, linked = ids[order], linked[np.ix_(order, order)]
    root = np.arange(len(ids))
    while True:
        least = np.minimum(root, np.where(linked, root, len(ids)).min(1))
        least = least[least]
        if (least == root).all():
            break
        root = least
    inner = root != np.arange(len(ids))
    return ids[inner], ids[root[inner]]


EDGES = "a long, b long, near double, tie boolean"


def nearest(ids: np.ndarray, unit: np.ndarray, k: int, least: float) -> list[tuple[np.ndarray, ...]]:
    """Edges among some vectors: for each the ``k`` best that are linked with it and the ``k`` best others, and ties along all links."""
    near = unit @ unit.T
    np.fill_diagonal(near, -3)
    linked = near >= least - SLACK
    if not linked.any():
        return [(*best_columns(ids, near, k), False)]
    a, b = tied(ids, linked)
    return [
        (*best_columns(ids, np.where(linked, near, -3), k), False),
        (*best_columns(ids, np.where(linked, -3, near), k), False),
        (a, b, np.ones(len(a)), True),
    ]


def edge_batch(parts: list[tuple[np.ndarray, ...]]) -> pa.Table:
    parts = [(a, b, c, np.full(len(a), tie)) for a, b, c, tie in parts]
    none = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0, bool)
    return pa.table(dict(zip(("a", "b", "near", "tie"), map(np.concatenate, zip(none, *parts)))))


def first_neighbours(vectors: DataFrame, bits: int, seed: int, least: float) -> DataFrame:
    """Neighbours among vectors of a group that share the sides of ``bits`` random planes, for several draws of planes."""

    def sides(batches):
        for batch in batches:
            lists, found = batch.column(batch.schema.get_field_index("vec")), np.zeros((batch.num_rows, DRAWS), np.int64)
            sizes = np.diff(lists.offsets.to_numpy())
            for n in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == n)
                planes = np.random.default_rng([seed, n]).standard_normal((n, DRAWS * bits))
                side = (matrix(lists.take(pa.array(rows))) @ planes > 0).reshape(len(rows), DRAWS, bits)
                found[rows] = side @ (1 << np.arange(bits))
            codes = pa.ListArray.from_arrays(pa.array(np.arange(0, found.size + 1, DRAWS), pa.int32()), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, codes], [*batch.schema.names, "codes"])

    def compare(table: pa.Table) -> pa.Table:
        return edge_batch(nearest(table["id"].to_numpy(), matrix(table["vec"]), NEIGHBOURS, least))

    schema = T.StructType([*vectors.schema, T.StructField("codes", T.ArrayType(T.LongType()))])
    coded = vectors.mapInArrow(sides, schema).select("grp", "id", "vec", F.posexplode("codes").alias("draw", "code"))
    where = ["grp", "draw", "code"]
    # A crowded corner is dealt out at random: each part is still full of close vectors.
    parts = stored(coded.groupBy(*where).agg(F.ceil(F.count("*") / BLOCK).alias("parts")), "corners")
    dealt = coded.join(parts, where).withColumn("part", F.pmod(F.xxhash64("id", "draw"), "parts"))
    return dealt.select(*where, "part", "id", "vec").groupBy(*where, "part").applyInArrow(compare, EDGES)


def best_edges(edges: DataFrame, least: float, room: int = NEIGHBOURS) -> DataFrame:
    """The best neighbours of each vector, up to ``room`` linked ones and ``NEIGHBOURS`` others, each once, and all ties."""
    once = edges.groupBy("a", "b", "tie").agg(F.max("near").alias("near")).select("a", "b", "near", "tie")
    linked = F.col("near") >= least - SLACK
    rank = F.row_number().over(Window.partitionBy("a", "tie", linked).orderBy(F.desc("near"), "b"))
    return once.withColumn("rank", rank).where(F.col("tie") | (F.col("rank") <= F.when(linked, room).otherwise(NEIGHBOURS))).drop("rank")


def refine(vectors: DataFrame, edges: DataFrame, least: float, room: int = NEIGHBOURS, where: DataFrame | None = None) -> DataFrame:
    """Compare the neighbours of each vector, in either direction, with each other; returns the improved lists.

    ``where`` (``a``) names the vectors to look around, by default all.
    """
    lists = edges.where(~F.col("tie"))
    back = best_edges(lists.select(F.col("b").alias("a"), F.col("a").alias("b"), "near", "tie"), least, room)
    around = lists.select("a", "b").union(back.select("a", "b")).distinct()
    best = 2 if where is None else room
    if where is not None:
        around = around.join(where, "a", "left_semi")
    groups = around.join(vectors.select(F.col("id").alias("b"), "vec"), "b").groupBy("a").agg(F.collect_list(F.struct("b", "vec")).alias("around"))

    def compare(batches):
        for batch in batches:
            lists = batch.column(1)
            inner = lists.flatten()
            ids, vecs, ends = inner.field("b").to_numpy(), inner.field("vec"), (lists.offsets.to_numpy() - lists.offsets[0].as_py())
            found = []
            for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
                if b - a > 1:
                    found += nearest(ids[a:b], matrix(vecs[a:b]), best, least)
            yield from edge_batch(found).to_batches()

    return best_edges(edges.union(groups.mapInArrow(compare, EDGES)), least, room)


def enlarge(vectors: DataFrame, edges: DataFrame, least: float) -> DataFrame:
    """Double the room of lists that are full of links, and search on around their vectors, until none is full or all have ``MOST_NEIGHBOURS``."""
    room = NEIGHBOURS
    while room < MOST_NEIGHBOURS:
        links = edges.where(~F.col("tie") & (F.col("near") >= least - SLACK))
        full = stored(links.groupBy("a").count().where(F.col("count") >= room).select("a"), "full-lists")
        if full.isEmpty():
            break
        room *= 2
        edges = stored(refine(vectors, edges, least, room, full), "neighbours")
    return edges


def in_blocks(members: DataFrame, group: str):
    """Vectors (``group``, ``id``, ``vec`` and more) dealt out so that any two of a group meet in some pair of blocks."""
    sizes = stored(members.groupBy(group).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "group-sizes")
    placed = members.join(sizes, group).withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.select(*members.columns, "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    return pairs.groupBy(group, "i", "j")


def count_links(members: DataFrame, least: float) -> DataFrame:
    """``id`` and ``n_links`` of the members (``component``, ``id``, ``vec``) of each group, by comparing it block by block.

    A member counts as often as its ``copies`` say.
    """

    def compare(table: pa.Table) -> pa.Table:
        ids, own, unit = table["id"].to_numpy(), table["own"].to_numpy(), matrix(table["vec"])
        linked = (unit @ unit.T >= least) & (ids[:, None] != ids[None, :])
        if table["i"][0].as_py() != table["j"][0].as_py():
            linked &= own[:, None] != own[None, :]
        return pa.table({"id": ids, "n": linked @ table["copies"].to_numpy()})

    return in_blocks(members, "component").applyInArrow(compare, "id long, n long").groupBy("id").agg(F.sum("n").alias("n_links"))


def all_ties(vectors: DataFrame, least: float) -> DataFrame:
    """Ties (``a``, ``b``) along every link there is, by comparing all vectors of a label."""

    def compare(table: pa.Table) -> pa.Table:
        unit = matrix(table["vec"])
        return pa.table(dict(zip("ab", tied(table["id"].to_numpy(), unit @ unit.T >= least - SLACK))))

    return in_blocks(vectors.select("grp", "id", "vec"), "grp").applyInArrow(compare, "a long, b long").distinct()


def draws_needed(bits: int, least: float) -> int:
    """How many draws of planes it takes until even the farthest linked pair has likely been on the same sides once."""
    together = (1 - math.acos(max(-1.0, min(1.0, least))) / math.pi) ** bits
    return math.ceil(math.log(1 - LEAST_RECALL) / math.log1p(-together)) if 0 < together < 1 else 1


def recall(vectors: DataFrame, found: DataFrame, least: float) -> tuple[float, bool]:
    """Mean share of a vector's links that lie within the groups found, and whether enough vectors tell.

    A bounded sample is searched against all vectors. Vectors with few links are
    judged apart from those with many, and the lesser share counts.
    """
    placed = vectors.join(found, F.col("id") == F.col("node"), "left").select("grp", "id", "vec", F.coalesce("component", "id").alias("component"))
    rows = vectors.count()
    for size in AUDITED:
        sample = placed.where(F.pmod(F.xxhash64("id", F.lit(11)), F.lit(max(rows, 1))) < size).toArrow()
        links = sampled_links(placed, sample, least)
        few = links[:, 0] <= NEIGHBOURS
        if few.sum() >= EVIDENCE or size >= rows:
            break
    shares = links[:, 1] / links[:, 0]
    return min((float(shares[kind].mean()) for kind in (few, ~few) if kind.any()), default=1.0), bool(few.sum() >= EVIDENCE or size >= rows)


def sampled_links(placed: DataFrame, sample: pa.Table, least: float) -> np.ndarray:
    """Number of links, and of those within its group, of each sampled vector that has links."""
    labels = np.array(sample["grp"].to_pylist())
    asked = {g: sample.filter(pa.array(labels == g)) for g in set(labels.tolist())}
    asked = {g: (t["id"].to_numpy(), t["component"].to_numpy(), matrix(t["vec"])) for g, t in asked.items()}

    def search(batches):
        for batch in batches:
            names = np.array(batch.column(0).to_pylist())
            for g in set(names.tolist()) & set(asked):
                ids, groups, unit = asked[g]
                total, hit, rows = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64), np.flatnonzero(names == g)
                for i in range(0, len(rows), BLOCK):
                    part = batch.take(pa.array(rows[i : i + BLOCK]))
                    linked = (matrix(part.column(2)) @ unit.T >= least) & (part.column(1).to_numpy()[:, None] != ids)
                    total += linked.sum(0)
                    hit += (linked & (part.column(3).to_numpy()[:, None] == groups)).sum(0)
                some = total > 0
                yield pa.RecordBatch.from_pydict({"id": ids[some], "total": total[some], "hit": hit[some]})

    counts = placed.mapInArrow(search, "id long, total long, hit long").groupBy("id").agg(F.sum("total").alias("total"), F.sum("hit").alias("hit")).toArrow()
    return np.c_[counts["total"].to_numpy(), counts["hit"].to_numpy()]


def near_vectors(table: DataFrame, key: str, vector: str, group: str, least: float, seed: int = 1) -> DataFrame:
    """Per vector ``n_links``, ``component_id`` (least key that links lead to) and ``kept`` (whether that is its own).

    Vectors are linked when they are in the same ``group``, equally long and have
    a cosine of at least ``least``. Vectors of a null group, null, empty or zero
    vectors, and those with null or non-finite components are linked with
    nothing. Keys are integers, unique and not null. Other columns are not carried.
    """
    spark = table.sparkSession
    ship_code(spark)
    vec = F.col(vector)
    sound = vec.isNotNull() & F.col(group).isNotNull() & F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vec, lambda x: x != 0)
    label = F.concat_ws("/", F.size(vec), F.col(group).cast("string"))
    given = stored(table.where(sound).select(label.alias("grp"), F.col(key).cast("long").alias("id"), vec.alias("vec")), "vectors")
    folded = stored(given.groupBy("grp", "vec").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    vectors = folded.select("grp", "id", "vec")
    largest = vectors.groupBy("grp").count().agg(F.max("count")).first()[0] or 0
    bits = max(1, round(math.log2(max(largest, 1) / BLOCK * 2)))
    edges, found = None, None
    planned = math.ceil(draws_needed(bits, least) / DRAWS)
    for attempt in range(planned + RETRIES):
        drawn = first_neighbours(vectors, bits, seed + attempt, least)
        edges = stored(best_edges(drawn if edges is None else edges.where(~F.col("tie")).union(drawn), least), "neighbours")
        for _ in range(ROUNDS):
            edges = stored(refine(vectors, edges, least), "neighbours")
        edges = enlarge(vectors, edges, least)
        ties = edges.where("tie").select("a", "b")
        found = stored(components(ties if found is None else ties.union(found.select(F.col("node").alias("a"), F.col("component").alias("b")))), "groups")
        share, certain = recall(vectors, found, least)
        # Links too rare for a sample to tell are found by enough draws.
        if share >= LEAST_RECALL and (certain or attempt + 1 >= planned):
            break
    else:
        found = stored(components(all_ties(vectors, least)), "groups")
    members = folded.join(found.union(found.select("component", "component")).distinct(), F.col("id") == F.col("node")).select("component", "id", "vec", "copies")
    counted = stored(count_links(members, least).join(found, F.col("id") == F.col("node"), "left").select("id", "n_links", "component"), "link-counts")
    # Copies have the links of the vector that stands for them, and one another.
    repeated = folded.where("copies > 1").select("grp", "vec", F.col("id").alias("first"), "copies")
    stands = given.join(repeated, ["grp", "vec"]).select(F.col("id").alias("copy"), "first", "copies")
    out = table.select(F.col(key).cast("long").alias("key")).join(stands, F.col("key") == F.col("copy"), "left").withColumn("first", F.coalesce("first", "key"))
    out = out.join(counted, F.col("first") == F.col("id"), "left")
    links = F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    component = F.coalesce("component", "first")
    return out.select(F.col("key").cast(table.schema[key].dataType).alias(key), links.cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("key")).alias("kept"))
