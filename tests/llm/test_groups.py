"""Similar texts, near vectors and components against brute force, with a large group of near copies."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from lightplan.llm.components import components
from lightplan.llm.near_vectors import NEIGHBOURS, all_ties, best_edges, enlarge, near_vectors, recall
from lightplan.llm.similar_sets import similar_sets


def least_reachable(keys, links):
    parent = {k: k for k in keys}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {k: top(k) for k in keys}


def test_components_of_a_path_a_star_and_repeats(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(100, 101), (7, 7), (500, 500)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {k for a, b in links if a != b for k in (a, b)}
    least = least_reachable(linked, [x for x in links if x[0] != x[1]])
    assert {k: found.get(k, k) for k in linked} == least


def test_similar_sets_equal_brute_force(spark):
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(3000)]
    texts = [None, "", " \n", "One two", "one  TWO", "one two three", "É b c d", "é b c d"]
    for copies in (60, 12, 3, 2, 2):
        base = [rng.choice(words) for _ in range(120)]
        for _ in range(copies):
            own = list(base)
            for _ in range(rng.randint(0, 5)):
                own[rng.randrange(len(own))] = rng.choice(words)
            texts.append(" ".join(own))
    texts += texts[-3:] + [" ".join(rng.choice(words) for _ in range(rng.randint(1, 90))) for _ in range(60)]
    order = rng.sample(range(1000), len(texts))
    docs = spark.createDataFrame(list(zip(order, texts)), "doc_id long, text string").repartition(4)
    sets = {}
    for key, text in zip(order, texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(w[i : i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set())
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    least = least_reachable(sets, links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets(docs, "doc_id", "text", 4, 85).collect()}
    assert got == {k: (len(s), least[k]) for k, s in sets.items()}


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centre = rng.standard_normal((40, 16))
    rows = [centre[0] + rng.normal(0, 0.1, 16) for _ in range(700)] + [c + rng.normal(0, 0.05, 16) for c in centre for _ in range(3)]
    rows = [r.tolist() for r in rows] + [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [2.0, 4.0]]
    table = [(i, v, None if i % 97 == 5 else i % 2) for i, v in enumerate(rows)]
    links = []
    usable = [(i, np.array(v), g) for i, v, g in table if v and g is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    for i, v, g in usable:
        links += [(i, j) for j, w, h in usable if i < j and g == h and len(v) == len(w) and v @ w >= 0.93 * np.linalg.norm(v) * np.linalg.norm(w)]
    least = least_reachable(range(len(rows)), links)
    degree = np.bincount(np.array(links).ravel(), minlength=len(rows))
    got = near_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>, label int"), "vec_id", "embedding", "label", 0.93).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (degree[i], least[i]) for i in range(len(rows))}


def test_links_between_two_groups_of_close_copies(spark):
    rng = np.random.default_rng(5)
    first, second = np.eye(16)[0], 0.95 * np.eye(16)[0] + (1 - 0.95**2) ** 0.5 * np.eye(16)[1]
    rows = [(i, (c + rng.normal(0, 0.002, 16)).tolist(), 1) for i, c in enumerate([first] * 12 + [second] * 12)]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), "vec_id", "embedding", "label", 0.93).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(23, 0)}


def test_equal_vectors_are_linked_with_one_another_and_with_what_is_near(spark):
    """700 equal vectors, 3 near them, 2 equal ones far away, and one whose label differs."""
    near, far = np.eye(8)[0], np.eye(8)[3]
    rows = [(i, near.tolist(), 1) for i in range(10, 710)] + [(i, (near + 0.01 * i * np.eye(8)[1]).tolist(), 1) for i in (1, 2, 3)]
    rows += [(900, far.tolist(), 1), (800, far.tolist(), 1), (5, near.tolist(), 2)]
    table = spark.createDataFrame(rows, "vec_id int, embedding array<float>, label int").withColumn("copies", F.lit("x")).repartition(5)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(table, "vec_id", "embedding", "label", 0.93).collect()}
    assert got == {i: (702, 1, i == 1) for i in [1, 2, 3, *range(10, 710)]} | {800: (1, 800, True), 900: (1, 800, False), 5: (0, 5, True)}


def test_lists_full_of_links_get_more_room(spark):
    rng = np.random.default_rng(2)
    rows = [("x", i, (np.ones(16) + rng.normal(0, 0.05, 16)).tolist()) for i in range(30)]
    vectors = spark.createDataFrame(rows, "grp string, id long, vec array<double>")
    ring = [(i, (i + k) % 30, 0.95 + k / 1000, False) for i in range(30) for k in range(1, 12)]
    edges = best_edges(spark.createDataFrame(ring, "a long, b long, near double, tie boolean"), 0.93)
    size = lambda lists: {r["count"] for r in lists.where("NOT tie").groupBy("a").count().collect()}
    assert size(edges) == {NEIGHBOURS} and min(size(enlarge(vectors, edges, 0.93))) > 2 * NEIGHBOURS


def test_all_ties_join_every_linked_vector(spark):
    angles = np.arange(1200) * 0.3
    rows = [("x", i, [float(np.cos(t)), float(np.sin(t)), float(i // 600 * 100)]) for i, t in enumerate(angles % 6)]
    vectors = spark.createDataFrame(rows, "grp string, id long, vec array<double>")
    found = {r.node: r.component for r in components(all_ties(vectors, 0.93)).collect()}
    assert {i: found.get(i, i) for i in range(1200)} == {i: i // 600 * 600 for i in range(1200)}


def test_recall_is_low_when_only_the_pairs_among_many_copies_are_missed(spark):
    rng = np.random.default_rng(8)
    pairs = np.repeat(rng.standard_normal((10, 32)), 2, axis=0)
    rows = [("x", i, v.tolist()) for i, v in enumerate([*np.ones((80, 32)), *pairs])]
    vectors = spark.createDataFrame(rows, "grp string, id long, vec array<double>")
    copies, half = [(i, 0) for i in range(1, 80)], [(i, i - 1) for i in range(81, 91, 2)]
    shares = [recall(vectors, spark.createDataFrame(found, "node long, component long"), 0.93) for found in (copies, copies + half)]
    assert shares == [(0.0, True), (0.5, True)]
