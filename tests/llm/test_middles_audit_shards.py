"""Fill-in-the-middle tasks, the filter audit and shuffled shards against plain Python on small made-up rows."""

import hashlib
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import pytest

from lightplan.llm import fill_in_middle, queries, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", " ", "a", "Ab, c", "no <P> twice", "x" * 5000, "日本語 é\n", "…" * 3000 + "word " * 2000, "same", "same", "same", "< P><S", "\U0001f600 ok"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdefghij") for _ in range(4)) for _ in range(500)]
    long = [" ".join(rng.choices(words, k=rng.choice([20, 110, 150]))) for _ in range(60)]
    shout = [t.upper() if i % 5 == 0 else t + " 5%" if i % 7 == 0 else t for i, t in enumerate(long)]
    return TEXTS + shout + shout[:20] + shout[:3]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    """Tables with a column more than usual, whose name the operators use for themselves."""
    folder = str(tmp_path_factory.mktemp("tables"))
    order = random.Random(3).sample(range(1000), len(texts))
    docs = [(i, t, [None, "", "en", "en", "de"][i % 5], "k", 1) for i, t in zip(order, texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, key string, shard int").repartition(4).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 2, int(i % 3 == 0)) for i in order if i % 4]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def rows_of(folder, name, spark):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def test_middle_tasks_cut_where_a_plain_scan_does(spark, folder):
    want = {}
    for doc in rows_of(folder, "documents", spark):
        text, units = doc["text"] or "", re.findall("[A-Za-z]+|[^A-Za-z]", doc["text"] or "")
        digest = hashlib.sha256(f"1:{doc['doc_id']}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
        a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
            form, sizes, output = "plain", (None, None), text
        elif h4 % 100 < 20:
            form, sizes, output = "spm", (len(prefix), len(middle)), f"<S>{suffix}<P>{prefix}<M>{middle}"
        else:
            form, sizes, output = "psm", (len(prefix), len(middle)), f"<P>{prefix}<S>{suffix}<M>{middle}"
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        want[doc["doc_id"]] = (len(units), form, *sizes, sha(output), sha(text))
    got = {r[0]: tuple(r[1:]) for r in queries.middle_tasks(spark, folder).collect()}
    assert got == want and {v[1] for v in want.values()} == {"plain", "spm", "psm"}


def test_every_rank_of_a_long_text_is_found(monkeypatch):
    monkeypatch.setattr(fill_in_middle, "BLOCK", 100)
    rng = random.Random(2)
    text = "".join(rng.choice(["abc", "Z", " ", "é", "1", "\n"]) for _ in range(3000))
    lanes, ends = fill_in_middle.TextLanes(text), [0, *(m.end() for m in re.finditer("[A-Za-z]+|[^A-Za-z]", text))]
    assert lanes.n_units == len(ends) - 1 and [lanes.end_of(i) for i in range(len(ends))] == ends


def test_filter_effects_equal_running_every_order(spark, folder):
    docs = rows_of(folder, "documents", spark)
    labels = {r["doc_id"]: r for r in rows_of(folder, "labels", spark)}
    first = {}
    for doc in docs:
        first[doc["text"] or ""] = min(doc["doc_id"], first.get(doc["text"] or "", 10**9))
    fails = {}
    for doc in docs:
        text = doc["text"] or ""
        words, capitals = WORD.findall(text), len(re.findall("[A-Z]", text))
        checks = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * capitals > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < doc["doc_id"]}
        fails[doc["doc_id"]] = {name for name, bad in checks.items() if bad}
    want = {}
    for part in {doc["lang"] or "" for doc in docs}:
        ids = [doc["doc_id"] for doc in docs if (doc["lang"] or "") == part]
        total = Counter()
        for order in permutations("ABCDE"):
            left = list(ids)
            for step, name in enumerate(order, 1):
                out = [i for i in left if name in fails[i]]
                repeated = sum(name in fails[i] for i in ids) - len(out)
                left = [i for i in left if name not in fails[i]]
                total[name] += len(out)
                good, toxic = (sum(labels.get(i, {}).get(label) == 1 for i in out) for label in ("quality", "toxic"))
                want[part, "".join(order), step] = [len(left), len(out), repeated, sum(fails[i] == {name} for i in ids), good, toxic]
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                want[part, "".join(order), step].append(total[name])
    got = {(r.part, r.filter_order, r.step): list(r[3:]) for r in queries.filter_effects(spark, folder).collect()}
    assert got == want and len(want) == 3 * 600


def test_shards_hold_every_record_once_in_a_repeatable_order(spark, folder):
    docs = {d["doc_id"]: (d["text"] or "").encode() for d in rows_of(folder, "documents", spark)}
    got = queries.shuffled_shards(spark, folder).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == {k: (len(t) + 8, zlib.crc32(t)) for k, t in docs.items()} and len(got) == len(docs)
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(24)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert {(r.doc_id, r.shard, r.slot) for r in got} == {(r.doc_id, r.shard, r.slot) for r in queries.shuffled_shards(spark, folder).collect()}


def test_shards_of_many_buckets_carry_all_columns(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.union(docs.where("doc_id < 500")).union(spark.createDataFrame([(None, None, None, None, None)] * 3, docs.schema))
    out = sharding.write_shards(docs, "doc_id", "text", 5, str(tmp_path / "out"), bucket_bytes=3000)
    rows = out.collect()
    assert Counter((r.doc_id, r.text, r.lang, r.key) for r in rows) == Counter((r.doc_id, r.text, r.lang, r.key) for r in docs.collect())
    assert len({(r.shard, r.slot) for r in rows}) == len(rows)
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and all(r.slot < sizes[r.shard] for r in rows)
    order = [r.doc_id or 0 for r in sorted(rows, key=lambda r: (r.shard, r.slot))]
    assert 0.4 < sum(a < b for a, b in zip(order, order[1:])) / len(order) < 0.6


def test_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (queries.middle_tasks, queries.filter_effects, queries.shuffled_shards):
        assert query(spark, str(tmp_path)).count() == 0
