"""Tokens, archives, page text, leaks, quality and addresses on small made-up rows, odd ones included."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lightplan.llm import byte_pairs, decontaminate, html_text, quality, token_counts, token_files, url_filter, warc
from lightplan.llm.cluster import new_folder, open_file
from lightplan.llm.pieces import SPLIT

ODD = ["", None, " ", "   ", "a", "a   b\n\n c ", "don't STOP, 12345!", "éàü ß 日本語", "x" * 5000, "the " * 3000, "ab́ \x1c\t", "<|endoftext|> z", "same", "same"]
# Spaces beside other white space, as in web pages.
ODD += [" \xa0 \xa0", "a\xa0 \xa0b \xa0", "x \n \ny", "x\n  y \u3000 \u3000z", "\u2009 \u2009.\x1c \x1f \x85 q", "a \t b\t \tc"]


def vocab(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    letters = "abeé ABE   \n\t.,'s12!日ß\xa0\u3000"
    return ODD + ["".join(rng.choice(letters) for _ in range(rng.randint(0, 80))) for _ in range(300)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, n long").repartition(5)


def test_byte_pairs_equal_tiktoken_and_decode_to_the_text(docs, texts):
    path = vocab("byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    expected = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    coded = byte_pairs.encode_texts(docs, "doc_id", "text", path, decoded=True)
    for row in coded.union(byte_pairs.decode_ids(coded.drop("decoded"), path)).collect():
        text = texts[row.doc_id] or ""
        assert row.token_ids == expected.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_token_counts_equal_the_library(docs, texts):
    path = vocab("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(docs, "doc_id", "text", path, 20).collect():
        n = len(library.encode(texts[row.doc_id] or "", add_special_tokens=False))
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (n, len((texts[row.doc_id] or "").encode()), n > 20)


def test_token_files_round_trip_and_single_document(spark, docs, texts):
    path = vocab("byte_bpe_50k.json")
    library, start = Tokenizer.from_file(path), 0
    files = token_files.write_token_files(docs, "doc_id", "text", path, 2, new_folder(spark, "test"))
    for row in token_files.read_token_files(files).orderBy("key").collect():
        ids = library.encode(texts[row.key] or "", add_special_tokens=False).ids + [2]
        assert (np.frombuffer(row.token_ids, "<u4").tolist(), row.start) == (ids, start)
        start += len(ids)
    with open_file(files.first().path) as f:
        assert token_files.TokenReader(f).find(6).tolist() == library.encode(texts[6], add_special_tokens=False).ids + [2]
    assert token_files.read_token_files(token_files.write_token_files(docs.limit(0), "doc_id", "text", path, 2, new_folder(spark, "test"))).count() == 0


def test_archives_give_back_payloads_and_references(spark):
    long = "<p>" + "copy " * 400
    rows = [(1, "http://a/", long), (2, None, long), (3, "u\r\nv", long), (4, "b", None), (5, "c", ""), (6, "d", "short"), (7, "e", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, "page_id", "url", "html", 1000, new_folder(spark, "test"))).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {1: ("revisit", 3), 2: ("revisit", 3), **{k: ("response", None) for k in (3, 4, 5, 6, 7)}}
    for key, _, html in rows:
        payload = (html or "").encode()
        assert (found[key].payload_digest, found[key].payload_bytes) == (hashlib.sha1(payload).hexdigest(), len(payload))
    assert bytes(found[3].payload).decode() == long


def test_archive_records_have_the_mandatory_fields():
    fields, block = warc.parse(warc.record("2024-02-10T08:00:00Z", 1, "http://a/", b"abc", 3, "d", None))
    assert block == b"abc" and {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= set(fields)


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("<p>a<p>b<br>c", "a\n\nb\nc"),
        ("<ul><li>x<li>y<ol start=3><li>z</ol></ul>", "* x\n* y\n  3. z"),
        ("<table><tr><td>a<td>bb<tr><th>ccc<td>d</table>", "a    bb\nccc  d"),
        ("<title>t</title><script>s</script><b hidden>h</b><i style='display:none'>n</i>seen &amp; kept", "seen & kept"),
        ("<div>" * 3000 + "deep", "deep"),
        ("<font>" * 3000 + "<script>s</script><b hidden><b>h</b>h</b>seen<ul><li>x<li>y</ul>", "seen\n\n* x\n* y"),
        ("<font>" * 3000 + "<div>a</div>b<table><tr><td>c<td>d</table>", "a\nb\n\nc  d"),
        ("<head><title>T</title><font><p>text", "text"),
        ("<head><title>T</title><center>text", "text"),
        ("<head>\n<title>T</title>\n<style>s</style> text <b>more", "text more"),
    ],
)
def test_visible_text(html, text):
    assert html_text.page_text(html) == text


def test_leaks_within_the_edit_budget(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    item = " ".join(word() for _ in range(30))
    filler = " ".join(word() for _ in range(500))
    edited = item[:50] + "zz" + item[52:120] + item[123:]
    rows = [(1, filler + " " + item.upper() + "! " + filler), (2, filler + edited), (3, filler), (4, None), (5, item[:90]), (6, filler + item[:100] + filler)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, ""), (9, None), (10, "short")], "item_id long, text string")
    found = decontaminate.find_items(docs, "doc_id", "text", items, "item_id", "text").collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (2, 7)}
    assert decontaminate.find_items(docs, "doc_id", "text", items.limit(0), "item_id", "text").count() == 0


def test_short_items_are_found_as_whole_words(spark):
    docs = spark.createDataFrame([(1, "Well: “Who is  Zoé?” he said"), (2, "who is zoélle"), (3, "Zoé"), (4, "who zoé is")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "Who is Zoé?"), (6, "zoé"), (7, "?!")], "item_id long, text string")
    found = decontaminate.find_items(docs, "doc_id", "text", items, "item_id", "text").collect()
    assert {(r.doc_id, r.item_id, r.distance) for r in found} == {(1, 5, 0), (1, 6, 0), (3, 6, 0), (4, 6, 0)}


def test_quality_on_held_out_texts(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    good = lambda: " ".join(rng.choice(words) for _ in range(80)) + "."
    bad = lambda: " ".join(rng.choice(words).upper() + "!!" for _ in range(80))
    rows = [(i, good() if i % 2 else bad(), i % 2) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.fit_quality(docs, docs.where("doc_id < 400"), "doc_id", "text", "label")
    scored = quality.score_quality(docs.where("doc_id >= 400"), "doc_id", "text", model).collect()
    assert np.mean([(r.score >= 0.7) == bool(r.doc_id % 2) for r in scored]) > 0.97
    assert quality.fit_quality(docs, docs.limit(0), "doc_id", "text", "label").constant == 1.0
    few = quality.fit_quality(docs, docs.where("doc_id IN (0, 1, 2, 3, 4, 6, 8)"), "doc_id", "text", "label")
    scored = quality.score_quality(docs.where("doc_id >= 400"), "doc_id", "text", few).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.doc_id % 2) for r in scored]) > 0.9


def test_quality_of_long_texts_is_learned_from_their_later_parts_too(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    start = lambda: " ".join(rng.choice(words) for _ in range(1600))[:8000]
    rest = lambda good: " ".join(rng.choice(words) if good else rng.choice(words).upper() + "!!" for _ in range(3000))
    docs = spark.createDataFrame([(i, start() + rest(i % 2), i % 2) for i in range(160)], "doc_id long, text string, label int")
    model = quality.fit_quality(docs, docs.where("doc_id < 100"), "doc_id", "text", "label")
    scored = quality.score_quality(docs.where("doc_id >= 100"), "doc_id", "text", model).collect()
    assert np.mean([(r.score >= 0.7) == bool(r.doc_id % 2) for r in scored]) > 0.95


def test_address_rules_and_learned_verdicts(spark):
    urls = [None, "no scheme", "HTTP://WWW.Example.ORG/es/1?x", "https://a.example.org/en/12#t", "http://b.com/de", "http://b.com/de/5"]
    urls += [f"http://c.net/ads/{i}" for i in range(30)] + [f"http://c.net/news/{i}" for i in range(30)] + ["http://c.net/ads/new/77"]
    rules = {"org/": "allow", "example.org/es/": "block", "com/de/": "block", "c.net/news/": "allow", **{f"c.net/ads/{i}": "block" for i in (1, 2)}}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_addresses(pages, "page_id", "url", rules).collect()}
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == ("", "", None, "allow")
    assert (got[2].host, got[2].path, got[2].rule, got[2].verdict) == ("www.example.org", "/es/1", "example.org/es/", "block")
    assert [got[i].rule for i in (3, 4, 5)] == ["org/", None, "com/de/"]
    assert got[6].verdict == "block" and got[6].rule is None


def test_templates_of_deep_paths_and_of_many_sections(spark):
    # Ids at the second level, and the kind of page, which decides, at the fourth.
    pages = lambda kind, n: [f"http://d.net/user/{i}{i % 7}/x/{kind}/p{i}" for i in range(n)]
    urls = pages("spam", 40) + pages("talk", 40) + [f"http://d.net/user/new{i}/x/spam/q" for i in range(5)] + ["http://d.net/user/new/x/talk/q", "http://d.net"]
    # Sections of a large site are told apart, however small a share of it they are.
    urls += [f"http://e.net/s{i % 150}/{i}" for i in range(3000)]
    rules = {f"d.net/user/{i}{i % 7}/x/spam/": "block" for i in range(30)} | {f"d.net/user/{i}{i % 7}/x/talk/": "allow" for i in range(30)}
    rules |= {f"e.net/s7/{i}": "block" for i in range(7, 2700, 150)} | {"e.net/s1": "allow"}
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("template", F.lit("x"))
    got = {urls[r.page_id]: r for r in url_filter.judge_addresses(table, "page_id", "url", rules).collect()}
    assert len(got) == len(urls)
    free = {u: r.verdict for u, r in got.items() if r.rule is None}
    blocked = {u for u, verdict in free.items() if verdict == "block"}
    assert blocked == {u for u in free if "/spam/" in u or u.startswith("http://e.net/s7/")} and len(blocked) >= 17
    assert got["http://d.net/user/new0/x/spam/q"].template.startswith("/user/*/x/spam")
    assert url_filter.judge_addresses(table.limit(0), "page_id", "url", rules).count() == 0
    assert {r.verdict for r in url_filter.judge_addresses(table, "page_id", "url", {}).collect()} == {"allow"}
