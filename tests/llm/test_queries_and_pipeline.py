"""The queries' digests and the corpus pipeline on small made-up tables with odd rows."""

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from lightplan.llm import queries
from lightplan.llm.pieces import SPLIT

DOCS = "doc_id long, text string, lang string, source string, n_chars int, key string, component_id long"


def vocab(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(21)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(900)]
    prose = lambda n=120: " ".join(rng.choice(words) for _ in range(n)) + "."
    junk = lambda: " ".join(rng.choice(words).upper() + "!!" for _ in range(60))
    good, item = [prose() for _ in range(60)], prose(25)
    texts = good + [junk() for _ in range(60)] + good[:3] + [good[3] + " more"] + [prose() + " " + item + " " + prose()] + [None, "", "a\xa0 \xa0b"]
    rows = [(i, t, "en", "web", None, "k", 0) for i, t in enumerate(texts)]
    return rows + [rows[5]], item


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    save = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    save(docs[0], DOCS, "documents")
    save([(i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int", "labels")
    save([(1, docs[1]), (2, None)], "item_id long, text string", "benchmark")
    return folder


def test_pipeline_keeps_good_text_once_and_drops_leaks(spark, docs, folder):
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    kept = {i for i in rows if i < 125}
    # Junk goes, as do copies, a near copy and the document that holds the benchmark item.
    assert kept == set(range(60))
    path = vocab("byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    for i, row in rows.items():
        text = docs[0][i][1] or ""
        assert row.token_ids == library.encode_ordinary(text) and row.n_tokens == len(row.token_ids)
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_stages_return_the_columns_of_documents(spark, folder):
    table = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, table, folder).schema == table.schema
        assert stage(spark, table.limit(0), folder).count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, table.limit(0), folder).count() == 0


def test_token_digests(spark, docs, folder):
    path = vocab("byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    for r in queries.byte_pair_round_trip(spark, folder).collect():
        text = docs[0][r.doc_id][1] or ""
        ids, sha = library.encode_ordinary(text), lambda b: hashlib.sha256(b).hexdigest()
        assert tuple(r[1:]) == (len(ids), sha(",".join(map(str, ids)).encode()), sha(text.encode()))


def test_written_tokens_and_sizes(spark, docs, folder):
    library, start = Tokenizer.from_file(vocab("byte_bpe_50k.json")), 0
    for r in sorted(queries.written_tokens(spark, folder).collect()):
        ids = library.encode(docs[0][r.doc_id][1] or "", add_special_tokens=False).ids + [2]
        assert tuple(r[1:]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_quality_scores_hold_out_a_quarter_and_score_all(spark, docs, folder):
    rows = queries.quality_scores(spark, folder).collect()
    assert len(rows) == len(docs[0]) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 120]
    assert {r.doc_id for r in held} == {i for i in range(120) if zlib.crc32(str(i).encode()) % 4 == 2}
    assert np.mean([r.predicted == (r.doc_id < 60) for r in held]) > 0.9
