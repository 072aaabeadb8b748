"""Counting tokens of a lower-casing vocabulary with word ends.

Most words of a text are entries of the vocabulary. Which of these encode to a
single token is proved once per worker by encoding every entry; such words
are counted by a lookup, and only the rest go through the merges.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lightplan.llm.cluster import open_file, ship_code, slices
from lightplan.llm.pieces import PieceStore, many_objects


class TokenCounter:
    """Token counts as the tokenizers library gives them, special strings in a text included.

    The vocabulary drops white space before it merges, and no rule of it
    reaches over a space, so the count of a text is the sum over its
    space-separated words.
    """

    def __init__(self, path: str):
        with open_file(path) as f:
            self.tokenizer = Tokenizer.from_buffer(f.read())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.counts = PieceStore(self.merge)
        words = [entry.removesuffix("</w>") for entry in self.tokenizer.get_vocab() if entry.endswith("</w>")]
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            if len(found) == 1:
                self.counts[word] = 1

    def merge(self, word: str) -> int:
        # Sentence starts and closing marks do not change the merges of the word between them.
        if word[-1:] in (".", ",") and word[:-1].lower().isalpha():
            return self.counts[word[:-1]] + 1
        if not word.islower() and word.isalpha() and word.isascii():
            return self.counts[word.lower()]
        return len(self.tokenizer.encode(word, add_special_tokens=False)) if word else 0

    def __call__(self, text: str) -> int:
        return sum(map(self.counts.__getitem__, text.split(" ")))


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """The counter of a worker process, loaded once."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, key: str, text: str, vocab_path: str, limit: int) -> DataFrame:
    """Size of every whole text: ``key``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    A null or empty text has no bytes and no tokens. Repeated rows stay
    repeated. Other columns are not carried.
    """
    ship_code(docs.sparkSession)

    def run(batches):
        count = counter(vocab_path)
        for batch in batches:
            for part in slices(batch, 1):
                with many_objects():
                    n = [count(t or "") for t in part.column(1).to_pylist()]
                sizes = pc.binary_length(part.column(1)).fill_null(0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), sizes, pa.array(n, pa.int64())], ["key", "n_bytes", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    counted = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, f"key {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
