"""Byte-pair encoding without a merge loop, and decoding.

A sequence of tokens is what merging in rank order gives exactly when every two
neighbours are: merging the bytes of just those two gives back the same two.
So a piece is encoded from left to right with the longest vocabulary entry
that fits its left neighbour, stepping back when none does. Whether two
tokens can stand side by side is worked out once per pair and remembered,
and positions that led nowhere are not tried again, so the time grows with
the length of the piece.

Bytes are handled as Latin-1 characters, one per byte, which lets a trie over
strings find the matches.
"""

from __future__ import annotations

import base64
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lightplan.llm.cluster import open_file, ship_code, slices, tidy
from lightplan.llm.pieces import TextCodes, many_objects

# Pairs of tokens remembered at a time, about 40 MB.
KEPT_PAIRS = 200_000
# Pieces in a generation of a store, about 40 MB.
KEPT_PIECES = 200_000
# Above every rank.
NEVER = 1 << 60


def read_ranks(path: str) -> list[tuple[bytes, int]]:
    with open_file(path) as f:
        rows = [line.split() for line in f.read().splitlines() if line]
    return [(base64.b64decode(a), int(b)) for a, b in rows]


class Remembered(dict):
    """What ``work_out`` returns for a key, remembered until there are more than ``kept``."""

    def __init__(self, work_out: Callable[..., object], kept: int):
        super().__init__()
        self.work_out, self.kept = work_out, kept

    def __missing__(self, key):
        if len(self) >= self.kept:
            self.clear()
        value = self[key] = self.work_out(key)
        return value


class BytePairs:
    """A vocabulary of byte strings with ranks, read from a file of base64 entries and ranks."""

    def __init__(self, path: str):
        self.ranks = {entry.decode("latin-1"): rank for entry, rank in read_ranks(path)}
        self.codes = {entry: rank.to_bytes(4, "little") for entry, rank in self.ranks.items()}
        self.trie = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for entry, rank in self.ranks.items():
            self.trie.add_word(entry, rank)
        self.longest = max(map(len, self.ranks))
        self.fits = Remembered(self.side_by_side, KEPT_PAIRS)
        # These have at most a key for every string that an entry starts with.
        self.halves = Remembered(lambda token: self.merge(token, 2), NEVER)
        self.starts = Remembered(lambda token: self.edge(token, 0), NEVER)
        self.ends = Remembered(lambda token: self.edge(token, -1), NEVER)
        self.shorter = Remembered(self.longest_entry, NEVER)
        self.text_codes = TextCodes(self.encode_piece, KEPT_PIECES)

    def merge(self, s: str, until: int = 1) -> list[str]:
        """Merge by rank, lowest first, until so many parts are left or nothing merges; for short strings."""
        parts = list(s)
        while len(parts) > until:
            rank, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The parts that stand at one end of a token while it is merged, each with the rank that ends it."""
        out, until = [(token, NEVER)], NEVER
        while len(token) > 1:
            until, token = self.ranks[token], self.halves[token][side]
            out.append((token, until))
        return out

    def side_by_side(self, pair: tuple[str, str]) -> bool:
        """Whether no merge crosses the border of two tokens: one would need a lower rank than those that end its parts.

        Of equal merges the left one comes first.
        """
        rank, ends, starts = self.ranks.get, self.ends[pair[0]], self.starts[pair[1]]
        return not any((r := rank(x + y, NEVER)) < x_until and r <= y_until and r != NEVER for x, x_until in ends for y, y_until in starts)

    def longest_entry(self, s: str) -> str:
        """The longest entry that ``s`` starts with, apart from ``s``; empty when there is none."""
        s = s[:-1]
        while s and s not in self.ranks:
            s = s[:-1]
        return s

    def tokens(self, s: str) -> list[str]:
        """The tokens of one piece of Latin-1 text."""
        ranks, prefix, longest, shorter, fits = self.ranks, self.trie.longest_prefix, self.longest, self.shorter, self.fits
        if s in ranks:
            return [s]
        end, at, path, last = len(s), 0, [], ""
        dead: set[int] = set()  # positions from which no way leads to the end
        token = None
        while at < end:
            if token is None:
                token = s[at : at + prefix(s[at : at + longest])]
                if token not in ranks:
                    token = shorter[token]
            while token and (last and not fits[last, token] or dead and at + len(token) in dead):
                token = shorter[token]
            if token:
                path.append(token)
                at += len(token)
                last, token = token, None
            else:
                dead.add(at)
                token = path.pop()
                at -= len(token)
                last = path[-1] if path else ""
                token = shorter[token]
        return path

    def encode_piece(self, piece: str) -> bytes:
        """Token ids of one piece, as little-endian 32-bit integers."""
        return b"".join(map(self.codes.__getitem__, self.tokens(piece.encode("utf-8").decode("latin-1"))))

    def encode(self, text: str) -> bytes:
        return self.text_codes(text)


def id_bytes(lists: pa.ListArray, entries: pa.LargeBinaryArray) -> pa.Array:
    """The bytes that each list of ids stands for; ``entries`` holds those of every id."""
    ends = np.cumsum([0, *pc.list_value_length(lists).fill_null(0).to_pylist()])
    tokens = entries.take(lists.flatten())
    starts = np.frombuffer(tokens.buffers()[1], np.int64)[: len(tokens) + 1] if len(tokens) else np.zeros(1, np.int64)
    data = [None, pa.py_buffer(starts[ends].tobytes()), tokens.buffers()[2] or pa.py_buffer(b"")]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), data).cast(pa.binary())


def entries_by_id(vocab_path: str) -> pa.Array:
    ranks = {rank: entry for entry, rank in read_ranks(vocab_path)}
    return pa.array([ranks.get(i, b"") for i in range(max(ranks) + 1)], pa.large_binary())


def encode_texts(docs: DataFrame, key: str, text: str, vocab_path: str, decoded: bool = False) -> DataFrame:
    """Token ids of whole texts: ``key`` and ``token_ids``, one row per input row.

    With ``decoded`` also the bytes that the ids stand for, worked out in the same
    pass. A null or empty text has an empty list. Repeated rows stay repeated.
    Other columns, whatever their names, are not carried.
    """
    ship_code(docs.sparkSession)

    def run(batches):
        # Loaded anew by each task: idle workers would keep it beside those of later stages.
        vocab = BytePairs(vocab_path)
        entries = entries_by_id(vocab_path) if decoded else None
        for part in (part for batch in batches for part in slices(batch, 1)):
            with many_objects():
                codes = [vocab.encode(t or "") for t in part.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, codes)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(codes), "<i4")))
            columns = [part.column(0), ids] + ([id_bytes(ids, entries)] if decoded else [])
            yield pa.RecordBatch.from_arrays(columns, ["key", "token_ids", "decoded"][: len(columns)])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, token_ids array<int>" + (", decoded binary" if decoded else "")
    out = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(tidy(run), schema)
    return out.withColumnRenamed("key", key)


def decode_ids(encoded: DataFrame, vocab_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for; a null list gives no bytes."""
    ship_code(encoded.sparkSession)

    def run(batches):
        entries = entries_by_id(vocab_path)
        for part in (part for batch in batches for part in slices(batch, batch.schema.get_field_index("token_ids"))):
            ids = part.column(part.schema.get_field_index("token_ids"))
            yield pa.RecordBatch.from_arrays([*part.columns, id_bytes(ids, entries)], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(tidy(run), f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in encoded.schema)}, decoded binary")
