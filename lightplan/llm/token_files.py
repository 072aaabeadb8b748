"""Token files: independent Zstandard frames, a seek table at the end, and a checksum per frame.

A file holds documents in ascending key order. Each frame stands for a few
hundred kB of them and can be read alone::

    frame     count (u32), keys (i64 each), token counts (u32 each), token ids (u32 each)
    ...
    directory first key of each frame (i64 each), a frame of its own
    seek table skippable frame of the public Zstandard seekable format: per frame its
              compressed size, plain size and the low half of the XXH64 of its plain bytes

Any Zstandard tool can unpack the file; a reader that wants one document reads
the table, the directory and that document's frame only.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lightplan.llm.cluster import create_file, new_folder, open_file, ship_code, slices, stored, task_count
from lightplan.llm.pieces import TextCodes, many_objects

# Numbers of the seekable format.
SKIPPABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
WITH_CHECKSUMS = 1 << 7
# Plain bytes after which a frame is closed.
FRAME_BYTES = 256 << 10


class TokenWriter:
    """Writes documents, given in ascending key order, to one open file."""

    def __init__(self, stream):
        self.stream = stream
        self.packer = zstandard.ZstdCompressor(level=3)
        self.table: list[tuple[int, int, int]] = []
        self.first_keys: list[int] = []
        self.keys: list[int] = []
        self.ids: list[bytes] = []
        self.waiting = 0

    def add(self, key: int, ids: bytes) -> None:
        """``ids``: little-endian unsigned 32-bit integers."""
        self.keys.append(key)
        self.ids.append(ids)
        self.waiting += len(ids) + 12
        if self.waiting >= FRAME_BYTES:
            self.close_frame()

    def write(self, plain: bytes) -> None:
        packed = self.packer.compress(plain)
        self.stream.write(packed)
        self.table.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))

    def close_frame(self) -> None:
        if self.keys:
            self.first_keys.append(self.keys[0])
            counts = np.array([len(x) // 4 for x in self.ids], "<u4")
            self.write(b"".join([struct.pack("<I", len(self.keys)), np.array(self.keys, "<i8").tobytes(), counts.tobytes(), *self.ids]))
            self.keys, self.ids, self.waiting = [], [], 0

    def close(self) -> None:
        self.close_frame()
        self.write(np.array(self.first_keys, "<i8").tobytes())
        rows = b"".join(struct.pack("<III", *row) for row in self.table)
        self.stream.write(struct.pack("<II", SKIPPABLE, len(rows) + 9) + rows + struct.pack("<IBI", len(self.table), WITH_CHECKSUMS, SEEKABLE))
        self.stream.close()


class TokenReader:
    """Reads whole token files or single documents; a damaged frame raises ``ValueError``."""

    def __init__(self, file):
        self.file = file
        self.file.seek(file.size() - 9)
        n, _, magic = struct.unpack("<IBI", self.file.read(9))
        if magic != SEEKABLE:
            raise ValueError("no seek table at the end of the file")
        self.file.seek(file.size() - 9 - 12 * n)
        self.table = [struct.unpack("<III", self.file.read(12)) for _ in range(n)]
        self.at = np.cumsum([0, *(row[0] for row in self.table)]).tolist()
        self.first_keys = np.frombuffer(self.frame(n - 1), "<i8")

    def frame(self, k: int) -> bytes:
        packed, size, check = self.table[k]
        self.file.seek(self.at[k])
        plain = zstandard.ZstdDecompressor().decompress(self.file.read(packed), max_output_size=size)
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != check:
            raise ValueError(f"frame {k} is damaged")
        return plain

    def documents(self, k: int) -> Iterator[tuple[int, memoryview]]:
        """Keys and token ids (as bytes) of one frame."""
        plain = self.frame(k)
        (n,) = struct.unpack_from("<I", plain)
        keys = np.frombuffer(plain, "<i8", n, 4).tolist()
        ends = 4 + 12 * n + 4 * np.cumsum(np.frombuffer(plain, "<u4", n, 4 + 8 * n).astype(np.int64))
        view, start = memoryview(plain), 4 + 12 * n
        for key, end in zip(keys, ends.tolist()):
            yield key, view[start:end]
            start = end

    def __iter__(self) -> Iterator[tuple[int, memoryview]]:
        for k in range(len(self.first_keys)):
            yield from self.documents(k)

    def find(self, key: int) -> np.ndarray | None:
        """Token ids of one document, from its frame alone; None when the file lacks it."""
        k = int(np.searchsorted(self.first_keys, key, "right")) - 1
        if k >= 0:
            for found, ids in self.documents(k):
                if found == key:
                    return np.frombuffer(ids, "<u4")
        return None


@lru_cache(maxsize=2)
def text_codes(path: str) -> Callable[[str], bytes]:
    """The library's token ids of a text as 32-bit integers, with the ids of recurring pieces remembered."""
    with open_file(path) as f:
        tokenizer = Tokenizer.from_buffer(f.read())
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    merge = tokenizer.model.tokenize

    def ids(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def piece_ids(piece: str) -> bytes:
        # Byte-level vocabularies write printable ASCII as it is, but for the space.
        if piece.isascii() and piece.isprintable():
            return b"".join([token.id.to_bytes(4, "little") for token in merge(piece.replace(" ", "Ġ"))])
        return ids(piece)

    codes = TextCodes(piece_ids)
    return lambda text: ids(text) if any(s in text for s in special) else codes(text)


def write_token_files(docs: DataFrame, key: str, text: str, vocab_path: str, end_id: int, folder: str) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id``, and write them in ascending key order to files below ``folder``.

    Returns the list of files in order: ``shard``, ``path``, ``n_docs``,
    ``n_tokens``. A null or empty text is written as its end id alone; rows
    that share a key stand next to each other; rows without a key are not
    written, as they have no place in the order. No rows give no files.
    """
    spark = docs.sparkSession
    ship_code(spark)

    def run(batches):
        encode, end, out, n_docs, n_tokens, first = text_codes(vocab_path), struct.pack("<I", end_id), None, 0, 0, None
        for batch in batches:
            for part in slices(batch, 1):
                if out is None:
                    path, stream = create_file(folder, "tokens", ".zst")
                    out, first = TokenWriter(stream), part.column(0)[0].as_py()
                with many_objects():
                    for k, t in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                        ids = encode(t or "") + end
                        out.add(k, ids)
                        n_tokens += len(ids) // 4
                n_docs += part.num_rows
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"first_key": [first], "path": [path], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = rows.repartitionByRange(tasks, "key").sortWithinPartitions("key").mapInArrow(run, "first_key long, path string, n_docs long, n_tokens long")
    # One row per file: few enough for one ordered pass.
    return stored(files, "token-files").select((F.row_number().over(Window.orderBy("first_key")) - 1).alias("shard"), "path", "n_docs", "n_tokens")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the files: key ``key``, ``start`` (tokens of all documents before it) and ``token_ids`` as bytes."""
    ship_code(files.sparkSession)

    def run(batches):
        for batch in batches:
            for path, at in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with open_file(path) as f:
                    reader = TokenReader(f)
                    for k in range(len(reader.first_keys)):
                        keys, ids = zip(*reader.documents(k))
                        starts = at + np.cumsum([0, *(len(x) // 4 for x in ids)])
                        at = int(starts[-1])
                        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(starts[:-1]), pa.array([bytes(x) for x in ids], pa.binary())], ["key", "start", "token_ids"])

    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = files.select("path", before.alias("start"))
    return placed.repartition(task_count(files.sparkSession)).mapInArrow(run, "key long, start long, token_ids binary")
