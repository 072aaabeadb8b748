"""WARC archives packed with a shared Zstandard dictionary.

Records of one archive resemble each other, so a dictionary built from a
sample of them halves what each takes when it is packed alone. The
dictionary comes first in the file, in a skippable frame, as the public WARC
Zstandard convention lays down; each record then is one frame and can be
read by its offset. A payload that was archived before is written as a
``revisit`` record, which names the record that holds it.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lightplan.llm.cluster import create_file, new_folder, open_file, ship_code, slices, stored, task_count

# The skippable frame that holds an archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
# The dictionary is built from the records of an archive's first part, up to so many bytes.
SAMPLE_BYTES = 4 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:{}>"


def record(date: str, page_id: int, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None) -> bytes:
    """One WARC record of a page archived at ``date``; a revisit has no block, a response has the payload as it is."""
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", RECORD_ID.format(page_id)), ("WARC-Date", date)]
    if url:
        fields.append(("WARC-Target-URI", " ".join(url.split())))
    fields += [("WARC-Payload-Digest", f"sha1:{digest}"), ("WARC-Payload-Length", size)]
    if refers_to is not None:
        fields += [("WARC-Profile", REVISIT), ("WARC-Refers-To", RECORD_ID.format(refers_to))]
        payload = b""
    fields.append(("Content-Length", len(payload)))
    head = "".join(f"{k}: {v}\r\n" for k, v in fields)
    return f"WARC/1.1\r\n{head}\r\n".encode() + payload + b"\r\n\r\n"


def parse(plain: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and block of a record."""
    head, _, rest = plain.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])]


def build_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary of the records, or of their plain bytes when there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=3).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def read_archive(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of one archive, in order."""
    magic, size = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with its dictionary")
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(file.read(size))))
    rest = file.read(1 << 20)
    while rest:
        one = unpacker.decompressobj()
        plain = [one.decompress(rest)]
        while not one.eof:
            if not (more := file.read(1 << 20)):
                raise ValueError("the archive ends within a record")
            plain.append(one.decompress(more))
        rest = one.unused_data or file.read(1 << 20)
        yield parse(b"".join(plain))


def mark_revisits(pages: DataFrame, key: str, payload: str, least_bytes: int) -> DataFrame:
    """Add ``digest`` (SHA-1 of the payload), ``size`` and ``refers_to``.

    Of rows with equal payloads of at least ``least_bytes``, all but the one
    with the largest key refer to that one. A null payload counts as empty.
    """
    size, digest = F.octet_length(payload), F.sha1(payload)
    rows = pages.withColumn(payload, F.coalesce(payload, F.lit(""))).withColumns({"size": size.cast("long"), "digest": digest})
    latest = rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max(key).alias("latest"), F.count("*").alias("n")).where("n > 1").drop("n")
    found = rows.join(latest, "digest", "left")
    return found.withColumn("refers_to", F.when((F.col("size") >= least_bytes) & (F.col(key) != F.col("latest")), F.col("latest"))).drop("latest")


def write_archives(pages: DataFrame, key: str, url: str, payload: str, least_bytes: int, folder: str) -> DataFrame:
    """Write a record per page to archives below ``folder``; returns their ``path`` and ``n_records``.

    A null payload is archived as an empty one, a null address is left out of
    the record. Repeated rows are archived each. No rows give no archives.
    """
    ship_code(pages.sparkSession)

    def run(batches):
        out, packer, n = None, None, 0
        date = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
        for batch in batches:
            for part in slices(batch, 2):
                records = [record(date, *row) for row in zip(*(c.to_pylist() for c in part.columns))]
                if out is None:
                    path, out = create_file(folder, "pages", ".warc.zst")
                    samples, total = [], 0
                    for r in records:
                        samples.append(r[: DICTIONARY_BYTES])
                        total += len(samples[-1])
                        if total >= SAMPLE_BYTES:
                            break
                    words = build_dictionary(samples)
                    packed = zstandard.ZstdCompressor().compress(words)
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed)
                    packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(words))
                for r in records:
                    out.write(packer.compress(r))
                n += len(records)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n]})

    named = pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).alias("url"), F.col(payload).alias("payload"))
    rows = mark_revisits(named, "page_id", "payload", least_bytes)
    rows = rows.select("page_id", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).cast("binary").alias("payload"), "size", "digest", "refers_to")
    return stored(rows.mapInArrow(run, "path string, n_records long"), "archives")


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives: its page, address, type, reference, and digest and size of the full payload.

    Without ``payloads``, that column is null: payloads are checked and left behind.
    A response's digest is taken anew from its payload, and a difference from
    the recorded one raises ``ValueError``.
    """
    ship_code(files.sparkSession)

    def run(batches):
        from hashlib import sha1

        number = lambda x: int(x.removeprefix("<urn:page:").removesuffix(">")) if x else None
        names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, waiting = [], 0
                with open_file(path) as f:
                    for fields, block in read_archive(f):
                        digest, size, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["WARC-Payload-Length"]), fields["WARC-Type"]
                        if kind == "response" and (sha1(block).hexdigest(), len(block)) != (digest, size):
                            raise ValueError(f"{fields['WARC-Record-ID']} in {path} is damaged")
                        rows.append((number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind, number(fields.get("WARC-Refers-To")), digest, size, block if payloads and kind == "response" else None))
                        waiting += len(block)
                        if waiting > 8 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                            rows, waiting = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    schema = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
    return files.select("path").repartition(task_count(files.sparkSession)).mapInArrow(run, schema)
