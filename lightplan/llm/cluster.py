"""What the operators need of a cluster: their code on the workers, shared folders and files written by tasks."""

from __future__ import annotations

import ctypes
import gc
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import wraps
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from lightplan.session import ensure_checkpoint_dir

# Most bytes of text, or numbers of a list, that a task works on at a time.
SLICE_SIZE = 2 << 20

# Most bytes that Spark hands to a Python worker at a time.
BATCH_BYTES = 4 << 20

_shipped: set[str] = set()
_written: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Send this package to the session's Python workers once, as ``--py-files`` would.

    The session's Arrow batches are held to ``BATCH_BYTES``: several of them are in
    memory at a time on both sides of every worker, and texts can be long.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    top = Path(__file__).resolve().parents[1]
    target = Path(tempfile.mkdtemp(prefix="code-")) / f"{top.name}.zip"
    with zipfile.ZipFile(target, "w") as z:
        for p in sorted(top.rglob("*.py")):
            z.write(p, p.relative_to(top.parent))
    spark.sparkContext.addPyFile(str(target))
    _shipped.add(app)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own below the cluster's shared checkpoint folder; nothing is there yet."""
    base = ensure_checkpoint_dir(spark, str(Path(tempfile.gettempdir()) / "checkpoints"))
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: later steps start from files that outlive executors."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    _written.add(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs now; it does so once their plans are garbage."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def drop_stored(df: DataFrame) -> None:
    """Delete the files of a table that ``stored`` wrote in this run and that nothing reads any more."""
    for path in {f.rpartition("/")[0] for f in df.inputFiles()} & _written:
        place = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(df.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(place, True)


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``run``, giving its memory back to the system at the end: idle workers live on beside those of the next stage."""

    @wraps(run)
    def whole(batches):
        yield from run(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)

    return whole


def create_file(folder: str, stem: str, ending: str):
    """Open a new file for writing from a task: its path and stream.

    Every attempt of a task gets its own name, so a repeated or speculative
    task never touches a finished file; only the names that successful tasks
    return are read later.
    """
    fs, base = pafs.FileSystem.from_uri(folder)
    fs.create_dir(base, recursive=True)
    name = f"{stem}-{uuid.uuid4().hex}{ending}"
    return f"{folder}/{name}", fs.open_output_stream(f"{base}/{name}", compression=None)


def open_file(path: str):
    """A seekable input file of any store that Arrow reaches."""
    fs, name = pafs.FileSystem.from_uri(path)
    return fs.open_input_file(name)


def task_count(spark: SparkSession) -> int:
    """How many tasks to deal small rows of heavy work over, such as one row per file."""
    return max(spark.sparkContext.defaultParallelism * 3, int(spark.conf.get("spark.sql.shuffle.partitions")))


def slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that ``column``, of texts or of lists of numbers, has a bounded size in each part; one long value is a part by itself."""
    values = batch.column(column)
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    sizes = length(values).fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // SLICE_SIZE
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
