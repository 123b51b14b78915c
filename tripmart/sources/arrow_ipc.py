"""Distributed scan of Arrow IPC (Feather v2) files.

A Python data source named ``arrow_ipc``.  Every file is split into ranges of
record batches; each range is one input partition, read by an executor with
memory-mapped random access to its batches and handed to Spark as Arrow record
batches, without per-row conversion.

Files written here carry the smallest and largest value of their whole-number
and date columns: for each file in the folder's file list, for each record
batch beside the batch.  A filter on such a column leaves out files when the
scan is planned, and batches when they are read.

    read_arrow_ipc(spark, path).where("id_data between 10 and 40")
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.ipc as ipc
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, EqualTo, Filter, GreaterThan, GreaterThanOrEqual, In, InputPartition, LessThan,
    LessThanOrEqual,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.config import local_path


FILE_LIST = "_files.json"
# Python sources receive filters only in sessions that say so.
PUSHDOWN_KEY = "spark.sql.python.filterPushdown.enabled"
RANGES = b"ranges"
# Partitions of a scan, about. More would cost more time to start than to read.
MOST_PARTITIONS = 1000
# Batches that a partition has unless the caller says otherwise; with few, most time goes into starting Python.
BATCHES_PER_PARTITION = 64
EPOCH = dt.date(1970, 1, 1)

# Smallest and largest value per column, dates as days since 1970; a column of NULLs has None for both.
Ranges = dict[str, tuple[int | None, int | None]]


def value_ranges(batch: pa.RecordBatch) -> Ranges:
    """The ranges of the batch's whole-number and date columns."""
    ranges = {}
    for field, column in zip(batch.schema, batch.columns):
        if pa.types.is_date32(field.type):
            column = column.cast(pa.int32())
        elif not pa.types.is_integer(field.type):
            continue
        ends = pc.min_max(column).as_py()
        ranges[field.name] = ends["min"], ends["max"]
    return ranges


def merge_ranges(parts: Iterable[Ranges]) -> Ranges:
    merged: dict[str, list[int]] = {}
    for ranges in parts:
        for name, ends in ranges.items():
            merged.setdefault(name, []).extend(e for e in ends if e is not None)
    return {name: (min(ends, default=None), max(ends, default=None)) for name, ends in merged.items()}


def wanted_range(condition: Filter) -> tuple[str, int | None, int | None] | None:
    """``(column, lowest, highest)`` that ``condition`` can accept, None for an open end; None if it sets no range."""
    if not isinstance(condition, (EqualTo, GreaterThan, GreaterThanOrEqual, In, LessThan, LessThanOrEqual)):
        return None
    values = condition.value if isinstance(condition, In) else [condition.value]
    # A comparison with NULL accepts nothing, so a NULL in a list adds nothing.
    values = [(v - EPOCH).days if type(v) is dt.date else v for v in values if v is not None]
    if len(condition.attribute) > 1 or not values or any(type(v) is not int for v in values):
        return None
    low = None if isinstance(condition, (LessThan, LessThanOrEqual)) else min(values)
    high = None if isinstance(condition, (GreaterThan, GreaterThanOrEqual)) else max(values)
    return condition.attribute[0], low, high


def may_match(ranges: Ranges, wanted: Iterable[tuple[str, int | None, int | None]]) -> bool:
    """Whether rows with values in ``ranges`` can meet every wanted range; columns without a range can."""
    for name, low, high in wanted:
        if name in ranges:
            least, most = ranges[name]
            if least is None or (low is not None and most < low) or (high is not None and least > high):
                return False
    return True


@dataclass
class IpcFile:
    path: str
    batches: int
    ranges: Ranges


def list_ipc_files(path: str) -> list[IpcFile]:
    """Arrow IPC files of ``path`` (a file or a folder), in name order.

    A folder written by :func:`write_arrow_ipc` lists its files, and only the
    list is read; others there were left by failed attempts or earlier writes.
    Of files from elsewhere the footers are read.
    """
    root = local_path(path)
    if os.path.exists(listed := os.path.join(root, FILE_LIST)):
        with open(listed) as f:
            return [IpcFile(os.path.join(root, x["file"]), x["batches"], x["ranges"]) for x in json.load(f)]
    names = [root]
    if not os.path.isfile(root):
        found = [n for n in os.listdir(root) if n.endswith((".arrow", ".feather", ".ipc"))]
        names = [os.path.join(root, n) for n in sorted(found) if not n.startswith((".", "_"))]
    files = []
    for name in names:
        with pa.memory_map(name) as source:
            files.append(IpcFile(name, ipc.open_file(source).num_record_batches, {}))
    return files


@dataclass
class BatchRange(InputPartition):
    file: str
    first: int
    stop: int


class ArrowIpcReader(DataSourceReader):
    def __init__(self, files: list[IpcFile], per_partition: int, columns: list[str] | None = None):
        self.files = files
        self.columns = columns
        self.per_partition = per_partition
        self.wanted: list[tuple[str, int | None, int | None]] = []

    def pushFilters(self, filters):
        """Remember the ranges that filters ask for; Spark still applies every filter to the rows."""
        self.wanted = [wanted for f in filters if (wanted := wanted_range(f))]
        return filters

    def partitions(self):
        """Ranges of ``per_partition`` batches, or of more if a large table would fall into too many."""
        files = [f for f in self.files if may_match(f.ranges, self.wanted)]
        size = max(self.per_partition, -(-sum(f.batches for f in files) // MOST_PARTITIONS))
        return [
            BatchRange(f.path, first, min(f.batches, first + size)) for f in files for first in range(0, f.batches, size)
        ]

    def read(self, partition: BatchRange | None):
        if partition is None:  # no file has a batch
            return
        with pa.memory_map(partition.file) as src:
            reader = ipc.open_file(src)
            for i in range(partition.first, partition.stop):
                # This maps the batch; its columns are read from disk only when Spark takes them.
                batch, metadata = reader.get_batch_with_custom_metadata(i)
                ranges = json.loads(metadata[RANGES]) if metadata and RANGES in metadata else {}
                if may_match(ranges, self.wanted):
                    yield batch if self.columns is None else batch.select(self.columns)


class ArrowIpcDataSource(DataSource):
    """Reads a folder of Arrow IPC files split by record-batch ranges."""

    @classmethod
    def name(cls) -> str:
        return "arrow_ipc"

    def _files(self) -> list[IpcFile]:
        files = list_ipc_files(self.options["path"])
        if not files:
            raise FileNotFoundError(f"no Arrow IPC files under {self.options['path']}")
        return files

    def schema(self):
        with pa.memory_map(self._files()[0].path) as src:
            stored = from_arrow_schema(ipc.open_file(src).schema)
        columns = json.loads(self.options.get("columns", "null"))
        return stored if columns is None else StructType([stored[name] for name in columns])

    def reader(self, schema):
        return ArrowIpcReader(self._files(), int(self.options.get("batchesPerPartition", str(BATCHES_PER_PARTITION))), schema.names)


def read_arrow_ipc(spark, path: str, batches_per_partition: int = BATCHES_PER_PARTITION, columns: list[str] | None = None):
    """Reads Arrow IPC files under ``path`` as a DataFrame, in parallel.

    Spark doesn't tell Python sources which columns a query uses.  Name them in
    ``columns``, and the others aren't read from disk.

    This registers the source and lets the session hand filters to Python sources.
    """
    spark.dataSource.register(ArrowIpcDataSource)
    spark.conf.set(PUSHDOWN_KEY, "true")
    reader = spark.read.format("arrow_ipc").option("batchesPerPartition", str(batches_per_partition))
    if columns is not None:
        reader = reader.option("columns", json.dumps(columns))
    return reader.load(path)


def write_arrow_ipc(df, path: str, rows_per_batch: int = 1024) -> int:
    """Writes each partition of ``df`` as one Arrow IPC file under ``path``; returns the row count.

    The executors write the files, so ``path`` must be a folder that all share.
    The files of the attempts that succeeded are listed last, in one step: a
    second write replaces the first, and a failed one changes nothing.
    """
    target = path.rstrip("/")

    def write(batches):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        name = os.path.join(local_path(target), f"part-{pid:05d}-{uuid.uuid4().hex[:8]}.arrow")
        os.makedirs(os.path.dirname(name), exist_ok=True)
        rows = count = 0
        writer, total = None, {}
        for batch in batches:
            if writer is None:
                writer = ipc.new_file(name, batch.schema)
            for start in range(0, batch.num_rows, rows_per_batch):
                piece = batch.slice(start, rows_per_batch)
                ranges = value_ranges(piece)
                writer.write_batch(piece, custom_metadata={RANGES: json.dumps(ranges)})
                total = merge_ranges([total, ranges])
                rows += piece.num_rows
                count += 1
        if writer is not None:
            writer.close()
            entry = {"file": os.path.basename(name), "batches": count, "ranges": total}
            yield pa.RecordBatch.from_pydict({"entry": [json.dumps(entry)], "rows": [rows]})

    # One row per partition.
    written = df.mapInArrow(write, "entry string, rows long").collect()
    root = local_path(target)
    os.makedirs(root, exist_ok=True)
    files = sorted((json.loads(r.entry) for r in written), key=lambda entry: entry["file"])
    if not files:  # a table without rows keeps its columns in a file without batches
        files = [{"file": f"part-none-{uuid.uuid4().hex[:8]}.arrow", "batches": 0, "ranges": {}}]
        ipc.new_file(os.path.join(root, files[0]["file"]), to_arrow_schema(df.schema)).close()
    draft = os.path.join(root, f".{uuid.uuid4().hex}.json")
    with open(draft, "w") as f:
        json.dump(files, f)
    os.replace(draft, os.path.join(root, FILE_LIST))
    return sum(r.rows for r in written)
