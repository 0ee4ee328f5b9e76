"""Read and write worker folders containing JSON documents and line-delimited text.

Spark's file sources skip empty files and names starting with ``_`` or a dot, and write only part
files. Tasks in this module therefore list, read and write files directly through PyArrow
filesystems: local disk, HDFS, S3, Google Cloud Storage and Azure.
"""

import io
import re
import shutil
import uuid
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import cached_property, partial
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    make_valid_utf8,
    regexp_extract,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    when,
)

from tallymill.functions.text import empty_to_null, sanitize_path
from tallymill.sources.filesystem import Location, TemporaryFolder
from tallymill.sources.scratch import materialize

SPLIT_BYTES = 32 << 20

_BLOCK_BYTES = 4 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_HEAD_BYTES = 64 << 10
# Folders at this depth are distributed across tasks, which list them recursively.
_PARALLEL_LISTING_DEPTH = 2
_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|zst|lz4)$"
# Approximate ratio of uncompressed to compressed size for JSON files.
_COMPRESSION_RATIO = 20
# Temporary files, success markers and checksums created by Spark's writers.
_METADATA_PATH_PATTERN = re.compile(
    r"(?s)(?:\A|/)(?:_temporary/.*|_SUCCESS|\.[^/]*\.crc)\Z"
)

_ENTRY_SPARK_SCHEMA = "path string, size long, modified_us long, is_folder boolean"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size": pa.int64(),
        "modified_us": pa.int64(),
        "is_folder": pa.bool_(),
    }
)


def extract_worker_id(path: Column) -> Column:
    """Extract the parent name of ``raw``, ``processed`` or ``debug``, or else that of the file."""
    worker_folder = regexp_extract(path, r"([^/]+)/(?:raw|processed|debug)/", 1)
    return coalesce(
        empty_to_null(worker_folder), regexp_extract(path, r"([^/]+)/[^/]+\z", 1)
    )


class FileSource:
    """Reader for all files at or under ``source`` whose name matches the ``names`` glob."""

    def __init__(self, spark: SparkSession, source: str, names: str = "*"):
        location = Location(spark, source)
        if not location.exists():
            raise FileNotFoundError(f"there is nothing at {source}")
        self._spark, self._names = spark, names
        self._base, self._start = location.address(), ""
        if not location.is_folder():
            self._base, _, self._start = self._base.rpartition("/")

    @cached_property
    def files(self) -> DataFrame:
        """File listing with relative ``path``, ``worker_id``, ``size`` and ``modified_at``."""
        entries = self._spark.range(1, numPartitions=1).select(
            lit(self._start).alias("path")
        )
        entries = entries.mapInArrow(
            partial(_stat_paths, self._base, self._names), _ENTRY_SPARK_SCHEMA
        )
        for depth in range(_PARALLEL_LISTING_DEPTH + 1):
            if depth == _PARALLEL_LISTING_DEPTH:
                entries = entries.repartition(
                    self._spark.sparkContext.defaultParallelism, "path"
                )
            expand = partial(
                _expand_folders,
                self._base,
                self._names,
                depth == _PARALLEL_LISTING_DEPTH,
            )
            entries = entries.mapInArrow(expand, _ENTRY_SPARK_SCHEMA)
        return materialize(entries, "files").select(
            "path",
            extract_worker_id(col("path")).alias("worker_id"),
            "size",
            timestamp_micros("modified_us").cast("timestamp_ntz").alias("modified_at"),
        )

    def documents(self) -> DataFrame:
        """Read one row per file: ``path``, ``worker_id``, ``modified_at`` and text ``body``."""
        files = self._dealt(self.files, "path").drop("size")
        schema = f"{files.schema.toDDL()}, body binary"
        return files.mapInArrow(
            partial(_read_whole_files, self._base), schema
        ).withColumn("body", _decode_utf8("body"))

    def lines(self) -> DataFrame:
        """Read each ``line`` with its file's ``path``, for jobs that don't depend on line order."""
        return self._read(self._splits().withColumn("before", lit(0))).select(
            "path", "line"
        )

    def numbered_lines(self) -> DataFrame:
        """Read each ``line`` with its ``path``, 1-based ``line_no`` and ``worker_id``.

        Large files are read in parallel splits, after a first pass counts the lines in every
        split except the last. The lines themselves are neither materialized nor shuffled.
        """
        splits = self._splits()
        line_counts = self._dealt(splits, "path", "start").mapInArrow(
            partial(_count_lines, self._base), f"{splits.schema.toDDL()}, count long"
        )
        running_total = F.sum("count").over(Window.partitionBy("path").orderBy("start"))
        with_offsets = materialize(
            line_counts.withColumn("before", running_total - col("count")), "splits"
        )
        worker_id = extract_worker_id(col("path")).alias("worker_id")
        return self._read(with_offsets).select("path", "line_no", worker_id, "line")

    @cached_property
    def _tasks(self) -> int:
        """Task count: one per two splits of text, but at least one per MiB up to the core count."""
        ratio = when(
            col("path").rlike(_COMPRESSED_SUFFIX_PATTERN), _COMPRESSION_RATIO
        ).otherwise(1)
        estimated_bytes = (
            self.files.agg(F.sum(col("size") * ratio + _HEAD_BYTES)).first()[0] or 0
        )
        cores = self._spark.sparkContext.defaultParallelism
        return max(
            min(cores, 1 + (estimated_bytes >> 20)),
            estimated_bytes // (2 * SPLIT_BYTES),
        )

    def _dealt(self, work: DataFrame, *partition_cols: str) -> DataFrame:
        return work.repartition(self._tasks, *partition_cols)

    def _splits(self) -> DataFrame:
        """Return splits covering lines that begin in ``[start, stop)``; the last stop is null."""
        max_start = when(col("path").rlike(_COMPRESSED_SUFFIX_PATTERN), 0).otherwise(
            col("size") - 1
        )
        start = explode(sequence(lit(0), max_start, lit(SPLIT_BYTES)))
        stop = col("start") + SPLIT_BYTES
        splits = self.files.where(col("size") > 0).withColumn("start", start)
        return splits.select(
            "path", "start", when(stop <= max_start, stop).alias("stop")
        )

    def _read(self, splits: DataFrame) -> DataFrame:
        lines = self._dealt(splits, "path", "start").mapInArrow(
            partial(_read_lines, self._base), "path string, line_no long, line binary"
        )
        return lines.withColumn("line", _decode_utf8("line"))


def _decode_utf8(name: str) -> Column:
    return make_valid_utf8(col(name).cast("string"))


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI from ``Location.address`` to a PyArrow filesystem and a path within it."""
    scheme, host, path = re.fullmatch(
        r"(?s)([\w+.-]+):(?://([^/]*))?(.*)", address
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path.rstrip("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host or ''}/"
    )
    return filesystem, root.rstrip("/") + path.rstrip("/")


def _entries(infos: list[fs.FileInfo], base: str) -> pa.RecordBatch:
    columns = [
        [info.path[len(base) + 1 :] for info in infos],
        [info.size for info in infos],
        [(info.mtime_ns or 0) // 1000 for info in infos],
        [info.type == fs.FileType.Directory for info in infos],
    ]
    return pa.record_batch(columns, schema=_ENTRY_ARROW_SCHEMA)


def _stat_paths(
    address: str, names: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base = _resolve_filesystem(address)
    for batch in batches:
        infos = filesystem.get_file_info([f"{base}/{path}" for path in batch["path"]])
        yield _entries(
            [x for x in infos if not x.is_file or fnmatchcase(x.base_name, names)], base
        )


def _expand_folders(
    address: str, names: str, to_the_end: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry with its subfolders and matching files."""
    filesystem, base = _resolve_filesystem(address)

    def should_include(entry: fs.FileInfo) -> bool:
        if not entry.is_file:
            return entry.type == fs.FileType.Directory and not to_the_end
        is_metadata = _METADATA_PATH_PATTERN.search(entry.path, len(base))
        return fnmatchcase(entry.base_name, names) and not is_metadata

    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"]))
        for folder in batch["path"].filter(batch["is_folder"]).to_pylist():
            infos = filesystem.get_file_info(
                fs.FileSelector(f"{base}/{folder}", recursive=to_the_end)
            )
            yield _entries(list(filter(should_include, infos)), base)


def _read_whole_files(
    address: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base = _resolve_filesystem(address)
    for batch in batches:
        bodies, buffered_bytes = [], 0
        for end, path in enumerate(batch["path"].to_pylist(), 1):
            with filesystem.open_input_stream(f"{base}/{path}") as file:
                bodies.append(file.read())
            buffered_bytes += len(bodies[-1])
            if buffered_bytes >= _BLOCK_BYTES or end == len(batch):
                yield batch[end - len(bodies) : end].append_column(
                    "body", pa.array(bodies)
                )
                bodies, buffered_bytes = [], 0


def _iter_line_blocks(
    filesystem: fs.FileSystem, base: str, split: dict
) -> Iterator[list[bytes]]:
    path = f"{base}/{split['path']}"
    position = split["start"]
    stop = split["stop"] or 1 << 62
    stream = (
        filesystem.open_input_file(path)
        if position
        else filesystem.open_input_stream(path)
    )
    with io.BufferedReader(stream) as file:
        if position:
            file.seek(position - 1)
            position += len(file.readline()) - 1
        while position < stop and (
            block := file.read(min(_BLOCK_BYTES, stop - position))
        ):
            if not block.endswith(b"\n"):
                block += file.readline()
            position += len(block)
            yield block.splitlines()


def _count_lines(
    address: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base = _resolve_filesystem(address)
    for batch in batches:
        counts = [
            (
                sum(map(len, _iter_line_blocks(filesystem, base, split)))
                if split["stop"]
                else 0
            )
            for split in batch.to_pylist()
        ]
        yield batch.append_column("count", pa.array(counts, pa.int64()))


def _read_lines(
    address: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base = _resolve_filesystem(address)
    for split in (row for batch in batches for row in batch.to_pylist()):
        line_no = split["before"] + 1
        for lines in _iter_line_blocks(filesystem, base, split):
            paths = pa.repeat(split["path"], len(lines))
            line_numbers = range(line_no, line_no + len(lines))
            yield pa.record_batch(
                {"path": paths, "line_no": line_numbers, "line": lines}
            )
            line_no += len(lines)


def write_files(lines: DataFrame, folder: str) -> DataFrame:
    """Write one file per ``path`` to a new folder, with lines sorted by ``place``.

    A null ``line`` is skipped, so it can be a placeholder for an empty file. Rows are range
    partitioned, so multiple tasks sort and write the parts of a large file before a single task
    concatenates them. Returns each ``path`` with its ``stored_as`` path (see ``sanitize_path``)
    and ``size``.
    """
    spark = lines.sparkSession
    target = Location(spark, folder)
    target.create_folder()
    staging = TemporaryFolder(spark, f"{folder}/_temporary")
    sorted_lines = lines.select("path", "place", "line").orderBy("path", "place")
    parts = sorted_lines.mapInArrow(
        partial(_write_parts, staging.address()),
        "path string, place long, part string, size long",
    )
    sorted_parts = sort_array(collect_list(struct("place", "part")))["part"]
    merged = (
        materialize(parts, "file-parts")
        .groupBy("path", sanitize_path(col("path")).alias("stored_as"))
        .agg(F.sum("size").alias("size"), sorted_parts.alias("parts"))
        .repartition(spark.sparkContext.defaultParallelism, "path")
        .mapInArrow(
            partial(_merge_parts, staging.address(), target.address()),
            "path string, stored_as string, size long",
        )
    )
    manifest = materialize(merged, "files")
    staging.remove()
    return manifest


def _group_lines_by_path(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, bytes]]:
    """Yield the path, first ``place`` and joined lines for each run of rows with the same path."""
    for batch in batches:
        runs, start = pc.run_end_encode(batch["path"]), 0
        for path, end in zip(
            runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True
        ):
            lines = batch["line"][start:end].drop_null().cast(pa.binary()).to_pylist()
            yield path, batch["place"][start].as_py(), b"\n".join([*lines, b""])
            start = end


def _write_parts(
    address: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write uniquely named part files, so output from failed or duplicate attempts is ignored."""
    filesystem, base = _resolve_filesystem(address)
    schema = pa.schema(
        dict(path=pa.string(), place=pa.int64(), part=pa.string(), size=pa.int64())
    )
    parts = []
    for path, chunks in groupby(_group_lines_by_path(batches), lambda chunk: chunk[0]):
        part_name = uuid.uuid4().hex
        with filesystem.open_output_stream(f"{base}/{part_name}") as file:
            for _, sort_key, text in chunks:
                file.write(text)
            parts.append(
                dict(path=path, place=sort_key, part=part_name, size=file.tell())
            )
    yield pa.RecordBatch.from_pylist(parts, schema)


def _merge_parts(
    staging: str, target: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each file's parts and commit by rename, so retried tasks can skip existing files."""
    (filesystem, base), (_, folder) = _resolve_filesystem(staging), _resolve_filesystem(
        target
    )
    for batch in batches:
        for row in batch.to_pylist():
            path = f"{folder}/{row['stored_as']}"
            parts = [f"{base}/{x}" for x in row["parts"]]
            if filesystem.get_file_info(path).is_file:
                continue
            merged_path = parts[0]
            if len(parts) > 1:
                merged_path = f"{base}/{uuid.uuid4().hex}"
                with filesystem.open_output_stream(merged_path) as file:
                    for part in parts:
                        with filesystem.open_input_stream(part) as source:
                            shutil.copyfileobj(source, file, _BLOCK_BYTES)
            filesystem.create_dir(path.rpartition("/")[0])
            filesystem.move(merged_path, path)
        yield batch.drop_columns("parts")
