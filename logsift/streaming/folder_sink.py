"""A sink for text lines that names the folder of each line.

``df.write`` and ``df.writeStream`` with ``format("line_folders")`` take two columns,
``folder`` and ``line``.  Tasks write straight to files, one at a time for each folder, and
close a file as soon as it is full.  Nothing is cached or shuffled, and a micro-batch is one job.

Files are staged under ``_staged`` and moved to ``<folder>/batch-<id>/`` when all tasks of a
batch are done.  What has to be moved is first written down under ``_batches``.  A batch that
runs again after a crash finds that list, finishes the moves and drops its own new files, so
no line is lost or lands twice.  Spark's readers leave out folders that begin with an underscore.

The root may be a local path or any address that ``pyarrow.fs`` opens, such as ``hdfs://`` or ``s3://``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceStreamArrowWriter,
                                    WriterCommitMessage)

from logsift.session import ship_package

FORMAT = "line_folders"
SCHEMA = "folder string, line string"


@dataclass
class StagedFiles(WriterCommitMessage):
    """Files of a task: the staged path and the folder each one is meant for."""

    files: list[tuple[str, str]]


class _Folder:
    """The file that a task has open for one folder."""

    def __init__(self, system: fs.FileSystem, path: str, compression: str | None):
        self.path, self.size = path, 0
        self.stream = system.open_output_stream(path, compression=compression)

    def write(self, lines: pa.Array) -> None:
        data = "".join(f"{line or ''}\n" for line in lines.to_pylist()).encode()
        self.stream.write(data)
        self.size += len(data)


class LineWriter:
    """Writes and commits the lines of one batch after another."""

    def __init__(self, options: dict[str, str]):
        self.root = options["path"]
        self.suffix = options.get("suffix", ".txt.gz")
        self.max_bytes = int(options.get("maxfilebytes", 128 << 20))
        self.batch = int(options.get("batch", 0))

    def _open(self) -> tuple[fs.FileSystem, str]:
        """The file system, and the root as a path on it."""
        if "://" in self.root or self.root.startswith("file:"):
            return fs.FileSystem.from_uri(self.root.replace("file:/", "file:///", 1) if "://" not in self.root else self.root)
        return fs.LocalFileSystem(), self.root

    def write(self, batches: Iterator[pa.RecordBatch]) -> StagedFiles:
        system, root = self._open()
        staged = f"{root}/_staged/{uuid.uuid4().hex}"
        system.create_dir(staged)
        compression = "gzip" if self.suffix.endswith(".gz") else None
        files, current = [], {}
        try:
            for batch in batches:
                for folder in pc.unique(batch["folder"]):
                    name = folder.as_py()
                    if name not in current:
                        current[name] = _Folder(system, f"{staged}/part-{len(files):05}{self.suffix}", compression)
                        files.append((current[name].path, name))
                    current[name].write(batch["line"].filter(pc.equal(batch["folder"], folder)))
                    if current[name].size >= self.max_bytes:
                        current.pop(name).stream.close()
        finally:
            for open_file in current.values():
                open_file.stream.close()
        return StagedFiles(files)

    def publish(self, messages: list[StagedFiles | None], batch: int) -> None:
        system, root = self._open()
        files = [file for message in messages if message for file in message.files]
        moves = [(path, f"{root}/{folder}/batch-{batch:012}/{uuid.uuid4().hex}{self.suffix}") for path, folder in files]
        record = f"{root}/_batches/{batch:012}.json"
        if system.get_file_info(record).type == fs.FileType.NotFound:
            system.create_dir(f"{root}/_batches")
            draft = f"{record}.{uuid.uuid4().hex}"
            with system.open_output_stream(draft) as out:
                out.write(json.dumps(moves).encode())
            system.move(draft, record)
        else:
            # An earlier attempt got as far as its list: that attempt counts, not this one.
            self.discard(messages)
            with system.open_input_stream(record) as before:
                moves = json.loads(before.read())
        for path, target in moves:
            if system.get_file_info(path).type == fs.FileType.File:
                system.create_dir(target.rsplit("/", 1)[0])
                system.move(path, target)

    def discard(self, messages: list[StagedFiles | None]) -> None:
        """Delete files that the tasks of this batch staged."""
        system, _ = self._open()
        for message in messages:
            for path, _ in message.files if message else ():
                system.delete_file(path)


class StreamWriter(LineWriter, DataSourceStreamArrowWriter):
    def commit(self, messages, batchId: int) -> None:
        self.publish(messages, batchId)

    def abort(self, messages, batchId: int) -> None:
        self.discard(messages)


class BatchWriter(LineWriter, DataSourceArrowWriter):
    def commit(self, messages) -> None:
        self.publish(messages, self.batch)

    def abort(self, messages) -> None:
        self.discard(messages)


class LineFolders(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def writer(self, schema, overwrite: bool) -> BatchWriter:
        return BatchWriter(dict(self.options))

    def streamWriter(self, schema, overwrite: bool) -> StreamWriter:
        return StreamWriter(dict(self.options))


def register(spark: SparkSession) -> None:
    """Make the format known to a session."""
    ship_package(spark)
    spark.dataSource.register(LineFolders)
