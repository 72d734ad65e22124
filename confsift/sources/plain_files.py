"""Plain text files of given names as a Spark data source.

Spark's own text writer chooses the names of its files. Example files and pages are looked up by name, so
this source writes and reads rows (file_name, body) as files of exactly those names and contents.

Every task writes to a folder of its own beside the target. When all tasks are done, their files are moved to
their names, replacing older ones; other files stay. A failed task or job leaves nothing behind, and of a
task that ran twice only the finished attempt counts. Paths may be local or in any store that PyArrow
knows (hdfs://, s3://, gs://).
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, InputPartition, WriterCommitMessage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = "file_name string, body string"
STAGING = ".staging-"

# Files that one task reads.
FILES_EACH = 200


def store(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def names_below(path: str) -> list[str]:
    """The files in a folder and the folders in it, by their names from there on; none if it is absent."""
    at, folder = store(path)
    found = at.get_file_info(fs.FileSelector(folder, allow_not_found=True, recursive=True))
    names = [f.path[len(folder.rstrip("/")) + 1:] for f in found if f.is_file]
    return sorted(n for n in names if not n.startswith(STAGING))


@dataclass
class Names(InputPartition):
    names: list[str]


@dataclass
class Written(WriterCommitMessage):
    """(where a file is, its name) for each file of a task."""

    files: list[tuple[str, str]]


class Reader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def partitions(self) -> list[Names]:
        names = names_below(self.path)
        return [Names(names[i:i + FILES_EACH]) for i in range(0, len(names), FILES_EACH)] or [Names([])]

    def read(self, partition: Names) -> Iterator[tuple[str, str]]:
        at, folder = store(self.path)
        for name in partition.names:
            with at.open_input_stream(f"{folder}/{name}", compression=None) as f:
                yield name, f.read().decode("utf-8", "replace")


class Writer(DataSourceWriter):
    def __init__(self, path: str):
        self.path, self.staging = path, STAGING + uuid.uuid4().hex

    def write(self, rows: Iterator) -> Written:
        at, folder = store(self.path)
        own, files = f"{folder}/{self.staging}/{uuid.uuid4().hex}", []
        at.create_dir(own)
        for name, body in rows:
            if not name or name.startswith(("/", STAGING)) or name.endswith("/") or {"", ".", ".."} & set(name.split("/")):
                raise ValueError(f"not a name of a file within the folder: {name!r}")
            files.append((f"{own}/{len(files)}", name))
            with at.open_output_stream(files[-1][0], compression=None) as f:
                f.write((body or "").encode())
        return Written(files)

    def commit(self, messages: list) -> None:
        at, folder = store(self.path)
        files = [file for m in messages if m for file in m.files]
        for parent in {name.rpartition("/")[0] for _, name in files} - {""}:
            at.create_dir(f"{folder}/{parent}")
        for written, name in files:
            at.move(written, f"{folder}/{name}")
        self.abort(messages)

    def abort(self, messages: list) -> None:
        """Removes this job's own staging folder."""
        at, folder = store(self.path)
        if at.get_file_info(f"{folder}/{self.staging}").type == fs.FileType.Directory:
            at.delete_dir(f"{folder}/{self.staging}")


class PlainFiles(DataSource):
    """``spark.read.format("plain_files").load(folder)``, ``df.write.format("plain_files").mode("append").save(folder)``."""

    @classmethod
    def name(cls) -> str:
        return "plain_files"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> Reader:
        return Reader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> Writer:
        return Writer(self.options["path"])


def write_files(files: DataFrame, folder: str) -> None:
    """Write (file_name, body) rows as files; a NULL body gives an empty file. Names must differ."""
    files.sparkSession.dataSource.register(PlainFiles)
    files.select("file_name", "body").write.format("plain_files").mode("append").save(folder)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a folder as (file_name, body); no rows if there is no such folder."""
    spark.dataSource.register(PlainFiles)
    return spark.read.format("plain_files").load(folder)
