"""Hand rows to a caller's own writer, with one connection per partition and a commit at the end."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from vigil.session import ship_package


@dataclass
class Delivered(WriterCommitMessage):
    """What a partition's writer returned when it was closed."""

    receipt: object


def partition_sink(df: DataFrame, open_writer: Callable[[int], object], publish: Callable[[list], None]) -> None:
    """Write every partition through a connection of its own, then publish all of them together.

    ``open_writer(partition)`` runs on the executors and returns an object with
    ``write(row)`` and ``close()``, whose result is the partition's receipt. A
    task may run several times, but one receipt per partition counts. Once all
    partitions are written, ``publish(receipts)`` runs once. If any of them
    fails for good, nothing is published.
    """
    ship_package(df.sparkSession)
    source = f"connections_{uuid.uuid4().hex}"

    class Writer(DataSourceWriter):
        def write(self, rows):
            writer = open_writer(TaskContext.get().partitionId())
            for row in rows:
                writer.write(row)
            return Delivered(writer.close())

        def commit(self, messages):
            publish([m.receipt for m in messages if m is not None])

    class Connections(DataSource):
        @classmethod
        def name(cls):
            return source

        def writer(self, schema, overwrite):
            return Writer()

    df.sparkSession.dataSource.register(Connections)
    df.write.format(source).mode("append").save()


def file_system(folder: str):
    """Arrow's file system for a folder given as Spark names it, and the folder's path there."""
    from pyarrow.fs import FileSystem
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


class JsonLinesWriter:
    """Writes a partition as JSON lines into a pending file of ``folder``, on any storage that Arrow can reach."""

    def __init__(self, folder: str, partition: int):
        files, root = file_system(folder)
        self.name = f"part-{partition:05d}-{uuid.uuid4().hex}.json"
        files.create_dir(f"{root}/_pending")
        self._out = files.open_output_stream(f"{root}/_pending/{self.name}")

    def write(self, row) -> None:
        self._out.write((json.dumps(row.asDict(), ensure_ascii=False, default=lambda value: value.isoformat()) + "\n").encode())

    def close(self) -> str:
        self._out.close()
        return self.name


def publish_files(folder: str, names: list[str]) -> None:
    """Move finished files out of the pending folder, which readers skip."""
    files, root = file_system(folder)
    files.create_dir(root)
    for name in names:
        files.move(f"{root}/_pending/{name}", f"{root}/{name}")
