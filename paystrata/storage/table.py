"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place loses rows if the job fails partway. Instead, every write is a regular Spark
write to a new folder, followed by a small numbered manifest that lists the folders in the table::

    <table>/data/write_id=<random>/[<column>=<value>/]part-*.parquet
    <table>/versions/000000000007.json

Replacing a daily partition or rolling back a batch commits a new manifest. Files are never modified or deleted.
Each table assumes one writer process at a time; readers need no coordination.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from paystrata.errors import ConflictError, PipelineError
from paystrata.functions.times import utc_now
from paystrata.operators.schema import (
    Fields,
    to_ddl,
    create_literal_df,
    align_to_schema,
    quoted,
    merge_schemas,
)
from paystrata.session import SCAN_BYTES
from paystrata.storage.files import Journal, Location
from paystrata.storage.partitions import (
    escape_partition_sql,
    true_value,
    unescape_partition_sql,
)

WRITE_ID = "write_id"
# Column added by ``Table.located`` to identify each row's source folder.
FOLDER = "_folder"
# Write options for tables that are mostly hexadecimal keys, which Zstandard halves and Snappy cannot compress.
ZSTANDARD = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
# Row groups are not splittable, so cap their size at the maximum scan size per task.
_ROW_GROUP_OPTIONS = {"parquet.block.size": str(SCAN_BYTES[1])}
_PUBLISH_LOCK = threading.Lock()


class Folder(NamedTuple):
    """The output of one write to one partition. ``tag`` identifies the load or micro-batch that wrote it."""

    path: str
    tag: str | None = None

    @property
    def columns(self) -> list[str]:
        """The write id and partition column names."""
        return [segment.split("=")[0] for segment in self.path.split("/")]

    @property
    def values(self) -> tuple[str | None, ...]:
        """The write id and partition values, as strings."""
        return tuple(map(true_value, self.path.split("/")))

    @property
    def partition(self) -> tuple[str | None, ...]:
        return self.values[1:]


@dataclass(frozen=True)
class Draft:
    """Data that has been written to storage but not yet committed to the table."""

    folders: Sequence[Folder] = ()
    fields: Fields = field(default_factory=dict)
    row_count: int = 0


@dataclass(frozen=True)
class Version:
    """A snapshot of the table. ``notes`` holds commit metadata supplied by the writer."""

    number: int = 0
    folders: Sequence[Folder] = ()
    fields: Fields = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    published_at: datetime = datetime.min


class Table:
    """A versioned table. ``empty_fields`` is its schema before the first write; ``on_change`` runs after each commit."""

    def __init__(
        self,
        location: Location,
        partition_by: Sequence[str] = (),
        empty_fields: Fields | None = None,
        on_change: Callable[[Table], None] = lambda table: None,
        write_options: Mapping[str, str] | None = None,
    ):
        self.spark = location.spark
        self.name = location.path.rsplit("/", 1)[-1]
        self.data = location / "data"
        self.partition_by = tuple(partition_by)
        self.empty_fields = empty_fields
        self._on_change = on_change
        self._write_options = {**_ROW_GROUP_OPTIONS, **(write_options or {})}
        self._versions = Journal(location / "versions")

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the current one by default. Version 0 is the table before its first write."""
        if number is None:
            number, manifest = self._versions.last()
        else:
            manifest = self._versions.entry(number) if number else None
        if manifest is None:
            return Version()
        folders = [Folder(*folder) for folder in manifest["folders"]]
        return Version(
            number,
            folders,
            manifest["fields"],
            manifest["notes"],
            datetime.fromisoformat(manifest["at"]),
        )

    def exists(self) -> bool:
        return self.version().number > 0

    def folders(
        self, predicate: Callable[[Folder], bool] | None = None
    ) -> list[Folder]:
        return [
            folder
            for folder in self.version().folders
            if predicate is None or predicate(folder)
        ]

    def tagged(self, tag: str) -> list[Folder]:
        return self.folders(lambda folder: folder.tag == tag)

    def read(
        self, folders: Collection[Folder] | None = None, fields: Fields | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or the given folders. Later commits do not affect the returned DataFrame."""
        version = self.version()
        fields = fields or version.fields or self.empty_fields
        if not fields:
            raise PipelineError(f"table {self.name} has not been written yet")
        folders = version.folders if folders is None else folders
        return (
            align_to_schema(self._scan(folders, fields), fields)
            if folders
            else create_literal_df(self.spark, [], fields)
        )

    def _scan(self, folders: Collection[Folder], fields: Fields) -> DataFrame:
        reader = self.spark.read.schema(to_ddl({**fields, WRITE_ID: "string"})).option(
            "basePath", self.data.path
        )
        df = reader.parquet(
            *sorted((self.data / folder.path).path for folder in folders)
        )
        string_keys = [
            column
            for column in next(iter(folders)).columns
            if fields.get(column) == "string"
        ]
        return (
            df.withColumns(
                {
                    column: F.expr(unescape_partition_sql(column))
                    for column in string_keys
                }
            )
            if string_keys
            else df
        )

    def located(
        self, folders: Collection[Folder], fields: Fields | None = None
    ) -> DataFrame:
        """Read ``folders`` and add a ``FOLDER`` column identifying each row's source folder."""
        df = self.read(
            folders, {**(fields or self.version().fields), WRITE_ID: "string"}
        )
        partition_sql = ", ".join(
            f"string({quoted(column)})" for column in (WRITE_ID, *self.partition_by)
        )
        return df.withColumn(FOLDER, F.expr(f"array({partition_sql})")).drop(WRITE_ID)

    def folders_of(self, df: DataFrame, folders: Collection[Folder]) -> list[Folder]:
        """Return the ``folders`` referenced by the ``FOLDER`` column of ``df``. At most one row per folder is collected."""
        matched_values = {
            tuple(values or ()) for (values,) in df.select(FOLDER).distinct().collect()
        }
        return [folder for folder in folders if folder.values in matched_values]

    def folders_holding(
        self,
        row_filter: Callable[[DataFrame], DataFrame],
        predicate: Callable[[Folder], bool] | None = None,
    ) -> list[Folder]:
        """Return folders matching ``predicate`` with rows that pass ``row_filter``. Only the filter's columns are read."""
        folders = self.folders(predicate)
        return (
            self.folders_of(row_filter(self.located(folders)), folders)
            if folders
            else []
        )

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance by partition so that small partitions produce one file and large ones are split across tasks."""
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def draft(
        self, rows: DataFrame, tag: str | None = None, arranged: bool = False
    ) -> Draft:
        """Write rows without committing them. They are rebalanced with ``arrange`` unless ``arranged`` is True."""
        if string_keys := [
            column for column in self.partition_by if (column, "string") in rows.dtypes
        ]:
            rows = rows.withColumns(
                {column: F.expr(escape_partition_sql(column)) for column in string_keys}
            )
        if not arranged:
            rows = self.arrange(rows)
        write_dir = f"{WRITE_ID}={uuid4().hex}"
        observation = Observation()
        (
            rows.observe(observation, F.count("*").alias("rows"))
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            .options(**self._write_options)
            .partitionBy(*self.partition_by)
            .parquet((self.data / write_dir).path)
        )
        row_count = observation.get["rows"]
        paths = (
            self.data.find(write_dir + "/*=*" * len(self.partition_by))
            if row_count
            else []
        )
        return Draft(
            [Folder(path, tag) for path in paths], dict(rows.dtypes), row_count
        )

    def publish(
        self,
        draft: Draft,
        to_remove: Collection[Folder] = (),
        whole: bool = False,
        **notes,
    ) -> int:
        """Atomically commit a draft and drop the ``to_remove`` folders. Return the number of rows added.

        New columns are merged into the schema. If ``whole`` is True, the draft replaces all rows and the schema.
        """
        with _PUBLISH_LOCK:
            current, to_remove = self.version(), set(to_remove)
            if not to_remove <= set(current.folders):
                raise ConflictError(
                    f"table {self.name} changed while it was being rewritten"
                )
            retained_folders = (
                []
                if whole
                else [folder for folder in current.folders if folder not in to_remove]
            )
            fields = (
                draft.fields if whole else merge_schemas(current.fields, draft.fields)
            )
            manifest = {
                "folders": [*retained_folders, *draft.folders],
                "fields": fields,
                "notes": notes,
                "at": utc_now(),
            }
            self._versions.add(current.number + 1, manifest)
            self._on_change(self)
        return draft.row_count

    def overwrite(self, rows: DataFrame, arranged: bool = False, **notes) -> Table:
        """Replace all rows and the schema."""
        self.publish(self.draft(rows, arranged=arranged), whole=True, **notes)
        return self

    def add(self, draft: Draft, tag: str | None = None) -> int:
        """Commit a draft, replacing earlier writes with the same ``tag`` so that retries are idempotent."""
        previous_folders = self.tagged(tag) if tag else []
        return (
            self.publish(draft, previous_folders)
            if draft.row_count or previous_folders
            else 0
        )

    def append(
        self, rows: DataFrame, tag: str | None = None, arranged: bool = False
    ) -> int:
        """Append rows by column name and return the row count. Empty input is a no-op unless ``tag`` has earlier writes."""
        return self.add(self.draft(rows, tag, arranged), tag)

    def remove(self, predicate: Callable[[Folder], bool]) -> None:
        """Remove the matching folders from the table. This is a metadata-only operation."""
        if folders := self.folders(predicate):
            self.publish(Draft(), folders)
