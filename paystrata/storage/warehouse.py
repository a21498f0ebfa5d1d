"""Warehouse layout: a root directory with one subdirectory (area) per layer."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import SparkSession

from paystrata.entities import TRANSACTIONS, Entity, string_fields
from paystrata.functions.times import utc_now
from paystrata.operators.schema import Fields
from paystrata.session import limit_scan_size
from paystrata.storage.catalog import LAYER_SCHEMAS, register_in_catalog
from paystrata.storage.files import Journal, Location
from paystrata.storage.log import Log
from paystrata.storage.scratch import new_shared_path
from paystrata.storage.table import Table

AREAS = ("landing", "staging", "history", "gold", "quality", "observability", "state")
BY_DAY = ("transaction_date",)

RUN_LOG_FIELDS = {
    **string_fields("run_id", "stage", "job_name", "table_name", "status"),
    **dict.fromkeys(("started_at", "ended_at"), "timestamp_ntz"),
    **dict.fromkeys(
        ("rows_processed", "tests_passed", "tests_failed", "tests_warned"), "bigint"
    ),
    "error_message": "string",
}

RECONCILIATION_FIELDS = {
    **string_fields("run_id", "table_name", "source_system"),
    "checked_at": "timestamp_ntz",
    **dict.fromkeys(
        ("extracted_count", "written_count", "quarantined_count"), "bigint"
    ),
}

QUARANTINE_FIELDS = {
    **string_fields("run_id", "table_name", "source_system"),
    "quarantined_at": "timestamp_ntz",
    **string_fields("reason", "row_data"),
}


class Warehouse:
    """A collection of tables and logs. All state is stored under ``root``, so a new process can resume from it."""

    def __init__(self, spark: SparkSession, root: str):
        limit_scan_size(spark)
        self.spark = spark
        self.root = Location(spark, root)
        self._naming = Journal(self.root / "state" / "schemas")
        self._origin: Warehouse | None = None

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared storage for one-off builds."""
        return cls(spark, new_shared_path(spark))

    def in_session(self, spark: SparkSession) -> Warehouse:
        """Open this warehouse with another session's settings. Catalog updates still use the original session."""
        warehouse = Warehouse(spark, self.root.path)
        warehouse._origin = self
        return warehouse

    def create_areas(self) -> None:
        """Create every layer's directory so that a run fails fast if storage is unreachable."""
        for area in AREAS:
            (self.root / area).make_folder()

    def table(
        self,
        area: str,
        name: str,
        partition_by: Sequence[str] = (),
        fields: Fields | None = None,
        **write_options: str,
    ) -> Table:
        return Table(
            self.root / area / name,
            partition_by,
            fields,
            partial(self._update_name, area),
            write_options,
        )

    def table_names(self, area: str) -> list[str]:
        return [path.split("/")[0] for path in (self.root / area).find("*/versions")]

    def landing(self, entity: Entity) -> Table:
        """Return the table of raw records. Partitioning by source and batch allows rollback without rewriting data."""
        return self.table(
            "landing",
            entity.landing,
            ("source_system", "batch_id"),
            entity.landed_fields,
        )

    def staging(self, entity: Entity) -> Table:
        """Return the table holding the latest typed record per id. Transactions also have a date partition column."""
        partition_fields = dict.fromkeys(
            BY_DAY if entity is TRANSACTIONS else (), "date"
        )
        return self.table(
            "staging",
            entity.staging,
            tuple(partition_fields),
            entity.staged_fields | partition_fields,
        )

    def history(self, entity: Entity) -> Table:
        """Return the SCD Type 2 table, partitioned by ``is_current`` so that snapshots never rewrite closed versions."""
        return self.table("history", f"{entity.name}_history", ("is_current",))

    def new_model_path(self, name: str) -> str:
        """Return a timestamped path for a trained model. Earlier models are retained so past scores can be explained."""
        return (self.root / "models" / name / f"{utc_now():%Y%m%dT%H%M%S%f}").path

    @property
    def quarantine(self) -> Table:
        return self.table(
            "observability", "quarantine_records", fields=QUARANTINE_FIELDS
        )

    @property
    def run_log(self) -> Log:
        return Log(self.root / "observability" / "run_log", RUN_LOG_FIELDS)

    @property
    def reconciliation_log(self) -> Log:
        fields = RECONCILIATION_FIELDS | {
            "unexplained_gap": "bigint",
            "matched": "boolean",
        }
        return Log(self.root / "observability" / "reconciliation_log", fields)

    @contextmanager
    def logged(
        self, run_id: str, stage: str, job_name: str, table_name: str | None = None
    ) -> Iterator[dict]:
        """Record a block's status and timing in the run log. The block may add fields to the yielded entry."""
        entry = {
            "run_id": run_id,
            "stage": stage,
            "job_name": job_name,
            "table_name": table_name,
        }
        entry |= {"status": "success", "started_at": utc_now()}
        try:
            yield entry
        except BaseException as error:
            entry |= {
                "status": "failed",
                "error_message": f"{type(error).__name__}: {error}",
            }
            raise
        finally:
            self.run_log.add(entry | {"ended_at": utc_now()})

    @property
    def schemas(self) -> dict[str, str]:
        """The mapping from each registered area to its catalog schema."""
        return self._naming.last()[1] or {}

    def publish_names(
        self,
        schemas: Mapping[str, str] = LAYER_SCHEMAS,
        expected_tables: Iterable[Table] = (),
    ) -> None:
        """Register the given areas' tables as ``<schema>.<table>`` in the session catalog, raising on failure.

        The mapping is persisted, so all later writers keep the catalog up to date. Any ``expected_tables`` with
        declared columns are registered even before their first write. This method is idempotent.
        """
        if unknown_areas := set(schemas) - set(AREAS):
            raise ValueError(f"no such area(s): {', '.join(sorted(unknown_areas))}")
        declared_tables = {
            table.data.path: table for table in expected_tables if table.empty_fields
        }
        for area, schema in schemas.items():
            existing_tables = {
                (table := self.table(area, name)).data.path: table
                for name in self.table_names(area)
            }
            for path, table in (existing_tables | declared_tables).items():
                if path.startswith(f"{(self.root / area).path}/"):
                    self._publish_name(table, schema)
        if schemas != self.schemas:
            self._naming.add(self._naming.last()[0] + 1, dict(schemas))

    def _update_name(self, area: str, table: Table) -> None:
        if origin := self._origin:
            origin._update_name(
                area,
                origin.table(area, table.name, table.partition_by, table.empty_fields),
            )
        elif schema := self.schemas.get(area):
            self._publish_name(table, schema)

    def _publish_name(self, table: Table, schema: str) -> None:
        name = "quarantine" if table.name == self.quarantine.name else table.name
        register_in_catalog(table, schema, name, self.root / "catalog")

    def register_views(self) -> list[str]:
        """Register every table and log as a temporary view and return the view names."""
        dfs = {
            name: self.table(area, name).read()
            for area in AREAS
            for name in self.table_names(area)
        }
        dfs |= {
            "run_log": self.run_log.read(),
            "reconciliation_log": self.reconciliation_log.read(),
        }
        for name, df in dfs.items():
            df.createOrReplaceTempView(name)
        return sorted(dfs)
