"""Dimension tables: SCD Type 2 for customers, wallets and merchants; Type 1 for devices and payment methods."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paystrata.entities import (
    CUSTOMER_ATTRIBUTES,
    CUSTOMERS,
    DEVICES,
    MERCHANT_ATTRIBUTES,
    MERCHANTS,
    PAYMENT_METHODS,
    WALLET_ATTRIBUTES,
    WALLETS,
    Entity,
)
from paystrata.operators.merge import TableChanges
from paystrata.operators.schema import enforce_schema
from paystrata.operators.snapshot import (
    SnapshotRule,
    add_scd_metadata,
    holds_open_versions,
    build_versions_from_loads,
)
from paystrata.plans.staging import publish_view, stage, cast_landed_rows
from paystrata.session import run_in_parallel
from paystrata.sources.exports import Frames, read_landed
from paystrata.storage.table import Table
from paystrata.storage.warehouse import Warehouse

_VALIDITY_FIELDS = {
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "is_current": "boolean",
}


@dataclass(frozen=True)
class Dimension:
    """A published dimension: SCD Type 2 if it has a ``rule``, else Type 1 with the natural key as surrogate key."""

    name: str
    entity: Entity
    surrogate: str
    attributes: tuple[str, ...]
    rule: SnapshotRule | None = None

    @property
    def fields(self) -> dict[str, str]:
        """The declared schema that downstream consumers rely on."""
        entity_fields = {
            name: self.entity.staged_fields[name]
            for name in (self.entity.key, *self.attributes)
        }
        return {
            self.surrogate: "string",
            **entity_fields,
            **(_VALIDITY_FIELDS if self.rule else {}),
        }

    def members(self, landed_df: DataFrame) -> DataFrame:
        """Build the dimension members: the history across all loads for Type 2, or the staged rows for Type 1."""
        if self.rule is None:
            return stage(landed_df, self.entity)
        loads_df = cast_landed_rows(landed_df, self.entity).drop(
            "source_system", "batch_id"
        )
        return add_scd_metadata(
            build_versions_from_loads(loads_df, self.rule, "ingested_at"),
            self.entity.key,
        )

    def rows(self, members_df: DataFrame) -> DataFrame:
        """Select the dimension's columns. Raise if their names or types differ from the declared schema."""
        surrogate_expr = (
            f"{'scd_id' if self.rule else self.entity.key} as {self.surrogate}"
        )
        columns = [
            surrogate_expr,
            self.entity.key,
            *self.attributes,
            *(_VALIDITY_FIELDS if self.rule else ()),
        ]
        return enforce_schema(members_df.selectExpr(*columns), self.fields, self.name)

    def members_table(self, warehouse: Warehouse) -> Table:
        return (
            warehouse.history(self.entity)
            if self.rule
            else warehouse.staging(self.entity)
        )

    def table(self, warehouse: Warehouse) -> Table:
        return warehouse.table(
            "gold", self.name, ("is_current",) if self.rule else (), self.fields
        )

    def publish(self, warehouse: Warehouse, members_df: DataFrame, **notes) -> Table:
        return self.table(warehouse).overwrite(
            self.rows(members_df), arranged=True, **notes
        )

    def refresh(self, warehouse: Warehouse) -> None:
        """Refresh from the members table. Incremental refreshes do not rewrite published closed versions."""
        source = self.members_table(warehouse)
        target = self.table(warehouse)
        changes = TableChanges.of(source, target)
        notes = {"source_version": changes.latest.number}
        if not changes.seen.number or not all(
            map(holds_open_versions, changes.dropped)
        ):
            self.publish(warehouse, source.read(changes.latest.folders), **notes)
        elif changes.added or changes.dropped:
            updates_df = self.rows(
                source.read(
                    changes.added.union(
                        filter(holds_open_versions, changes.latest.folders)
                    )
                )
            )
            target.publish(
                target.draft(updates_df, arranged=True),
                target.folders(holds_open_versions),
                **notes,
            )


DIM_CUSTOMERS = Dimension(
    "dim_customers",
    CUSTOMERS,
    "customer_sk",
    CUSTOMER_ATTRIBUTES,
    SnapshotRule("customer_id", changed_at="updated_at"),
)
DIM_WALLET = Dimension(
    "dim_wallet",
    WALLETS,
    "wallet_sk",
    WALLET_ATTRIBUTES,
    SnapshotRule("wallet_id", changed_at="updated_at"),
)
DIM_MERCHANT = Dimension(
    "dim_merchant",
    MERCHANTS,
    "merchant_sk",
    MERCHANT_ATTRIBUTES,
    SnapshotRule("merchant_id", tracked=MERCHANT_ATTRIBUTES, closes_missing=True),
)
DIM_DEVICE = Dimension(
    "dim_device", DEVICES, "device_sk", ("device_type", "operating_system")
)
DIM_PAYMENT_METHOD = Dimension(
    "dim_payment_method",
    PAYMENT_METHODS,
    "payment_method_sk",
    ("payment_method", "provider"),
)

SCD2_DIMENSIONS = (DIM_CUSTOMERS, DIM_WALLET, DIM_MERCHANT)
SCD1_DIMENSIONS = (DIM_DEVICE, DIM_PAYMENT_METHOD)
DIMENSIONS = (*SCD2_DIMENSIONS, *SCD1_DIMENSIONS)


def build_members_from_landing(landing_dfs: Frames) -> Frames:
    """Build a lazy members DataFrame for each dimension whose landing table is provided."""
    dimensions = [dim for dim in DIMENSIONS if dim.entity in landing_dfs]
    spark = next(iter(landing_dfs.values())).sparkSession
    return dict(
        run_in_parallel(
            spark,
            lambda dim: (dim.entity, dim.members(landing_dfs[dim.entity])),
            dimensions,
        )
    )


def read_stored_members(warehouse: Warehouse) -> Frames:
    """Read the members of all dimensions from the warehouse's history and staging tables."""
    return {dim.entity: dim.members_table(warehouse).read() for dim in DIMENSIONS}


def read_members(spark: SparkSession, data_dir: str, dimension: Dimension) -> DataFrame:
    return dimension.members(read_landed(spark, data_dir, dimension.entity))


def _build_dimension(
    spark: SparkSession,
    data_dir: str,
    dimension: Dimension,
    warehouse: Warehouse | None,
) -> DataFrame:
    if dimension.rule:
        members_df = read_members(spark, data_dir, dimension)
    else:
        members_df = publish_view(spark, data_dir, dimension.entity)
    return dimension.publish(warehouse or Warehouse.fresh(spark), members_df).read()


def dim_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the full customer history; a version opens whenever a load has a newer ``updated_at``."""
    return _build_dimension(spark, data_dir, DIM_CUSTOMERS, warehouse)


def dim_wallet(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the full wallet history, with the owner, status and balance of each version."""
    return _build_dimension(spark, data_dir, DIM_WALLET, warehouse)


def dim_merchant(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the merchant history from nightly snapshots. A merchant missing from one has a gap between versions."""
    return _build_dimension(spark, data_dir, DIM_MERCHANT, warehouse)


def dim_device(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage the devices and publish the latest record for each."""
    return _build_dimension(spark, data_dir, DIM_DEVICE, warehouse)


def dim_payment_method(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage the payment methods and publish the latest record for each."""
    return _build_dimension(spark, data_dir, DIM_PAYMENT_METHOD, warehouse)
