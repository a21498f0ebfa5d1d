"""Build the transaction fact table using point-in-time joins to the wallet, customer and merchant dimensions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.entities import (
    CUSTOMERS,
    ENTITIES,
    MERCHANTS,
    TRANSACTIONS,
    WALLETS,
    string_fields,
)
from paystrata.functions.times import Period
from paystrata.operators.history import version_id
from paystrata.operators.merge import (
    TableChanges,
    get_partition_date,
    get_folders_for_dates,
    upsert,
)
from paystrata.operators.schema import enforce_schema, create_literal_df
from paystrata.operators.sieve import semi_join, possibly_among
from paystrata.operators.skew import HotKeys, compute_salt, salted_lookup_join
from paystrata.operators.temporal import (
    join_parent_windows,
    point_in_time_join,
    build_validity_windows,
)
from paystrata.plans.dimensions import (
    DIMENSIONS,
    SCD1_DIMENSIONS,
    build_members_from_landing,
)
from paystrata.plans.staging import (
    stage_for_dimension_lookup,
    stage_payments_where,
    transaction_day,
    add_transaction_date,
)
from paystrata.sources.exports import Frames, read_landing
from paystrata.storage.scratch import Scratch, materialize
from paystrata.storage.table import ZSTANDARD, Table
from paystrata.storage.warehouse import BY_DAY, Warehouse

# The lookback window before the latest stored transaction, and the fallback watermark for an empty fact table.
LOOKBACK = timedelta(days=3)
FULL_REFRESH_CUTOFF = datetime(1900, 1, 1)
# Session config key and default for the maximum number of merchant versions to broadcast.
MAX_BROADCAST_VERSIONS = ("spark.paystrata.broadcastVersions", 4_000_000)

FACT_FIELDS = {
    **string_fields(
        "transaction_id",
        "wallet_sk",
        "customer_sk",
        "merchant_sk",
        "device_sk",
        "payment_method_sk",
    ),
    "transaction_timestamp": "timestamp_ntz",
    "transaction_date": "date",
    **string_fields("status", "transaction_type", "location_city", "currency"),
    "fraud_flag": "boolean",
    "amount": "decimal(18,2)",
    "transaction_fee": "decimal(18,4)",
    "cashback": "decimal(18,4)",
    "loyalty_points": "int",
    "wallet_from": "timestamp_ntz",
    "customer_id": "string",
    "customer_from": "timestamp_ntz",
    "merchant_from": "timestamp_ntz",
}
# Also store the wallet's natural key, so dimension keys can be re-resolved without a join to staging.
STORED_FIELDS = FACT_FIELDS | {"wallet_id": "string"}
OWNER_KEYS = ("wallet_sk", "wallet_from", "customer_sk", "customer_id", "customer_from")
_VERSIONED_DIMENSIONS = ("wallet", "customer", "merchant")


def fact_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "gold", "fact_transactions", BY_DAY, STORED_FIELDS, **ZSTANDARD
    )


def with_version_keys(df: DataFrame) -> DataFrame:
    """Derive each SCD2 surrogate key from its natural key and valid-from time, as the history tables do.

    The keys do not compress and would double the shuffled row size, so call this after the last shuffle.
    """
    valid_from_cols = {
        name: F.col(f"{name}_from")
        for name in _VERSIONED_DIMENSIONS
        if f"{name}_from" in df.columns
    }
    keys = {
        name: F.when(col.isNotNull(), version_id(F.col(f"{name}_id"), col))
        for name, col in valid_from_cols.items()
    }
    return df.withColumns({f"{name}_sk": key for name, key in keys.items()})


def partition_by_day(df: DataFrame) -> DataFrame:
    """Rebalance enriched transactions by date, then derive their surrogate keys."""
    return with_version_keys(df.hint("rebalance", *BY_DAY))


def select_fact_columns(df: DataFrame) -> DataFrame:
    """Select the fact table columns. Raises if their names or types differ from the declared schema."""
    return enforce_schema(df.select(*STORED_FIELDS), STORED_FIELDS, "fact_transactions")


def build_wallet_windows(wallets: DataFrame) -> DataFrame:
    """Build wallet validity windows with each version's ``owner_id``, backdating the first to ``created_at``."""
    columns = (
        F.expr("scd_id as wallet_sk"),
        F.expr("valid_from as wallet_from"),
        F.expr("customer_id as owner_id"),
    )
    return build_validity_windows(wallets, "wallet_id", *columns, born_at="created_at")


def build_customer_windows(customers: DataFrame, *attributes: str) -> DataFrame:
    """Build customer validity windows with join key ``owner_id``, so unmatched rows get a null ``customer_id``."""
    columns = (
        F.expr("scd_id as customer_sk"),
        F.expr("valid_from as customer_from"),
        *attributes,
    )
    windows = build_validity_windows(
        customers, "customer_id", *columns, born_at="created_at"
    )
    return windows.withColumn("owner_id", F.col("customer_id"))


def build_merchant_windows(merchants: DataFrame, *attributes: str) -> DataFrame:
    """Build merchant validity windows without backdating, as attributes before the first snapshot are unknown."""
    columns = (
        F.expr("scd_id as merchant_sk"),
        F.expr("valid_from as merchant_from"),
        *attributes,
    )
    return build_validity_windows(merchants, "merchant_id", *columns)


class DimensionResolver:
    """Resolves dimension keys for staged transactions. ``members`` only needs the referenced dimension rows.

    Hot keys are detected up front from the foreign keys in ``payments``, and skewed owners from ``wallets``, which
    defaults to the wallet members. Both only need to approximate the real key distribution and should be
    materialized. The merchant members should also be materialized, since they are counted.
    """

    def __init__(
        self, members: Frames, payments: DataFrame, wallets: DataFrame | None = None
    ):
        self.members = members
        self._busy = HotKeys(
            payments,
            *(entity.key for entity in members if entity.key in TRANSACTIONS.fields),
        )
        self._wallets = members.get(WALLETS) if wallets is None else wallets

    @classmethod
    def from_landing(cls, landing: Frames) -> DimensionResolver:
        """Create a resolver with dimensions built on the fly from the landing tables."""
        members = build_members_from_landing(landing)
        if MERCHANTS in members:
            members[MERCHANTS] = materialize(members[MERCHANTS])
        return cls(members, landing[TRANSACTIONS], landing.get(WALLETS))

    @classmethod
    def for_some(cls, members: Frames, payments: DataFrame) -> DimensionResolver:
        """Create a resolver for a small materialized batch, prefiltering wallets and customers to reduce shuffle."""
        wallets = possibly_among(members[WALLETS], payments, ["wallet_id"])
        owners = possibly_among(members[CUSTOMERS], wallets, ["customer_id"])
        return cls(
            members | {WALLETS: wallets, CUSTOMERS: owners}, payments, members[WALLETS]
        )

    def join(
        self, transactions: DataFrame, windows: DataFrame, join_key: str
    ) -> DataFrame:
        """Join each transaction on ``join_key`` to the validity window that contains its timestamp."""
        time_col = "transaction_timestamp"
        return point_in_time_join(
            transactions,
            windows,
            join_key,
            time_col,
            self._busy.slices(join_key, time_col),
        )

    def ownership(self, *attributes: str) -> DataFrame:
        """Return wallet validity windows, split at the version boundaries of the owning customer."""
        wallets = build_wallet_windows(self.members[WALLETS])
        owners = build_customer_windows(self.members[CUSTOMERS], *attributes)
        return join_parent_windows(
            wallets,
            owners,
            "owner_id",
            "wallet_id",
            compute_salt(self._wallets, "customer_id"),
        )

    def with_owner(self, transactions: DataFrame, *attributes: str) -> DataFrame:
        """Add the wallet and owner versions valid at transaction time, with the customer's ``attributes``."""
        return self.join(
            transactions,
            self.ownership(*attributes).drop("owner_id", "parent_absence"),
            "wallet_id",
        )

    def with_merchant(self, transactions: DataFrame, *attributes: str) -> DataFrame:
        """Add the merchant version and its ``attributes``, using a broadcast join unless the history is too large."""
        merchants, (conf_key, default) = self.members[MERCHANTS], MAX_BROADCAST_VERSIONS
        windows = build_merchant_windows(merchants, *attributes)
        can_broadcast = merchants.count() <= int(
            merchants.sparkSession.conf.get(conf_key, str(default))
        )
        return self.join(
            transactions,
            F.broadcast(windows) if can_broadcast else windows,
            "merchant_id",
        )

    def with_channel(self, transactions: DataFrame) -> DataFrame:
        """Add the keys and current attributes of the device and payment method (SCD1) dimensions."""
        for dimension in SCD1_DIMENSIONS:
            key = dimension.entity.key
            lookup = dimension.rows(self.members[dimension.entity])
            transactions = salted_lookup_join(
                transactions, lookup, [key], "transaction_id", salt=self._busy.salt(key)
            )
        return transactions

    def with_all_keys(self, transactions: DataFrame) -> DataFrame:
        """Add the transaction date and all five dimension keys. Unmatched rows are kept with null keys."""
        return with_version_keys(
            add_transaction_date(
                self.with_owner(self.with_merchant(self.with_channel(transactions)))
            )
        )

    def fact_rows(self, transactions: DataFrame) -> DataFrame:
        """Build fact rows partitioned by date. Raises if column names or types differ from the declared schema."""
        return select_fact_columns(partition_by_day(self.with_all_keys(transactions)))


def build_fact_from_landing(landing: Frames) -> DataFrame:
    return DimensionResolver.from_landing(landing).fact_rows(
        stage_for_dimension_lookup(landing[TRANSACTIONS])
    )


def compute_lookback_cutoff(
    watermark: datetime | None, lookback: timedelta = LOOKBACK
) -> datetime:
    """Return the start of the incremental lookback window, given the latest stored timestamp."""
    return max(watermark or FULL_REFRESH_CUTOFF, datetime.min + lookback) - lookback


def read_lookback_cutoff(fact: Table, lookback: timedelta = LOOKBACK) -> datetime:
    """Return the fact table's lookback cutoff, scanning only its latest date partition."""
    partition_dates = sorted(
        {get_partition_date(folder) for folder in fact.folders()} - {None}
    )
    (watermark,) = (
        fact.read(get_folders_for_dates(fact, partition_dates[-1:]))
        .agg(F.max("transaction_timestamp"))
        .collect()[0]
    )
    return compute_lookback_cutoff(watermark, lookback)


def _get_landing_versions(warehouse: Warehouse) -> dict[str, int]:
    """Return, for each entity, the landing table version that the fact table's inputs were built from."""
    inputs = {dim.entity: dim.members_table(warehouse) for dim in DIMENSIONS}
    inputs[TRANSACTIONS] = warehouse.staging(TRANSACTIONS)
    return {
        entity.name: table.version().notes.get("source_version", 0)
        for entity, table in inputs.items()
    }


def _get_rolled_back_ids(
    warehouse: Warehouse, old_versions: dict[str, int], new_versions: dict[str, int]
) -> Frames:
    """Return, for each entity, the IDs of rows rolled back between two sets of landing table versions."""
    rolled_back_ids = {}
    for entity in ENTITIES:
        landing = warehouse.landing(entity)
        changes = TableChanges(
            landing.version(old_versions.get(entity.name, 0)),
            landing.version(new_versions[entity.name]),
        )
        if changes.dropped:
            rolled_back_ids[entity] = (
                landing.read(changes.dropped).select(entity.key).dropna()
            )
    return rolled_back_ids


def _apply_rollbacks(
    fact: Table, staged: DataFrame, members: Frames, rolled_back_ids: Frames, **notes
) -> None:
    """Reprocess transactions that a rollback may affect, regardless of age, and delete those no longer in staging.

    This covers rolled-back transactions and all fact rows for a rolled-back wallet or for any wallet ever owned by
    a rolled-back customer. Rolling back a full load may affect any transaction, so all of them are reprocessed.
    """
    transaction_ids, wallet_ids, customer_ids = (
        rolled_back_ids.get(
            entity, create_literal_df(fact.spark, [], {entity.key: "string"})
        )
        for entity in (TRANSACTIONS, WALLETS, CUSTOMERS)
    )
    with Scratch(fact.spark) as scratch:
        if all(entity.mark_column for entity in rolled_back_ids):
            wallet_ids = scratch.store(
                wallet_ids.union(
                    semi_join(members[WALLETS], customer_ids, ["customer_id"]).select(
                        "wallet_id"
                    )
                )
            )
            affected_ids = scratch.store(
                transaction_ids.union(
                    semi_join(fact.read(), wallet_ids, ["wallet_id"]).select(
                        "transaction_id"
                    )
                )
            )
            staged = scratch.store(semi_join(staged, affected_ids, ["transaction_id"]))
        deleted_ids = transaction_ids.distinct().join(
            staged, "transaction_id", "left_anti"
        )
        updates = DimensionResolver.for_some(members, staged).fact_rows(staged)
        upsert(fact, updates, ["transaction_id"], deleted_ids, arranged=True, **notes)


def refresh_fact(
    warehouse: Warehouse, members: Frames, full_refresh: bool = False
) -> None:
    """Refresh the fact table from staging: in full on the first run or on request, otherwise incrementally.

    Rows affected by batches rolled back since the last refresh are corrected first, even outside the lookback window.
    """
    fact = fact_table(warehouse)
    staging = warehouse.staging(TRANSACTIONS)
    versions = _get_landing_versions(warehouse)
    if full_refresh or not fact.exists():
        staged = staging.read()
        fact.overwrite(
            DimensionResolver(members, staged).fact_rows(staged),
            arranged=True,
            **versions,
        )
        return
    if rolled_back_ids := _get_rolled_back_ids(
        warehouse, fact.version().notes, versions
    ):
        _apply_rollbacks(fact, staging.read(), members, rolled_back_ids, **versions)
    cutoff = read_lookback_cutoff(fact)
    partitions = staging.folders(
        lambda folder: get_partition_date(folder) is not None
        and get_partition_date(folder) >= cutoff.date()
    )
    recent = staging.read(partitions).filter(
        Period(cutoff).holds(F.col("transaction_timestamp"))
    )
    upsert(
        fact,
        DimensionResolver.for_some(members, recent).fact_rows(recent),
        ["transaction_id"],
        arranged=True,
        **versions,
    )


def merge_lookback(
    fact: Table, landing: Frames, cutoff: datetime | None = None
) -> None:
    """Rebuild transactions at or after the cutoff from landing, and upsert them into the fact table by ID.

    Late-arriving transactions outside the lookback window are not loaded; ``check_fact_row_parity`` detects this.
    """
    raw_transactions = landing[TRANSACTIONS]
    is_recent = Period(cutoff or read_lookback_cutoff(fact)).holds(
        F.col("transaction_timestamp")
    )
    resolver = DimensionResolver.from_landing(
        landing | {TRANSACTIONS: raw_transactions.filter(is_recent)}
    )
    upsert(
        fact,
        resolver.fact_rows(stage_payments_where(raw_transactions, is_recent)),
        ["transaction_id"],
        arranged=True,
    )


def repair_owner_keys(fact: Table, resolver: DimensionResolver) -> DataFrame:
    """Re-resolve fact rows against newer wallet and customer histories, and update the keys that changed.

    Only affected date partitions are rewritten, and only the owner keys are modified. Returns one row per
    correction, with the keys in the ``old`` and ``new`` structs.
    """
    version_cols = [name for name in OWNER_KEYS if not name.endswith("_sk")]
    transaction_cols = ("transaction_id", "wallet_id", "transaction_timestamp")
    key_struct = F.struct(*OWNER_KEYS)
    existing = fact.read().select(
        *transaction_cols, F.struct(*version_cols).alias("old")
    )
    changed = resolver.with_owner(existing).filter(
        ~F.col("old").eqNullSafe(F.struct(*version_cols))
    )
    changed = with_version_keys(
        with_version_keys(changed).select(
            *transaction_cols, "old.*", key_struct.alias("new")
        )
    )
    corrections = materialize(
        changed.select(
            "transaction_id", "transaction_timestamp", key_struct.alias("old"), "new"
        )
    )
    affected_dates = {
        day for (day,) in corrections.select(transaction_day()).distinct().collect()
    }
    candidates = possibly_among(
        fact.read(get_folders_for_dates(fact, affected_dates)),
        corrections,
        ["transaction_id"],
    )
    updates = candidates.drop(*OWNER_KEYS).join(
        corrections.select("transaction_id", "new.*"), "transaction_id"
    )
    upsert(fact, updates, ["transaction_id"], **fact.version().notes)
    return corrections


def fact_transactions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and write the full fact table, partitioned by date, with one row per transaction even if unmatched."""
    fact = fact_table(warehouse or Warehouse.fresh(spark))
    return (
        fact.overwrite(
            build_fact_from_landing(read_landing(spark, data_dir)), arranged=True
        )
        .read()
        .select(*FACT_FIELDS)
    )


def fact_transactions_incremental(
    spark: SparkSession, data_dir: str, first_run: datetime = datetime(2024, 3, 15)
) -> DataFrame:
    """Build the fact table as of ``first_run``, then apply an incremental merge over the lookback window."""
    fact = fact_table(Warehouse.fresh(spark))
    fact.overwrite(
        build_fact_from_landing(read_landing(spark, data_dir, before=first_run)),
        arranged=True,
    )
    merge_lookback(fact, read_landing(spark, data_dir))
    return fact.read().select(*FACT_FIELDS)


def fact_repair_late_dimensions(
    spark: SparkSession,
    data_dir: str,
    dimension_cutoff: datetime = datetime(2024, 3, 25),
) -> DataFrame:
    """Build the fact table against stale dimensions, apply late-arriving versions, and return the corrections."""
    landing = read_landing(spark, data_dir, (TRANSACTIONS, WALLETS, CUSTOMERS))
    stale_landing = landing | read_landing(
        spark, data_dir, (WALLETS, CUSTOMERS), before=dimension_cutoff
    )
    staged = stage_for_dimension_lookup(
        landing[TRANSACTIONS],
        [name for name in TRANSACTIONS.fields if name in STORED_FIELDS],
    )
    enriched = partition_by_day(
        DimensionResolver.from_landing(stale_landing).with_owner(
            add_transaction_date(staged)
        )
    )
    fact = fact_table(Warehouse.fresh(spark)).overwrite(enriched, arranged=True)

    corrections = repair_owner_keys(fact, DimensionResolver.from_landing(landing))
    output_cols = ("wallet_from", "customer_id", "customer_from")
    select_exprs = (
        f"{side}.{name} as {side}_{name}"
        for name in output_cols
        for side in ("old", "new")
    )
    return corrections.selectExpr(
        "transaction_id", "transaction_timestamp", *select_exprs
    )
