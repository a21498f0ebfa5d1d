"""Write rows with load metadata to landing and quarantine, and roll back incomplete batches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.entities import Entity
from paystrata.functions.times import time_literal
from paystrata.operators.quarantine import split_on_null_keys, to_quarantine_records
from paystrata.session import run_in_parallel
from paystrata.storage.table import Folder
from paystrata.storage.warehouse import Warehouse


def build_load_tag(entity: Entity, *parts: object) -> str:
    """Build the tag that identifies one load of a table in both landing and quarantine."""
    return "/".join(map(str, (entity.name, *parts)))


def add_load_metadata(
    df: DataFrame, source_system: str, batch_id: str, loaded_at: datetime
) -> DataFrame:
    """Add the load metadata columns. Existing batch ids, such as those from multiple file drops, are preserved."""
    batch_col = (
        F.coalesce("batch_id", F.lit(batch_id))
        if "batch_id" in df.columns
        else F.lit(batch_id)
    )
    metadata = {
        "ingested_at": time_literal(loaded_at),
        "source_system": F.lit(source_system),
        "batch_id": batch_col,
    }
    return df.withColumns(metadata)


def write_to_landing(
    warehouse: Warehouse, entity: Entity, df: DataFrame, tag: str
) -> tuple[int, int]:
    """Append rows with a key to landing and the rest to quarantine; return the written and quarantined counts.

    No shuffle is needed. Rejected rows are published first, so valid rows never appear in landing before the
    load's rejects are persisted. Retrying with the same ``tag`` replaces the earlier attempt.
    """
    valid, rejected = split_on_null_keys(df, [entity.key])
    writes = {
        warehouse.quarantine: to_quarantine_records(
            rejected, [entity.key], entity.name
        ),
        warehouse.landing(entity): valid,
    }
    drafts = run_in_parallel(
        warehouse.spark,
        lambda table: table.draft(writes[table], tag, arranged=True),
        writes,
    )
    quarantined_count, written_count = (
        table.add(draft, tag) for table, draft in zip(writes, drafts)
    )
    return written_count, quarantined_count


def roll_back_batch(
    warehouse: Warehouse, entity: Entity, source_system: str, batch_id: str
) -> None:
    """Remove one source's batch from landing and quarantine.

    A fallback load shares its batch id with the primary load it replaced, so the source is part of the match.
    Rows restored from an export are matched on their load metadata columns; rows from other loads are never removed.
    """
    tag = build_load_tag(entity, source_system, batch_id)
    tag_prefix = build_load_tag(entity, source_system, "")
    quarantine = warehouse.quarantine

    def is_restored(folder: Folder) -> bool:
        return not (folder.tag or "").startswith(tag_prefix)

    def belongs_to_batch(folder: Folder) -> bool:
        return (
            folder.partition == (source_system, batch_id)
            if is_restored(folder)
            else folder.tag == tag
        )

    warehouse.landing(entity).remove(belongs_to_batch)
    quarantine.remove(belongs_to_batch)
    is_batch_row = F.array("table_name", "source_system", "run_id") == F.lit(
        [entity.name, source_system, batch_id]
    )
    for folder in quarantine.folders_holding(
        lambda records: records.filter(is_batch_row), is_restored
    ):
        quarantine.publish(
            quarantine.draft(
                quarantine.read([folder]).filter(~is_batch_row), folder.tag
            ),
            [folder],
        )
