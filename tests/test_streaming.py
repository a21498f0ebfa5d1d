"""Run each stream on three input batches, restarting after each and injecting one failure just after a batch is processed."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from paystrata.entities import TRANSACTIONS
from paystrata.operators.merge import MAX_DEFERRED_BATCHES
from paystrata.streaming import appends
from tests.support import (
    to_multiset,
    make_landed_row,
    create_landed_df,
    march_timestamp,
    values,
)


@pytest.fixture
def stream(warehouse, tmp_path, settings):
    settings(MAX_DEFERRED_BATCHES[0], 2)

    def run_stream(job, batch_dfs):
        def process_then_fail(*args):
            job.handle(*args)
            raise OSError("made to fail")

        inbox = str(tmp_path / "inbox")
        for index, batch_df in enumerate(batch_dfs):
            batch_df.write.parquet(f"{inbox}/{index}")
            if index == 1:
                with pytest.raises(StreamingQueryException, match="made to fail"):
                    replace(job, handle=process_then_fail).start(
                        warehouse, inbox, drain=True
                    ).awaitTermination()
            job.start(warehouse, inbox, drain=True).awaitTermination()
        return job.result(warehouse)

    return run_stream


def split_randomly(df):
    return df.randomSplit([1.0] * 3, seed=7)


def test_deduplication_tolerates_clock_skew_with_bounded_state(
    spark, warehouse, stream
):
    late_offset = -timedelta(microseconds=1)
    batches = [
        [
            ("a", 1, march_timestamp(1)),
            ("a", 2, march_timestamp(1)),
            ("fast clock", 2, march_timestamp(30)),
            (None, 2, march_timestamp(2)),
            ("b", 2, None),
        ],
        [
            ("a", 4, march_timestamp(1)),
            ("on the limit", 4, march_timestamp(1)),
            ("c", 4, march_timestamp(1) + late_offset),
            ("a", 4, march_timestamp(3)),
        ],
        [
            ("fast clock", 20, march_timestamp(30)),
            ("a", 20, march_timestamp(1)),
            ("d", 20, march_timestamp(19)),
        ],
    ]
    landed_batches = [
        [
            make_landed_row(
                TRANSACTIONS, key, ingestion_day, transaction_timestamp=event_time
            )
            for key, ingestion_day, event_time in batch
        ]
        for batch in batches
    ]
    batch_dfs = [
        create_landed_df(spark, TRANSACTIONS, batch) for batch in landed_batches
    ]
    deduplicated_rows = to_multiset(
        stream(appends.FIRST_DELIVERIES, batch_dfs),
        "transaction_id",
        "transaction_timestamp",
        "ingested_at",
    )
    assert sorted(
        (key, event_time.day, ingested_at.day)
        for key, event_time, ingested_at in deduplicated_rows.elements()
    ) == [
        ("a", 1, 1),
        ("a", 3, 4),
        ("d", 19, 20),
        ("fast clock", 30, 2),
        ("on the limit", 1, 4),
    ]
    assert values(appends.deliveries_set_aside(warehouse).read(), "transaction_id") == [
        None,
        "a",
        "b",
        "c",
    ]
    assert values(appends.remembered_payments(warehouse).read(), "transaction_id") == [
        "d",
        "fast clock",
    ]
    state_table = appends.remembered_payments(warehouse)
    assert set(state_table.version(1).folders) & set(state_table.folders())
