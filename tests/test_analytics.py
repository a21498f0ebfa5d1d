"""Validate estimates against exact counts, groupings against brute force, and models against held-out data."""

import numpy as np
import pytest

from paystrata.analytics import segments
from paystrata.plans.expected import (
    CUSTOMER_SUMMARY,
    STAGED_CUSTOMERS,
    STAGED_TRANSACTIONS,
)
from tests.support import to_multiset, create_dataframe, values


@pytest.mark.parametrize("distinct_points", [0, 1, 3])
def test_assigns_one_segment_per_point_when_fewer_points_than_segments(
    spark, distinct_points
):
    rows = [(float(i), 1.0, 0.5) for i in range(distinct_points)] * 2
    segmented_df = segments.assign_segments(
        create_dataframe(spark, rows, dict.fromkeys(segments.FEATURE_COLUMNS, "double"))
    )
    assert (
        len(to_multiset(segmented_df))
        == len(to_multiset(segmented_df, "segment"))
        == distinct_points
    )
