import random

import pytest

from paystrata.llm.frames import BROADCAST_THRESHOLD_CONF


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def nothing_is_small(settings):
    """Force the large-corpus code paths: shuffle joins, multiple tasks and multiple Arrow batches per task."""
    settings(BROADCAST_THRESHOLD_CONF[0], -1)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 23)


@pytest.fixture(params=["small", "large"])
def large(request):
    """Run a test on both the small- and large-corpus code paths, returning True for the latter."""
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")
    return request.param == "large"
