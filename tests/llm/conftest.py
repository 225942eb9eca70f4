import os
from pathlib import Path

import pytest

from fleetfit.llm.bloom import MAX_FILTER_BYTES
from fleetfit.llm.box_index import TREE_BYTES
from fleetfit.llm.components import MAX_EDGES_PER_TASK
from fleetfit.llm.near_duplicates import MAX_POSTING_FINGERPRINTS
from fleetfit.llm.repeated_passages import BUCKET_SUFFIXES, DEALT_RANGES
from fleetfit.llm.token_files import TOKENS_PER_FILE
from fleetfit.llm.vector_search import CELL_BYTES
from fleetfit.runtime import SLICE_ROWS

# Limits low enough that a small corpus is partitioned like a large one.
SMALL_LLM_LIMITS = {
    MAX_EDGES_PER_TASK.setting: "40",
    MAX_POSTING_FINGERPRINTS.setting: "3",
    BUCKET_SUFFIXES.setting: "150",
    DEALT_RANGES.setting: "5",
    TOKENS_PER_FILE.setting: "500",
    CELL_BYTES.setting: "400",
    TREE_BYTES.setting: "80",
    MAX_FILTER_BYTES.setting: "128",
    SLICE_ROWS.setting: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
}


@pytest.fixture(scope="session")
def cramped_spark(spark):
    session = spark.newSession()
    for setting, value in SMALL_LLM_LIMITS.items():
        session.conf.set(setting, value)
    return session


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
