"""Test that processing batches stay bounded regardless of Spark's input batch size."""

import random

import numpy as np
import pyarrow as pa
import pytest

from flightpulse.llm.arrays import rebatch_by_group
from flightpulse.llm.frames import (
    configure_arrow_batch_size,
    scratch_folder,
    with_text_results,
)
from flightpulse.sources.files import Folder
from tests.llm.corpus import collect_ordered_by_id, create_documents_df

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize("arriving_rows", [1, 7, 1000])
def test_rebatch_preserves_groups_and_only_single_group_batches_exceed_limit(
    arriving_rows,
):
    keys = sorted([*random.Random(0).choices(range(60), k=200), *[30] * 40])
    rows = pa.record_batch({"key": keys})
    input_batches = [
        rows[:0],
        *(
            rows[start : start + arriving_rows]
            for start in range(0, 240, arriving_rows)
        ),
    ]
    batches = [
        batch["key"].to_pylist() for batch in rebatch_by_group(input_batches, "key", 10)
    ]
    assert sum(batches, []) == keys
    assert all(
        previous[-1] < current[0] for previous, current in zip(batches, batches[1:])
    )
    assert all(len(batch) <= 10 or len(set(batch)) == 1 for batch in batches)


@pytest.mark.parametrize("arriving_bytes", ["100", "10000000"])
def test_rebatches_texts_and_preserves_configured_arrow_batch_size(
    spark, arriving_bytes
):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, arriving_bytes)
    configure_arrow_batch_size(session)
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == arriving_bytes

    docs_df = create_documents_df(
        session, ["x" * 3000] * 7 + ["x" * 50_000, None]
    ).coalesce(1)
    batch_sizes_df = with_text_results(
        docs_df,
        "rows long",
        lambda texts: (np.full(len(texts), len(texts)),),
        batch_bytes=10_000,
    )
    assert collect_ordered_by_id(batch_sizes_df, "rows") == [3] * 6 + [1] * 3


def test_scratch_folder_is_deleted_on_failure(spark):
    with pytest.raises(OSError, match="made up"), scratch_folder(spark, "test") as path:
        assert Folder(spark, path).exists()
        raise OSError("failure made up for the test")
    assert not Folder(spark, path).exists()
