"""Selecting each user's latest request does not shuffle the article lists of their outdated requests."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from newsloom.operators import ordering
from newsloom.operators.requests import latest_requests
from newsloom.plans import steps
from newsloom.sources.dataset import Dataset
from tests.comparing import assert_same_rows
from tests.traffic import measure_shuffle_bytes

USERS, DAYS, READS = 100, 8, 100


def test_outdated_requests_are_not_shuffled(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "1m")
    rng = np.random.default_rng(0)
    table_dir = tmp_path / "behaviors.parquet"
    table_dir.mkdir()
    # Generate a random synthetic log with one file per day.
    for day in range(DAYS):
        rows = [
            {
                "impression_id": day * USERS + user,
                "user_id": f"U{user}",
                "history": " ".join(f"N{i}" for i in rng.integers(0, 10**6, READS)),
                "impressions": "N1-1 N2-0",
            }
            for user in range(USERS)
        ]
        pq.write_table(
            pa.Table.from_pylist(rows + rows[:3]), table_dir / f"{day}.parquet"
        )
    dataset = Dataset(spark, str(tmp_path))

    expected, baseline_bytes = measure_shuffle_bytes(
        latest_requests(dataset.table("behaviors")).toArrow
    )
    actual, shuffle_bytes = measure_shuffle_bytes(
        lambda: steps.current_requests(dataset)
    )
    assert_same_rows(actual.toArrow(), expected)
    assert shuffle_bytes < baseline_bytes / 3


@pytest.mark.parametrize("broadcasts", [True, False])
def test_keeps_latest_row_with_null_keys_ties_and_shared_sort_values(
    spark, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    latest = [("a", 2, 2), ("b", 1, 0), ("c", None, 1), (None, 5, 0)]
    outdated = [("a", 2, 1), ("a", 1, 9), ("b", None, 9), ("c", None, 0), (None, 2, 9)]
    df = spark.createDataFrame(
        outdated + latest + latest, "key string, number long, tie int"
    )
    actual = ordering.latest_per_key(
        ordering.prune_outdated_rows(df, "key", "number"), "key", "number", "tie"
    )
    assert sorted(map(tuple, actual.collect()), key=str) == sorted(latest, key=str)
