"""Each (part, lane) pair in the partition grid is processed in its own task, without a shuffle."""

import pyarrow as pa
from pyspark.sql.functions import spark_partition_id

from newsloom.operators.grid import map_partition_grid, split_by_partition
from newsloom.runtime import materialize_as_parquet
from tests.traffic import measure_shuffle_bytes

ROWS, PARTS, LANES = 24, 2, 3


def test_pairs_each_lane_row_with_each_full_part_once(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    df = spark.range(ROWS - 1, -1, -1, numPartitions=4)
    partitioned_df = materialize_as_parquet(
        df.selectExpr("id", f"id % {PARTS} AS a", f"id % {LANES} AS b"), "a", "b"
    )

    def make_batch_mapper(part_idx, batches):
        row_ids = [row_id for batch in batches for row_id in batch["id"].to_pylist()]
        return lambda batch: [
            pa.record_batch(
                {
                    "number": [part_idx] * len(batch),
                    "id": batch["id"],
                    "held": [row_ids] * len(batch),
                }
            )
        ]

    # The last part and the last lane are empty.
    parts = split_by_partition(partitioned_df, "a", PARTS + 1)
    lanes = split_by_partition(partitioned_df, "b", LANES + 1)
    grid_df = map_partition_grid(
        parts,
        lanes,
        make_batch_mapper,
        "number bigint, id bigint, held array<bigint>",
        order=["id"],
    )
    actual, shuffle_bytes = measure_shuffle_bytes(
        grid_df.withColumn("task", spark_partition_id()).collect
    )
    expected = [
        (part, row_id, list(range(part, ROWS, PARTS)))
        for part in range(PARTS)
        for row_id in range(ROWS)
    ]
    assert sorted(row[:3] for row in actual) == expected
    assert len({row.task for row in actual}) == PARTS * LANES
    assert shuffle_bytes == 0
