"""Deduplicating a table with few duplicates shuffles only the duplicated rows."""

from newsloom.operators.ordering import deduplicate_by_key
from newsloom.runtime import materialize
from tests.comparing import assert_same_rows
from tests.traffic import measure_shuffle_bytes

KEYS, COPIES, ROW_BYTES = 3000, 30, 128


def _make_df_with_duplicates(spark):
    columns = (
        f"nullif(id % {KEYS}, 0) AS key",
        f"sha2(string(id % {KEYS}), {4 * ROW_BYTES}) AS content",
    )
    return materialize(spark.range(KEYS + COPIES).selectExpr(*columns))


def test_unique_rows_are_not_shuffled(spark):
    df = _make_df_with_duplicates(spark)
    actual, shuffle_bytes = measure_shuffle_bytes(
        lambda: deduplicate_by_key(df, "key").toArrow()
    )
    assert_same_rows(actual, df.distinct().toArrow())
    assert shuffle_bytes < KEYS * ROW_BYTES / 4


def test_removes_duplicates_when_too_many_to_broadcast(spark, without_broadcasts):
    df = _make_df_with_duplicates(spark)
    assert_same_rows(deduplicate_by_key(df, "key").toArrow(), df.distinct().toArrow())
