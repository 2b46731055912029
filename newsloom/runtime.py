"""Runtime helpers for bounded resource usage and fault tolerance on a cluster."""

import logging
import math
import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

logger = logging.getLogger(__name__)

OUTPUT_DIR_KEY = "spark.newsloom.output.dir"
MAX_TASKS = 100_000
MAX_BROADCAST_BYTES = 128 * 2**20
_ROW_OVERHEAD_BYTES = 48

_checkpoint_lock = threading.Lock()


def _is_single_process(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _checkpoint_lock:
        current_dir = sc.getCheckpointDir() or ""
        if (
            configured_dir
            and urlparse(configured_dir).path.rstrip("/") + "/" not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir and _is_single_process(spark):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="newsloom-"))
        elif not current_dir:
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, requested: str | None) -> str:
    """Return the job's output directory: ``requested`` if given, otherwise ``spark.newsloom.output.dir``.

    If neither is set, use a new directory under the Spark warehouse, or a temporary directory in local mode.
    """
    output_dir = requested or spark.conf.get(OUTPUT_DIR_KEY, None)
    if output_dir:
        logger.info("Writing to %s.", output_dir)
        return output_dir
    if _is_single_process(spark):
        output_dir = tempfile.mkdtemp(prefix="newsloom-output-")
    else:
        output_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/newsloom-output-{uuid.uuid4().hex}"
    logger.warning(
        "Writing to the new folder %s. Set %s for reruns to replace or resume it.",
        output_dir,
        OUTPUT_DIR_KEY,
    )
    return output_dir


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_parquet(frame: DataFrame, *partition_cols: str) -> DataFrame:
    """Materialize ``frame`` as Parquet, which is much cheaper than :func:`materialize` for many narrow rows.

    Filters on ``partition_cols`` benefit from partition pruning.
    """
    path = f"{get_shared_dir(frame.sparkSession)}/table-{uuid.uuid4().hex}"
    frame.write.parquet(path, partitionBy=list(partition_cols) or None)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return the task count for ``rows``, rounded up to a multiple of the core count and capped at ``MAX_TASKS``."""
    num_cores = spark.sparkContext.defaultParallelism
    return min(
        num_cores * max(math.ceil(rows / rows_per_task / num_cores), 1), MAX_TASKS
    )


def ensure_parallelism(stored: DataFrame, *keys: str) -> DataFrame:
    """Repartition a stored table before expensive per-row work if its partitions use at most half the cores."""
    num_cores = stored.sparkSession.sparkContext.defaultParallelism
    return (
        stored.repartition(num_cores, *keys)
        if 2 * stored.rdd.getNumPartitions() <= num_cores
        else stored
    )


def _value_size_expr(value_expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return f"16 + coalesce(octet_length({value_expr}), 0)"
    if isinstance(data_type, ArrayType):
        if isinstance(data_type.elementType, NumericType):
            return f"24 + 8 * coalesce(array_size({value_expr}), 0)"
        element_size_expr = _value_size_expr("element", data_type.elementType)
        return f"24 + coalesce(aggregate({value_expr}, 0, (so_far, element) -> so_far + {element_size_expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _value_size_expr(f"{value_expr}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, (NumericType, BooleanType)):
        return "8"
    raise TypeError(f"Cannot measure a column of type {data_type.simpleString()}.")


def estimate_table_size(frame: DataFrame) -> tuple[int, int]:
    """Return a table's row count and its estimated in-memory size in bytes as the build side of a join.

    Supports numeric, boolean, string, array and struct columns.
    """
    size_exprs = (
        _value_size_expr(f"`{field.name}`", field.dataType) for field in frame.schema
    )
    row_count, size_bytes = frame.selectExpr(
        "count(*)", f"sum({_ROW_OVERHEAD_BYTES} + {' + '.join(size_exprs)})"
    ).first()
    return row_count, size_bytes or 0


def fits_broadcast(size_bytes: int) -> bool:
    """Return whether a table of this size is within the broadcast threshold."""
    return size_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(frame: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint if the table is small enough; larger tables fall back to a shuffle join.

    ``size_bytes`` is a known upper bound on the size. If omitted, the table is scanned to estimate its size,
    so it should already be materialized.
    """
    estimated_bytes = (
        estimate_table_size(frame)[1] if size_bytes is None else size_bytes
    )
    return broadcast(frame) if fits_broadcast(estimated_bytes) else frame


def collect_settings(frame: DataFrame, description: str, max_rows: int) -> list[Row]:
    """Collect a small settings table to the driver, raising ``ValueError`` if it exceeds ``max_rows``."""
    rows = frame.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows:,} {description}.")
    return rows


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so their Spark jobs share the cluster. Return results in input order."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def summary_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small local DataFrame, e.g. of fitted coefficients, that can be read without a Spark job."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
