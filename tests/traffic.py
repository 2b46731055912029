"""Counting what a piece of work shuffles."""

from collections.abc import Callable
from pathlib import Path
from typing import Any

from pyspark import SparkFiles


def _shuffle_file_sizes() -> dict[Path, int]:
    scratch = Path(SparkFiles.getRootDirectory()).parents[1]
    sizes = {}
    for path in scratch.glob("blockmgr-*/*/shuffle_*.data"):
        try:
            sizes[path] = path.stat().st_size
        except FileNotFoundError:
            continue
    return sizes


def measure_shuffle_bytes(work: Callable[[], Any]) -> tuple[Any, int]:
    """The result of ``work`` in a local session, and the bytes of the shuffle files that it leaves."""
    earlier, result = _shuffle_file_sizes(), work()
    return result, sum(
        size for path, size in _shuffle_file_sizes().items() if path not in earlier
    )
