"""Utilities for Spark's Python workers, which are reused across tasks and share their executor's memory."""

import ctypes
import os
import platform
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

import placeknot


def configure_worker_path() -> None:
    """Add the running copy of this package to the workers' PYTHONPATH in local mode. Clusters use --py-files."""
    sc = SparkSession.active().sparkContext
    package_root = str(Path(placeknot.__file__).resolve().parents[1])
    python_paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if sc.master.startswith("local") and package_root not in python_paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [package_root, *python_paths])
        )


def release_memory() -> None:
    """Return freed memory to the OS. The allocators would otherwise keep a worker at its peak memory usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
