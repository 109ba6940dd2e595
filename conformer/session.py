"""Session-level helpers: the shared work folder and tuning defaults.

Jobs that must cut lineage or keep state (stream checkpoints, staged tables)
write under the folder the cluster names in ``spark.checkpoint.dir``, which
every executor can reach.  Only when no such folder is configured and the
session is local (as in tests) is a private temporary folder created and
registered; a cluster session without one is refused.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Upper bound on the rows of a side that may be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000
# A join or group key holding at least this many rows is treated as hot and salted.
DEFAULT_HOT_KEY_ROWS = 1_000_000
# Number of salt buckets a hot key is spread over.
DEFAULT_SALT_BUCKETS = 32


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's staged tables and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        # A single-machine session may keep its work in a private temporary folder.
        root = tempfile.mkdtemp(prefix="conformer-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the work root (not yet created)."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside a ``with`` block only."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def local_path(path: str) -> str:
    """Filesystem path of a ``file:`` URI or plain path, for local bookkeeping only."""
    return path[len("file:"):] if path.startswith("file:") else path


def ensure_dir(path: str) -> str:
    if "://" not in path or path.startswith("file:"):
        os.makedirs(local_path(path), exist_ok=True)
    return path
