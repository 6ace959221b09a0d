"""Where jobs keep checkpoints and intermediate tables.

Everything goes under the session's checkpoint folder (``spark.checkpoint.dir``
or ``SparkContext.setCheckpointDir``), which on a cluster must be shared
storage that every executor and the driver can reach. Only a local-mode
session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid


def checkpoint_root(spark) -> str:
    """The session's checkpoint folder, set up for local sessions that lack one."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")


def run_folder(spark, name: str) -> str:
    """A new, unique folder for one run of a job, under the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/tarmac/{name}-{uuid.uuid4().hex}"


def store_folder(spark, name: str, data_dir: str) -> str:
    """The folder of a stored table that belongs to a data folder: the same for every run of the session."""
    return f"{checkpoint_root(spark).rstrip('/')}/tarmac/{name}-{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"
