"""Where jobs put the tables and models they write.

On a cluster, ``spark.checkpoint.dir`` names a shared folder every executor can reach; jobs
write their outputs and lineage cuts below it. Only when the session has none (a local test
run) is one created in a fresh local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only when unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage; "
                                   "jobs write models, exports and lineage cuts below it")
            root = tempfile.mkdtemp(prefix="tripscope-ckpt-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder below the checkpoint root for one job's outputs.

    ``fresh=True`` gives a new, unique folder per call; ``fresh=False`` gives a stable
    folder for ``name`` (used for models that later jobs load).
    """
    base = checkpoint_root(spark).rstrip("/") + "/tripscope"
    if fresh:
        return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    return f"{base}/{name}"
