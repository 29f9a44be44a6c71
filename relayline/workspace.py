"""Work folders for checkpoints, landing, outputs and receipts.

Jobs that keep state put it under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the one set with ``SparkContext.setCheckpointDir``),
so that a lost executor or a restarted driver finds it again. Nothing is put in
a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    A local session that names none gets a folder under its warehouse location.
    On a cluster that may be one machine's own disk, so there it is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that all machines of the cluster share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(f"{warehouse}/_relayline_checkpoints")
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared root for one job run."""
    return f"{shared_root(spark)}/relayline/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """POSIX path of a ``file:`` URI or plain path, for code that writes with Python I/O."""
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return parsed.path if parsed.scheme else path
    raise ValueError(f"{path} is not a POSIX path reachable from Python workers")
