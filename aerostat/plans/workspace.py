"""Where jobs write intermediate and published tables.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``, or
the one given to ``SparkContext.setCheckpointDir``; neither is ever replaced.
Only a local-mode session with no such folder (tests, a laptop) gets a fresh
temporary one, which is then its checkpoint folder too.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get(_CONF, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(f"set {_CONF} to a folder shared by all executors")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="aerostat-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``, under the shared root."""
    return f"{shared_root(spark)}/{job}/{uuid.uuid4().hex}"
