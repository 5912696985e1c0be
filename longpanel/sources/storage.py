"""Where jobs keep the tables they write.

Output and quarantine tables live under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor can read and write them and they survive the loss
of any one machine.  The folder is read from the session; nothing here picks a local path.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when the session names none."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; output tables are "
            "written there"
        )
    return path


def table_dir(spark: SparkSession, name: str, source: str) -> str:
    """A stable folder for table ``name`` built from the input at ``source``.

    Stable, so that rerunning a job replaces its earlier output instead of adding a copy.
    """
    # A path with a scheme is complete as it is.
    source = source if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "longpanel", tag, name)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for a table that a job returns, so that a rerun leaves earlier results alone."""
    return os.path.join(shared_dir(spark), "longpanel", "runs", f"{name}-{uuid.uuid4().hex}")
