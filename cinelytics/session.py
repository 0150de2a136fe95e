"""Where jobs keep their outputs when the caller names no location.

Jobs that write (catalogs, models, streaming checkpoints) default to a folder
under the shared checkpoint directory the cluster configures in
`spark.checkpoint.dir`, never a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint directory; an error if none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job outputs"
        )
    return root.rstrip("/")


def _slug(text: str) -> str:
    return re.sub(r"[^A-Za-z0-9_.-]+", "_", text).strip("_") or "default"


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused location under the checkpoint directory for one run."""
    return "/".join([checkpoint_root(spark), "cinelytics", *map(_slug, parts), uuid.uuid4().hex])


def stable_path(spark: SparkSession, *parts: str) -> str:
    """A location under the checkpoint directory that is the same on every run.

    Different parts never share one: each name carries a hash of the whole part.
    """
    names = [f"{_slug(p)}-{hashlib.sha256(p.encode()).hexdigest()[:16]}" for p in parts]
    return "/".join([checkpoint_root(spark), "cinelytics", *names])
