"""Session settings and the shared working folder.

Jobs that store tables, checkpoints or streaming state put them under the
folder the cluster names in ``spark.checkpoint.dir``, so that every executor
sees the same files and a lost executor's work can be recomputed from them.
Only a local-mode session without that setting gets a folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Settings the package's plans are written for: adaptive execution (runtime
# broadcast of small sides, partition coalescing, skew-join splitting) and
# zone-free timestamps. Results do not depend on the session time zone (all
# event times are timestamp_ntz); UTC only fixes how processing instants print.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(
    app_name: str = "vitrine",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local-mode session without one gets a fresh folder, which is then also
    set as its checkpoint folder; a cluster session without one is an error,
    because a machine-local folder is not visible to other executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        # The context appends a random sub-folder; its parent is the shared one.
        return ctx_dir.rstrip("/").rsplit("/", 1)[0]
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="vitrine-")
    spark.sparkContext.setCheckpointDir(local)
    try:
        spark.conf.set("spark.checkpoint.dir", local)
    except Exception:  # some deployments reject core settings at run time
        pass
    return local


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """Storage root for tables built from ``source_dir``.

    One root per source folder, so runs over different inputs never overwrite
    each other's layers.
    """
    tag = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(source_dir.rstrip("/")))
    digest = hashlib.sha1(source_dir.encode()).hexdigest()[:8]
    return f"{shared_dir(spark)}/vitrine-warehouse/{tag}-{digest}"


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of ``purpose``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S_%f")
    return f"{shared_dir(spark)}/vitrine-runs/{purpose}-{stamp}-{os.getpid()}"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written under the shared folder and read back, for a result that
    several steps read: it is computed once, and an executor lost later costs
    only the reading."""
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def batch_id(at: datetime | None = None) -> str:
    """Run identifier in ``yyyyMMdd_HHmmss`` form (UTC)."""
    at = at or datetime.now(timezone.utc)
    return at.strftime("%Y%m%d_%H%M%S")
