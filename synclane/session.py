"""Session settings and scratch locations for jobs that write intermediate tables."""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(master: str = "local[*]", app: str = "synclane", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE and no web UI."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.codegen.maxFields", "400")
               .config("spark.sql.constraintPropagation.enabled", "false")
               .config("spark.driver.memory", "16g"))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def tune_for_wide_plans(spark: SparkSession) -> None:
    """Settings the wide item plans need on any session.

    Constraint inference grows much faster than the column count: over the 88-column item
    projections around window and join operators it can stall planning for minutes, so it is
    turned off.  Filters are still pushed down explicitly by the plans.
    """
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")


def tune_for_long_texts(spark: SparkSession) -> None:
    """Hand rows to Python in batches of a few megabytes, unless the session sets a size of its own.

    A task holds a batch several times over, beside the heap and in Python, and Spark's 64 MB are soon reached by rows that
    hold texts or parts of an index.  A row larger than the limit makes a batch of its own.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "4m")


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    conf = spark.sparkContext.getConf()
    value = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session without one gets a fresh
    temporary folder, which is then also made the checkpoint folder.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running sync jobs")
    root = tempfile.mkdtemp(prefix="synclane-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_scratch(spark: SparkSession, name: str) -> str:
    """A fresh folder below the scratch root, unique to this call."""
    root = scratch_root(spark)
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def retried(action: Callable[[], None], attempts: int, wait: float = 0) -> None:
    """Run ``action`` until it succeeds, ``attempts`` times at most; the last failure is raised.  The ``wait`` between them, in
    seconds, doubles each time."""
    for attempt in range(attempts):
        try:
            return action()
        except Exception:
            if attempt + 1 == attempts:
                raise
            time.sleep(wait * 2 ** attempt)
