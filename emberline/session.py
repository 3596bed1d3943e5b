"""Where a run writes its tables, reports and stream checkpoints.

Everything goes under the shared folder the cluster names in
spark.checkpoint.dir, so that lost executors and restarted drivers find it.
Only a session without that setting (a local test) gets a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: The most bytes of rows that Spark hands to a Python worker at once, and what the text operators ask for.
BATCH_CONF, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up locally if the session has none."""
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        try:
            root = spark.conf.get(CHECKPOINT_CONF)
        except Exception:
            root = None
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rsplit("/", 1)[0]
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the driver and all executors")
        # A local session (a test) has no shared folder; its own temporary one serves.
        root = tempfile.mkdtemp(prefix="emberline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def small_batches(spark: SparkSession) -> None:
    """Have this session hand rows to Python workers a few megabytes at a time, unless it has a setting of its own.

    By default a batch of long texts takes up to 64 MB, in the executor and again
    in its worker, and a worker keeps much of that for as long as it lives.
    """
    if BATCH_CONF not in spark.conf.getAll:
        spark.conf.set(BATCH_CONF, str(BATCH_BYTES))


def materialize(df: DataFrame) -> DataFrame:
    """Store `df` once in the shared checkpoint folder and read it from there.

    For a result used several times: the input is read once, and the stored
    copy survives the loss of the executors that computed it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_workspace(spark: SparkSession, name: str = "run") -> str:
    """A fresh folder for one run's outputs under the checkpoint root."""
    return f"{checkpoint_root(spark)}/emberline/{name}-{uuid.uuid4().hex[:12]}"
