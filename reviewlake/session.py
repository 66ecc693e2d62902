"""Where jobs put what they write.

Every job writes below one shared output root. It is taken, in order, from the
session setting ``spark.reviewlake.output.dir``, or a ``reviewlake`` folder inside the
session's checkpoint directory (``spark.checkpoint.dir``). On a local master with
neither set, a fresh temporary folder is used; on a cluster the job refuses to
guess, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.reviewlake.output.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting one only on a local master."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="reviewlake-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Shared folder below which jobs write their tables."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    # Spark adds a folder of its own for each application; runs must be found by later ones.
    shared, _, _ = ensure_checkpoint_dir(spark).rstrip("/").rpartition("/")
    return shared + "/reviewlake"


def new_run_id() -> str:
    """Sortable, unique name for one run of a job."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:10]
