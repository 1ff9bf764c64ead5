"""Where jobs put the tables they write.

Every job writes into the shared folder the cluster names in
``spark.checkpoint.dir`` (the same place ``DataFrame.checkpoint`` uses), so
that written tables survive the loss of any executor and are visible to all
of them.  Each run takes a fresh sub-folder; nothing is ever written over a
path that is being read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` on this session."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A local session runs every task on this machine, so a local folder
        # is shared by all of them; a cluster must name its shared folder.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strata-local-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "strata writes its tables under spark.checkpoint.dir; set it to a "
            "folder that every executor can reach (HDFS, S3, a shared mount)."
        )
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused path for a table called ``name`` under the shared folder."""
    return f"{shared_root(spark)}/strata/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared folder when it is unset."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/strata/rdd-checkpoints")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable by Python workers on every executor.

    Pandas UDFs defined here call helpers of the package, so the workers need
    it too.  The package is zipped once per application and handed to
    ``SparkContext.addPyFile``, which ships it with the job (as
    ``--py-files`` would).
    """
    import os
    import tempfile
    import zipfile

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="strata-code-"), "strata.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
