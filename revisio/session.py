"""Session settings the jobs rely on, and the shared folder for state and lineage cuts."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# Settings that suit these jobs: adaptive execution re-plans joins and splits skewed partitions
# at run time, and broadcast joins stay behind Spark's measured-size threshold.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def state_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints, upsert targets, snapshots and lineage cuts live there so that a lost
    executor or a restarted job finds them. A cluster names this folder; only a session that names
    none (a local run) gets a fresh folder of its own, registered as its checkpoint folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="revisio-state-"))
        d = spark.sparkContext.getCheckpointDir()
    return d


_SHIPPED_FLAG = "spark.revisio.pyfiles.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per session.

    Only the few operators that run NumPy on executors need it. When the checkpoint folder is on
    a local or mounted file system, a zip of the package is staged there and added with
    ``addPyFile``; on a cluster whose shared folder is remote, ship the package with ``--py-files``
    or the cluster's environment instead, and this does nothing.
    """
    import os
    import uuid
    import zipfile

    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    spark.conf.set(_SHIPPED_FLAG, "true")
    root = state_dir(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    elif "://" in root:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = os.path.join(root, "pyfiles", uuid.uuid4().hex[:12])
    os.makedirs(staging, exist_ok=True)
    archive = os.path.join(staging, "revisio.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.join("revisio", os.path.relpath(full, pkg_dir)))
    spark.sparkContext.addPyFile(archive)


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and continue from there.

    Used where one intermediate result feeds two passes (for example the Gram-matrix pass and the
    residual pass of a regression), so the upstream plan runs once and a lost executor re-reads
    the checkpoint instead of recomputing the lineage.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(state_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def written(df):
    """Write ``df`` as a table in the shared checkpoint folder and read it from there.

    Cuts lineage like ``cut_lineage``, and also gives the planner the table's true size. A checkpoint
    hands on the estimate of its plan, which grows with each join of a loop until planning never ends."""
    import uuid

    path = f"{state_dir(df.sparkSession)}/written/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
