"""Session helpers: the shared scratch folder and materialisation of
intermediate results.

Intermediate tables are cut from their lineage by writing them as Parquet in
the folder the cluster names in ``spark.checkpoint.dir``, so a lost executor
does not force a recomputation from the raw files. Where no checkpoint folder
is configured (a local run or a test), one is created for the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A local session without one gets a fresh temporary folder. A cluster
    session must name shared storage in ``spark.checkpoint.dir``: a folder on
    the driver's disk would not be readable by the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to shared storage (HDFS, object store) for intermediate tables"
            )
        configured = tempfile.mkdtemp(prefix="claimstar-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


# Folders that store_table made in this process, by their unique names.
_STORED: dict[str, str] = {}


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"claimstar-{uuid.uuid4().hex}", name)


def store_table(df: DataFrame, name: str = "table", spread_by: str | None = None,
                partitions: int | None = None) -> DataFrame:
    """Write `df` once as Parquet in a new folder under the checkpoint folder
    and return the written table, which later steps read column-pruned.

    spread_by: hash-partition on this column into `partitions` (default: the
    session's parallelism) before writing. Use it when the input came from too
    few scan splits (one large row group) for later steps to run in parallel.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    folder = os.path.dirname(path)
    _STORED[os.path.basename(folder)] = folder
    out = df
    if spread_by is not None:
        out = df.repartition(partitions or spark.sparkContext.defaultParallelism, spread_by)
    out.write.parquet(path)
    # The schema is known, so reading back skips discovering it from the files.
    return spark.read.schema(out.schema).parquet(path)


def discard_tables(*tables: DataFrame) -> None:
    """Delete tables that store_table wrote, once nothing will read them again.
    Anything else that a DataFrame reads is left alone."""
    for table in tables:
        sc = table.sparkSession.sparkContext
        names = {part for file in table.inputFiles() for part in file.split("/") if part in _STORED}
        for name in names:
            path = sc._jvm.org.apache.hadoop.fs.Path(_STORED.pop(name))
            path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def scan_is_narrow(df: DataFrame) -> bool:
    """True when a file scan has splits for half of the session's cores at most.

    With more, spreading the rows costs more than the idle cores would bring. Pass a
    plain scan: counting the partitions of a join runs its shuffles and broadcasts.
    """
    spark = df.sparkSession
    return 2 * df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
