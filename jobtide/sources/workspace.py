"""Where jobs keep their state: a folder under the cluster's shared checkpoint directory.

The folder comes from the session's `spark.checkpoint.dir`, which on a cluster names shared
storage. Only a local-mode session without that setting gets a fresh temporary folder, and it
is recorded as the session's checkpoint directory so later calls reuse it.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; jobs keep their state there")
    root = tempfile.mkdtemp(prefix="jobtide-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job`; nothing in it is shared with other runs."""
    return f"{checkpoint_root(spark)}/jobtide/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """`df` written to a fresh folder and read back: what follows neither computes it again nor has to guess its size."""
    path = new_workspace(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller has made in the same run and doesn't need any more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
