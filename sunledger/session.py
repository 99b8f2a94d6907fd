"""Session helpers: a shared checkpoint folder and the settings the jobs assume."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the SparkContext or `spark.checkpoint.dir`. Only a local session
    (as in tests) without either gets a private folder; elsewhere that is an error,
    because executors on other machines could not read a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors (e.g. on HDFS or object storage)"
            )
        conf = tempfile.mkdtemp(prefix="sunledger-checkpoint-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/sunledger/{purpose}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet in the shared checkpoint folder and read it back.

    One job computes and writes the rows (a reliable `checkpoint()` computes them
    twice), and the returned plan starts from the written files, so later stages
    neither grow the plan nor recompute the inputs, and a lost executor costs at
    most the stage that was running.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def recommended_conf(shuffle_partitions: int = 8) -> dict[str, str]:
    """Settings the jobs are written for; callers may pass them to their builder."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def local_session(app: str = "sunledger", cores: int = 8) -> SparkSession:
    """A local session with the recommended settings (tests, benchmarks, examples)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in recommended_conf(cores).items():
        builder = builder.config(k, v)
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
