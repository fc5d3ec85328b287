"""Session helpers: the lake's calendar is UTC, and shared work space comes from
``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


MIB = 1024 * 1024


def scale_conf(input_bytes: int, total_cores: int, target_partition_mib: int = 256) -> dict[str, str]:
    """Shuffle and scan sizing for an input of ``input_bytes`` on ``total_cores``.

    Shuffle partitions start at about one per ``target_partition_mib`` of input (never
    fewer than two waves of cores), so a wide stage at full size does not spill; adaptive
    execution then coalesces small stages to the advisory size and splits skewed join
    partitions at five times the median. Scan splits match the target so map tasks read
    one advisory-sized chunk each."""
    partitions = max(2 * total_cores, -(-input_bytes // (target_partition_mib * MIB)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": f"{target_partition_mib}m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_partition_mib}m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{target_partition_mib}m",
    }


def build_session(app_name: str = "cartlake", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC calendar, adaptive execution
    with skew-join splitting, Arrow for pandas exchange, and no web UI. ``conf`` adds
    settings, for example :func:`scale_conf` for a large input."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Every date and hour in the lake is a UTC calendar value."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and stream checkpoints.

    Read from ``spark.checkpoint.dir`` (or a directory set with ``setCheckpointDir``).
    Only a local-mode session without one gets a fresh private folder, since there the
    local disk is the whole cluster.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartlake-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/cartlake/{name}-{uuid.uuid4().hex[:12]}"
