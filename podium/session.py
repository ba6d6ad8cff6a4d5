"""Session construction and the shared work folder.

Jobs that write tables (reports, the enriched base table, ingest output,
streaming checkpoints) place them under one shared folder. On a cluster that
folder is ``spark.checkpoint.dir``, which must name storage every executor can
reach. Only a local session without that setting gets a private folder of its
own, created once per session.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.podium.output.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "podium",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time, and splits skewed join partitions. The web UI stays off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


#: Folders made for local sessions without settings, by application.
_OWN_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, the same in every session.

    Order of preference: ``spark.podium.output.dir``, ``spark.checkpoint.dir``,
    the folder that the session was told to keep checkpoints in. Only a local
    session with none of them gets a fresh folder under the system temp area;
    on a cluster other executors wouldn't see it, so there it is an error.
    """
    for key in (OUTPUT_CONF, CHECKPOINT_CONF):
        if folder := spark.conf.get(key, None):
            return folder.rstrip("/")
    sc = spark.sparkContext
    if sc.applicationId in _OWN_DIRS:
        return _OWN_DIRS[sc.applicationId]
    if own := sc.getCheckpointDir():
        # Spark adds a random folder per application, which no later session would find.
        return own.rstrip("/").rpartition("/")[0]
    if not _is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_CONF} (or {OUTPUT_CONF}) to a folder on shared "
            "storage before running jobs that write tables"
        )
    return _OWN_DIRS.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="podium-"))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder; return it."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(spark.conf.get(CHECKPOINT_CONF, None) or f"{shared_dir(spark)}/checkpoints")
    return sc.getCheckpointDir()


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable output folder for ``job`` run over the input folder ``source``.

    The same job over the same input always lands in the same folder, in any
    session, so reruns replace their reports and streams resume.
    """
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/podium/{job}/{tag}"


def run_dir(spark: SparkSession, job: str, source: str) -> str:
    """A new folder for one run of ``job``, so that results of earlier runs,
    which are read lazily, stay readable."""
    return f"{job_dir(spark, job, source)}/run-{uuid.uuid4().hex}"


def run_together(actions: Sequence[Callable[[], object]]) -> list:
    """Run independent Spark actions (e.g. writes of small tables) from
    parallel driver threads, so their jobs are scheduled side by side.
    Returns their results in order; the first failure is raised."""
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
