"""Session helpers: the settings the jobs rely on, and where jobs may write intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Duplicate keys in a record keep the last value, as the vendors' own JSON decoders do; times are UTC instants,
# so day boundaries and zone-less times never depend on the cluster's zone. The JVM only interprets methods of more than
# 8,000 bytes, and a feed's mapping rules make one if Spark fuses them; beyond this limit Spark splits them into small ones.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings every job needs (idempotent)."""
    for k, v in REQUIRED_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    return spark


def local_session(
    app: str = "trailhead", cores: str = "*", shuffle_partitions: int = 8, driver_memory: str = "8g"
) -> SparkSession:
    """A local session for development and tests, with the UI off and UTC as the session zone."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return prepare(spark)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write intermediate tables, event lines and checkpoint rows under it. Only when the session names none
    (a local test session) is a private folder created and registered as the checkpoint folder; on a cluster, whose
    machines would each write to a disk of their own, that is an error.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        d = tempfile.mkdtemp(prefix="trailhead-ckpt-")
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir() or d
    return d


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of one job."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def session_cached(fn):
    """Memoize a builder of Column expressions for the life of the active SparkContext.

    Column expressions are unresolved trees of names, so one built tree serves every DataFrame of the session.
    Building a feed's rule set takes thousands of round trips to the JVM; caching it keeps repeated jobs cheap.
    """
    import functools

    from pyspark import SparkContext

    cache: dict = {}

    @functools.wraps(fn)
    def wrapper(*args):
        sc = SparkContext._active_spark_context
        key = (id(sc), args)
        if key not in cache or cache[key][0] is not sc:
            cache[key] = (sc, fn(*args))
        return cache[key][1]

    return wrapper

