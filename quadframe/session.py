"""Session settings, working folders and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are written for: adaptive execution re-plans joins and
# splits skewed partitions at run time, and all times are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "quadframe") -> SparkSession:
    """Create a session with the recommended settings (used by tests and local runs)."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder; set one only when the session has none.

    On a cluster ``spark.checkpoint.dir`` must name shared storage. A local
    session without it gets a fresh folder of its own.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            spark.sparkContext.setCheckpointDir(current)
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="quadframe-checkpoint-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared checkpoint folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def run_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder under the shared checkpoint folder fixed by ``job`` and its inputs.

    Runs of the same job over the same inputs get the same folder, so a
    rerun finds the stages an earlier run committed there.
    """
    key = hashlib.md5("\u0000".join(inputs).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/{job}-{key}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python file functions can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def checked_broadcast(df: DataFrame, max_rows: int = 1_000_000, max_bytes: int = 64 << 20) -> DataFrame:
    """Broadcast ``df`` only if it holds at most ``max_rows`` rows and about ``max_bytes`` of data.

    Used for configuration-sized tables (graph maps, dataset lists, scopes).
    The bound is measured, not assumed: one small job sums up rows and bytes
    per partition. Beyond either bound the frame is returned as is and Spark
    plans a shuffled join.
    """
    cells = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns]
    size = sum(cells[1:], cells[0]) if cells else F.lit(0)
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("b")).first()
    fits = row.n <= max_rows and (row.b or 0) <= max_bytes
    return F.broadcast(df) if fits else df


def spread(df: DataFrame, *cols) -> DataFrame:
    """``df`` hash-partitioned on ``cols`` into a fixed number of partitions.

    For rows that stand for work far larger than themselves (a file to
    decode or hash, a directory to list, an archive to expand): adaptive
    execution merges shuffle partitions by their bytes, which would put all
    such rows in one task. An explicit partition count is kept as is; it is
    the larger of the shuffle partitions and the default parallelism.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(n, *cols)


# Up to this many shuffle partitions a task writes its rows straight to disk, without holding any in memory.
UNBUFFERED_PARTITIONS = 200


def distinct_rows(df: DataFrame, *by: str) -> DataFrame:
    """The distinct rows of a large ``df``, in memory that no input split can drive up.

    A plain ``distinct`` first removes the repeats within each input split
    and has to remember all of the split's distinct rows for that; a split
    of well compressed Parquet unpacks to gigabytes. Here the rows are dealt
    out by their hash first, so a task only remembers its share of them.
    With ``by``, rows that agree in these columns share a task.
    """
    spark = df.sparkSession
    wanted = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(min(wanted, UNBUFFERED_PARTITIONS), *(by or df.columns)).distinct()


def ensure_dir(path: str) -> None:
    os.makedirs(local_path(path), exist_ok=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` completed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def _committed_attempt(spark: SparkSession, path: str) -> str | None:
    """``path`` or one of its ``path.attempt-*`` siblings whose write completed."""
    if committed(spark, path):
        return path
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}.attempt-*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern)
    if found:
        return sorted(str(f.getPath().getParent().toString()) for f in found)[0]
    return None


def fresh_path(spark: SparkSession, path: str) -> str:
    """``path`` if nothing is there yet, else a new ``path.attempt-<id>`` beside it.

    Output never replaces what is already at a path: a write that failed
    earlier is left where it is, and the next attempt goes next to it.
    """
    return path if not path_exists(spark, path) else f"{path}.attempt-{uuid.uuid4().hex[:12]}"


# Rows in a file of a large written table. Spark counts a file as 4 MB at least and reads up to 128 MB in one
# task (``spark.sql.files.openCostInBytes`` and ``maxPartitionBytes``), so a task reads 32 such files at most.
FILE_ROWS = 50_000


def staged_table(spark: SparkSession, path: str, build, partition_by: tuple[str, ...] = (),
                 file_rows: int = 0) -> DataFrame:
    """Read the committed Parquet stage at ``path``; build and write it first if there is none.

    ``build`` returns the DataFrame of the stage. A stage whose write failed
    has no ``_SUCCESS`` marker; it is left alone and the stage is written
    again beside it. Reading the written table back also cuts the lineage,
    so a lost executor never recomputes earlier stages. ``file_rows`` is as
    in ``materialize``.
    """
    done = _committed_attempt(spark, path)
    if done is None:
        done = fresh_path(spark, path)
        build().write.mode("errorifexists").partitionBy(*partition_by).option("maxRecordsPerFile", file_rows).parquet(done)
    return spark.read.parquet(done)


def committed_path(spark: SparkSession, path: str) -> str | None:
    """Where the completed write of the stage ``path`` is, if any."""
    return _committed_attempt(spark, path)

def materialize(df: DataFrame, row_group_bytes: int | None = None, file_rows: int = 0) -> DataFrame:
    """Compute ``df`` once into a table in the shared checkpoint folder and cut its lineage.

    Used for small intermediate results that several parts of a job read
    (relation counts are sized by the vocabulary, not by the data): each
    reader then scans the written table instead of recomputing the joins and
    shuffles behind it, and a lost executor does not recompute them either.
    One write job computes the frame (an eager RDD checkpoint would compute
    it twice, once to count and once to save). Readers unpack up to a whole
    row group at a time: ``row_group_bytes`` keeps it small where single rows
    are large. ``file_rows`` limits the rows of a file (0: no limit). Grouping
    a table first remembers all groups of an input split, and a full split of
    well compressed Parquet unpacks to gigabytes; small files keep it short.
    """
    spark = df.sparkSession
    path = work_dir(spark, "materialized")
    options = {"maxRecordsPerFile": file_rows}
    if row_group_bytes is not None:
        options["parquet.block.size"] = row_group_bytes
    df.write.mode("errorifexists").options(**options).parquet(path)
    return spark.read.parquet(path)
