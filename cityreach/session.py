"""Session-level helpers: checkpoint folder, size-checked broadcast, shipping kernels."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bounds under which a join side is broadcast; above either one the join shuffles.
DEFAULT_BROADCAST_ROWS = 200_000
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024

_shipped: set[str] = set()


def ship_kernels() -> None:
    """Pickle this package's functions by value so Python workers need no install of it.

    Arrow-batched UDFs defined here then travel with the task; they use only
    numpy, pandas and the standard library on the worker side.
    """
    import cityreach

    if "cityreach" not in _shipped:
        cloudpickle.register_pickle_by_value(cityreach)
        _shipped.add("cityreach")


def keep_union_keys_apart(spark: SparkSession) -> None:
    """Have Spark deal rows out anew after a union where a later step needs them by key.

    From 4.1 on, Spark takes a union of sides that are dealt out by one key as dealt out by it too. But adaptive
    execution may merge the partitions of each side differently, and then one key's rows lie in several tasks.
    """
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    keep_union_keys_apart(spark)
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; iterative and restartable jobs need a checkpoint "
                "folder every executor can reach"
            )
        # a single-machine session: a fresh local folder is reachable by every task
        configured = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder, for written intermediates."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete an intermediate that this run wrote to a ``scratch_path`` and no longer reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage: write ``df`` to the shared checkpoint folder and read it again.

    ``DataFrame.checkpoint`` would keep the size that Spark estimated. For joins that is the product of both sides'
    sizes, a number whose digits double with every round of a loop, until planning takes longer than the work.
    Files have a true size, so small sides are also broadcast.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
               max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` only when it is proven to hold at most ``max_rows`` rows and ``max_bytes``.

    The side is first checkpointed into the shared checkpoint folder, so it is
    computed once: the check counts and measures the written rows, and the join
    reuses them. For larger sides the join shuffles. Spark has to be told so: it goes by the size of the
    files, and rows that compress well may take a hundred times as much in memory.
    """
    side = reliable_checkpoint(df)
    return F.broadcast(side) if fits_broadcast(side, max_rows, max_bytes) else side.hint("merge")


def fits_broadcast(side: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                   max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``side`` holds at most ``max_rows`` rows and ``max_bytes`` of JSON text.

    Rows are counted first, so only few are turned into text, each where it lies.
    """
    if side.count() > max_rows:
        return False
    row = F.to_json(F.struct(*[F.col(f"`{c}`") for c in side.columns]))
    return (side.agg(F.sum(F.length(row))).first()[0] or 0) <= max_bytes
