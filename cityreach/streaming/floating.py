"""Floating population kept current as trip legs arrive, with Structured Streaming.

Trip legs land as Parquet files in a folder, in load (``cargado_en``) order;
late rows are simply rows in a later file. Each micro-batch:

1. stacks the batch's in-city ends and reduces them to one candidate end per
   (cell, card): the minimum by (origin first, id_viaje, id_etapa, leg_id);
2. merges the candidates into the kept-end table with the same minimum, which
   is associative, commutative and idempotent, so arrival order, lateness and
   repeated rows cannot change the result;
3. recomputes the (cell, band) rider sums of the cells in the touched buckets.

Both tables are partitioned by a hash bucket of the cell, and a batch replaces
only the buckets it touched (dynamic partition overwrite), so a small late batch
rewrites a small part of the state. New bucket contents are staged first, since
a table cannot be overwritten while it is being read. A stop may fall between the
removal of a bucket's old files and the arrival of its new ones; a restart therefore
first puts the staged buckets in place again. They hold all that the bucket held
before, and a replayed batch merges its candidates into them once more, which the
idempotent minimum makes harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cityreach.operators import population

KEPT = "kept_ends"
OUTPUT = "riders"
STAGING = "_staging"
BUCKETS = 64


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("cell"), F.lit(buckets)).cast("int")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as failed:
        if failed.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # the table is written by the first micro-batch


def _replace_buckets(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)


def _is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` ran to its end."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def finish_interrupted(spark: SparkSession, out: str) -> None:
    """Put the last staged buckets in place, in case a stop interrupted that.

    Without a stop they are in place already and nothing changes. Staged tables that are not
    complete show that no bucket was touched yet. Riders staged by the batch before are still
    current, since a batch replaces buckets only after it staged both tables.
    """
    staged = {table: f"{out}/{STAGING}/{table}" for table in (KEPT, OUTPUT)}
    if all(_is_complete(spark, path) for path in staged.values()):
        for table, path in staged.items():
            _replace_buckets(spark.read.parquet(path), f"{out}/{table}")


def current_output(spark: SparkSession, out: str) -> DataFrame:
    """The riders table as of the last completed micro-batch."""
    table = _read_or_none(spark, f"{out}/{OUTPUT}")
    if table is None:
        raise RuntimeError(f"no micro-batch has completed under {out}")
    return table.drop("bucket")


def merge_batch(spark: SparkSession, legs: DataFrame, out: str, buckets: int = BUCKETS) -> None:
    """Fold one micro-batch of trip legs into the kept ends and the riders table."""
    legs = legs.repartition(spark.sparkContext.defaultParallelism)  # few tasks read an arriving file
    candidates = population.kept_ends(population.stack_trip_ends(legs)).withColumn("bucket", _bucket(buckets))
    staged_candidates = f"{out}/{STAGING}/candidates"
    candidates.write.mode("overwrite").parquet(staged_candidates)
    candidates = spark.read.parquet(staged_candidates)
    touched = candidates.select("bucket").distinct()
    old = _read_or_none(spark, f"{out}/{KEPT}")
    kept = candidates if old is None else old.join(touched, "bucket", "left_semi").unionByName(candidates)
    # a bucket is merged by one task and stays one file, here and where it is put in place
    kept = kept.repartition("bucket").groupBy("bucket", "cell", "id_tarjeta").agg(F.min("k").alias("k"))
    staged_kept = f"{out}/{STAGING}/{KEPT}"
    kept.write.mode("overwrite").partitionBy("bucket").parquet(staged_kept)
    kept = spark.read.parquet(staged_kept)
    riders = population.riders_per_band(kept).withColumn("bucket", _bucket(buckets))
    staged_riders = f"{out}/{STAGING}/{OUTPUT}"
    riders.repartition("bucket").write.mode("overwrite").parquet(staged_riders)
    _replace_buckets(kept, f"{out}/{KEPT}")
    _replace_buckets(spark.read.parquet(staged_riders), f"{out}/{OUTPUT}")


def run_until_caught_up(spark: SparkSession, landing_dir: str, schema, checkpoint_dir: str, out_dir: str,
                        files_per_batch: int = 1) -> DataFrame:
    """Process every file now in ``landing_dir`` and return the current riders table.

    Uses an available-now trigger, so the query stops when it has caught up;
    calling it again with the same checkpoint resumes where it stopped.
    """
    out = out_dir.rstrip("/")
    finish_interrupted(spark, out)
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    query = (
        stream.writeStream.foreachBatch(lambda df, _: merge_batch(spark, df, out))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_output(spark, out)
