"""Units and enrollments per term and department, kept current while extract rows stream in.

Extract files land in a folder and are read as a stream. Each ``row_no`` counts once, even
when a file is delivered again after a restart: the stream drops repeated line numbers with
state kept in the checkpoint. There is no watermark, because a row pulled years after its
term must still count in that term; the de-duplication state therefore holds every line
number seen (a RocksDB state store keeps it on disk, spread over the shuffle partitions).
The state keeps one 8-byte key per line number; the number of state partitions is the
session's ``spark.sql.shuffle.partitions`` at the first start and is fixed by the
checkpoint afterwards, so size it for the extract's lifetime before the first run.

The running totals (one row per term and department, a small table) are upserted after
every micro-batch into a versioned summary table: version ``v-<batch>`` is the previous
version with the batch's keys replaced. A replayed batch finds its version already
committed and writes nothing, so a restart never counts a row twice. Versions a query
run has superseded are removed by that run once newer ones are committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from unitwise.sources.tables import SCHEMAS, completed_run, publish_table

KEYS: tuple[str, ...] = ("term", "deptname")
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
VERSION_PREFIX = "v-"


def term_unit_totals(rows: DataFrame) -> DataFrame:
    """Running totals of a stream of extract rows: each line number once, late rows included."""
    once = rows.dropDuplicates(["row_no"])
    return once.groupBy("term", F.btrim("deptname").alias("deptname")).agg(
        F.count(F.lit(1)).alias("enrollments"), F.sum("units").alias("units")
    )


def _versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """Committed versions of the summary table as (batch, folder), newest first."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(VERSION_PREFIX):
            run = completed_run(spark, f"{root.rstrip('/')}/{name}")
            if run is not None:
                out.append((int(name[len(VERSION_PREFIX):]), run))
    return sorted(out, reverse=True)


def read_summary(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest committed summary (older than batch ``before`` when given), or None."""
    for batch, run in _versions(spark, root):
        if before is None or batch < before:
            return spark.read.parquet(run)
    return None


def upsert_summary(updates: DataFrame, batch_id: int, root: str) -> str | None:
    """Write version ``batch_id``: the previous version with the updated keys replaced.

    Returns the version folder when this call wrote it, None when it was already committed.
    """
    spark = updates.sparkSession
    target = f"{root.rstrip('/')}/{VERSION_PREFIX}{batch_id:020d}"
    if completed_run(spark, target) is not None:
        return None
    previous = read_summary(spark, root, before=batch_id)
    if previous is None:
        merged = updates
    else:
        replaced = updates.select(*[F.col(k).alias(f"_{k}") for k in KEYS])
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEYS]  # a null department is a key too
        merged = previous.join(replaced, same, "left_anti").unionByName(updates)
    publish_table(merged, target)
    return target


class _Upserts:
    """The foreachBatch sink: upserts each batch and removes the versions it superseded.

    Only versions written by this query run are removed, and only once a newer one is
    committed; the newest ``keep`` stay, so a restart always finds the latest summary.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 2):
        self.spark, self.root, self.keep = spark, root, max(1, keep)
        self.written: list[str] = []

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        target = upsert_summary(updates, batch_id, self.root)
        if target is None:
            return
        self.written.append(target)
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        while len(self.written) > self.keep:
            old = jvm.org.apache.hadoop.fs.Path(self.written.pop(0))
            old.getFileSystem(conf).delete(old, True)


def start_term_units(
    spark: SparkSession,
    source_dir: str,
    summary_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream over ``source_dir``; ``available_now`` processes what has landed, then stops."""
    if spark.conf.get(STATE_STORE_CONF, None) in (None, ""):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)
    reader = spark.readStream.schema(SCHEMAS["transcript"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    totals = term_unit_totals(reader.parquet(source_dir))
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_Upserts(spark, summary_dir))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_term_units(
    spark: SparkSession, source_dir: str, summary_dir: str, checkpoint_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Process every file landed so far (resuming from the checkpoint) and return the current summary."""
    query = start_term_units(spark, source_dir, summary_dir, checkpoint_dir, files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    summary = read_summary(spark, summary_dir)
    if summary is None:
        schema = "term int, deptname string, enrollments bigint, units double"
        return spark.createDataFrame([], schema)
    return summary.select("term", "deptname", "enrollments", "units")
