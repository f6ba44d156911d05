"""Alerts for reversals whose claim does not arrive in time.

Per claim id the stream keeps the first arrival of a reversal and of the claim
in its state store; only ids that a batch touches are handed on. A small table
beside it holds the reversals that still wait, like a queue of timers: a batch
that moves the arrival clock past a due time raises the alert and takes the
entry out. So the work of a batch follows its own rows and what is waiting, not
the claims seen so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimflow.functions import all_present, is_present
from claimflow.schemas import REVERT_FIELDS
from claimflow.session import stream_state_on_disk
from claimflow.streaming.snapshots import SnapshotTable

WAITING_SCHEMA = "claim_id string, first_revert_at timestamp_ntz"
CLOCK_SCHEMA = "clock timestamp_ntz"
ALERT_SCHEMA = "claim_id string, first_revert_at timestamp_ntz, due_at timestamp_ntz, claim_arrived_at timestamp_ntz"


def start_waiting_reversals(
    reverts: DataFrame, claims: DataFrame, alerts_path: str, state_path: str, checkpoint: str, days: int = 7, trigger: dict | None = None
) -> StreamingQuery:
    """Raise an alert ``days`` after a valid reversal if no claim with its id has arrived by then; withdraw it if one comes.

    Changes are appended under ``alerts_path``: a row when an alert is raised,
    and one with ``claim_arrived_at`` when it is withdrawn. An alert is raised
    once, however often its reversal repeats. A batch that is repeated after a
    failure writes the same files again, so a restart loses and repeats nothing.
    The clock is the latest arrival in either stream.
    """
    spark, state = reverts.sparkSession, state_path.rstrip("/")
    nothing = F.lit(None).cast("timestamp_ntz")
    valid = all_present(REVERT_FIELDS)
    # Rows without a usable id still move the clock, in a group of their own.
    arrivals = reverts.select(
        F.when(valid, F.col("claim_id")).alias("claim_id"), F.when(valid, F.col("loaded_at")).alias("revert_at"), nothing.alias("claim_at"), "loaded_at"
    ).unionByName(claims.select(F.when(is_present("id"), F.col("id")).alias("claim_id"), nothing.alias("revert_at"), F.col("loaded_at").alias("claim_at"), "loaded_at"))
    batch_time = F.current_timestamp()  # fixed for a batch, also when it is repeated
    per_id = arrivals.withColumn("seen", batch_time).groupBy("claim_id").agg(
        F.min("revert_at").alias("first_revert_at"), F.min("claim_at").alias("claim_arrived_at"), F.max("loaded_at").alias("latest"),
        F.min(F.when(F.col("revert_at").isNotNull(), F.col("seen"))).alias("revert_seen"),
        F.min(F.when(F.col("claim_at").isNotNull(), F.col("seen"))).alias("claim_seen"), F.max("seen").alias("now"))
    waiting, clock = SnapshotTable(spark, f"{state}/waiting", WAITING_SCHEMA), SnapshotTable(spark, f"{state}/clock", CLOCK_SCHEMA)

    def merge(touched: DataFrame, batch_id: int) -> None:
        touched = touched.persist()
        now = touched.select(F.col("latest").alias("clock")).unionByName(clock.read(before=batch_id)).agg(F.max("clock").alias("clock"))
        clock.write(now, batch_id)
        passed = F.lit(clock.read().first()["clock"]).cast("timestamp_ntz")
        known = touched.where("claim_id is not null and first_revert_at is not null").select(
            "claim_id", "first_revert_at", "claim_arrived_at",
            (F.col("revert_seen") == F.col("now")).alias("new"), (F.col("claim_seen") == F.col("now")).alias("claim_new"))
        before = waiting.read(before=batch_id).withColumnRenamed("first_revert_at", "waiting_since")
        due = F.col("first_revert_at") + F.make_dt_interval(days=F.lit(days))
        rows = known.join(before, "claim_id", "full").select(
            "claim_id", F.coalesce("first_revert_at", "waiting_since").alias("first_revert_at"), "claim_arrived_at",
            (F.coalesce("new", F.lit(False)) | F.col("waiting_since").isNotNull()).alias("open"), F.coalesce("claim_new", F.lit(False)).alias("claim_new"),
        ).withColumn("due_at", due).persist()
        missed = F.col("claim_arrived_at").isNull() | (F.col("claim_arrived_at") > F.col("due_at"))
        raised, withdrawn = F.col("open") & missed & (F.col("due_at") < passed), ~F.col("open") & F.col("claim_new")
        rows.where(raised | withdrawn).select("claim_id", "first_revert_at", "due_at", "claim_arrived_at").write.mode("overwrite").parquet(
            f"{alerts_path.rstrip('/')}/batch={batch_id}")
        waiting.write(rows.where(F.col("open") & F.col("claim_arrived_at").isNull() & (F.col("due_at") >= passed)), batch_id)
        rows.unpersist()
        touched.unpersist()

    writer = per_id.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    with stream_state_on_disk(spark):
        return writer.outputMode("update").foreachBatch(merge).start()


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The present state of every alert: withdrawn when ``claim_arrived_at`` is set.

    Where the reversals are read ahead of the claims, a claim that had arrived
    in time can turn up after its alert; such an alert is void and left out.
    """
    columns = [field.split()[0] for field in ALERT_SCHEMA.split(", ")]
    changes = spark.read.schema(f"{ALERT_SCHEMA}, batch bigint").parquet(alerts_path)
    last = changes.groupBy("claim_id").agg(F.max_by(F.struct(*columns[1:]), "batch").alias("last")).select("claim_id", "last.*")
    return last.where("claim_arrived_at is null or claim_arrived_at > due_at")
