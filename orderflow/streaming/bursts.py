"""Sessionize ERP error messages with the same text into bursts.

The data is skewed: one text can account for most messages, and a session window would send all of them to one task.
Instead, messages are pre-aggregated into time slots as long as the session gap, so a slot never contains two bursts of
the same text. Only the slot aggregates, whose count is bounded by the time range, are then sorted and sessionized.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.dates import format_year_month, seconds_between
from orderflow.operators.rows import select_with_computed
from orderflow.operators.skew import skew_join
from orderflow.operators.staging import first_message_text
from orderflow.sinks.versioned import VersionedTable
from orderflow.storage import resolve_job_dir
from orderflow.streaming.arrivals import read_table_stream
from orderflow.streaming.increments import run_stream

_SPAN_SCHEMA = "message_text string, started_at timestamp_ntz, ended_at timestamp_ntz, message_count bigint"
_BURSTS_SCHEMA = f"{_SPAN_SCHEMA}, document_count bigint"
_SLOTS_SCHEMA = f"{_SPAN_SCHEMA}, slot bigint, doc_ref string"


def stream_message_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    pause_seconds: int = 600,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Group incoming error messages with the same text into bursts, so that one alert covers many messages.

    A burst ends after a gap of ``pause_seconds``. The versioned table ``message_bursts`` holds all bursts, including
    open ones. An out-of-order message is still added to its burst, and may merge two bursts into one.
    """
    output_dir = resolve_job_dir(spark, output_dir)
    session_gap = timedelta(seconds=pause_seconds)
    partition_month = format_year_month("ended_at")
    slots_table = VersionedTable(spark, f"{output_dir}/message_slots", _SLOTS_SCHEMA)
    bursts_table = VersionedTable(
        spark, f"{output_dir}/message_bursts", _BURSTS_SCHEMA, partition_month
    )

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        if not slots_table.has_reached(micro_batch_id):
            slots_table.append(
                _summarise_by_slot(batch_df, pause_seconds), micro_batch_id
            )
        min_created_at = batch_df.agg(F.min("created_at").cast("string")).first()[0]
        if min_created_at is None:
            return
        # Bursts that ended a full gap before the new messages cannot change. Recompute the rest from their first slot.
        is_affected = F.col("ended_at") > _moment(min_created_at) - session_gap
        affected_range_df = (
            bursts_table.read()
            .filter(is_affected)
            .agg(F.min("started_at").cast("string"), F.collect_set(partition_month))
        )
        min_started_at, partitions = affected_range_df.first()
        recent_slots_df = slots_table.read().filter(
            F.col("ended_at")
            >= _moment(min(min_created_at, min_started_at or min_created_at))
        )
        recomputed_df = _sessionize_slots(recent_slots_df, session_gap).filter(
            is_affected
        )
        bursts_table.replace(
            bursts_table.read(partitions)
            .filter(~is_affected)
            .unionByName(recomputed_df),
            micro_batch_id,
            partitions,
        )

    replay_dir = f"{output_dir}/replays/message_bursts"
    replay_order = ["created_at", "transaction_id"]
    stream_df = read_table_stream(
        spark, data_dir, "staging_messages", landing_dir, replay_dir, order=replay_order
    )
    messages_df = stream_df.withColumn("message_text", first_message_text()).dropna(
        subset="message_text"
    )
    run_stream(
        messages_df, process_batch, f"{bursts_table.path}/checkpoint", poll_seconds
    )
    return bursts_table.read()


def _moment(timestamp: str) -> Column:
    return F.lit(timestamp).cast("timestamp_ntz")


def _aggregate_time_span(
    start_col: str = "started_at", end_col: str = "ended_at"
) -> tuple[Column, Column]:
    return F.min(start_col).alias("started_at"), F.max(end_col).alias("ended_at")


def _summarise_by_slot(messages_df: DataFrame, slot_seconds: int) -> DataFrame:
    """Aggregate by text, time slot and document. Grouping by document allows exact distinct counts per burst."""
    epoch_seconds = F.floor(
        seconds_between(_moment("1970-01-01"), F.col("created_at"))
    ).cast("bigint")
    slot = (epoch_seconds - F.pmod(epoch_seconds, F.lit(slot_seconds))).alias("slot")
    return messages_df.groupBy("message_text", slot, "doc_ref").agg(
        *_aggregate_time_span("created_at", "created_at"),
        F.count("*").alias("message_count"),
    )


def _sessionize_slots(summaries_df: DataFrame, session_gap: timedelta) -> DataFrame:
    """Merge each text's consecutive slots into bursts, starting a new burst after a gap of at least ``session_gap``."""
    slot_window = Window.partitionBy("message_text").orderBy("slot")
    starts_new_burst = (
        F.col("started_at") >= F.lag("ended_at").over(slot_window) + session_gap
    )
    slots_df = (
        summaries_df.groupBy("message_text", "slot")
        .agg(*_aggregate_time_span())
        .withColumn("follows_pause", starts_new_burst)
    )
    burst_ids_df = select_with_computed(
        slots_df,
        "message_text",
        "slot",
        burst=F.count_if("follows_pause").over(slot_window),
    )
    return (
        skew_join(summaries_df, burst_ids_df, ["message_text", "slot"])
        .groupBy("message_text", "burst")
        .agg(
            *_aggregate_time_span(),
            F.sum("message_count").alias("message_count"),
            F.count_distinct("doc_ref").alias("document_count"),
        )
        .drop("burst")
    )
