"""Streaming aggregations of bid activity: trending items and bidder sessions.

All on-time bids are counted, whether or not they are valid.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    timestamp_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from hammerlot.functions.rules import alias_columns
from hammerlot.functions.times import (
    EPOCH,
    timestamp_literal,
    to_micros,
    micros_between,
    period_index,
)
from hammerlot.operators.joins import lookup
from hammerlot.session import materialize
from hammerlot.sources.store import StagedVersion, Store
from hammerlot.streaming.sinks import MicroBatch, publish_steps

TREND_WINDOW = timedelta(hours=1)
TREND_SLIDE = timedelta(minutes=15)
MIN_TRENDING_BIDS = 5
_WINDOWS_PER_BID = TREND_WINDOW // TREND_SLIDE
_WINDOWS_PER_DAY = timedelta(days=1) // TREND_SLIDE

SESSION_GAP = timedelta(minutes=30)


def _first_open_window(watermark: datetime) -> int:
    """Return the index (slides since the epoch) of the first window ending after ``watermark``."""
    return (watermark - TREND_WINDOW - EPOCH) // TREND_SLIDE + 1


def _aggregate_bids_by_window(bids: DataFrame, windows: range) -> DataFrame:
    """Deduplicate bids and aggregate them per item for each window index in ``windows``.

    Repartitioning by item, bidder and day reduces skew from hot items. Bids are exploded into
    windows only after that shuffle, and are pre-aggregated per bidder before the next one.
    """
    slide_index = period_index("placed_at", TREND_SLIDE)
    keys = ["item_id", "bidder_id", "day"]
    first = greatest(slide_index - (_WINDOWS_PER_BID - 1), lit(windows.start))
    last = least(slide_index, lit(windows.stop - 1))
    days = sequence(floor(first / _WINDOWS_PER_DAY), floor(last / _WINDOWS_PER_DAY))
    day_start = col("day") * _WINDOWS_PER_DAY
    day_windows = sequence(
        greatest(first, day_start), least(last, day_start + _WINDOWS_PER_DAY - 1)
    )
    window_start = timestamp_micros(col("window") * to_micros(TREND_SLIDE))
    return (
        bids.filter(first <= last)
        .select("bid_id", "item_id", "bidder_id", "amount", "placed_at")
        .withColumn("day", explode(days))
        .repartition(*keys)
        .distinct()
        .withColumn("window", explode(day_windows))
        .groupBy(*keys, "window")
        .agg(*alias_columns(n="count(*)", best="max(amount)"))
        .groupBy("item_id", *alias_columns(window_start=window_start))
        .agg(
            *alias_columns(
                n_bids="sum(n)", n_bidders="count(bidder_id)", max_amount="max(best)"
            )
        )
    )


def trending_items_writer(
    bids: DataFrame, store: Store, min_bids: int = MIN_TRENDING_BIDS
) -> DataStreamWriter:
    """Append items with at least ``min_bids`` bids in a sliding hour to ``trending_items``.

    Each window is aggregated once, by the micro-batch that closes it. Only bids in open windows
    are carried over, so a backlog is processed without being held in state.
    """

    def process_batch(batch: MicroBatch, staged: StagedVersion) -> None:
        pending = batch.pending("bids", batch.carried("waiting_bids")).filter(
            "item_id IS NOT NULL"
        )
        closing_windows = range(
            _first_open_window(batch.horizon_before), _first_open_window(batch.horizon)
        )
        open_window_start = timestamp_literal(
            EPOCH + closing_windows.stop * TREND_SLIDE
        )
        staged.write_all(
            trending_items=_aggregate_bids_by_window(pending, closing_windows).filter(
                f"n_bids >= {min_bids}"
            ),
            waiting_bids=pending.filter(col("placed_at") >= open_window_start),
        )

    return publish_steps({"bids": bids}, store, process_batch)


def _sessionize(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each bidder's activity intervals into sessions and count bids per session and item.

    Intervals starting in the same time bucket of length ``gap`` share a session, so only buckets
    need sorting. With the default gap, even a bot has at most 48 a day, regardless of its bid rate.
    """
    bucketed = intervals.withColumn("slot", period_index("started_at", gap))
    bidder_window = Window.partitionBy("bidder_id").orderBy("slot")
    session_window = Window.partitionBy("bidder_id", "session")
    prev_end = F.max("last_at").over(
        bidder_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessions = (
        bucketed.groupBy("bidder_id", "slot")
        .agg(*alias_columns(first_at="min(started_at)", last_at="max(ended_at)"))
        .withColumn(
            "follows_gap", micros_between(prev_end, "first_at") > to_micros(gap)
        )
        .withColumn("session", count_if("follows_gap").over(bidder_window))
        .select(
            "bidder_id",
            "slot",
            F.min("first_at").over(session_window).alias("started_at"),
            F.max("last_at").over(session_window).alias("ended_at"),
        )
    )
    return (
        lookup(bucketed.drop("started_at", "ended_at"), sessions, ["bidder_id", "slot"])
        .groupBy("bidder_id", "started_at", "ended_at", "item_id")
        .agg(*alias_columns(n_bids="sum(n_bids)"))
    )


def bidder_sessions_writer(
    bids: DataFrame, store: Store, gap: timedelta = SESSION_GAP
) -> DataStreamWriter:
    """Append each session to ``bidder_sessions`` once no further bid can extend it.

    Open sessions are stored as one row per item rather than an array, so they have no size limit.
    """

    def process_batch(batch: MicroBatch, staged: StagedVersion) -> None:
        ready_bids, waiting_bids, _ = batch.release(
            "bids", batch.carried("waiting_bids")
        )
        new_intervals = (
            ready_bids.filter("bidder_id IS NOT NULL")
            .distinct()
            .select(
                "bidder_id",
                "item_id",
                *alias_columns(
                    started_at="placed_at", ended_at="placed_at", n_bids="1L"
                ),
            )
        )
        session_items = materialize(
            _sessionize(
                batch.carried("open_session_items").unionByName(new_intervals), gap
            )
        )
        is_closed = col("ended_at") <= timestamp_literal(batch.horizon - gap)
        staged.write_all(
            bidder_sessions=session_items.filter(is_closed)
            .groupBy("bidder_id", "started_at", "ended_at")
            .agg(*alias_columns(n_bids="sum(n_bids)", n_items="count(item_id)")),
            open_session_items=session_items.filter(~is_closed),
            waiting_bids=waiting_bids,
        )

    return publish_steps({"bids": bids}, store, process_batch)
