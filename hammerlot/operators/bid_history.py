"""Auction history: price versions, lead changes, bid timing and daily snapshots."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
)

from hammerlot.functions.money import MONEY_TYPE, MONEY_TOTAL_TYPE
from hammerlot.functions.rules import first_match, alias_columns
from hammerlot.functions.times import (
    timestamp_literal,
    to_micros,
    micros_between,
    shifted,
    utc_date,
)
from hammerlot.operators.bidding import BID_COLUMNS, BID_ORDER, TOOK_LEAD, TOOK_PART
from hammerlot.operators.joins import lookup, union_by_name
from hammerlot.operators.ordered import (
    count_aggregate,
    nearest,
    scan,
    materialize_and_slice,
)
from hammerlot.session import materialize

# Maximum time remaining in an auction for each phase. All other bids are labelled `earlier`.
PHASES = {
    "last_minute": timedelta(minutes=1),
    "last_ten_minutes": timedelta(minutes=10),
    "last_hour": timedelta(hours=1),
    "last_day": timedelta(hours=24),
}


def item_price_history(outcomes: DataFrame, as_of: datetime) -> DataFrame:
    """Return every version of each item's highest bid with its validity period (SCD Type 2)."""
    leading_bids = outcomes.filter(TOOK_LEAD).select(
        *BID_COLUMNS,
        "starting_price",
        when(col("outcome") == "buy_now", col("placed_at"))
        .when(col("closed_at") < timestamp_literal(as_of), col("closed_at"))
        .alias("end_if_last"),
    )
    slicing = materialize_and_slice(leading_bids, ["item_id"], BID_ORDER)
    numbered = slicing.scan(
        slicing.rows, n_earlier=count_aggregate(), beaten=nearest("amount")
    )
    return slicing.scan(
        numbered, backwards=True, beaten_at=nearest("placed_at")
    ).selectExpr(
        "item_id",
        "coalesce(n_earlier, 0) + 1 AS version",
        "bid_id",
        "bidder_id AS leader_id",
        "amount",
        f"CAST(amount - coalesce(beaten, starting_price) AS {MONEY_TYPE}) AS raised_by",
        "placed_at AS valid_from",
        "coalesce(beaten_at, end_if_last) AS valid_to",
    )


def outbid_notices(outcomes: DataFrame) -> DataFrame:
    """Return a row for each time a user was outbid, with when they next regained the lead."""
    leading_bids = outcomes.filter(TOOK_LEAD).select(
        *BID_COLUMNS, "prior_max", "outcome"
    )
    with_previous_leader = scan(
        leading_bids, ["item_id"], BID_ORDER, loser_id=nearest("bidder_id")
    )
    # Losses and gains alternate per user and item, so the row after a loss is the regain.
    lead_changes = with_previous_leader.filter("loser_id != bidder_id").selectExpr(
        "*", "explode(array(loser_id, bidder_id)) AS user_id"
    )
    slicing = materialize_and_slice(lead_changes, ["item_id", "user_id"], BID_ORDER)
    return (
        slicing.scan(slicing.rows, backwards=True, regained_at=nearest("placed_at"))
        .filter("user_id = loser_id")
        .selectExpr(
            "bid_id",
            "item_id",
            "user_id",
            "prior_max AS lost_amount",
            "bidder_id AS new_leader_id",
            "amount",
            "placed_at AS outbid_at",
            "outcome = 'buy_now' AS by_buy_now",
            "regained_at",
        )
    )


def bid_timing(outcomes: DataFrame, as_of: datetime) -> DataFrame:
    """Count bids and wins per category and phase for auctions that ran to their deadline."""
    phase_rules = {
        name: f"time_left <= {to_micros(limit)}" for name, limit in PHASES.items()
    }
    bid_stats = materialize(
        outcomes.filter(expr(TOOK_PART) & (col("closed_at") < timestamp_literal(as_of)))
        .withColumn("time_left", micros_between("placed_at", "closed_at"))
        .withColumn("phase", first_match(phase_rules, "earlier"))
        .groupBy("item_id", "category_id", "bidder_id", "phase")
        .agg(
            *alias_columns(
                n_bids="count(*)",
                n_leads="count_if(outcome = 'lead')",
                best="max(amount) FILTER (WHERE outcome = 'lead')",
                bought_now="any(outcome = 'buy_now')",
            )
        )
    )
    sold_at_deadline = (
        bid_stats.groupBy("item_id")
        .agg(*alias_columns(winning="max(best)", ended_early="any(bought_now)"))
        .filter("winning IS NOT NULL AND NOT ended_early")
    )
    return (
        lookup(bid_stats, sold_at_deadline, "item_id")
        .groupBy("category_id", "phase")
        .agg(
            *alias_columns(
                n_bids="sum(n_bids)",
                n_bidders="count(DISTINCT bidder_id)",
                n_leads="sum(n_leads)",
                n_wins="count_if(best = winning)",
            )
        )
        .withColumn("win_rate", expr("n_wins / n_bids"))
    )


def _next_midnight(timestamp_col: str) -> Column:
    """Return the date of the first UTC midnight at or after ``timestamp_col``."""
    return date_add(utc_date(shifted(timestamp_col, -timedelta(microseconds=1))), 1)


def _highest_bid_periods(valid_bids: DataFrame) -> DataFrame:
    """Return date ranges over which an item's highest bid at midnight is constant.

    A range after a buy-now sale decrements the open auction count instead. Bids are pre-aggregated,
    so the window functions process one row per item and day regardless of bid volume.
    """
    item_columns = ["item_id", "category_id", "buy_now_price", "closed_at"]
    item_window = Window.partitionBy("item_id").orderBy("from_date")
    day_after_deadline = date_add(utc_date("closed_at"), 1)
    return (
        valid_bids.filter("amount > starting_price")
        .groupBy(*item_columns, _next_midnight("placed_at").alias("from_date"))
        .agg(*alias_columns(amount="max(amount)"))
        .withColumns(
            {
                "standing": F.max("amount").over(item_window),
                "to_date": least(
                    lead("from_date").over(item_window), day_after_deadline
                ),
            }
        )
        .selectExpr(
            "category_id",
            "from_date",
            "to_date",
            "if(standing >= buy_now_price, -1, 0) AS n_open",
            "if(standing >= buy_now_price, 0, 1) AS n_with_leader",
            "if(standing >= buy_now_price, NULL, standing) AS standing_value",
        )
    )


def daily_open_auctions(
    valid_bids: DataFrame,
    listings: DataFrame,
    categories: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Count open auctions and sum their highest bids per category at each UTC midnight.

    To avoid running settlement once per day, each period emits a positive delta on its first day
    and a negative delta after its last. A running sum over the calendar gives each daily snapshot.
    """
    measures = ["n_open", "n_with_leader", "standing_value"]
    open_periods = listings.select(
        "category_id",
        _next_midnight("listed_at").alias("from_date"),
        date_add(utc_date("closed_at"), 1).alias("to_date"),
        lit(1).alias("n_open"),
    )
    daily_deltas = (
        union_by_name([open_periods, _highest_bid_periods(valid_bids)])
        .filter("from_date < to_date")
        .selectExpr("*", "stack(2, from_date, 1, to_date, -1) AS (step_date, sign)")
        .groupBy(
            "category_id", greatest("step_date", lit(start_date)).alias("as_of_date")
        )
        .agg(*alias_columns(**{name: f"sum(sign * {name})" for name in measures}))
    )
    calendar = categories.select(
        "category_id",
        explode(sequence(lit(start_date), lit(end_date))).alias("as_of_date"),
    )
    running_window = Window.partitionBy("category_id").orderBy("as_of_date")
    totals = {
        name: coalesce(F.sum(name).over(running_window), lit(0)) for name in measures
    }
    return (
        calendar.join(daily_deltas, ["category_id", "as_of_date"], "left")
        .withColumns(totals)
        .withColumn("standing_value", col("standing_value").cast(MONEY_TOTAL_TYPE))
    )
