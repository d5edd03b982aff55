"""Seller, sales and user activity reports. Months are in UTC and keyed by their first day."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, expr

from hammerlot.functions.money import MONEY_TOTAL_TYPE, total, sum_or_zero
from hammerlot.functions.rules import alias_columns
from hammerlot.functions.times import utc_month
from hammerlot.operators.auctions import SALE_PRICE, IS_SOLD
from hammerlot.operators.bidding import bids_within_terms
from hammerlot.operators.fulfillment import explode_order_parties
from hammerlot.operators.joins import flag_key_exists, lookup, union_by_name
from hammerlot.operators.ordered import (
    compute_rank_ranges,
    global_prefix_scan,
    sum_aggregate,
)
from hammerlot.operators.ratings import aggregate_ratings_for_role, with_rating_flags
from hammerlot.session import materialize


def _with_revenue_rank(sellers: DataFrame) -> DataFrame:
    """Add ``revenue_rank``: 1 plus the number of sellers with higher revenue. Ties share a rank."""
    revenue_counts = sellers.groupBy("revenue").agg(
        *alias_columns(n_sellers="count(*)", descending="-revenue")
    )
    ranks = global_prefix_scan(
        revenue_counts, ["descending"], n_ahead=sum_aggregate("n_sellers")
    ).selectExpr("revenue", "coalesce(n_ahead, 0) + 1 AS revenue_rank")
    return lookup(sellers, ranks, "revenue").select(*sellers.columns, "revenue_rank")


def seller_scorecards(
    items: DataFrame, orders: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Summarize listings, sales, repeat buyers, fulfillment, rating and revenue rank per seller."""
    listing_stats = items.groupBy("seller_id").agg(
        *alias_columns(
            n_listed="count(*)",
            n_open="count_if(state = 'open')",
            n_unsold="count_if(state = 'unsold')",
        )
    )
    sales_stats = (
        orders.groupBy("seller_id", "buyer_id")
        .agg(
            *alias_columns(
                n="count(*)", n_done="count_if(status = 'finalized')", paid="sum(price)"
            )
        )
        .groupBy("seller_id")
        .agg(
            *alias_columns(
                n_sold="sum(n)",
                n_finalized="sum(n_done)",
                revenue=total("paid"),
                n_buyers="count(*)",
                n_repeat_buyers="count_if(n >= 2)",
            )
        )
    )
    ratings = aggregate_ratings_for_role(feedback, "seller").selectExpr(
        "user_id AS seller_id", "avg_rating"
    )
    sellers = (
        listing_stats.join(sales_stats, "seller_id", "left")
        .fillna(0)
        .withColumn("sell_through", expr("try_divide(n_sold, n_sold + n_unsold)"))
        .join(ratings, "seller_id", "left")
    )
    return _with_revenue_rank(materialize(sellers))


def monthly_statements(orders: DataFrame) -> DataFrame:
    """Aggregate purchases and sales per user and month, with a running balance."""
    running_window = Window.partitionBy("user_id").orderBy("month_start")

    def sum_price_if(condition: str):
        return sum_or_zero(expr(f"if({condition}, price, NULL)"))

    return (
        explode_order_parties(orders)
        .groupBy("user_id", utc_month("created_at").alias("month_start"))
        .agg(
            *alias_columns(
                n_bought="count_if(role = 'buyer')",
                spent=sum_price_if("role = 'buyer'"),
                unconfirmed=sum_price_if("role = 'buyer' AND status = 'created'"),
                n_sold="count_if(role = 'seller')",
                earned=sum_price_if("role = 'seller'"),
            )
        )
        .withColumn(
            "balance",
            expr("sum(earned - spent)").over(running_window).cast(MONEY_TOTAL_TYPE),
        )
    )


def revenue_by_category_month(items: DataFrame) -> DataFrame:
    """Aggregate sales by category and month, with subtotals per dimension and a grand total."""
    sales = items.filter(IS_SOLD).withColumn("month_start", utc_month("ended_at"))
    grouping_sets_expr = """
        explode(array(
            struct('category_month' AS level, category_id, month_start),
            struct('category' AS level, category_id, NULL AS month_start),
            struct('month' AS level, NULL AS category_id, month_start),
            struct('total' AS level, NULL AS category_id, NULL AS month_start)
        )) AS cell
    """
    exploded_sales = sales.selectExpr(
        grouping_sets_expr, "state", "leader_id", "seller_id", f"{SALE_PRICE} AS price"
    )
    medians = (
        compute_rank_ranges(exploded_sales, ["cell"], "price")
        .filter("(n_values + 1) DIV 2 BETWEEN first_rank AND last_rank")
        .selectExpr("cell", "price AS median_price")
    )
    totals = exploded_sales.groupBy("cell").agg(
        *alias_columns(
            n_orders="count(*)",
            n_buy_now="count_if(state = 'sold_buy_now')",
            n_buyers="count(DISTINCT leader_id)",
            n_sellers="count(DISTINCT seller_id)",
            revenue=total("price"),
        )
    )
    return totals.join(medians, "cell").selectExpr("cell.*", "* EXCEPT (cell)")


def auction_funnel(
    items: DataFrame,
    orders: DataFrame,
    bids: DataFrame,
    users: DataFrame,
    feedback: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Count the ended auctions that reached each funnel stage, by category and listing month."""
    # Every sold item has a bid, so the bid log is only needed for unsold items.
    unsold_items = items.filter("state = 'unsold'")
    bidders = (
        bids_within_terms(bids, unsold_items, as_of)
        .select("item_id", "bidder_id")
        .distinct()
    )
    registered_bidders = bidders.join(
        users.selectExpr("user_id AS bidder_id"), "bidder_id"
    )
    unsold_with_bids = registered_bidders.select("item_id").distinct()
    flagged_orders = with_rating_flags(orders, feedback, as_of, roles=["buyer"])
    return (
        flag_key_exists(
            items.filter("state != 'open'"),
            "item_id",
            unsold_with_bids,
            "item_id",
            "was_tried",
        )
        .join(
            flagged_orders.select("item_id", "status", "buyer_has_rated"),
            "item_id",
            "left",
        )
        .groupBy("category_id", utc_month("listed_at").alias("month_start"))
        .agg(
            *alias_columns(
                n_ended="count(*)",
                n_bid_on=f"count_if(was_tried OR {IS_SOLD})",
                n_sold="count(status)",
                n_confirmed="count_if(status != 'created')",
                n_finalized="count_if(status = 'finalized')",
                n_rated="count_if(status = 'finalized' AND buyer_has_rated)",
            )
        )
    )


def registration_cohorts(
    users: DataFrame, bids: DataFrame, listings: DataFrame
) -> DataFrame:
    """Compute monthly retention per registration cohort. Users are active if they bid or list."""
    activity = union_by_name(
        [
            bids.selectExpr("bidder_id AS user_id", "placed_at"),
            listings.selectExpr("seller_id AS user_id", "listed_at"),
        ]
    )
    # A month counts if it has any activity at or after registration, so only the latest is checked.
    latest_activity = activity.groupBy(
        "user_id", utc_month(coalesce("placed_at", "listed_at")).alias("active_month")
    ).agg(*alias_columns(last_bid="max(placed_at)", last_listing="max(listed_at)"))
    user_cohorts = users.select(
        "user_id", "created_at", utc_month("created_at").alias("cohort_month")
    )
    active_counts = (
        latest_activity.join(user_cohorts, "user_id")
        .filter("greatest(last_bid, last_listing) >= created_at")
        .groupBy("cohort_month", "active_month")
        .agg(
            *alias_columns(
                n_bidders="count_if(last_bid >= created_at)",
                n_sellers="count_if(last_listing >= created_at)",
                n_active="count(*)",
            )
        )
    )
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        *alias_columns(cohort_size="count(*)")
    )
    return active_counts.join(cohort_sizes, "cohort_month").selectExpr(
        "cohort_month",
        "active_month",
        "int(months_between(active_month, cohort_month)) AS months_since",
        "cohort_size",
        "n_bidders",
        "n_sellers",
        "n_active",
        "n_active / cohort_size AS retention",
    )
