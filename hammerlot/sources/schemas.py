"""Explicit schemas for every table that is read or written. Schemas are never inferred."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = COUNT = LongType()
INT = IntegerType()
REAL = DoubleType()
FLAG = BooleanType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampType()
PRICE = DecimalType(18, 2)


def _table(*bases: StructType, **columns: DataType) -> StructType:
    inherited = [field for base in bases for field in base]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in columns.items()]
    )


INPUTS = {
    "users": _table(user_id=ID, username=TEXT, credential_digest=TEXT, created_at=TIME),
    "categories": _table(category_id=ID, category_name=TEXT),
    "listings": _table(
        item_id=ID,
        seller_id=ID,
        category_id=ID,
        title=TEXT,
        starting_price=PRICE,
        buy_now_price=PRICE,
        listed_at=TIME,
        closed_at=TIME,
    ),
    "wishlist": _table(user_id=ID, item_id=ID),
    "feedback": _table(
        feedback_id=ID,
        order_id=ID,
        author_id=ID,
        target_id=ID,
        target_role=TEXT,
        rating=INT,
        created_at=TIME,
    ),
    "bids": _table(
        bid_id=ID,
        item_id=ID,
        bidder_id=ID,
        amount=PRICE,
        placed_at=TIME,
        received_at=TIME,
    ),
    "order_events": _table(
        event_id=ID, order_id=ID, kind=TEXT, event_at=TIME, received_at=TIME
    ),
    "login_attempts": _table(
        attempt_id=ID, username=TEXT, credential_digest=TEXT, attempted_at=TIME
    ),
    "user_requests": _table(
        request_id=ID, username=TEXT, credential_digest=TEXT, requested_at=TIME
    ),
    "item_requests": _table(
        request_id=ID,
        seller_id=ID,
        category_id=ID,
        title=TEXT,
        starting_price=PRICE,
        buy_now_price=PRICE,
        closed_at=TIME,
        requested_at=TIME,
    ),
    "feedback_requests": _table(
        request_id=ID, order_id=ID, author_id=ID, rating=INT, requested_at=TIME
    ),
    "report_requests": _table(
        request_id=ID,
        reporter_id=ID,
        reported_user_id=ID,
        reason=TEXT,
        requested_at=TIME,
    ),
}

SETTLEMENT = {
    "bid_log": _table(INPUTS["bids"], placed_date=DATE),
    "bid_outcomes": _table(
        bid_id=ID,
        item_id=ID,
        bidder_id=ID,
        amount=PRICE,
        placed_at=TIME,
        prior_max=PRICE,
        outcome=TEXT,
    ),
    "highest_bids": _table(
        item_id=ID, max_bid=PRICE, leader_id=ID, bid_id=ID, placed_at=TIME, price=PRICE
    ),
    "highest_bid_changes": _table(
        batch_month=DATE,
        item_id=ID,
        action=TEXT,
        max_bid=PRICE,
        leader_id=ID,
        old_max_bid=PRICE,
    ),
    "items": _table(
        INPUTS["listings"],
        max_bid=PRICE,
        leader_id=ID,
        leading_bid_id=ID,
        leading_since=TIME,
        availability=INT,
        state=TEXT,
        ended_at=TIME,
    ),
    "auction_orders": _table(
        order_id=ID,
        item_id=ID,
        buyer_id=ID,
        seller_id=ID,
        price=PRICE,
        created_at=TIME,
        status=TEXT,
        confirmed_at=TIME,
        finalized_at=TIME,
    ),
    "order_corrections": _table(
        order_id=ID,
        change=TEXT,
        old_buyer_id=ID,
        old_price=PRICE,
        buyer_id=ID,
        price=PRICE,
        created_at=TIME,
    ),
    "shipping_details": _table(orderid=ID, created_at=TIME, confirmed_at=TIME),
    "waiting_events": INPUTS["order_events"],
    "order_status_changes": _table(
        batch_month=DATE,
        order_id=ID,
        old_status=TEXT,
        status=TEXT,
        confirmed_at=TIME,
        finalized_at=TIME,
    ),
}

INTAKE = {
    "registration_info": _table(user_id=ID, registered_at=TIME),
    "reports": _table(
        report_id=ID, reporter_id=ID, reported_user_id=ID, reason=TEXT, created_at=TIME
    ),
    "user_request_outcomes": _table(
        request_id=ID, username=TEXT, status=TEXT, user_id=ID, registered_at=TIME
    ),
    "item_request_outcomes": _table(
        INPUTS["item_requests"], status=TEXT, item_id=ID, listed_at=TIME
    ),
    "feedback_request_outcomes": _table(
        INPUTS["feedback_requests"], status=TEXT, target_id=ID, target_role=TEXT
    ),
    "report_request_outcomes": _table(
        INPUTS["report_requests"], status=TEXT, report_id=ID
    ),
    "upload_quarantine": _table(
        source_file=TEXT, bad_field=TEXT, bad_text=TEXT, record=TEXT
    ),
    "login_audit": _table(
        attempt_id=ID,
        username=TEXT,
        attempted_at=TIME,
        is_valid=INT,
        message=TEXT,
        user_id=ID,
    ),
    "ratings": _table(
        user_id=ID, target_role=TEXT, n_ratings=COUNT, rating_sum=COUNT, avg_rating=REAL
    ),
    "lookup_answers": _table(
        lookup=TEXT,
        argument=TEXT,
        item_id=ID,
        amount=PRICE,
        avg_rating=REAL,
        n_calls=COUNT,
    ),
}

MAINTENANCE = {
    "manifest": _table(
        table_name=TEXT,
        snapshot_date=DATE,
        keep_until=DATE,
        n_rows=COUNT,
        checksum=TEXT,
    ),
    "integrity_report": _table(
        table_name=TEXT,
        column_name=TEXT,
        rule=TEXT,
        n_rows=COUNT,
        n_null=COUNT,
        n_bad=COUNT,
        n_bad_values=COUNT,
    ),
    "integrity_quarantine": _table(
        table_name=TEXT, column_name=TEXT, rule=TEXT, record=TEXT, n_copies=COUNT
    ),
    "backup_orders": SETTLEMENT["auction_orders"],
    "category_words": _table(word=TEXT, category_id=ID, n_titles=COUNT),
    "daily_bidder_sketches": _table(bid_date=DATE, sketch=BinaryType()),
}

LIVE = {
    "auction_events": _table(
        item_id=ID, seq=COUNT, kind=TEXT, user_id=ID, price=PRICE, event_at=TIME
    ),
    "running_auctions": _table(
        StructType([field for field in SETTLEMENT["items"] if field.name != "title"]),
        n_leads=COUNT,
        batch=COUNT,
        is_over=FLAG,
    ),
    "late_listings": INPUTS["listings"],
    "order_heartbeats": SETTLEMENT["auction_orders"],
    "waiting_bids": INPUTS["bids"],
    "late_bids": INPUTS["bids"],
    "fulfillment_steps": _table(
        order_id=ID, step=TEXT, buyer_id=ID, seller_id=ID, step_at=TIME
    ),
    "unfinished_orders": _table(
        SETTLEMENT["auction_orders"], had_shipment=FLAG, batch=COUNT, is_over=FLAG
    ),
    "late_orders": SETTLEMENT["auction_orders"],
    "seen_ids": _table(id=ID, day=DATE),
    "seen_attempts": _table(
        attempt_id=ID, username=TEXT, window_start=TIME, is_valid=INT, day=DATE
    ),
    "valid_logins": _table(attempt_id=ID, user_id=ID, attempted_at=TIME),
    "late_events": INPUTS["order_events"],
    "screened_bid_log": _table(
        INPUTS["bids"], is_late=FLAG, screening=TEXT, placed_date=DATE
    ),
    "user_ratings": _table(
        user_id=ID,
        target_role=TEXT,
        n_ratings=COUNT,
        avg_rating=REAL,
        last_rating=INT,
        last_rated_at=TIME,
    ),
    "endings": _table(item_id=ID, category_id=ID, state=TEXT, ended_at=TIME),
    "category_counts": _table(
        INPUTS["categories"],
        n_listed=COUNT,
        n_sold=COUNT,
        n_unsold=COUNT,
        n_available=COUNT,
    ),
    "trending_items": _table(
        item_id=ID, window_start=TIME, n_bids=COUNT, n_bidders=COUNT, max_amount=PRICE
    ),
    "login_alerts": _table(
        username=TEXT, window_start=TIME, n_failed=COUNT, n_ok=COUNT, is_known=FLAG
    ),
    "login_bids": _table(
        attempt_id=ID,
        bid_id=ID,
        user_id=ID,
        attempted_at=TIME,
        item_id=ID,
        placed_at=TIME,
    ),
    "bidder_sessions": _table(
        bidder_id=ID, started_at=TIME, ended_at=TIME, n_bids=COUNT, n_items=COUNT
    ),
    "open_session_items": _table(
        bidder_id=ID, started_at=TIME, ended_at=TIME, item_id=ID, n_bids=COUNT
    ),
}

SCHEMAS = INPUTS | SETTLEMENT | INTAKE | MAINTENANCE | LIVE

# The partition column of each table that is partitioned on disk.
PARTITION_COLUMNS = {"bid_log": "placed_date", "screened_bid_log": "placed_date"}


class SchemaMismatchError(ValueError):
    """Raised when a table's columns do not match its declared schema."""


def validate_schema(
    table: str, schema: StructType, source: str = "the given rows"
) -> None:
    """Raise unless ``schema`` has exactly the declared columns and types, in any order.

    Timestamps stored without a time zone are accepted and read as UTC.
    """
    expected = {field.name: field.dataType.simpleString() for field in SCHEMAS[table]}
    actual = {
        field.name: field.dataType.simpleString().removesuffix("_ntz")
        for field in schema
    }
    mismatches = [
        f"{name} is {actual.get(name, 'absent')} but should be {expected.get(name, 'absent')}"
        for name in expected | actual
        if expected.get(name) != actual.get(name)
    ]
    if mismatches:
        raise SchemaMismatchError(
            f"Table {table}, in {source}: {'; '.join(mismatches)}."
        )
