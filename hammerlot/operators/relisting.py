"""Detection of items that a seller relists after they end unsold."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sha2, struct, trim, unhex

from hammerlot.functions.money import MONEY_TYPE
from hammerlot.functions.text import ascii_lower
from hammerlot.operators.ordered import (
    count_aggregate,
    largest,
    nearest,
    materialize_and_slice,
)


def relisted_items(items: DataFrame) -> DataFrame:
    """Return each relisting with its attempt number and the change in starting price.

    Items are matched on seller and title, ignoring leading and trailing spaces and ASCII case.
    An item is a relisting if the previous match had ended unsold by the time it was listed.
    """
    attempts = items.select(
        "item_id",
        "seller_id",
        unhex(sha2(ascii_lower(trim("title")), 256)).alias("goods"),
        "starting_price",
        "listed_at",
        "closed_at",
        "state",
    )
    slicing = materialize_and_slice(
        attempts, ["seller_id", "goods"], ["listed_at", "item_id"]
    )
    attempts_with_previous = slicing.scan(
        slicing.rows,
        previous=nearest(struct("item_id", "starting_price", "closed_at", "state")),
        n_earlier=count_aggregate(),
    ).selectExpr(
        "*",
        "coalesce(n_earlier, 0) AS place",
        "(previous.state = 'unsold' AND previous.closed_at <= listed_at) IS TRUE AS is_relisting",
    )
    chain_start = largest(expr("if(is_relisting, NULL, struct(place, item_id))"))
    return (
        slicing.scan(attempts_with_previous, chain_start=chain_start)
        .filter("is_relisting")
        .selectExpr(
            "item_id",
            "seller_id",
            "previous.item_id AS previous_item_id",
            "chain_start.item_id AS first_item_id",
            "int(place - chain_start.place + 1) AS attempt",
            f"CAST(starting_price - previous.starting_price AS {MONEY_TYPE}) AS price_change",
            "state",
        )
    )
