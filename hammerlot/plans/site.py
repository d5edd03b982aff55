"""Access to the site's input and derived tables, shared by the jobs."""

from collections.abc import Iterable
from datetime import UTC, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hammerlot.functions.times import timestamp_literal
from hammerlot.operators import auctions, bidding, catalog, fulfillment, intake
from hammerlot.session import apply_runtime_defaults, materialize, run_concurrently
from hammerlot.sources.store import Store, time_label
from hammerlot.sources.tables import read_table

# Default reporting timestamp for jobs.
DEFAULT_AS_OF = datetime(2024, 7, 1, tzinfo=UTC)

# Config key for the output directory of `settle_auctions`. Jobs reuse the settlement published
# there for their `as_of`, if any, so that nightly reports do not each reprocess the bid log.
SETTLED_DIR_SETTING = "spark.hammerlot.settledDir"
SETTLEMENT_STORE = "settlement"

# The state store of `run_site_cycle` and the input tables it maintains.
STATE_STORE = "site_state"
STATE_INPUTS = ("users", "listings")


class Site:
    """A view of the tables in ``input_dir`` at the ``as_of`` timestamp.

    ``site["bids"]`` returns an input table, validating its schema on first access. Derived tables
    are exposed as properties.

    ``input_dir`` may point to the state store of `run_site_cycle`. Users and listings are then read
    from the store, and other inputs from the input directory of its latest run. If ``as_of``
    matches that run, items and orders are also read from the store instead of being recomputed.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
    ):
        apply_runtime_defaults(spark)
        self._spark = spark
        self._tables: dict[str, DataFrame] = {}
        self._current: dict[str, DataFrame] = {}
        self.input_dir = str(input_dir).rstrip("/")
        self.as_of = as_of
        parent, _, name = self.input_dir.rpartition("/")
        if name == STATE_STORE:
            self._open_state(Store(spark, parent or ".", name))

    def _open_state(self, state_store: Store) -> None:
        version = state_store.latest_version()
        state_store = state_store.up_to(version)
        self.input_dir = state_store.read_note(version)["input_dir"]
        self._tables = {
            table: state_store.read_appended(table) for table in STATE_INPUTS
        }
        if version == time_label(self.as_of):
            self._current = {
                "items": state_store.read_upserted("items", ["item_id"]),
                "auction_orders": state_store.read_upserted(
                    "auction_orders", ["order_id"]
                ),
            }

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = read_table(self._spark, self.input_dir, table)
        return self._tables[table]

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Load the given input tables concurrently and return them keyed by name."""
        names = list(names)
        unloaded_names = [name for name in names if name not in self._tables]
        run_concurrently(
            self._spark, [partial(self.__getitem__, name) for name in unloaded_names]
        )
        return {name: self[name] for name in names}

    def once(self, table: str) -> DataFrame:
        """Return a log or request table, deduplicated to remove redelivered rows."""
        return self[table].distinct()

    def _settled(self, table: str) -> DataFrame | None:
        """Return ``table`` as published by settlement for ``as_of``, or None if unavailable."""
        if table in self._current:
            return self._current[table]
        if settled_dir := self._spark.conf.get(SETTLED_DIR_SETTING, None):
            store = Store(self._spark, settled_dir, SETTLEMENT_STORE)
            version = time_label(self.as_of)
            if store.has(version):
                return store.read(table, version)
        return None

    @property
    def bidding_inputs(self) -> tuple[DataFrame, DataFrame, DataFrame, datetime]:
        """The arguments for the bidding operators: ``(bids, listings, users, as_of)``."""
        return *self.tables(["bids", "listings", "users"]).values(), self.as_of

    @cached_property
    def bid_outcomes(self) -> DataFrame:
        """All bids with their outcomes and listing terms."""
        if (settled := self._settled("bid_outcomes")) is not None:
            return settled.join(
                self.items.select("item_id", *bidding.LISTING_TERM_COLUMNS),
                "item_id",
                "left",
            )
        return bidding.classify_bids(*self.bidding_inputs)

    @cached_property
    def items(self) -> DataFrame:
        """All items. Each action may recompute them from the bid log; see `stored_items`."""
        if (settled := self._settled("items")) is not None:
            return settled
        return auctions.derive_items(*self.bidding_inputs)

    @cached_property
    def _unexpired_listings(self) -> DataFrame:
        return self["listings"].filter(
            col("closed_at") >= timestamp_literal(self.as_of)
        )

    @cached_property
    def recent_bids(self) -> DataFrame:
        """Bids placed since the oldest unexpired listing opened; the scan skips older bids."""
        min_listed_at = self._unexpired_listings.select(F.min("listed_at")).scalar()
        return self["bids"].filter(col("placed_at") >= min_listed_at)

    @cached_property
    def available_items(self) -> DataFrame:
        """Items open for bidding. Only unexpired listings need to be settled to compute them."""
        if (settled := self._settled("items")) is not None:
            return catalog.available_items(settled)
        _, _, users, as_of = self.bidding_inputs
        items = auctions.derive_items(
            self.recent_bids, self._unexpired_listings, users, as_of
        )
        return catalog.available_items(items)

    @cached_property
    def stored_items(self) -> DataFrame:
        """`items` without the ``title`` column, materialized for jobs that reuse them."""
        if (settled := self._settled("items")) is not None:
            return settled.drop("title")
        return materialize(self.items.drop("title"))

    @cached_property
    def orders(self) -> DataFrame:
        """One order per sale, in its initial state."""
        return auctions.create_orders(self.stored_items)

    @cached_property
    def fulfilled_orders(self) -> DataFrame:
        """`orders` with their confirmation events applied."""
        if "auction_orders" in self._current:
            return self._current["auction_orders"]
        return fulfillment.fulfill_orders(self.orders, self["order_events"], self.as_of)

    @cached_property
    def reports(self) -> DataFrame:
        """Accepted reports, deduplicated."""
        outcomes = intake.validate_report_requests(
            self.once("report_requests"), self["users"]
        )
        return intake.new_reports(outcomes)
