"""Hammerlot settles and analyses online auctions on Apache Spark.

The inputs are append-only logs of listings, bids, confirmations and requests. All other state, such
as an auction's leading bidder or an order's shipping status, is derived as of a given timestamp.
"""

__version__ = "0.1.0"
