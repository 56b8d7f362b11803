"""pricepulse: Spark jobs for daily shop-catalog price analytics.

Catalog landings (flattened product rows or raw JSON bodies) are validated,
turned into exact per-category price metrics, and published as an
append-only history plus an upserted daily snapshot.  Everything is expressed
with DataFrames so that Catalyst plans it and the work spreads over a cluster.
"""

__version__ = "0.1.0"
