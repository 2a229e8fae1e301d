"""Marketplace analytics on Spark.

Every analysis is a declarative Spark job over the raw marketplace tables
(purchases, buyers, order lines, products, sellers, payments, reviews,
geolocation, category names).  Money is summed exactly in decimals, global
orderings are ranked without collapsing to one partition, and written outputs
are versioned so a rerun after a stop replaces partial results.
"""

from marketlens.sources.tables import Tables, as_tables

__all__ = ["Tables", "as_tables"]
