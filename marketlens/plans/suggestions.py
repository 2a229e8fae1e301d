"""Categories that customers haven't bought but buyers like them have.

The pull from one category to another is the share of its buyers who also bought the other. Customers are
first grouped by the set of categories they bought: most bought one or two, so there are far fewer sets
than customers, and pairs and suggestions are worked out once for each set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.stored import stored
from marketlens.plans.common import categories, valid_orders, with_buyer
from marketlens.sources.tables import Tables, as_tables


def next_category_suggestions(spark: SparkSession, source: str | Tables, count: int = 3) -> DataFrame:
    """Up to ``count`` categories for each customer by descending pull, with the bought category that pulls most."""
    t = as_tables(spark, source)
    known = categories(t).where("category IS NOT NULL")
    bought = t.lines.select("order_id", "product_id").join(with_buyer(valid_orders(t), t), "order_id").join(known, "product_id")
    customers = stored(bought.groupBy("customer_unique_id").agg(F.sort_array(F.collect_set("category")).alias("bought")))
    sets = stored(customers.groupBy("bought").agg(F.count("*").alias("customers")))
    pairs = F.expr("inline(flatten(transform(bought, a -> transform(bought, b -> struct(a AS because_of, b AS category)))))")
    both = stored(sets.select(pairs, "customers").groupBy("because_of", "category").agg(F.sum("customers").alias("customers")))
    alone = both.where("because_of = category").select("because_of", F.col("customers").alias("of"))
    pull = both.where("because_of != category").join(alone, "because_of").select("because_of", "category", (F.col("customers") / F.col("of")).alias("score"))

    options = sets.select("bought", F.explode("bought").alias("because_of")).join(pull, "because_of").where(~F.array_contains("bought", F.col("category")))
    strongest = F.min(F.struct((-F.col("score")).alias("weakness"), "because_of")).alias("pull")
    ranked = options.groupBy("bought", "category").agg(strongest).groupBy("bought").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("pull.weakness", "category", "pull.because_of"))), 1, count).alias("best")  # at most all categories
    )
    found = customers.join(ranked, "bought").select("customer_unique_id", F.posexplode("best").alias("place", "option"))
    return found.select(
        "customer_unique_id", (F.col("place") + 1).alias("position"), "option.category", (-F.col("option.weakness")).alias("score"), "option.because_of"
    )
