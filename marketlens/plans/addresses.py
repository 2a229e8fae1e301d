"""Repair of buyers' states and cities, so that regional totals don't split by spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.regions import CENTRAL_WEST, NORTH, NORTHEAST, SOUTH_SOUTHEAST, flat_region
from marketlens.plans.pipeline import outputs_of
from marketlens.sources.outputs import publish, read_current
from marketlens.sources.tables import Tables, as_tables

CLEANED = "clean_buyers"
UNKNOWN_STATE = "buyers_without_state"
STATES = [*NORTH, *NORTHEAST, *CENTRAL_WEST, *SOUTH_SOUTHEAST]


def named_state(text: str) -> Column:
    """The state code that a text names in any case and with any white space around it, else null."""
    code = F.upper(F.regexp_replace(text, r"^\s+|\s+$", ""))
    return F.when(code.isin(STATES), code)


def postal_states(t: Tables) -> DataFrame:
    """``customer_zip_code`` and the state that most places with it are in, the first in the alphabet on ties."""
    places = t.geolocation.groupBy(F.col("zip_code_prefix").alias("customer_zip_code"), named_state("state").alias("state")).agg(F.count("*").alias("places"))
    most = F.min(F.struct((-F.col("places")).alias("places"), "state"))["state"]
    return places.where("state IS NOT NULL").groupBy("customer_zip_code").agg(most.alias("postal_state"))


def cleaned_buyers(t: Tables) -> DataFrame:
    """Every buyer row with a known state where its own text or its postal code gives one, and where it came from."""
    stored, postal = named_state("customer_state"), F.col("postal_state")
    city = F.regexp_replace(F.regexp_replace(F.lower("customer_city"), r"^\s+|\s+$", ""), r"\s+", " ")
    return t.buyers.join(postal_states(t), "customer_zip_code", "left").select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code",
        city.alias("customer_city"),
        F.coalesce(stored, postal).alias("customer_state"),
        flat_region(F.coalesce(stored, postal)).alias("customer_region"),
        F.when(stored.isNotNull(), "stored").when(postal.isNotNull(), "postal").otherwise("none").alias("state_source"),
    )


def clean_buyer_addresses(spark: SparkSession, source: str | Tables, root: str | None = None) -> DataFrame:
    """Write the repaired buyers, and set aside those whose state stays unknown."""
    base = outputs_of(spark, source, root)
    publish(cleaned_buyers(as_tables(spark, source)), base, CLEANED)
    cleaned = read_current(spark, base, CLEANED)
    publish(cleaned.where("state_source = 'none'"), base, UNKNOWN_STATE)
    return cleaned
