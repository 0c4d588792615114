"""Dimensions beside the core star: address history, locations and sellers."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge.functions.text import null_if_token, strip_quotes
from starforge.operators.ordering import sequence_key
from starforge.operators.quality import assert_unique
from starforge.plans.build import ShopBuild
from starforge.session import stored
from starforge.sources.raw import read_raw_table

ADDRESS = ("zip_prefix", "city", "state")


def versions_in_order(rows: DataFrame, key: str, order_by: list[str], attributes: tuple[str, ...], since: str) -> DataFrame:
    """Runs of equal neighbours within each key, in ``order_by`` order, as versions with their validity.

    A window would put all rows of a key into one task, and one account may hold a
    large share of them. Instead all rows are numbered in key order, and every
    row meets the one before it by its number. Only rows that start a version are
    kept and numbered again, which gives each version its successor.
    """
    numbered = sequence_key(rows.select(key, *attributes, F.col(since).alias("valid_from"), *[
        F.col(c).alias(f"__order{i}") for i, c in enumerate(order_by)]),
        [key, *[f"__order{i}" for i in range(len(order_by))]], "n").select("n", key, *attributes, "valid_from")
    before = numbered.select((F.col("n") + 1).alias("n"), *[F.col(c).alias(f"__{c}") for c in (key, *attributes)])
    same = F.lit(True)
    for c in (key, *attributes):
        same = same & F.col(c).eqNullSafe(F.col(f"__{c}"))
    starts = numbered.join(before, "n", "left").where(F.col(f"__{key}").isNull() | ~same)
    starts = sequence_key(starts.select(numbered.columns), ["n"], "v")
    following = starts.select((F.col("v") - 1).alias("v"), F.col(key).alias("__next"), F.col("valid_from").alias("__until"),
                              F.col("n").alias("__end"))
    first = starts.groupBy(F.col(key).alias("__key")).agg(F.min("v").alias("__first"))
    current = ~F.coalesce(F.col("__next") == F.col(key), F.lit(False))
    found = starts.join(following, "v", "left").join(first, F.col(key) == F.col("__key"))
    return found.select(key, (F.col("v") - F.col("__first") + 1).cast("int").alias("version"), *attributes, "valid_from",
                        F.when(~current, F.col("__until")).alias("valid_to"), current.alias("is_current"),
                        (F.coalesce("__end", F.lit(numbered.count() + 1)) - F.col("n")).alias("rows"))


def address_history(orders: DataFrame, customers: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """The addresses each person ordered from, as versions valid from their first order to the next version's."""
    addresses = customers.select("customer_id", *[null_if_token(f"customer_{c}").alias(n) for c, n in zip(
        ("zip_code_prefix", "city", "state"), ADDRESS)])
    placed = (orders.select("customer_id", "order_purchase_timestamp", "line_no")
              .join(crosswalk.select("customer_id", "customer_key"), "customer_id").join(addresses, "customer_id"))
    return versions_in_order(placed, "customer_key", ["order_purchase_timestamp", "line_no"], ADDRESS,
                             "order_purchase_timestamp").withColumnRenamed("rows", "orders")


def customer_address_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the customer dimension with its address history; the table as read back."""
    b = ShopBuild.read(spark, raw_dir)
    return stored(address_history(b.raw.orders, b.raw.customers, b.customer_crosswalk), "customer_address_history")


@lru_cache(maxsize=1)
def _accented() -> tuple[str, str]:
    """All characters that Unicode composes of one base character and marks, and their base characters."""
    pairs = []
    for character in map(chr, range(0xC0, sys.maxunicode + 1)):
        parts = unicodedata.normalize("NFD", character)
        base = [p for p in parts if unicodedata.category(p)[0] != "M"]
        if len(base) == 1 and len(parts) > 1:
            pairs.append((character, base[0]))
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


def remove_accents(text: Column) -> Column:
    """The text with composed letters reduced to their base letter and separate marks deleted."""
    return F.regexp_replace(F.translate(text, *_accented()), r"\p{M}+", "")


def plain_city(city: str) -> Column:
    """Lower case, no accents or quotes, single blanks; NULL if nothing is left."""
    text = strip_quotes(remove_accents(F.lower(null_if_token(city))))
    text = F.regexp_replace(F.regexp_replace(text, r"[\s\p{Z}\x{85}\x1C-\x1F]+", " "), "^ | $", "")
    return F.when(text != "", text)


def plain_state(state: str) -> Column:
    """A two-letter state code in upper case; NULL for anything else."""
    text = F.upper(F.regexp_replace(state, r"^[\s\p{Z}\x{85}\x1C-\x1F]+|[\s\p{Z}\x{85}\x1C-\x1F]+$", ""))
    return F.when(text.rlike(r"\A[A-Z]{2}\z"), text)


def agreed_locations(addresses: DataFrame) -> DataFrame:
    """One city and state for each ``zip_prefix``: the most frequent ones, or of those the text that sorts first.

    Rows are counted by their values first, so a prefix with many addresses is
    small before it meets in one task.
    """
    votes = addresses.groupBy("zip_prefix", plain_city("city").alias("city"), plain_state("state").alias("state")).agg(
        F.count(F.lit(1)).alias("votes"))
    ballots = F.array(F.struct(F.lit("city").alias("kind"), F.col("city").alias("value")),
                      F.struct(F.lit("state").alias("kind"), F.col("state").alias("value")))
    counted = votes.select("zip_prefix", "votes", F.inline(ballots)).groupBy("zip_prefix", "kind", "value").agg(
        F.sum("votes").alias("votes"))
    winner = "min_by(value, struct(-votes, value)) FILTER (WHERE kind = '{}' AND value IS NOT NULL)"
    return counted.groupBy("zip_prefix").agg(
        F.expr(winner.format("city")).alias("city"), F.expr(winner.format("state")).alias("state"),
        F.expr("sum(votes) FILTER (WHERE kind = 'city')").alias("addresses"))


def location_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the city and state of every zip prefix, agreed from customers and sellers; the table as read back."""
    def of(owner: str) -> DataFrame:
        return read_raw_table(spark, raw_dir, f"shop_{owner}s").select(
            F.col(f"{owner}_zip_code_prefix").alias("zip_prefix"), F.col(f"{owner}_city").alias("city"),
            F.col(f"{owner}_state").alias("state"))
    return stored(agreed_locations(of("customer").unionByName(of("seller"))), "location_dimension")


def keyed_sellers(sellers: DataFrame) -> DataFrame:
    """Sellers numbered 1.. in extract order; a repeated ``seller_id`` fails the job."""
    assert_unique(sellers, ["seller_id"], "shop_sellers")
    keyed = sequence_key(sellers, ["line_no"], "seller_key")
    return keyed.select("seller_key", "seller_id", null_if_token("seller_zip_code_prefix").alias("zip_prefix"),
                        null_if_token("seller_city").alias("city"), null_if_token("seller_state").alias("state"))


def seller_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the seller dimension; the table as read back."""
    return stored(keyed_sellers(read_raw_table(spark, raw_dir, "shop_sellers")), "seller_dimension")
