"""Last-touch attribution: purchases credited to the campaign that last addressed the customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofeat.functions.time import add_days
from chronofeat.operators.asof import asof_join


def campaign_touches(requests: DataFrame) -> DataFrame:
    """Requests that addressed a known customer at a known time: customer_id, request_ts, request_id and campaign.

    Campaign names lose outer spaces and upper case; a null name is a campaign of its own.
    """
    return requests.where("customer_id is not null and request_ts is not null").select(
        "customer_id", "request_ts", "request_id", F.lower(F.trim("campaign")).alias("campaign"))


def credited_purchases(purchases: DataFrame, touches: DataFrame, days: int = 30) -> DataFrame:
    """Purchases added up by customer and campaign credited: customer_id, campaign, n_lines and revenue.

    A purchase is credited to the customer's latest touch at or before it, if that is less than ``days``
    days old; of touches at the same time the greatest request_id counts. Lines are added up by
    customer and time first, so that the join meets each order once.
    """
    orders = purchases.groupBy("customer_id", "invoice_ts").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("revenue").alias("revenue"))
    last = touches.groupBy("customer_id", "request_ts").agg(F.max(F.struct("request_id", "campaign")).alias("touch"))
    matched = asof_join(orders, last, ["customer_id"], "invoice_ts", "request_ts", ["touch"], feature_ts="touched_ts")
    return matched.where(F.col("invoice_ts") < add_days(F.col("touched_ts"), days)).groupBy(
        "customer_id", F.col("touch.campaign").alias("campaign")).agg(
        F.sum("n_lines").alias("n_lines"), F.sum("revenue").alias("revenue"))


def campaign_attribution(purchases: DataFrame, requests: DataFrame, days: int = 30) -> DataFrame:
    """Touches, customers, credited purchase lines, buyers and revenue of every campaign with a touch.

    Both sides are reduced to customer and campaign before they meet, so that distinct customers are plain row counts.
    """
    touches = campaign_touches(requests)
    touched = touches.groupBy("customer_id", "campaign").agg(F.count(F.lit(1)).alias("n_touches"))
    both = touched.unionByName(credited_purchases(purchases, touches, days), allowMissingColumns=True)
    customers = both.groupBy("customer_id", "campaign").agg(*[F.sum(c).alias(c) for c in ("n_touches", "n_lines", "revenue")])
    return customers.groupBy("campaign").agg(
        F.sum("n_touches").alias("n_touches"), F.count(F.lit(1)).alias("n_customers"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).alias("n_lines"), F.count("n_lines").alias("n_buyers"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
