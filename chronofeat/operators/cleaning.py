"""Cleaning of raw invoice lines into the transaction log every job starts from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLEAN_COLUMNS = [
    "invoice_no", "stock_code", "description", "quantity", "invoice_ts", "unit_price",
    "customer_id", "country", "received_ts", "revenue", "is_cancellation",
]


def has_customer(customer_id: Column) -> Column:
    """True for a customer id that is neither null nor NaN."""
    return customer_id.isNotNull() & ~F.isnan(customer_id)


def cancellation_flag(invoice_no: Column) -> Column:
    """True exactly when the invoice number starts with upper-case ``C``; never null."""
    return F.coalesce(invoice_no.startswith("C"), F.lit(False))


def with_revenue(raw: DataFrame) -> DataFrame:
    """Raw lines with ``revenue`` and ``is_cancellation``; NaN prices become null.

    Revenue has the price's type: decimal prices give exact decimal amounts.
    """
    price, quantity = F.col("unit_price"), F.col("quantity")
    if not isinstance(raw.schema["unit_price"].dataType, T.DecimalType):
        price, quantity = F.nanvl(price, F.lit(None).cast("double")), quantity.cast("double")
    return raw.withColumn("unit_price", price).withColumn("revenue", quantity * F.col("unit_price")).withColumn(
        "is_cancellation", cancellation_flag(F.col("invoice_no")))


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Drop lines without a customer and derive ``revenue`` and ``is_cancellation``.

    Nothing else is removed: repeated rows, negative quantities, zero prices
    and null fields stay. The customer id is truncated to a long, NaN prices
    become null, revenue keeps its sign and text passes through untouched.
    """
    return with_revenue(raw.where(has_customer(F.col("customer_id")))).withColumn(
        "customer_id", F.col("customer_id").cast("long")).select(*CLEAN_COLUMNS)


def exact_price(price: Column) -> Column:
    """A price as a decimal with four places, halves rounded away from zero; null if NaN or too large."""
    return F.when(~F.isnan(price) & (F.abs(price) < 1e14), price.try_cast("decimal(18,4)"))


def revenue_by_class(raw: DataFrame) -> DataFrame:
    """Lines and their exact money per month and class: purchase, cancellation, or unattributed (dropped by cleaning)."""
    lines = with_revenue(raw.withColumn("unit_price", exact_price(F.col("unit_price"))))
    line_class = F.when(~has_customer(F.col("customer_id")), "unattributed").when(
        F.col("is_cancellation"), "cancellation").otherwise("purchase")
    return lines.groupBy(F.trunc(F.to_date("invoice_ts"), "month").alias("month"), line_class.alias("line_class")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("unit_price").isNull()).alias("n_unpriced"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,4)").alias("amount"))


def purchases(cleaned: DataFrame) -> DataFrame:
    """Cleaned lines that are not cancellations."""
    return cleaned.where(~F.col("is_cancellation"))
