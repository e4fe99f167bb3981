"""Staging transformations for storefront orders, line items and refunds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import business_date
from tillbook.functions.documents import parse_json_array, extract_json_field
from tillbook.functions.money import TOTAL_TYPE, array_total, zero_if_null
from tillbook.functions.text import decimal_or_zero, read_decimal, read_id, read_integer
from tillbook.operators.skew import broadcast_if_small
from tillbook.operators.versions import get_latest_by_id

PLATFORM = "shopify"

# Payment statuses that count toward revenue, and statuses of orders that were paid at any point.
PAID_STATES = ("paid", "partially_refunded")
EVER_PAID_STATES = (*PAID_STATES, "refunded")

# Payment statuses from which an order can still become paid.
OPEN_STATES = ("pending", "authorized")

# Integer fields in order and refund line items.
INTEGER_FIELDS = ("id", "line_item_id", "quantity")


def is_valid_order() -> Column:
    """Return whether a raw order is paid and not cancelled."""
    return F.col("cancelled_at").isNull() & F.col("financial_status").isin(*PAID_STATES)


def shipping_text() -> Column:
    """Extract a raw order's shipping charge, in the shop's currency, as a string."""
    return extract_json_field("total_shipping_price_set", "shop_money", "amount")


def order_elements(*fields: str) -> Column:
    """Parse a raw order's line items, reading the given fields as strings."""
    return parse_json_array("line_items", fields, INTEGER_FIELDS)


def refund_elements(*fields: str) -> Column:
    """Parse a raw refund's line items, reading the given fields as strings."""
    return parse_json_array("refund_line_items", fields, INTEGER_FIELDS)


def discount_codes() -> Column:
    """Return a raw order's distinct discount codes, trimmed and uppercased; null or empty if none."""
    entries = parse_json_array(
        F.when(F.col("discount_codes") != "[]", F.col("discount_codes")), ["code"]
    )
    codes = F.transform(entries, lambda entry: F.upper(F.trim(entry["code"])))
    return F.array_distinct(F.filter(codes, lambda code: code != ""))


def landing_parameter(param_name: str) -> Column:
    """Extract the first value of a query parameter from the landing page URL, without decoding it."""
    query = F.regexp_extract("landing_site", r"\?([^#]*)", 1)
    value = F.regexp_extract(query, rf"(?:^|&){param_name}(?:=([^&]*))?(?:&|\z)", 1)
    return F.nullif(value, F.lit(""))


def parse_orders(raw_orders: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Parse the business date and amounts of every raw order, also selecting `extra_cols`.

    The source subtotal is net of discounts, so gross revenue is subtotal + discounts + shipping.
    """
    with_amounts = raw_orders.withColumn("shipping", shipping_text()).withColumns(
        {
            "shipping": decimal_or_zero("shipping"),
            "discounts": decimal_or_zero("total_discounts"),
        }
    )
    gross_revenue = (
        decimal_or_zero("subtotal_price") + F.col("discounts") + F.col("shipping")
    )
    return with_amounts.select(
        F.col("id").alias("order_id"),
        "order_number",
        business_date("created_at").alias("order_date"),
        F.col("financial_status").alias("status"),
        gross_revenue.cast(TOTAL_TYPE).alias("gross_revenue"),
        "discounts",
        "shipping",
        F.lit(PLATFORM).alias("platform"),
        F.concat(F.lit(f"{PLATFORM}:"), F.col("id").cast("string")).alias(
            "source_row_id"
        ),
        *extra_cols,
    )


def orders(raw_orders: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return paid, uncancelled orders with typed columns. Rows are not deduplicated."""
    return parse_orders(raw_orders.filter(is_valid_order()), *extra_cols)


def get_ever_paid_orders(
    raw_orders: DataFrame, through: str | None = None
) -> DataFrame:
    """Return the latest raw row of each paid order, even if it was later refunded or cancelled."""
    return get_latest_by_id(raw_orders, through).filter(
        F.col("financial_status").isin(*EVER_PAID_STATES)
    )


def sold_lines(raw_orders: DataFrame, *fields: str) -> DataFrame:
    """Explode valid orders into one row per line item, with SKU, quantity and `fields` as strings."""
    lines = raw_orders.filter(is_valid_order()).select(
        F.col("id").alias("order_id"),
        business_date("created_at").alias("order_date"),
        F.inline(order_elements("sku", "quantity", *fields)),
        F.lit(PLATFORM).alias("platform"),
    )
    return lines.withColumn("quantity", read_integer("quantity"))


def with_costs(lines: DataFrame, sku_costs: DataFrame) -> DataFrame:
    """Add `product_name`, `cost_per_unit` and `line_cogs` to rows with a SKU and a quantity.

    SKUs missing from `sku_costs` get a null product name and zero cost.
    """
    cost_lookup = broadcast_if_small(
        sku_costs.select("sku", "product_name", "unit_cost")
    )
    unit_cost = zero_if_null("unit_cost")
    return lines.join(cost_lookup, "sku", "left").select(
        *lines.columns,
        "product_name",
        unit_cost.alias("cost_per_unit"),
        (F.col("quantity").cast("bigint") * unit_cost).alias("line_cogs"),
    )


def line_items(
    raw_orders: DataFrame, sku_costs: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the line items of valid orders with their unit price and cost of goods sold."""
    return with_costs(sold_lines(raw_orders, "title", "price"), sku_costs).select(
        "order_id",
        "order_date",
        F.col("title").alias("product_title"),
        "sku",
        "quantity",
        read_decimal("price").alias("unit_price"),
        "cost_per_unit",
        "line_cogs",
        "platform",
        *extra_cols,
    )


def get_refunded_lines(raw_refunds: DataFrame) -> DataFrame:
    """Return one row per refunded line item, with the ID of the original order line."""
    line_items = refund_elements("line_item_id", "quantity", "subtotal", "total_tax")
    return raw_refunds.select(
        "id", "order_id", "created_at", F.inline(line_items)
    ).select(
        F.col("id").alias("refund_id"),
        "order_id",
        business_date("created_at").alias("refund_date"),
        read_id("line_item_id").alias("line_id"),
        read_decimal("subtotal").alias("refund_amount"),
        read_decimal("total_tax").alias("refund_tax"),
        read_integer("quantity").alias("units_refunded"),
    )


def stage_refunds(raw_refunds: DataFrame) -> DataFrame:
    """Aggregate amount, tax and units per refund, regardless of the order's status."""
    agg_exprs = [
        F.sum(name).alias(name)
        for name in ("refund_amount", "refund_tax", "units_refunded")
    ]
    return (
        get_refunded_lines(raw_refunds)
        .groupBy("refund_id", "order_id", "refund_date")
        .agg(*agg_exprs, F.lit(PLATFORM).alias("platform"))
    )


def get_refund_amounts(raw_refunds: DataFrame) -> DataFrame:
    """Return each raw refund row's amount, or 0 if no line item can be parsed. Requires no shuffle."""
    amount = array_total(
        refund_elements("subtotal"), lambda line: read_decimal(line["subtotal"])
    )
    return raw_refunds.select(
        "order_id",
        business_date("created_at").alias("refund_date"),
        amount.alias("refund_amount"),
    )
