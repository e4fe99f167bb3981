"""Customer segmentation and retention by first product purchased."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import business_date
from tillbook.functions.money import safe_divide, total, amount_totals, integer_totals
from tillbook.runtime import materialize
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.sources.catalog import Source, Sources
from tillbook.staging import sales, storefront

# Customers who reorder within this window are retained; those inactive for longer are not new.
REPEAT_PURCHASE_WINDOW = timedelta(days=90)

# A repeat customer is `slipping` once inactivity exceeds this multiple of their average order gap.
OVERDUE_GAP_MULTIPLIER = 2

CHURN_THRESHOLD = timedelta(days=365)


def customer_segments(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute recency, frequency, monetary value (RFM) and a segment per storefront customer.

    Customers inactive for over a year are `lost`. Otherwise, those with a single order date are
    `new` or `one_off`, and repeat customers are `regular`, or `slipping` if overdue relative to
    their average order gap. Orders are deduplicated to their latest version as of the run date.
    """
    raw_orders = _get_known_customer_orders(
        Sources.of(spark, source), settings.run_date, "total_shipping_price_set"
    )
    daily_orders = storefront.orders(raw_orders, "customer_id").groupBy(
        "customer_id", "order_date"
    )
    daily_orders = daily_orders.agg(
        F.count("*").alias("orders"), total(sales.order_value()).alias("net_revenue")
    )

    first_date = F.min("order_date")
    last_date = F.max("order_date")
    customers = daily_orders.groupBy("customer_id").agg(
        first_date.alias("first_order"),
        last_date.alias("last_order"),
        *integer_totals("orders"),
        *amount_totals("net_revenue"),
        F.datediff(F.lit(settings.run_date), last_date).alias("days_silent"),
        safe_divide(F.datediff(last_date, first_date), F.count("*") - 1).alias(
            "usual_gap_days"
        ),
    )
    days_inactive = F.col("days_silent")
    avg_gap = F.col("usual_gap_days")
    segment = (
        F.when(days_inactive > CHURN_THRESHOLD.days, "lost")
        .when(
            avg_gap.isNull(),
            F.when(days_inactive <= REPEAT_PURCHASE_WINDOW.days, "new").otherwise(
                "one_off"
            ),
        )
        .when(days_inactive > OVERDUE_GAP_MULTIPLIER * avg_gap, "slipping")
        .otherwise("regular")
    )
    return customers.withColumn("segment", segment)


def first_product_retention(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute 90-day retention for each SKU purchased on a customer's first order date.

    This identifies products to advertise to new customers. Customers whose 90-day window is
    incomplete at the run date are excluded to avoid understating retention for recent products.
    """
    sources = Sources.of(spark, source)
    join_keys = ["customer_id", "order_date"]
    order_date = business_date("created_at").alias("order_date")
    skus = storefront.order_elements("sku")["sku"].alias("skus")
    orders = _get_known_customer_orders(sources, settings.run_date, "line_items")
    orders = materialize(orders.select("customer_id", order_date, skus), "orders")

    # Deduplicate to one row per customer and day before the window to bound its partition size.
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    days_to_next_order = F.datediff(
        F.lead("order_date").over(customer_window), "order_date"
    )
    first_orders = (
        orders.select(join_keys)
        .distinct()
        .withColumns(
            {"visit": F.row_number().over(customer_window), "wait": days_to_next_order}
        )
        .filter(
            (F.col("visit") == 1)
            & (F.col("order_date") <= settings.run_date - REPEAT_PURCHASE_WINDOW)
        )
    )

    purchased_skus = orders.select(*join_keys, F.explode("skus").alias("sku"))
    retained_gap_days = F.when(
        F.col("wait") <= REPEAT_PURCHASE_WINDOW.days, F.col("wait")
    )
    return (
        purchased_skus.distinct()
        .join(first_orders, join_keys)
        .groupBy("sku")
        .agg(
            F.count("*").alias("new_customers"),
            F.count(retained_gap_days).alias("retained"),
            safe_divide(F.count(retained_gap_days), F.count("*")).alias("retention"),
            F.avg(retained_gap_days).alias("mean_days_to_return"),
        )
    )


def _get_known_customer_orders(
    sources: Sources, run_date: date, through: str
) -> DataFrame:
    """Return the latest raw row of each valid order with a customer ID placed by the run date."""
    is_eligible = F.col("customer_id").isNotNull() & (
        business_date("created_at") <= run_date
    )
    orders = sales.get_orders_as_of(sources, run_date, through)
    return orders.filter(storefront.is_valid_order() & is_eligible)
