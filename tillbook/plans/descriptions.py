"""Column descriptions for the core models, stored with each model as column comments."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.frames import create_small_dataframe
from tillbook.plans.models import MODELS
from tillbook.quality.rules import RULES
from tillbook.sources.descriptions import SOURCE_COLUMNS, SOURCES

# Default descriptions for all models. `DESCRIPTION_OVERRIDES` takes precedence.
COLUMN_DESCRIPTIONS = {
    "ad_id": "Social ad id",
    "aov": "Average order value: net revenue per order",
    "calculated_at": "When the table was built",
    "clicks": "Clicks on the ad",
    "cogs": "Cost of the goods sold; storefront only",
    "conversion_value": "Value of the purchases that the ad platform claims",
    "conversions": "Purchases that the ad platform claims",
    "correlation": "Pearson correlation of daily spend and later revenue, from -1 to 1",
    "cost_per_unit": "Listed cost of one unit; 0 for an unlisted SKU",
    "cpa": "Spend per purchase",
    "cpc": "Cost per click, as reported",
    "cpm": "Cost per thousand impressions, as reported",
    "creative_body": "Main copy",
    "creative_id": "Id of the picture and copy that an ad shows",
    "creative_name": "Name of the creative",
    "creative_title": "Headline",
    "creative_type": "Format, such as VIDEO or PHOTO",
    "cta_type": "Call-to-action button",
    "ctr": "Clicks per hundred impressions",
    "date": "Business date; null for orders without a readable time",
    "discounts": "Discounts granted, tax included",
    "dollar_impact": "Marketplace revenue that goes with one more peso of spend",
    "first_active": "First day with metrics",
    "gross_revenue": "Sales before discounts, tax included; with shipping on the storefront",
    "impressions": "Times the ad was shown",
    "insight_date": "Day that the metrics describe, as the ad platform dates it",
    "iva_collected": "Tax contained in net revenue",
    "lag_days": "Days from the spend to the revenue it is compared with",
    "last_active": "Latest day with metrics",
    "line_cogs": "Quantity times the cost per unit",
    "meta_ad_spend": "Social ad spend, booked to the storefront",
    "month": "First day of the month",
    "net_revenue": "Gross revenue less discounts and returns",
    "order_date": "Business date of the order: UTC less six hours",
    "order_id": "The platform's id of the order",
    "order_number": "The number that the buyer sees",
    "orders": "Storefront orders, or shipped marketplace lines",
    "platform": "Sales channel",
    "product_title": "Product name as sold",
    "quantity": "Units sold",
    "reach": "People who saw the ad",
    "refund_amount": "Amount paid back for the refunded lines",
    "refund_date": "Business date of the refund",
    "refund_id": "Storefront refund id",
    "refund_tax": "Tax on the refunded lines",
    "returns": "Refunds issued in the period; storefront only",
    "revenue": "Value of the purchases that the ad platform claims",
    "revenue_ex_iva": "Net revenue without tax",
    "roas": "Revenue per peso of spend",
    "shipping": "Shipping charged, in the shop's currency",
    "sku": "Stock-keeping unit as sold",
    "source_channel": "Where the money was spent",
    "source_row_id": "Identifies the row from one sync to the next",
    "spend": "Ad spend",
    "strength": "strong from 0.7, moderate from 0.4, else weak, by absolute correlation",
    "synced_at": "When the connector delivered the row",
    "target_channel": "Where the revenue was made",
    "thumbnail_url": "Preview picture",
    "unit_price": "Price of one unit before discounts",
    "units_refunded": "Units taken back",
}

DESCRIPTION_OVERRIDES = {
    ("stg_orders", "status"): "Payment state: paid or partially_refunded",
    (
        "stg_orders",
        "gross_revenue",
    ): "Subtotal with discounts and shipping added, tax included",
    (
        "stg_marketplace_orders",
        "status",
    ): "Always Shipped, as the report has no other lines",
    (
        "stg_marketplace_orders",
        "gross_revenue",
    ): "Price of the whole line before promotions",
    ("stg_insights", "ctr"): "Clicks per hundred impressions, as reported",
    (
        "creative_performance",
        "status",
    ): "active if the ad ran in the week before the run date",
    ("creative_performance", "spend"): "Spend over the whole life of the ad",
}

ENTRY_SCHEMA = """relation string, column_name string, kind string, position int, data_type string,
    relation_description string, description string, depends_on string, tests string"""


def get_column_description(relation: str, column: str) -> str:
    """Return the description of a source or model column."""
    if relation in SOURCES:
        return SOURCE_COLUMNS[relation][column]
    return DESCRIPTION_OVERRIDES.get((relation, column)) or COLUMN_DESCRIPTIONS[column]


def add_column_comments(model: str, df: DataFrame) -> DataFrame:
    """Attach each column's description to a model's DataFrame as comment metadata."""
    comments = {
        name: {"comment": get_column_description(model, name)} for name in df.columns
    }
    return df.select(
        *(F.col(name).alias(name, metadata=comments[name]) for name in comments)
    )


def dictionary(spark: SparkSession, relations: Mapping[str, DataFrame]) -> DataFrame:
    """Build a data dictionary: one row per column with its type, description, lineage and tests."""
    entries = [
        _build_dictionary_entry(relation, column, position, data_type)
        for relation, df in relations.items()
        for position, (column, data_type) in enumerate(df.dtypes, 1)
    ]
    return create_small_dataframe(spark, entries, ENTRY_SCHEMA).coalesce(1)


def _build_dictionary_entry(
    relation: str, column: str, position: int, data_type: str
) -> tuple:
    if model := MODELS.get(relation):
        kind = model.materialization
        summary = model.description
        inputs = model.inputs
    else:
        kind = "source"
        summary = SOURCES[relation]
        inputs = []
    tests = sorted(rule.key[2] for rule in RULES if rule.key[:2] == (relation, column))
    doc_fields = (
        summary,
        get_column_description(relation, column),
        ",".join(inputs),
        ",".join(tests),
    )
    return relation, column, kind, position, data_type, *doc_fields
