"""Definitions of the six staging views and four report tables, in dependency order."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tillbook.marts import creatives, halo, pnl
from tillbook.settings import Settings
from tillbook.sources.catalog import Sources
from tillbook.sources.schemas import SCHEMAS
from tillbook.staging import marketplace, social, storefront
from tillbook.staging.readability import CHECKS

VIEW, TABLE = "view", "table"


@dataclass(frozen=True)
class ModelInputs:
    """Inputs for building a model: source tables, settings and previously stored report tables."""

    sources: Sources
    settings: Settings
    stored: Callable[[str], DataFrame]


@dataclass(frozen=True)
class Model:
    """A staging view, which stores no data, or a report table, which is fully overwritten.

    Attributes:
        reads: Required columns by source table, excluding those read by upstream models.
        listing: Sorts the stored rows for display.
    """

    name: str
    materialization: str
    description: str
    rows: Callable[[ModelInputs], DataFrame]
    reads: Mapping[str, Iterable[str]] = field(default_factory=dict)
    depends_on: tuple[str, ...] = ()
    listing: Callable[[DataFrame], DataFrame] = lambda df: df

    @property
    def inputs(self) -> list[str]:
        """The sorted names of this model's direct upstream sources and models."""
        return sorted({*self.reads, *self.depends_on})


_ORDER_STATE_COLUMNS = ("id", "created_at", "cancelled_at", "financial_status")
_ORDER_AMOUNT_COLUMNS = (
    "subtotal_price",
    "total_discounts",
    "total_shipping_price_set",
)
_SHIPMENT_COLUMNS = (
    "amazon_order_id",
    "amazon_order_item_id",
    *CHECKS["raw_market_shipments"],
)

_MODELS = (
    Model(
        "stg_orders",
        VIEW,
        "Paid, uncancelled storefront orders with their gross revenue and business date",
        lambda inputs: storefront.orders(inputs.sources["raw_orders"]),
        reads={
            "raw_orders": (
                *_ORDER_STATE_COLUMNS,
                "order_number",
                *_ORDER_AMOUNT_COLUMNS,
            )
        },
    ),
    Model(
        "stg_line_items",
        VIEW,
        "The lines of valid storefront orders with their cost of goods",
        lambda inputs: storefront.line_items(
            inputs.sources["raw_orders"], inputs.sources["sku_costs"]
        ),
        reads={
            "raw_orders": (*_ORDER_STATE_COLUMNS, "line_items"),
            "sku_costs": ("sku", "unit_cost"),
        },
    ),
    Model(
        "stg_refunds",
        VIEW,
        "The amount, tax and units of each storefront refund",
        lambda inputs: storefront.stage_refunds(inputs.sources["raw_refunds"]),
        reads={"raw_refunds": ("id", "order_id", "created_at", "refund_line_items")},
    ),
    Model(
        "stg_marketplace_orders",
        VIEW,
        "Shipped marketplace lines with their business date and sync key",
        lambda inputs: marketplace.orders(inputs.sources["raw_market_shipments"]),
        reads={"raw_market_shipments": _SHIPMENT_COLUMNS},
    ),
    Model(
        "stg_creatives",
        VIEW,
        "The pictures and copy of social ads",
        lambda inputs: social.stage_creatives(inputs.sources["raw_creatives"]),
        reads={"raw_creatives": SCHEMAS["raw_creatives"].names},
    ),
    Model(
        "stg_insights",
        VIEW,
        "Metrics per social ad and day, with purchases taken from the action lists",
        lambda inputs: social.stage_insights(inputs.sources["raw_insights"]),
        reads={"raw_insights": ("ad_id", *CHECKS["raw_insights"])},
    ),
    Model(
        "daily_pnl",
        TABLE,
        "Profit and loss per day and sales platform",
        lambda inputs: pnl.build_daily_pnl(
            inputs.sources, tax_rate=inputs.settings.tax_rate
        ),
        depends_on=(
            "stg_orders",
            "stg_line_items",
            "stg_refunds",
            "stg_marketplace_orders",
            "stg_insights",
        ),
        listing=pnl.latest_first,
    ),
    Model(
        "monthly_pnl",
        TABLE,
        "Profit and loss per month and platform, with a total over all platforms",
        lambda inputs: pnl.build_monthly_pnl(inputs.stored("daily_pnl")),
        depends_on=("daily_pnl",),
        listing=pnl.latest_first,
    ),
    Model(
        "creative_performance",
        TABLE,
        "Lifetime spend, return, cost per purchase and click rate of each creative and ad",
        lambda inputs: creatives.build_creative_performance(
            inputs.sources, inputs.settings.run_date
        ),
        reads={"raw_ads": ("id", "creative")},
        depends_on=("stg_creatives", "stg_insights"),
        listing=creatives.biggest_spend_first,
    ),
    Model(
        "halo_correlations",
        TABLE,
        "How strongly daily social ad spend goes with marketplace revenue some days later",
        lambda inputs: halo.compute_correlations(
            inputs.sources, inputs.settings.halo_lags
        ),
        depends_on=("stg_insights", "stg_marketplace_orders"),
    ),
)

MODELS = {model.name: model for model in _MODELS}
TABLES = tuple(model.name for model in _MODELS if model.materialization == TABLE)


def resolve_build_order(model_names: Iterable[str]) -> list[str]:
    """Return the given model names in dependency order."""
    model_names = set(model_names)
    if unknown := sorted(model_names - MODELS.keys()):
        raise ValueError(f"not models: {', '.join(unknown)}")
    return [name for name in MODELS if name in model_names]


def with_dependents(*model_names: str) -> list[str]:
    """Return the given models and all their downstream dependents, in build order."""
    selected = set(model_names)
    for model in _MODELS:
        if selected.intersection(model.depends_on):
            selected.add(model.name)
    return resolve_build_order(selected)


def get_required_columns(model_names: Iterable[str]) -> dict[str, set[str]]:
    """Return the source columns required to build the given models, keyed by source table."""
    required_columns: dict[str, set[str]] = {}
    for name in model_names:
        upstream_views = [
            parent for parent in MODELS[name].depends_on if parent not in TABLES
        ]
        for model in (name, *upstream_views):
            for table, columns in MODELS[model].reads.items():
                required_columns.setdefault(table, set()).update(columns)
    return required_columns
