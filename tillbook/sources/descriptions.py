"""Table and column descriptions for the sources of the core models."""

from tillbook.sources.schemas import EXTRACTED_AT

SOURCES = {
    "raw_orders": "Storefront orders as delivered; an order may be there in several versions",
    "raw_refunds": "Storefront refunds as delivered; an order may have several",
    "raw_market_shipments": "The marketplace's report of shipped lines; reports overlap",
    "raw_insights": "Social ad metrics per ad and day; recent days are restated",
    "raw_ads": "Social ads and the creatives that they show",
    "raw_creatives": "The pictures and copy of social ads",
    "sku_costs": "The shop's own list of unit costs and kits",
}


def _with_extracted_at(**columns: str) -> dict[str, str]:
    return columns | {EXTRACTED_AT: "When the connector delivered the row"}


SOURCE_COLUMNS = {
    "raw_orders": _with_extracted_at(
        id="The storefront's id of the order",
        order_number="The number that the buyer sees",
        customer_id="The buyer's account; null for a guest",
        created_at="When the order was placed, in UTC",
        updated_at="When this version of the order came about",
        cancelled_at="When the order was cancelled; null if it stands",
        financial_status="Payment state, such as pending, paid or refunded",
        subtotal_price="Value of the lines after discounts and without shipping, as text",
        total_discounts="All discounts on the order, as text",
        total_shipping_price_set="JSON with the shipping in the shop's and the buyer's currency",
        line_items="JSON array of the lines, each with its SKU, quantity and unit price",
        discount_codes="JSON array of the codes used and their amounts",
        landing_site="Path and query of the first page that the buyer saw",
    ),
    "raw_refunds": _with_extracted_at(
        id="The storefront's id of the refund",
        order_id="The order that is refunded",
        created_at="When the refund was issued, in UTC",
        note="The reason, as free text",
        refund_line_items="JSON array of the lines taken back, with units, amount and tax",
    ),
    "raw_market_shipments": _with_extracted_at(
        amazon_order_id="The marketplace's id of the order",
        amazon_order_item_id="The line within that order",
        purchase_date="When the order was placed, as ISO text",
        sku="Stock-keeping unit as sold",
        quantity_shipped="Units in this shipment, as text",
        item_price="Price of the whole line, as text",
        item_promotion_discount="Promotions granted on the line, as text",
    ),
    "raw_insights": _with_extracted_at(
        ad_id="The ad that the metrics describe",
        campaign_id="The campaign that the ad ran in",
        date_start="The day that the metrics describe, as ISO text",
        spend="Money spent, as text; null where the day was withdrawn",
        impressions="Times the ad was shown, as text",
        clicks="Clicks on the ad, as text",
        reach="People who saw the ad, as text",
        cpm="Reported cost per thousand impressions, as text",
        cpc="Reported cost per click, as text",
        ctr="Reported clicks per hundred impressions, as text",
        actions="JSON array with the count of each kind of action",
        action_values="JSON array with the value of each kind of action",
    ),
    "raw_ads": _with_extracted_at(
        id="The ad platform's id of the ad",
        name="Name of the ad",
        campaign_id="The campaign that the ad belongs to",
        source_ad_id="The ad that this one was copied from; 0 or null for an original",
        creative="JSON with the id of the creative that the ad shows",
    ),
    "raw_creatives": _with_extracted_at(
        id="The ad platform's id of the creative",
        name="Name of the creative",
        thumbnail_url="Preview picture",
        object_type="Format, such as VIDEO or PHOTO",
        body="Main copy",
        title="Headline",
        call_to_action_type="Call-to-action button",
    ),
    "sku_costs": {
        "sku": "Stock-keeping unit; each is listed once",
        "product_name": "The product, which several SKUs may stand for",
        "unit_cost": "Cost of one unit, in whole pesos",
        "components": "The SKUs and quantities in one kit; null for a single product",
    },
}
