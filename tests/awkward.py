"""Generate small random tables covering the edge cases that the source formats allow.

Keys have low cardinality, producing duplicates and one hot key. Timestamps are coarse, so that
record versions tie. Any column may be null. All malformed numbers, timestamps and JSON are
synthetic.
"""

import json
import random
from datetime import datetime, timedelta

from tests.rows import make_sku_cost
from tillbook.sources.schemas import EXTRACTED_AT

START = datetime(2024, 11, 25)

BAD_NUMBERS = ["N/A", "1,299.00", "", " ", "$5", "1.2.3", "--4", "NaN", "٣"]
BAD_TIMES = [
    "",
    "unknown",
    "2025-02-30",
    "01/02/2025",
    "2025-1-5",
    "2025-01-05T25:00:00",
]
SKUS = [
    "tea",
    "tea",
    "tea-1",
    "mate",
    "oat",
    "duo",
    "box",
    "loop",
    "hollow",
    "TEA ",
    "é",
    "",
    "😀",
]
STATES = [*["paid"] * 7, "partially_refunded", "refunded", "pending", "Paid"]
CODES = ["hola", " HOLA ", "otoño", "OTOÑO", "", "amigo1", None]

LANDING_PAGES = [
    "/",
    "/p?utm_content=a1",
    "/p?x=1&utm_content=a2&utm_content=a3",
    "/p?utm_content=a3#top",
    "/p?utm_content=&utm_content=a1",
    "/p?utm_content&utm_content=a1",
    "/p?x_utm_content=a1",
    "/p?next=/q?utm_content=a1",
    "/p?a=1#b&utm_content=a1",
    "/utm_content=a1",
    "/p?utm_content=a%20b=c",
]

SKU_COSTS = [
    make_sku_cost("tea", 129, product="Tea"),
    make_sku_cost("tea-1", 120, product="Tea"),
    make_sku_cost("Tea", 1),
    make_sku_cost("mate", 100),
    make_sku_cost("oat", 125, holds=[]),
    make_sku_cost(
        "duo",
        200,
        holds=[("tea", 1), ("mate", 2), ("tea", 1), (None, 1), ("oat", None)],
    ),
    make_sku_cost(
        "box", 500, holds=[("duo", 2), ("wrap", 1), ("loop", 3), ("hollow", 1)]
    ),
    make_sku_cost("loop", 7, holds=[("hoop", 1), ("tea", 1)]),
    make_sku_cost("hoop", 8, holds=[("loop", 2)]),
    make_sku_cost("hollow", 9, holds=[(None, None)]),
]


class RandomDataGenerator(random.Random):
    def __init__(self, seed: int, days: int):
        super().__init__(seed)
        self.days = days

    def maybe(self, value, null_rate=0.06):
        return None if self.random() < null_rate else value

    def one_of(self, *values):
        return self.maybe(self.choice(values))

    def key(self, cardinality: int):
        """Return a skewed, nullable key: about a third of the draws are the same hot key."""
        return self.maybe(1 if self.random() < 1 / 3 else self.randrange(cardinality))

    def name(self, prefix: str, cardinality: int):
        key = self.key(cardinality)
        return None if key is None else f"{prefix}{key}"

    def time(self):
        seconds = self.choice([0, 6 * 3600 - 1e-6, 6 * 3600, 47_000.5, 86_399])
        return self.maybe(
            START + timedelta(days=self.randrange(self.days), seconds=seconds), 0.03
        )

    def coarse_time(self):
        return START + timedelta(days=self.choice([9, 40, 40, 70, 120]))

    def time_text(self):
        ts = self.time()
        if ts is None or self.random() < 0.04:
            return self.one_of(*BAD_TIMES)
        formatted = self.choice([ts.isoformat(), ts.isoformat(" "), str(ts.date())])
        return self.choice(["{}", "{}", "{}Z", "{}-06:00", " {}+09:30 "]).format(
            formatted
        )

    def amount(self, upper_bound=900):
        if self.random() < 0.08:
            return self.choice([*BAD_NUMBERS, None, None])
        formatted = f"{self.uniform(-upper_bound / 20, upper_bound):.2f}"
        return self.choice(
            [formatted] * 12
            + [f" {formatted} ", "0", "100", "1e2", "+.5", "7.", "2.00005"]
        )

    def count(self, upper_bound=5):
        if self.random() < 0.08:
            return self.choice([*BAD_NUMBERS, "3.7", "3.0", "2147483648", None])
        return self.choice(["{}", "{}", "{}", " {} "]).format(
            self.randrange(-1, upper_bound)
        )

    def array(self, make_element, max_length=4):
        invalid_items = [None, 7, "text", [1], {}]
        items = [
            (
                self.choice(invalid_items)
                if self.random() < 0.04
                else self.sparse(make_element())
            )
            for _ in range(self.randrange(max_length + 1))
        ]
        return self.spoiled(self.json(items), '{"sku": "tea"}')

    def json(self, value) -> str:
        separators = self.choice([(",", ":"), (", ", ": ")])
        return json.dumps(
            value, ensure_ascii=self.random() < 0.5, separators=separators
        )

    def sparse(self, fields: dict) -> dict:
        sampled_fields = [item for item in fields.items() if self.random() > 0.04]
        return dict(self.sample(sampled_fields, len(sampled_fields)))

    def spoiled(self, text: str, wrong_type_json: str):
        invalid_values = [
            None,
            "",
            "null",
            text[:-1],
            text[1:],
            f"{text} x",
            wrong_type_json,
        ]
        return self.choice(invalid_values) if self.random() < 0.08 else text

    def rows(self, count: int, make_row) -> list[dict]:
        """Generate rows, including exact duplicates, re-extractions and single-column changes."""
        rows = []
        for _ in range(count):
            row = make_row(self) | {EXTRACTED_AT: self.coarse_time()}
            if rows and self.random() < 0.25:
                changed_columns = self.choice(
                    [[], [EXTRACTED_AT], *([name] for name in row)]
                )
                row = self.choice(rows) | {name: row[name] for name in changed_columns}
            rows.append(row)
        return rows


def _random_order(dice: RandomDataGenerator) -> dict:
    def make_line_item():
        return {
            "id": dice.one_of(1, 2, "3", 4),
            "title": dice.one_of('Té "Nube"\n', "", 12),
            "sku": dice.one_of(*SKUS),
            "quantity": dice.choice([dice.count(), 1, 2, 1.5]),
            "price": dice.choice([dice.amount(), 50, 19.99]),
            "properties": [{"sku": "]},{"}],
        }

    shipping = {
        "presentment_money": {"amount": "9"},
        "shop_money": {"amount": dice.amount(99)},
    }
    shipping = dice.choice(
        [shipping] * 9 + [{}, {"shop_money": None}, {"shop_money": "5"}]
    )
    updated_at = dice.coarse_time() + timedelta(seconds=dice.choice([0, 0, 20, 61]))
    return {
        "id": dice.key(500),
        "order_number": dice.one_of(1, 2),
        "customer_id": dice.key(60),
        "created_at": dice.time(),
        "updated_at": dice.maybe(updated_at),
        "cancelled_at": dice.maybe(START, 0.9),
        "financial_status": dice.one_of(*STATES),
        "subtotal_price": dice.amount(),
        "total_discounts": dice.amount(90),
        "total_shipping_price_set": dice.spoiled(
            dice.json(shipping), json.dumps([shipping])
        ),
        "line_items": dice.array(make_line_item),
        "discount_codes": dice.array(
            lambda: {"code": dice.choice(CODES), "amount": "1"}, 2
        ),
        "landing_site": dice.one_of(*LANDING_PAGES),
    }


def _random_refund(dice: RandomDataGenerator) -> dict:
    def make_line_item():
        return {
            "line_item_id": dice.one_of(1, "2", 3, 9),
            "quantity": dice.count(),
            "subtotal": dice.choice([dice.amount(300), 12.5]),
            "total_tax": dice.amount(30),
        }

    return {
        "id": dice.key(200),
        "order_id": dice.key(600),
        "created_at": dice.time(),
        "note": dice.one_of("", "late"),
        "refund_line_items": dice.array(make_line_item, 3),
    }


def _random_shipment(dice: RandomDataGenerator) -> dict:
    return {
        "amazon_order_id": dice.name("m", 250),
        "amazon_order_item_id": dice.one_of("", "1", "2", "3"),
        "purchase_date": dice.time_text(),
        "sku": dice.one_of(*SKUS),
        "quantity_shipped": dice.count(),
        "item_price": dice.amount(),
        "item_promotion_discount": dice.amount(50),
    }


def _random_settlement(dice: RandomDataGenerator) -> dict:
    return {
        "settlement_id": "s",
        "transaction_type": dice.one_of("Order", "Order", "Refund", "ServiceFee"),
        "order_id": dice.name("m", 300),
        "posted_date": dice.time_text(),
        "amount_type": dice.one_of(
            "ItemPrice", "ItemPrice", "ItemFees", "Promotion", "OtherFees"
        ),
        "amount": dice.amount(),
    }


def _random_sponsored_ad(dice: RandomDataGenerator) -> dict:
    return {
        "campaign_id": dice.key(3),
        "report_date": dice.time_text(),
        "ad_product": dice.one_of("SPONSORED_PRODUCTS", "SPONSORED_BRANDS"),
        "impressions": dice.count(2000),
        "clicks": dice.count(40),
        "cost": dice.amount(90),
        "attributed_sales": dice.amount(),
    }


def _random_insight(dice: RandomDataGenerator) -> dict:
    def make_action():
        action_type = dice.one_of(
            "purchase", "Purchase", "omni_purchase", "link_click", "add_to_cart"
        )
        return {"action_type": action_type, "value": dice.choice([dice.amount(), 2])}

    return {
        "ad_id": dice.name("a", 14),
        "campaign_id": dice.name("c", 5),
        "date_start": dice.time_text(),
        "spend": dice.amount(),
        **{
            name: dice.count(limit)
            for name, limit in [("impressions", 900), ("clicks", 30)]
        },
        "reach": dice.count(),
        **{name: dice.amount(9) for name in ("cpm", "cpc", "ctr")},
        **{name: dice.array(make_action, 3) for name in ("actions", "action_values")},
    }


def _random_ad(dice: RandomDataGenerator) -> dict:
    creative = dice.json({"id": dice.choice([dice.name("", 30), dice.key(30)])})
    return {
        "id": dice.name("a", 25),
        "name": dice.one_of("x", "y"),
        "campaign_id": dice.name("c", 5),
        "source_ad_id": dice.one_of("0", *(f"a{dice.randrange(25)}" for _ in range(5))),
        "creative": dice.spoiled(creative, f"[{creative}]"),
    }


def _random_creative(dice: RandomDataGenerator) -> dict:
    return {
        "id": dice.name("", 40),
        "name": dice.one_of("ｚ", "😀", ""),
        "thumbnail_url": dice.one_of("", "x/default.png", f"t{dice.randrange(8)}"),
        "object_type": dice.one_of("VIDEO", "PHOTO", "video"),
        "body": dice.one_of("", f"t{dice.randrange(8)}", f"T{dice.randrange(8)}"),
        "title": dice.one_of("Hoy", ""),
        "call_to_action_type": dice.one_of("SHOP_NOW", "LEARN_MORE"),
    }


def _random_campaign(dice: RandomDataGenerator) -> dict:
    return {
        "id": dice.name("c", 4),
        "name": dice.one_of("spring", "autumn"),
        "objective": dice.one_of("OUTCOME_SALES"),
        "daily_budget": dice.amount(2000),
    }


def generate_edge_case_tables(
    seed: int, days: int = 110, share: float = 1
) -> dict[str, list[dict]]:
    """Generate rows for every source table over `days` days, with row counts scaled by `share`."""
    dice = RandomDataGenerator(seed, days)
    table_specs = {
        "raw_orders": (700, _random_order),
        "raw_order_updates": (120, _random_order),
        "raw_refunds": (300, _random_refund),
        "raw_market_shipments": (500, _random_shipment),
        "raw_settlements": (600, _random_settlement),
        "raw_sponsored_reports": (300, _random_sponsored_ad),
        "raw_insights": (2500, _random_insight),
        "raw_ads": (90, _random_ad),
        "raw_creatives": (90, _random_creative),
        "raw_campaigns": (10, _random_campaign),
    }
    rows = {
        table: dice.rows(round(share * size), make_row)
        for table, (size, make_row) in table_specs.items()
    }
    return rows | {"sku_costs": SKU_COSTS}
