"""The seven file layouts of the nightly extract. All columns are strings until cast during a load."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    """The ordered columns of one file type and their maximum lengths in characters."""

    name: str
    limits: Mapping[str, int]
    key_fields: int = 1

    @property
    def columns(self) -> list[str]:
        return list(self.limits)

    @property
    def key(self) -> list[str]:
        return self.columns[: self.key_fields]

    @property
    def values(self) -> list[str]:
        return self.columns[self.key_fields :]

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} string" for name in self.limits)


# Column names and length limits of the extract files. The "lenght" misspelling comes from the source system.
CUSTOMERS = Layout(
    "customers",
    {
        "customer_id": 50,
        "customer_unique_id": 50,
        "customer_zip_code_prefix": 20,
        "customer_city": 100,
        "customer_state": 20,
    },
)
ORDERS = Layout(
    "orders",
    {
        "order_id": 50,
        "customer_id": 50,
        "order_status": 30,
        "order_purchase_timestamp": 30,
        "order_approved_at": 30,
        "order_delivered_carrier_date": 30,
        "order_delivered_customer_date": 30,
        "order_estimated_delivery_date": 30,
    },
)
ORDER_ITEMS = Layout(
    "order_items",
    {
        "order_id": 50,
        "order_item_id": 20,
        "product_id": 50,
        "seller_id": 50,
        "shipping_limit_date": 30,
        "price": 30,
        "freight_value": 30,
    },
    key_fields=2,
)
PAYMENTS = Layout(
    "payments",
    {
        "order_id": 50,
        "payment_sequential": 20,
        "payment_type": 30,
        "payment_installments": 20,
        "payment_value": 30,
    },
    key_fields=2,
)
PRODUCTS = Layout(
    "products",
    {
        "product_id": 50,
        "product_category_name": 100,
        "product_name_lenght": 20,
        "product_description_lenght": 20,
        "product_photos_qty": 20,
        "product_weight_g": 20,
        "product_length_cm": 20,
        "product_height_cm": 20,
        "product_width_cm": 20,
    },
)
SELLERS = Layout(
    "sellers",
    {
        "seller_id": 50,
        "seller_zip_code_prefix": 20,
        "seller_city": 100,
        "seller_state": 20,
    },
)
CATEGORIES = Layout(
    "categories", {"product_category_name": 100, "product_category_name_english": 100}
)

LAYOUTS = {
    layout.name: layout
    for layout in (
        CUSTOMERS,
        ORDERS,
        ORDER_ITEMS,
        PAYMENTS,
        PRODUCTS,
        SELLERS,
        CATEGORIES,
    )
}
