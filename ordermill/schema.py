"""The shop's data model: customers place orders, orders contain line items, and line items reference products.

Each table passes through three layers. The *raw* export holds unmodified source values, the *cleaned*
layer holds typed values plus quality flags, and the *warehouse* holds the cleaned rows that meet the constraints.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

# Default reference timestamp for jobs, fixed so that reruns are deterministic.
DEFAULT_AS_OF = datetime(2026, 8, 9)

# Allowed values in the warehouse. Statuses are listed in lifecycle order.
CUSTOMER_TYPES = ("REGULAR", "PREMIUM", "VIP")
ORDER_STATUSES = ("PLACED", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema in each layer and its warehouse constraints."""

    name: str
    cleaned_columns: Mapping[str, str]
    exported_as_text: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    allowed_values: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    parents: tuple["Table", ...] = ()

    @property
    def key(self) -> str:
        """The primary key. Child tables use the same name for their foreign key."""
        return next(iter(self.cleaned_columns))

    @property
    def flags(self) -> list[str]:
        """The data quality flag columns added during cleaning."""
        return [
            name
            for name, data_type in self.cleaned_columns.items()
            if data_type == "boolean"
        ]

    @property
    def columns(self) -> dict[str, str]:
        """The typed columns used by analyses, excluding quality flags."""
        return {
            name: data_type
            for name, data_type in self.cleaned_columns.items()
            if name not in self.flags
        }

    @property
    def raw_columns(self) -> dict[str, str]:
        return {**self.columns, **dict.fromkeys(self.exported_as_text, "string")}

    @property
    def loaded_columns(self) -> dict[str, str]:
        """The columns written by a full load, with flags stored as 0 or 1."""
        return {**self.cleaned_columns, **dict.fromkeys(self.flags, "int")}


CUSTOMERS = Table(
    name="customers",
    cleaned_columns={
        "customer_id": "bigint",
        "customer_name": "string",
        "email": "string",
        "registration_date": "timestamp_ntz",
        "customer_type": "string",
        "email_valid": "boolean",
    },
    exported_as_text=("registration_date",),
    not_null=("customer_name",),
    allowed_values={"customer_type": CUSTOMER_TYPES},
)

PRODUCTS = Table(
    name="products",
    cleaned_columns={
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
        "subcategory": "string",
        "cost_price": "double",
    },
    not_null=("product_name",),
)

ORDERS = Table(
    name="orders",
    cleaned_columns={
        "order_id": "bigint",
        "customer_id": "bigint",
        "customer_id_missing": "boolean",
        "order_date": "timestamp_ntz",
        "is_future_dated": "boolean",
        "status": "string",
        "region_code": "string",
    },
    exported_as_text=("customer_id", "order_date"),
    allowed_values={"status": ORDER_STATUSES},
    parents=(CUSTOMERS,),
)

ORDER_ITEMS = Table(
    name="order_items",
    cleaned_columns={
        "item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "double",
        "unit_price": "double",
        "discount_percent": "double",
    },
    exported_as_text=("quantity", "discount_percent"),
    not_null=("order_id", "product_id"),
    parents=(ORDERS, PRODUCTS),
)

TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)

STATUS_NOTICE_COLUMNS = {
    "order_id": "bigint",
    "status": "string",
    "changed_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
}

ORDER_FILE_LINE_COLUMNS = {"file_name": "string", "line_no": "int", "line": "string"}

SCRIPT_COLUMNS = {"script_id": "bigint", "file_name": "string", "sql_text": "string"}
