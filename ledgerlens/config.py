"""Settings, schemas and display labels shared by every job.

Settings are frozen dataclasses held on the driver; they become literals in
the plan.  Thresholds are ``Decimal`` so that no comparison ever goes through
binary floating point.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal
from types import MappingProxyType
from typing import Mapping

from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, TimestampType

MONEY = DecimalType(18, 4)
RATE = DecimalType(18, 6)
SHOWN = DecimalType(18, 2)


@dataclass(frozen=True)
class Rules:
    """Classification tolerances.

    threshold: a gap above it needs review; exactly at it is review too but
    is not an anomaly.  fee_tolerance: how close a gap must be to the
    channel fee to count as explained by it.  subtag_tolerance: how close a
    fee must be to the gap to be named as its cause.
    """

    threshold: Decimal = Decimal("2.00")
    fee_tolerance: Decimal = Decimal("0.01")
    subtag_tolerance: Decimal = Decimal("0.02")

    def with_threshold(self, threshold) -> "Rules":
        return Rules(Decimal(str(threshold)), self.fee_tolerance, self.subtag_tolerance)


DEFAULT_RULES = Rules()

#: Raw rows read from files may carry this column: the names of columns that their file does not have.
ABSENT_COLUMNS = "absent_columns"

# Standard line fields, in output order.  The first three are required.
REQUIRED_FIELDS = ("order_id", "total", "platform_fee")
ORDER_FIELDS = ("order_id", "created_at", "sku", "item_total", "shipping", "tax", "total", "platform_fee")
AMOUNT_FIELDS = ("item_total", "shipping", "tax", "total", "platform_fee")


@dataclass(frozen=True)
class PlatformSpec:
    """How one marketplace's export maps onto the standard line fields.

    ``columns`` maps a standard field to the export's column name in the
    warehouse tables; ``file_columns`` maps it to the header of the CSV file
    the marketplace lets merchants download.  ``extra_money`` lists further
    money columns that are carried by the export but not used (checked for
    junk only).
    """

    name: str
    rank: int
    table: str
    file_name: str
    columns: Mapping[str, str]
    file_columns: Mapping[str, str]
    extra_money: tuple[str, ...] = ()
    extra_file_money: tuple[str, ...] = ()
    other_columns: tuple[str, ...] = ()
    currency: str = "USD"

    def money_columns(self) -> tuple[str, ...]:
        return tuple(self.columns[f] for f in AMOUNT_FIELDS if f in self.columns) + self.extra_money

    def table_schema(self) -> StructType:
        """The fixed schema of the warehouse table: every column text, plus position and load time."""
        names = list(dict.fromkeys([*self.columns.values(), *self.extra_money, *self.other_columns]))
        return _raw_schema(names)


def _raw_schema(text_columns: list[str]) -> StructType:
    return StructType([StructField(n, StringType()) for n in text_columns]
                      + [StructField("src_row", LongType()), StructField("loaded_at", TimestampType())])


def _frozen(d: dict) -> Mapping[str, str]:
    return MappingProxyType(dict(d))


# Column names of the three marketplaces, standard field -> export column.
SHOPIFY = PlatformSpec(
    name="shopify",
    rank=0,
    table="shopify_export",
    file_name="shopify_transactions.csv",
    columns=_frozen({
        "order_id": "order_name", "created_at": "created_at", "sku": "sku",
        "item_total": "item_total", "shipping": "shipping", "tax": "tax",
        "total": "total", "platform_fee": "transaction_fee",
    }),
    file_columns=_frozen({
        "order_id": "Order", "created_at": "Created At", "sku": "SKU",
        "item_total": "Item Total", "shipping": "Shipping", "tax": "Tax",
        "total": "Total", "platform_fee": "Transaction Fee",
    }),
    other_columns=("payment_status", "gateway", "payout_id"),
)

AMAZON = PlatformSpec(
    name="amazon",
    rank=1,
    table="amazon_export",
    file_name="amazon_transactions.csv",
    columns=_frozen({
        "order_id": "amazon_order_id", "created_at": "purchase_date", "sku": "sku",
        "item_total": "item_price", "shipping": "shipping_price", "tax": "tax_price",
        "total": "total", "platform_fee": "commission",
    }),
    file_columns=_frozen({
        "order_id": "amazon-order-id", "created_at": "purchase-date", "sku": "sku",
        "item_total": "item-price", "shipping": "shipping-price", "tax": "tax-price",
        "total": "total", "platform_fee": "commission",
    }),
    extra_money=("fba_fees",),
    extra_file_money=("fba-fees",),
    other_columns=("settlement_id",),
)

TIKTOK = PlatformSpec(
    name="tiktok",
    rank=2,
    table="tiktok_export",
    file_name="tiktok_transactions.csv",
    columns=_frozen({
        "order_id": "order_id", "created_at": "create_time", "sku": "product_code",
        "item_total": "subtotal", "shipping": "delivery_fee", "tax": "sales_tax",
        "total": "gross_amount", "platform_fee": "platform_fee",
    }),
    file_columns=_frozen({
        "order_id": "Order ID", "created_at": "Create Time", "sku": "Product Code",
        "item_total": "Subtotal", "shipping": "Delivery Fee", "tax": "Sales Tax",
        "total": "Gross Amount", "platform_fee": "Platform Fee",
    }),
    other_columns=("order_status",),
)

PLATFORMS: Mapping[str, PlatformSpec] = MappingProxyType({p.name: p for p in (SHOPIFY, AMAZON, TIKTOK)})
DEFAULT_PLATFORMS = ("shopify", "amazon", "tiktok")


@dataclass(frozen=True)
class LedgerSpec:
    """Column names of the payment ledger: normalised name -> source column."""

    table: str
    file_name: str
    columns: Mapping[str, str] = field(default_factory=dict)
    file_columns: Mapping[str, str] = field(default_factory=dict)


# Ledger columns: normalised name -> warehouse column, and -> CSV header.
LEDGER = LedgerSpec(
    table="settlement_ledger",
    file_name="pingpong_settlements.csv",
    columns=_frozen({
        "transaction_id": "transaction_id", "order_id": "related_order_id", "trade_date": "trade_date",
        "income": "income", "outlay": "outlay", "channel_fee": "fee", "exchange_rate": "exchange_rate",
        "settlement_amount": "settlement_amount", "settlement_currency": "currency",
    }),
    file_columns=_frozen({
        "transaction_id": "Transaction ID", "order_id": "Related Order ID", "trade_date": "Trade Date",
        "income": "Income", "outlay": "Outlay", "channel_fee": "Fee", "exchange_rate": "Exchange Rate",
        "settlement_amount": "Settlement Amount", "settlement_currency": "Currency",
    }),
)
LEDGER_REQUIRED = ("order_id", "settlement_amount")


def ledger_table_schema() -> StructType:
    return _raw_schema(list(LEDGER.columns.values()))
LEDGER_MONEY = ("income", "outlay", "channel_fee", "exchange_rate", "settlement_amount")

REPORT_FILES_TABLE = "report_files"

# Classification codes and the labels finance staff see in the report sheets.
MATCHED, FEE, REVIEW, MISSING = "matched", "fee", "review", "missing"
CLASSES = (MATCHED, FEE, REVIEW, MISSING)
CLASS_LABELS = MappingProxyType({
    "matched": "✅ 匹配",
    "fee": "⚠️ 手续费差异",
    "review": "❌ 待查",
    "missing": "❌ 数据缺失",
})
SUBTAG_LABELS = MappingProxyType({
    "channel": "支付渠道手续费",
    "platform": "平台佣金扣费",
    "compound": "复合扣费",
})
# Severity colour of each class in the detail sheet.
SEVERITY = MappingProxyType({"matched": "green", "fee": "yellow", "review": "red", "missing": "red"})

# Output column lists of the main relations.
LINE_COLUMNS = ("order_id", "platform", "sku", "item_total", "shipping", "tax", "total", "platform_fee",
                "currency", "created_at", "src_row")
ORDER_COLUMNS = ("order_id", "platform", "total", "platform_fee", "currency")
LEDGER_COLUMNS = ("transaction_id", "order_id", "trade_date", "income", "outlay", "channel_fee",
                  "exchange_rate", "settlement_amount", "settlement_currency")
MATCH_COLUMNS = ("order_id", "platform", "total", "platform_fee", "transaction_id", "trade_date",
                 "settlement_amount", "channel_fee", "exchange_rate", "has_settlement")
NET_COLUMNS = ("order_id", "platform", "transaction_id", "expected_net", "settlement_amount",
               "has_settlement", "difference")
CLASSIFY_COLUMNS = ("order_id", "platform", "total", "platform_fee", "expected_net", "transaction_id",
                    "settlement_amount", "channel_fee", "exchange_rate", "has_settlement", "difference",
                    "classification")
SUBTAG_COLUMNS = CLASSIFY_COLUMNS + ("subtag",)
