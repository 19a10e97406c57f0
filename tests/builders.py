"""Small inputs in the warehouse table layout, invented for the tests."""

from __future__ import annotations

from ledgerlens.sources.tables import RawInputs

SHOPIFY = ("order_name string, created_at string, sku string, item_total string, shipping string, tax string, "
           "total string, payment_status string, gateway string, transaction_fee string, payout_id string, "
           "src_row bigint, loaded_at timestamp")
AMAZON = ("amazon_order_id string, purchase_date string, sku string, item_price string, shipping_price string, "
          "tax_price string, total string, commission string, fba_fees string, settlement_id string, src_row bigint, "
          "loaded_at timestamp")
TIKTOK = ("order_id string, create_time string, product_code string, subtotal string, delivery_fee string, "
          "sales_tax string, gross_amount string, platform_fee string, order_status string, src_row bigint, "
          "loaded_at timestamp")
LEDGER = ("transaction_id string, related_order_id string, trade_date string, income string, outlay string, "
          "fee string, exchange_rate string, settlement_amount string, currency string, src_row bigint, "
          "loaded_at timestamp")


def shop(order, total, fee, src_row, sku="SKU-1", loaded=None):
    return (order, "2026-02-03 08:15:00", sku, "1.00", "0.00", "0.00", total, "paid", "PingPong", fee, "PO-1",
            src_row, loaded)


def amz(order, total, fee, src_row, loaded=None):
    return (order, "2026-02-06T07:00:00Z", "SKU-1", "1.00", "0.00", "0.00", total, fee, "2.00", "S-5", src_row, loaded)


def ttk(order, total, fee, src_row, loaded=None):
    return (order, "2026-02-07 21:10:00", "SKU-1", "1.00", "0.00", "0.00", total, fee, "Delivered", src_row, loaded)


def pay(txn, order, amount, fee, src_row, loaded=None):
    return (txn, order, "2026-02-10", amount, "0.00", fee, "1.000000", amount, "USD", src_row, loaded)


def inputs(spark, shopify=None, amazon=None, tiktok=None, ledger=()):
    exports = {}
    for name, rows, schema in (("shopify", shopify, SHOPIFY), ("amazon", amazon, AMAZON), ("tiktok", tiktok, TIKTOK)):
        if rows is not None:
            exports[name] = spark.createDataFrame(list(rows), schema)
    return RawInputs(exports, spark.createDataFrame(list(ledger), LEDGER))


def golden(spark):
    """A small sample run as warehouse tables: six orders on three platforms and seven payments.

    One gap is the channel's fee, one order is paid short, one is paid in two
    parts, one is unpaid, and one payment belongs to no order.
    """
    return inputs(
        spark,
        shopify=[shop("#7001", "240.00", "6.00", 0, "LAMP"), shop("#7001", "240.00", "6.00", 1, "BULB-E27"),
                 shop("#7002", "80.00", "2.00", 2), shop("#7003", "35.00", "1.00", 3)],
        amazon=[amz("305-4410027-8800431", "150.00", "22.50", 0), amz("305-4410027-8800577", "64.20", "9.63", 1)],
        tiktok=[ttk("580000000000000017", "45.00", "2.25", 0)],
        ledger=[pay("T-01", "#7001", "233.40", "0.60", 0), pay("T-02", "#7002", "70.50", "0.50", 1),
                pay("T-03", "#7003", "34.00", "0.00", 2), pay("T-04", "305-4410027-8800431", "100.00", "0.00", 3),
                pay("T-05", "305-4410027-8800431", "27.50", "0.00", 4), pay("T-06", "580000000000000017", "44.00", "0.00", 5),
                pay("T-07", "#9998", "18.25", "0.00", 6)],
    )
