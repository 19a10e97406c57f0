"""Alerts for unpaid orders while orders and payments land file by file, with stops in between."""

import datetime as dt

from ledgerlens.streaming.overdue import OverdueAlerts, event_stream

from tests.builders import LEDGER, SHOPIFY, pay, shop


def _day(n):
    return dt.datetime(2026, 1, 1) + dt.timedelta(days=n)


def test_alerts_are_raised_once_across_restarts(spark, scratch):
    steps = [
        ([shop("#open", "10.00", "1.00", 5, loaded=_day(0)), shop("#late", "20.00", "0", 6, loaded=_day(0)), shop("#paid", "30.00", "0", 7, loaded=_day(0)),
          shop(None, "1.00", "0", 8, loaded=_day(0))], [pay("P0", "#early", "5.00", "0", 0, _day(0))]),
        ([shop("#early", "5.00", "0", 9, loaded=_day(3))], [pay("P1", "#paid", "30.00", "0", 1, _day(14)), pay("P2", "#other", "1.00", "0", 2, _day(14))]),
        ([shop("#open", "12.00", "1.00", 4, loaded=_day(16)), shop("#new", "7.00", "0", 10, loaded=_day(16))], [pay("P3", "#late", "20.00", "0", 3, _day(16))]),
        ([], [pay("P3", "#late", "20.00", "0", 3, _day(29))]),
    ]
    raised = []
    for orders, payments in steps:
        for name, rows, schema in (("orders", orders, SHOPIFY), ("ledger", payments, LEDGER)):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        streams = [spark.readStream.schema(schema).parquet(f"{scratch}/{name}") for name, schema in (("orders", SHOPIFY), ("ledger", LEDGER))]
        alerts = OverdueAlerts(spark, f"{scratch}/state")  # a new process each time
        alerts.start(event_stream({"shopify": streams[0]}, streams[1])).awaitTermination()
        raised.append(sorted(r.order_id for r in alerts.alerts().collect()))
    assert raised == [[], ["#late", "#open"], ["#late", "#open"], ["#late", "#open"]]
    rows = {r.order_id: r for r in alerts.overdue().collect()}
    assert {k: (float(r.expected_net), r.due_at, r.paid_at) for k, r in rows.items()} == {
        "#open": (11.0, _day(14), None), "#late": (20.0, _day(14), _day(16))}

    # a micro-batch that is repeated after a stop leaves the alerts as they are
    last = spark.createDataFrame(steps[-1][1], LEDGER)
    batch = event_stream({"shopify": spark.createDataFrame([], SHOPIFY)}, last)
    number = alerts.alerts().agg({"batch_id": "max"}).first()[0]
    alerts._process(batch, 3)
    assert number <= 3 and sorted(r.order_id for r in alerts.alerts().collect()) == ["#late", "#open"]
