"""Jobs for the work after a run: statements, products at risk, and payments that need an order.

Like the other jobs, each takes a SparkSession and a warehouse folder and
returns a DataFrame.  Beside each stands the same result as a DuckDB statement
over the raw tables, which the tests compare it with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_RULES, LEDGER_COLUMNS
from ledgerlens.operators import repair, statement
from ledgerlens.plans import output
from ledgerlens.plans.reference_sql import base_ctes, class_sql
from ledgerlens.plans.run import reconcile
from ledgerlens.sources.paths import read_table, require_checkpoint_dir, state_folder
from ledgerlens.sources.tables import ingest
from ledgerlens.streaming.current_orders import CurrentOrders

_PAYMENTS = f"""WITH {base_ctes()},
payments AS (SELECT transaction_id, arg_min(l, ledger_pos) AS l FROM ledger l GROUP BY transaction_id),
once AS (SELECT transaction_id, l.order_id, l.trade_date, l.settlement_amount, l.channel_fee, l.settlement_currency FROM payments),
net AS (
  SELECT platform, source_rank, order_id, total, platform_fee, total - platform_fee AS expected_net,
         (SELECT arg_min(created_at, src_row) FROM lines l WHERE l.platform = o.platform AND l.order_id = o.order_id) AS created_at
  FROM orders o WHERE order_id IS NOT NULL)"""
_ALIKE = "NULLIF(lower(regexp_replace({}, '[ \\t#_-]', '', 'g')), '')"


def monthly_statement(spark: SparkSession, folder: str) -> DataFrame:
    """What was sold, kept by the platform, received and is still open, per platform and order month."""
    run = reconcile(ingest(spark, folder))
    return statement.monthly_statement(run.orders, run.ledger)


MONTHLY_STATEMENT_SQL = f"""{_PAYMENTS}
SELECT platform, substr(created_at, 1, 7) AS month, count(*) AS orders, count_if(paid IS NULL)::BIGINT AS unpaid_orders,
       sum(total)::DECIMAL(18,4) AS total, sum(platform_fee)::DECIMAL(18,4) AS platform_fee, sum(expected_net)::DECIMAL(18,4) AS expected_net,
       COALESCE(sum(paid), 0)::DECIMAL(18,4) AS received, (sum(expected_net) - COALESCE(sum(paid), 0))::DECIMAL(18,4) AS open_amount
FROM (SELECT *, (SELECT sum(settlement_amount) FROM once WHERE once.order_id = net.order_id) AS paid FROM net) GROUP BY 1, 2
"""


def account_statement(spark: SparkSession, folder: str) -> DataFrame:
    """The payment account per currency and day, with its running balance."""
    run = reconcile(ingest(spark, folder))
    return statement.account_statement(run.lines, run.ledger)


ACCOUNT_STATEMENT_SQL = f"""{_PAYMENTS},
kinds AS (SELECT upper(settlement_currency) AS currency, trade_date, settlement_amount AS amount,
  CASE WHEN order_id IS NULL THEN 'other' WHEN order_id IN (SELECT order_id FROM net) THEN 'order' ELSE 'orphan' END AS kind FROM once),
days AS (SELECT currency, trade_date, count(*) AS entries, COALESCE(sum(amount) FILTER (WHERE kind = 'order'), 0) AS order_amount,
  COALESCE(sum(amount) FILTER (WHERE kind = 'orphan'), 0) AS orphan_amount, COALESCE(sum(amount) FILTER (WHERE kind = 'other'), 0) AS other_amount
  FROM kinds GROUP BY ALL)
SELECT *, sum(order_amount + orphan_amount + other_amount) OVER (PARTITION BY currency ORDER BY trade_date) AS balance FROM days
"""


def sku_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Products on unpaid or doubtful orders, and what they are worth."""
    run = reconcile(ingest(spark, folder))
    return statement.sku_exposure(run.lines, run.classified)


SKU_EXPOSURE_SQL = f"""{_PAYMENTS},
flags AS (SELECT platform, order_id, bool_or(classification = 'missing') AS missing, bool_or(classification = 'review') AS review FROM recon GROUP BY ALL),
once_lines AS (SELECT DISTINCT platform, order_id, sku, src_row, item_total FROM lines WHERE order_id IS NOT NULL)
SELECT sku, count(DISTINCT (platform, order_id)) AS orders, count(DISTINCT CASE WHEN missing THEN (platform, order_id) END) AS missing_orders,
       count(DISTINCT CASE WHEN review THEN (platform, order_id) END) AS review_orders, sum(item_total) AS item_total,
       COALESCE(sum(item_total) FILTER (WHERE missing), 0) AS missing_item_total, COALESCE(sum(item_total) FILTER (WHERE review), 0) AS review_item_total
FROM once_lines JOIN flags USING (platform, order_id) GROUP BY sku
"""


def orphan_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan payments whose order id differs from an order's only in writing."""
    run = reconcile(ingest(spark, folder))
    return repair.orphan_repairs(run.orders, run.ledger)


ORPHAN_REPAIRS_SQL = f"""{_PAYMENTS},
loose AS (SELECT * FROM once WHERE order_id NOT IN (SELECT order_id FROM net)),
pairs AS (SELECT transaction_id, platform, net.order_id, loose.order_id AS written_id,
  net.order_id NOT IN (SELECT order_id FROM ledger WHERE order_id IS NOT NULL) AS unpaid, settlement_amount, channel_fee,
  expected_net - settlement_amount AS difference, true AS has_settlement
  FROM loose JOIN net ON {_ALIKE.format("loose.order_id")} = {_ALIKE.format("net.order_id")})
SELECT transaction_id, platform, order_id, written_id, unpaid, settlement_amount, difference, {class_sql()} AS classification FROM pairs
"""


def settle_orders(spark: SparkSession, folder: str, threshold=None, run_id: str | None = None, output_root: str | None = None) -> DataFrame:
    """Every order with all its payments added up; written under the run id, with the payments that no order took beside it."""
    rules = DEFAULT_RULES if threshold is None else DEFAULT_RULES.with_threshold(threshold)
    run, run_id = reconcile(ingest(spark, folder), rules), run_id or output.new_run_id()
    root = output_root or f"{require_checkpoint_dir(spark).rstrip('/')}/reconciliation_runs"
    # both tables come from one decision on each payment
    repaired = repair.repaired_payments(run.orders, run.ledger).checkpoint()
    output.write_output(repaired.where(F.col("to_order_id").isNull()).select(*LEDGER_COLUMNS), root, "unapplied_payments", run_id)
    return output.write_output(repair.settled_orders(run.orders, run.ledger, repaired, rules), root, "settled_orders", run_id)


SETTLE_ORDERS_SQL = f"""{_PAYMENTS},
targets AS (SELECT {_ALIKE.format("order_id")} AS k, min(platform) AS platform, min(order_id) AS order_id FROM net GROUP BY 1 HAVING count(*) = 1 AND k IS NOT NULL),
applied AS (
  SELECT net.platform, net.order_id, settlement_amount, channel_fee, false AS repaired FROM once JOIN net USING (order_id) UNION ALL
  SELECT targets.platform, targets.order_id, settlement_amount, channel_fee, true FROM once JOIN targets ON {_ALIKE.format("once.order_id")} = k
  WHERE once.order_id NOT IN (SELECT order_id FROM net)),
sums AS (SELECT platform, order_id, count(*) AS payments, sum(settlement_amount) AS received, sum(channel_fee) AS channel_fee, bool_or(repaired) AS repaired
  FROM applied GROUP BY ALL),
result AS (SELECT platform, order_id, total, platform_fee, expected_net, COALESCE(payments, 0) AS payments, COALESCE(received, 0) AS received,
  COALESCE(channel_fee, 0) AS channel_fee, expected_net - COALESCE(received, 0) AS difference, COALESCE(repaired, false) AS repaired,
  payments IS NOT NULL AS has_settlement FROM net LEFT JOIN sums USING (platform, order_id))
SELECT platform, order_id, total, platform_fee, expected_net, payments, received, channel_fee, difference AS open_amount, repaired,
       {class_sql()} AS classification FROM result
"""


def payment_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """An unpaid order for each payment that names no known order, by amount and date."""
    run = reconcile(ingest(spark, folder))
    return repair.payment_suggestions(run.orders, run.ledger)


PAYMENT_SUGGESTIONS_SQL = f"""{_PAYMENTS},
loose AS (SELECT * FROM once WHERE settlement_amount > 0 AND (order_id IS NULL OR order_id NOT IN (SELECT order_id FROM net))),
waiting AS (SELECT *, substr(created_at, 1, 10) AS day FROM net WHERE order_id NOT IN (SELECT order_id FROM ledger WHERE order_id IS NOT NULL)),
fits AS (SELECT transaction_id, loose.order_id AS written_id, trade_date, settlement_amount, platform, waiting.order_id, day,
  count(*) OVER (PARTITION BY transaction_id) AS candidates,
  row_number() OVER (PARTITION BY transaction_id ORDER BY day DESC, source_rank, waiting.order_id) AS n
  FROM loose JOIN waiting ON expected_net IN (settlement_amount, settlement_amount + channel_fee) AND day <= trade_date)
SELECT transaction_id, written_id, trade_date, settlement_amount, candidates, platform, order_id, day AS order_date FROM fits WHERE n = 1
"""


def current_orders(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    """Bring the current order table up to date with the folder's CSV downloads, then return it."""
    store = CurrentOrders(spark, state_root or state_folder(spark, "current_orders", folder))
    store.load(read_table(spark, folder, "export_files").select("file_id", "file_name", "content"))
    return store.orders()
