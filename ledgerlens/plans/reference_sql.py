"""Reference SQL for the jobs, in DuckDB's dialect, over the raw tables as views.

Each statement states what a job returns in the plainest relational terms
(a left join with IS NOT DISTINCT FROM, GROUP BY with arg_min, window
ranks, and - for the daily backfill - a literal replay of every day's run).
The tests run them in DuckDB and compare with the Spark jobs; they are a
specification, not an execution path.
"""

from __future__ import annotations

from ledgerlens.config import DEFAULT_PLATFORMS, LEDGER, LEDGER_MONEY, PLATFORMS
from ledgerlens.functions.money import NUMBER_PATTERN

_PATTERN = NUMBER_PATTERN.removeprefix("^").removesuffix(r"\z")


def _parsed(col: str, scale: int = 4) -> str:
    t = f"trim({col})"
    return f"(CASE WHEN regexp_full_match({t}, '{_PATTERN}') THEN TRY_CAST({t} AS DECIMAL(18,{scale})) END)"


def _money(col: str, scale: int = 4) -> str:
    return f"COALESCE({_parsed(col, scale)}, CAST(0 AS DECIMAL(18,{scale})))"


def _day(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def _lines_sql(platforms=DEFAULT_PLATFORMS, where: str = "") -> str:
    parts = []
    for name in platforms:
        s = PLATFORMS[name]
        c = s.columns
        parts.append(
            f"SELECT NULLIF({c['order_id']}, '') AS order_id, '{s.name}' AS platform, {s.rank} AS source_rank, "
            f"{c['sku']} AS sku, {_money(c['item_total'])} AS item_total, {_money(c['shipping'])} AS shipping, "
            f"{_money(c['tax'])} AS tax, {_money(c['total'])} AS total, {_money(c['platform_fee'])} AS platform_fee, "
            f"'{s.currency}' AS currency, {c['created_at']} AS created_at, src_row, loaded_at, "
            f"{_day('loaded_at')} AS day FROM {s.table} {where}"
        )
    return " UNION ALL ".join(parts)


def _ledger_sql(where: str = "") -> str:
    c = LEDGER.columns
    return (
        f"SELECT transaction_id, NULLIF({c['order_id']}, '') AS order_id, trade_date, "
        f"{_money(c['income'])} AS income, {_money(c['outlay'])} AS outlay, {_money(c['channel_fee'])} AS channel_fee, "
        f"{_money(c['exchange_rate'], 6)} AS exchange_rate, {_money(c['settlement_amount'])} AS settlement_amount, "
        f"{c['settlement_currency']} AS settlement_currency, src_row AS ledger_pos, loaded_at, "
        f"{_day('loaded_at')} AS day FROM {LEDGER.table} {where}"
    )


def class_sql(threshold: str = "2.00") -> str:
    d = "abs(difference)"
    c = "COALESCE(channel_fee, 0)"
    return (
        f"CASE WHEN NOT has_settlement THEN 'missing' WHEN {d} > {threshold} THEN 'review' "
        f"WHEN {c} > 0 AND abs({d} - {c}) <= 0.01 THEN 'fee' WHEN {d} < {threshold} THEN 'matched' "
        f"ELSE 'review' END"
    )


def _fits(fee: str) -> str:
    return f"(COALESCE({fee}, 0) > 0 AND abs(abs(difference) - COALESCE({fee}, 0)) <= 0.02)"


SUBTAG_SQL = (
    f"CASE WHEN classification <> 'fee' THEN '' WHEN {_fits('channel_fee')} AND {_fits('platform_fee')} THEN 'compound' "
    f"WHEN {_fits('channel_fee')} THEN 'channel' WHEN {_fits('platform_fee')} THEN 'platform' ELSE 'channel' END"
)


def base_ctes(prefix: str = "", threshold: str = "2.00", cutoff: str | None = None,
              platforms=DEFAULT_PLATFORMS) -> str:
    """CTEs {p}lines, {p}orders, {p}ledger, {p}rows (classified, with subtag) and {p}orphans."""
    p = prefix
    where = f"WHERE loaded_at <= TIMESTAMPTZ '{cutoff}'" if cutoff else ""
    return f"""
{p}lines AS ({_lines_sql(platforms, where)}),
{p}orders AS (
  SELECT order_id, platform, source_rank, arg_min(total, src_row) AS total,
         arg_min(platform_fee, src_row) AS platform_fee, 'USD' AS currency, min(src_row) AS order_pos,
         count(*) AS lines, arg_min(TRY_CAST(substr(created_at, 1, 10) AS DATE), src_row) AS created_day
  FROM {p}lines GROUP BY order_id, platform, source_rank),
{p}ledger AS ({_ledger_sql(where)}),
{p}matched AS (
  SELECT o.order_id, o.platform, o.source_rank, o.order_pos, o.total, o.platform_fee, o.created_day, l.transaction_id,
         l.trade_date, l.settlement_amount, l.channel_fee, l.exchange_rate, l.ledger_pos,
         l.ledger_pos IS NOT NULL AS has_settlement
  FROM {p}orders o LEFT JOIN {p}ledger l ON o.order_id IS NOT DISTINCT FROM l.order_id),
{p}diff AS (
  SELECT *, CAST(CAST(total - platform_fee AS DECIMAL(18,4)) - COALESCE(settlement_amount, 0) AS DECIMAL(18,4)) AS difference,
         CAST(total - platform_fee AS DECIMAL(18,4)) AS expected_net
  FROM {p}matched),
{p}classified AS (SELECT *, {class_sql(threshold)} AS classification FROM {p}diff),
{p}recon AS (SELECT *, {SUBTAG_SQL} AS subtag, abs(difference) > {threshold} AS anomaly FROM {p}classified),
{p}orphans AS (
  SELECT l.* FROM {p}ledger l
  WHERE NOT EXISTS (SELECT 1 FROM {p}orders o WHERE o.order_id IS NOT DISTINCT FROM l.order_id))
"""


def _with(body: str, **kw) -> str:
    return f"WITH {base_ctes(**kw)} {body}"


LINE_COLS = "order_id, platform, sku, item_total, shipping, tax, total, platform_fee, currency, created_at, src_row"
ORDER_COLS = "order_id, platform, total, platform_fee, currency"
LEDGER_COLS = ("transaction_id, order_id, trade_date, income, outlay, channel_fee, exchange_rate, settlement_amount, "
               "settlement_currency")
CLASSIFY_COLS = ("order_id, platform, total, platform_fee, expected_net, transaction_id, settlement_amount, "
                 "channel_fee, exchange_rate, has_settlement, difference, classification")
SUBTAG_COLS = CLASSIFY_COLS + ", subtag"
ANOMALY_ORDER = ("abs(difference) DESC, order_id ASC NULLS FIRST, platform ASC NULLS FIRST, "
                 "transaction_id ASC NULLS FIRST")
INPUT_ORDER = "source_rank, order_pos NULLS FIRST, ledger_pos NULLS FIRST"


def _r2(col: str) -> str:
    return f"CAST(round({col}, 2) AS DECIMAL(18,2)) AS {col}"


def _n(expr: str) -> str:
    """Report number text: two places, one trailing zero dropped."""
    return f"regexp_replace(CAST(CAST(round({expr}, 2) AS DECIMAL(18,2)) AS VARCHAR), '(\\.[0-9])0$', '\\1')"


def _k(expr: str) -> str:
    return (f"(CASE {expr} WHEN 0 THEN '零' WHEN 1 THEN '一' WHEN 2 THEN '两' WHEN 3 THEN '三' "
            f"ELSE CAST({expr} AS VARCHAR) END)")


def _stamp_sql() -> str:
    tables = [PLATFORMS[n].table for n in DEFAULT_PLATFORMS] + [LEDGER.table]
    union = " UNION ALL ".join(f"SELECT max(loaded_at) AS t FROM {t}" for t in tables)
    return f"(SELECT strftime(timezone('UTC', max(t)), '%Y%m%d_%H%M%S') FROM ({union}))"


FIGURES_CTE = f"""
,fig AS (
  SELECT
    count(*)::BIGINT AS total,
    count_if(classification = 'matched')::BIGINT AS matched,
    count_if(classification = 'fee')::BIGINT AS fee,
    count_if(classification = 'review')::BIGINT AS review,
    count_if(classification = 'missing')::BIGINT AS missing,
    count_if(anomaly)::BIGINT AS anomalies,
    CAST(COALESCE(max(difference), 0) AS DECIMAL(18,4)) AS max_difference,
    CAST(COALESCE(min(difference), 0) AS DECIMAL(18,4)) AS min_difference,
    CAST(COALESCE(round(sum(abs(difference)) FILTER (WHERE classification = 'missing'), 2), 0) AS DECIMAL(18,2)) AS missing_amount
  FROM recon),
mplat AS (SELECT COALESCE(list(platform ORDER BY source_rank), []) AS missing_platforms
          FROM (SELECT DISTINCT platform, source_rank FROM recon WHERE classification = 'missing')),
plat AS (SELECT count(*)::BIGINT AS platform_count, COALESCE(string_agg(platform, '、' ORDER BY source_rank), '') AS platforms
         FROM (SELECT DISTINCT platform, source_rank FROM recon)),
top AS (SELECT COALESCE(order_id, 'nan') AS top_order_id, platform AS top_platform,
               CAST(round(difference, 2) AS DECIMAL(18,2)) AS top_difference, CAST(round(total, 2) AS DECIMAL(18,2)) AS top_total
        FROM recon WHERE classification = 'review'
        ORDER BY abs(difference) DESC, {INPUT_ORDER} LIMIT 1),
urgent AS (SELECT COALESCE(order_id, 'nan') AS urgent_order_id FROM recon WHERE classification = 'missing'
           ORDER BY abs(difference) DESC, {INPUT_ORDER} LIMIT 1),
orph AS (SELECT count(*)::BIGINT AS orphan_count,
                CAST(COALESCE(round(sum(settlement_amount), 2), 0) AS DECIMAL(18,2)) AS orphan_amount FROM orphans),
summary AS (
  SELECT fig.total, fig.matched, fig.fee, fig.review, fig.missing, fig.anomalies, fig.max_difference, fig.min_difference,
         fig.missing AS missing_count, fig.missing_amount, mplat.missing_platforms, fig.review AS review_count,
         top.top_order_id, top.top_platform, top.top_difference, top.top_total,
         COALESCE(urgent.urgent_order_id, '') AS urgent_order_id, orph.orphan_count, orph.orphan_amount,
         plat.platform_count, plat.platforms,
         CASE WHEN fig.missing > 0 THEN 'missing' WHEN orph.orphan_count > 0 THEN 'orphan'
              WHEN fig.review > 0 THEN 'review' ELSE 'clear' END AS verdict,
         '总笔数: ' || fig.total || '  |  ✅ 匹配: ' || fig.matched || '  |  ⚠️ 手续费差异: ' || fig.fee
           || '  |  ❌ 待查: ' || fig.review || '  |  ❌ 数据缺失: ' || fig.missing || '  |  🕊️ 孤儿流水: '
           || orph.orphan_count AS footer
  FROM fig CROSS JOIN mplat CROSS JOIN plat CROSS JOIN orph LEFT JOIN top ON TRUE LEFT JOIN urgent ON TRUE)
"""

SUMMARY_COLS = ("total, matched, fee, review, missing, anomalies, max_difference, min_difference, missing_count, "
                "missing_amount, missing_platforms, review_count, top_order_id, top_platform, top_difference, top_total, "
                "urgent_order_id, orphan_count, orphan_amount, platform_count, platforms, verdict, footer")

NARRATIVE_TEXT_SQL = (
    "'本次共对账' || total || '笔订单，来自' || platforms || " + _k("platform_count") + " || '个平台。其中：' || chr(10) || '' || chr(10) || "
    "(CASE WHEN missing > 0 THEN '- ' || missing || '笔数据缺失，涉及金额约' || " + _n("missing_amount")
    + " || '元，集中在' || array_to_string(missing_platforms, '、') || '，建议优先联系支付渠道核实。' "
    "ELSE '- 无数据缺失，所有订单均有支付记录。' END) || chr(10) || "
    "(CASE WHEN review > 0 THEN '- ' || review || '笔待查，其中' || top_order_id || '到账比预期' || "
    "(CASE WHEN top_difference > 0 THEN '少' ELSE '多' END) || " + _n("abs(top_difference)")
    + " || '元（' || top_platform || '，总额' || " + _n("top_total") + " || '元），建议核对相关平台报表。' "
    "ELSE '- 无待查差异。' END) || chr(10) || "
    "(CASE WHEN orphan_count > 0 THEN '- ' || orphan_count || '笔孤儿流水（' || " + _n("orphan_amount")
    + " || '元），平台无此订单号，建议联系PingPong提供原始凭证。' ELSE '- 无孤儿流水。' END) || chr(10) || '' || chr(10) || "
    "'综合判断：' || (CASE verdict WHEN 'missing' THEN '最紧急的是' || missing || '笔数据缺失订单，涉及' || "
    + _n("missing_amount") + " || '元，建议今天内处理。' "
    "WHEN 'orphan' THEN '存在孤儿流水，建议联系支付渠道（PingPong）获取原始凭证。' "
    "WHEN 'review' THEN '存在' || review || '笔待查差异，需进一步核实，建议优先核查差异最大的订单。' "
    "ELSE '今日对账正常，无需人工干预。' END) || "
    "(CASE WHEN matched > 0 THEN chr(10) || '（其中' || matched || '笔对账匹配正常，无需关注。）' ELSE '' END)"
)

ALERT_MESSAGE_SQL = (
    "CASE WHEN missing > 0 THEN '🚨 对账异常告警' || chr(10) || '数据缺失' || missing || '笔，涉及' || "
    + _n("missing_amount") + " || '元' || chr(10) || '最紧急订单：' || urgent_order_id || chr(10) || '待查' || review "
    "|| '笔，孤儿流水' || orphan_count || '笔' || chr(10) || '请登录系统查看完整报告。' "
    "WHEN review > 0 THEN '⚠️ 对账提醒' || chr(10) || '待查差异' || review || '笔，孤儿流水' || orphan_count || '笔' "
    "|| chr(10) || '建议登录系统查看详情。' "
    "WHEN orphan_count > 0 THEN '⚠️ 对账提醒' || chr(10) || '存在孤儿流水' || orphan_count || '笔' || chr(10) "
    "|| '建议联系PingPong获取原始凭证。' "
    "ELSE '✅ 今日对账正常，' || total || '笔订单全部匹配。' END"
)

THRESHOLDS = ("0.50", "1.00", "2.00", "5.00", "10.00")


def _sweep() -> str:
    parts = []
    for t in THRESHOLDS:
        cls = class_sql(t)
        parts.append(
            f"SELECT CAST({t} AS DECIMAL(18,4)) AS threshold, count(*)::BIGINT AS total, "
            + ", ".join(f"count_if(({cls}) = '{k}')::BIGINT AS {k}" for k in ("matched", "fee", "review", "missing"))
            + f", count_if(abs(difference) > {t})::BIGINT AS anomalies FROM diff"
        )
    return " UNION ALL ".join(parts)


def _money_cells() -> str:
    parts = []
    tables = {PLATFORMS[n].table: [(c, 4) for c in PLATFORMS[n].money_columns()] for n in DEFAULT_PLATFORMS}
    tables[LEDGER.table] = [(LEDGER.columns[n], 6 if n == "exchange_rate" else 4) for n in LEDGER_MONEY]
    for table, cols in tables.items():
        for col, scale in cols:
            parts.append(
                f"SELECT DISTINCT '{table}' AS \"table\", '{col}' AS \"column\", src_row, {col} AS value FROM {table} "
                f"WHERE {_parsed(col, scale)} IS NULL"
            )
    return " UNION ALL ".join(parts)


def _repeats() -> str:
    tables = [PLATFORMS[n].table for n in DEFAULT_PLATFORMS] + [LEDGER.table]
    return " UNION ALL ".join(
        f"SELECT '{t}' AS \"table\", src_row, count(*)::BIGINT AS copies FROM {t} GROUP BY src_row HAVING count(*) > 1"
        for t in tables)


CUTOFF_A, CUTOFF_B = "2026-03-31 23:59:59+00", "2026-06-30 23:59:59+00"


def _backfill() -> str:
    """Literally replay the run as of the end of every day (a brute-force statement of the job)."""
    return f"""
WITH lines AS ({_lines_sql()}),
ledger AS ({_ledger_sql()}),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM (SELECT day FROM lines UNION ALL SELECT day FROM ledger)),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
orders AS (
  SELECT c.d, l.order_id, l.platform, arg_min(l.total, l.src_row) AS total, arg_min(l.platform_fee, l.src_row) AS platform_fee
  FROM cal c JOIN lines l ON l.day <= c.d GROUP BY c.d, l.order_id, l.platform),
led AS (SELECT c.d, l.* FROM cal c JOIN ledger l ON l.day <= c.d),
matched AS (
  SELECT o.d, o.total, o.platform_fee, l.settlement_amount, l.channel_fee, l.ledger_pos IS NOT NULL AS has_settlement
  FROM orders o LEFT JOIN led l ON o.d = l.d AND o.order_id IS NOT DISTINCT FROM l.order_id),
diff AS (SELECT *, CAST(CAST(total - platform_fee AS DECIMAL(18,4)) - COALESCE(settlement_amount, 0) AS DECIMAL(18,4)) AS difference FROM matched),
counts AS (
  SELECT d, count(*)::BIGINT AS total,
         count_if(({class_sql()}) = 'matched')::BIGINT AS matched, count_if(({class_sql()}) = 'fee')::BIGINT AS fee,
         count_if(({class_sql()}) = 'review')::BIGINT AS review, count_if(({class_sql()}) = 'missing')::BIGINT AS missing,
         count_if(abs(difference) > 2.00)::BIGINT AS anomalies
  FROM diff GROUP BY d),
orph AS (
  SELECT l.d, count(*)::BIGINT AS orphan_count FROM led l
  WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o.d = l.d AND o.order_id IS NOT DISTINCT FROM l.order_id)
  GROUP BY l.d)
SELECT c.d AS run_date, COALESCE(total, 0) AS total, COALESCE(matched, 0) AS matched, COALESCE(fee, 0) AS fee,
       COALESCE(review, 0) AS review, COALESCE(missing, 0) AS missing, COALESCE(anomalies, 0) AS anomalies,
       COALESCE(orphan_count, 0) AS orphan_count
FROM cal c LEFT JOIN counts k ON k.d = c.d LEFT JOIN orph o ON o.d = c.d
"""


def _class_changes() -> str:
    return f"""
WITH {base_ctes('a_', cutoff=CUTOFF_A)}, {base_ctes('b_', cutoff=CUTOFF_B)},
ca AS (SELECT platform, order_id, list(classification ORDER BY classification) AS classes FROM a_recon GROUP BY ALL),
cb AS (SELECT platform, order_id, list(classification ORDER BY classification) AS classes FROM b_recon GROUP BY ALL)
SELECT COALESCE(ca.platform, cb.platform) AS platform, COALESCE(ca.order_id, cb.order_id) AS order_id,
       COALESCE(ca.classes, []) AS classes_a, COALESCE(cb.classes, []) AS classes_b
FROM ca FULL OUTER JOIN cb ON ca.platform = cb.platform AND ca.order_id IS NOT DISTINCT FROM cb.order_id
WHERE COALESCE(ca.classes, []) <> COALESCE(cb.classes, [])
"""


RUN_HISTORY_SQL = """
WITH books AS (
  SELECT substr(file_name, 6, length(file_name) - 10) AS stamp, file_name AS workbook, modified_at
  FROM report_files WHERE starts_with(file_name, '对账结果_') AND ends_with(file_name, '.xlsx') AND length(file_name) >= 10),
texts AS (
  SELECT substr(file_name, 6, length(file_name) - 9) AS stamp, content
  FROM report_files WHERE starts_with(file_name, '对账报告_') AND ends_with(file_name, '.txt') AND length(file_name) >= 9)
SELECT row_number() OVER (ORDER BY modified_at DESC, workbook DESC)::BIGINT AS rank, b.stamp, b.workbook,
       COALESCE(t.content, '') AS report, b.modified_at, strftime(timezone('UTC', b.modified_at), '%Y-%m-%d %H:%M') AS shown
FROM books b LEFT JOIN texts t ON b.stamp = t.stamp
"""


def _norm(platform: str) -> str:
    return f"WITH lines AS ({_lines_sql((platform,))}) SELECT {LINE_COLS} FROM lines"


REFERENCE_SQL: dict[str, str] = {
    "normalize_shopify": _norm("shopify"),
    "normalize_amazon": _norm("amazon"),
    "normalize_tiktok": _norm("tiktok"),
    "normalize_by_mapping": _with(f"SELECT {LINE_COLS} FROM lines"),
    "coerce_amounts": _with("SELECT platform, src_row, item_total, shipping, tax, total, platform_fee FROM lines"),
    "line_detail": _with(
        "SELECT l.order_id, l.platform, l.sku, l.item_total, l.shipping, l.tax, o.total, o.platform_fee, l.currency, "
        "l.created_at, l.src_row FROM lines l JOIN orders o ON l.platform = o.platform "
        "AND l.order_id IS NOT DISTINCT FROM o.order_id"),
    "dedup_orders": _with(f"SELECT {ORDER_COLS} FROM orders"),
    "union_platforms": _with(f"SELECT {ORDER_COLS} FROM orders"),
    "load_platform_orders": _with(f"SELECT {ORDER_COLS} FROM orders", platforms=("shopify",)),
    "load_settlements": _with(f"SELECT {LEDGER_COLS} FROM ledger"),
    "ingest_sources": _with("SELECT order_id, platform, CAST(source_rank AS INTEGER) AS source_rank, total, "
                            "platform_fee, currency FROM orders"),
    "source_counts": _with(
        "SELECT platform AS source, sum(lines)::BIGINT AS lines, count(*)::BIGINT AS orders FROM orders GROUP BY platform "
        "UNION ALL SELECT 'all', sum(lines)::BIGINT, count(*)::BIGINT FROM orders "
        "UNION ALL SELECT 'ledger', count(*)::BIGINT, NULL FROM ledger"),
    "order_line_counts": _with(
        "SELECT platform, order_id, count(*)::BIGINT AS lines, count(DISTINCT sku)::BIGINT AS distinct_skus "
        "FROM lines GROUP BY platform, order_id"),
    "inconsistent_order_totals": _with(
        "SELECT platform, order_id, count(*)::BIGINT AS lines, arg_min(total, src_row) AS first_total, "
        "min(total) AS min_total, max(total) AS max_total, arg_min(platform_fee, src_row) AS first_fee, "
        "min(platform_fee) AS min_fee, max(platform_fee) AS max_fee FROM lines GROUP BY platform, order_id "
        "HAVING min(total) <> max(total) OR min(platform_fee) <> max(platform_fee)"),
    "invalid_amounts": _money_cells(),
    "repeated_source_rows": _repeats(),
    "match_orders": _with(
        "SELECT order_id, platform, total, platform_fee, transaction_id, trade_date, settlement_amount, channel_fee, "
        "exchange_rate, has_settlement FROM matched"),
    "net_difference": _with(
        "SELECT order_id, platform, transaction_id, expected_net, settlement_amount, has_settlement, difference FROM recon"),
    "orphan_settlements": _with(f"SELECT {LEDGER_COLS} FROM orphans"),
    "classify": _with(f"SELECT {CLASSIFY_COLS} FROM recon"),
    "fee_subtag": _with(f"SELECT {SUBTAG_COLS} FROM recon"),
    "anomaly_filter": _with(f"SELECT {SUBTAG_COLS} FROM recon WHERE anomaly"),
    "anomalies_ranked": _with(
        f"SELECT row_number() OVER (ORDER BY {ANOMALY_ORDER})::BIGINT AS rank, {CLASSIFY_COLS} FROM recon WHERE anomaly"),
    "top_anomalies": _with(
        f"SELECT row_number() OVER (ORDER BY {ANOMALY_ORDER})::BIGINT AS rank, {CLASSIFY_COLS} FROM recon WHERE anomaly "
        "QUALIFY rank <= 10"),
    "top_anomalies_per_platform": _with(
        "SELECT row_number() OVER (PARTITION BY platform ORDER BY abs(difference) DESC, order_id ASC NULLS FIRST, "
        f"transaction_id ASC NULLS FIRST)::BIGINT AS platform_rank, {CLASSIFY_COLS} FROM recon WHERE anomaly "
        "QUALIFY platform_rank <= 5"),
    "reconcile_one_platform": _with(f"SELECT {SUBTAG_COLS} FROM recon", platforms=("shopify",)),
    "split_payments": _with(
        "SELECT platform, order_id, count(*)::BIGINT AS payments, CAST(sum(settlement_amount) AS DECIMAL(18,4)) AS settled_sum, "
        "min(expected_net) AS expected_net, count_if(classification = 'review')::BIGINT AS review_rows "
        "FROM recon WHERE has_settlement GROUP BY platform, order_id HAVING count(*) >= 2"),
    "cross_platform_ids": _with(
        "SELECT o.order_id, list(o.platform ORDER BY o.source_rank) AS platforms, "
        "(SELECT count(*) FROM ledger l WHERE l.order_id = o.order_id)::BIGINT AS ledger_rows "
        "FROM orders o WHERE o.order_id IS NOT NULL GROUP BY o.order_id HAVING count(*) >= 2"),
    "missing_orders": _with(
        "SELECT platform, order_id, total, platform_fee, expected_net FROM recon WHERE classification = 'missing'"),
    "review_direction": _with(
        "SELECT CASE WHEN difference > 0 THEN 'underpaid' ELSE 'overpaid' END AS direction, count(*)::BIGINT AS rows, "
        "CAST(sum(abs(difference)) AS DECIMAL(18,4)) AS amount, CAST(max(abs(difference)) AS DECIMAL(18,4)) AS largest "
        "FROM recon WHERE classification = 'review' AND difference <> 0 GROUP BY 1"),
    "platform_class_counts": _with(
        "SELECT platform, classification, count(*)::BIGINT AS rows, CAST(sum(abs(difference)) AS DECIMAL(18,4)) AS abs_difference, "
        "CAST(sum(expected_net) AS DECIMAL(18,4)) AS expected_net FROM recon GROUP BY platform, classification"),
    "fee_breakdown": _with(
        "SELECT subtag, count(*)::BIGINT AS rows, CAST(sum(abs(difference)) AS DECIMAL(18,4)) AS abs_difference "
        "FROM recon WHERE classification = 'fee' GROUP BY subtag"),
    "threshold_sweep": _with(_sweep()),
    "class_counts": _with(
        "SELECT count(*)::BIGINT AS total, count_if(classification = 'matched')::BIGINT AS matched, "
        "count_if(classification = 'fee')::BIGINT AS fee, count_if(classification = 'review')::BIGINT AS review, "
        "count_if(classification = 'missing')::BIGINT AS missing, count_if(anomaly)::BIGINT AS anomalies FROM recon"),
    "difference_range": _with(
        "SELECT CAST(COALESCE(max(difference), 0) AS DECIMAL(18,4)) AS max_difference, "
        "CAST(COALESCE(min(difference), 0) AS DECIMAL(18,4)) AS min_difference FROM recon"),
    "run_summary": _with(FIGURES_CTE + f" SELECT {SUMMARY_COLS} FROM summary"),
    "missing_summary": _with(FIGURES_CTE + " SELECT missing_count, missing_amount, missing_platforms AS platforms FROM summary"),
    "review_summary": _with(FIGURES_CTE + " SELECT review_count, top_order_id, top_platform, top_difference, top_total FROM summary"),
    "most_urgent_order": _with(FIGURES_CTE + " SELECT urgent_order_id AS order_id FROM summary"),
    "orphan_summary": _with(FIGURES_CTE + " SELECT orphan_count, orphan_amount FROM summary"),
    "platform_list": _with(FIGURES_CTE + " SELECT platform_count, platforms FROM summary"),
    "narrative_report": _with(FIGURES_CTE + f" SELECT {_stamp_sql()} AS run_id, {NARRATIVE_TEXT_SQL} AS text FROM summary"),
    "alert_outbox": _with(
        FIGURES_CTE + f", msg AS (SELECT {_stamp_sql()} AS run_id, CASE WHEN missing > 0 THEN 'missing' "
        "WHEN review > 0 THEN 'review' WHEN orphan_count > 0 THEN 'orphan' ELSE 'clear' END AS level, "
        f"{ALERT_MESSAGE_SQL} AS message FROM summary) "
        "SELECT run_id, level, 'feishu' AS channel, message, "
        "to_json({'msg_type': 'text', 'content': {'text': message}})::VARCHAR AS payload, false AS deliver FROM msg"),
    "report_detail": _with(
        f"SELECT row_number() OVER (ORDER BY {INPUT_ORDER})::BIGINT AS row_no, order_id, platform, "
        + ", ".join(_r2(c) for c in ("total", "platform_fee", "expected_net", "settlement_amount", "channel_fee", "difference"))
        + ", CASE classification WHEN 'matched' THEN '✅ 匹配' WHEN 'fee' THEN '⚠️ 手续费差异' WHEN 'review' THEN '❌ 待查' "
        "ELSE '❌ 数据缺失' END AS class_label, CASE subtag WHEN 'channel' THEN '支付渠道手续费' WHEN 'platform' THEN '平台佣金扣费' "
        "WHEN 'compound' THEN '复合扣费' ELSE '' END AS subtag_label, CASE classification WHEN 'matched' THEN 'green' "
        "WHEN 'fee' THEN 'yellow' ELSE 'red' END AS severity FROM recon"),
    "report_anomalies": _with(
        f"SELECT row_number() OVER (ORDER BY {ANOMALY_ORDER})::BIGINT AS rank, order_id, platform, {_r2('total')}, "
        f"{_r2('settlement_amount')}, {_r2('difference')}, CASE classification WHEN 'matched' THEN '✅ 匹配' "
        "WHEN 'fee' THEN '⚠️ 手续费差异' WHEN 'review' THEN '❌ 待查' ELSE '❌ 数据缺失' END AS class_label, "
        "'red' AS severity FROM recon WHERE anomaly"),
    "report_orphans": _with(
        FIGURES_CTE + f" SELECT transaction_id, order_id, {_r2('settlement_amount')}, {_r2('channel_fee')}, settlement_currency, "
        "'待查明：该订单号在' || (SELECT " + _k("platform_count") + " FROM summary) || "
        "'个平台均无记录，建议联系支付渠道（PingPong）获取该笔流水的原始交易凭证，核实是否为其他店铺误入账。' AS action FROM orphans"),
    "as_of_reconcile": _with(f"SELECT {SUBTAG_COLS} FROM recon", cutoff=CUTOFF_A),
    "class_changes": _class_changes(),
    "backfill_daily_runs": _backfill(),
    "run_history": RUN_HISTORY_SQL,
    "reconcile_incremental": _with(f"SELECT {SUBTAG_COLS} FROM recon"),
    "missing_aging": _with(
        f", latest_day AS (SELECT max(d) AS d FROM (SELECT max(day) AS d FROM lines UNION ALL SELECT max(day) FROM ledger)) "
        "SELECT platform, CASE WHEN age BETWEEN 0 AND 7 THEN '0-7' WHEN age BETWEEN 8 AND 30 THEN '8-30' "
        "WHEN age BETWEEN 31 AND 90 THEN '31-90' WHEN age >= 91 THEN '91+' ELSE 'unknown' END AS age_bucket, "
        "count(*)::BIGINT AS orders, CAST(sum(expected_net) AS DECIMAL(18,4)) AS expected_net "
        "FROM (SELECT r.*, date_diff('day', r.created_day, (SELECT d FROM latest_day)) AS age FROM recon r "
        "WHERE classification = 'missing') GROUP BY 1, 2"),
}

# Streams and other forms that must end equal to the batch run over the full tables.
STREAM_RESULT_SQL = REFERENCE_SQL["fee_subtag"]
ORPHAN_RESULT_SQL = REFERENCE_SQL["orphan_settlements"]
COUNTS_WITH_ORPHANS_SQL = _with(
    "SELECT count(*)::BIGINT AS total, count_if(classification = 'matched')::BIGINT AS matched, "
    "count_if(classification = 'fee')::BIGINT AS fee, count_if(classification = 'review')::BIGINT AS review, "
    "count_if(classification = 'missing')::BIGINT AS missing, count_if(anomaly)::BIGINT AS anomalies, "
    "(SELECT count(*) FROM orphans)::BIGINT AS orphan_count FROM recon")
