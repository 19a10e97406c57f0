"""Named jobs: each takes a SparkSession and a warehouse folder and returns a DataFrame.

The folder holds the raw tables (``shopify_export``, ``amazon_export``,
``tiktok_export``, ``settlement_ledger``, ``report_files``) as Parquet.
Jobs use the default rules (threshold 2.00) unless a keyword says otherwise.
Jobs that write (``write_run``, ``reconcile_run``, ``reconcile_incremental``)
put their outputs under ``output_root``, by default a folder inside the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import (
    CLASSIFY_COLUMNS, DEFAULT_PLATFORMS, DEFAULT_RULES, LEDGER_COLUMNS, LINE_COLUMNS, MATCH_COLUMNS, NET_COLUMNS,
    ORDER_COLUMNS, SUBTAG_COLUMNS, Rules,
)
from ledgerlens.functions.text import utc_text
from ledgerlens.operators import analysis, classify as cl, report, summary
from ledgerlens.operators.match import load_settlements as _load_settlements, orphan_settlements as _orphans, unpaid_orders
from ledgerlens.operators.normalize import (
    dedup_orders as _dedup, line_detail as _line_detail, normalize_by_mapping as _normalize, normalize_lines,
    platform_spec,
)
from ledgerlens.plans import history, output
from ledgerlens.plans.run import Run, reconcile
from ledgerlens.sources import csv
from ledgerlens.sources.paths import read_table, require_checkpoint_dir, state_folder
from ledgerlens.sources.tables import RawInputs, ingest, present_exports, read_export, read_ledger, read_report_files

RANK_COLUMNS = ("rank",) + CLASSIFY_COLUMNS


def run_of(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> Run:
    return reconcile(ingest(spark, folder), rules)


def _rules(threshold) -> Rules:
    return DEFAULT_RULES if threshold is None else DEFAULT_RULES.with_threshold(threshold)


# -- loading and normalising ------------------------------------------------

def normalize_platform(spark: SparkSession, folder: str, platform: str) -> DataFrame:
    """One platform's export mapped onto the standard line schema, one row per SKU line."""
    spec = platform_spec(platform)
    return normalize_lines(read_export(spark, folder, spec.name), spec).select(*LINE_COLUMNS)


def normalize_shopify(spark: SparkSession, folder: str) -> DataFrame:
    """Shopify lines on the standard schema."""
    return normalize_platform(spark, folder, "shopify")


def normalize_amazon(spark: SparkSession, folder: str) -> DataFrame:
    """Amazon lines on the standard schema (the fee is the commission alone)."""
    return normalize_platform(spark, folder, "amazon")


def normalize_tiktok(spark: SparkSession, folder: str) -> DataFrame:
    """TikTok Shop lines on the standard schema (order status filters nothing)."""
    return normalize_platform(spark, folder, "tiktok")


def normalize_by_mapping(spark: SparkSession, folder: str, platforms=DEFAULT_PLATFORMS) -> DataFrame:
    """The named platforms' lines through their mappings, stacked; an unknown name is an error."""
    names = [platform_spec(p).name for p in platforms]
    raws = {n: read_export(spark, folder, n) for n in names}
    return _normalize(raws, names).select(*LINE_COLUMNS)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return _normalize(present_exports(spark, folder))


def coerce_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Every export line's five amounts parsed exactly, junk as 0."""
    return analysis.coerce_amounts(_lines(spark, folder))


def line_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every SKU line carrying its order's first-line total and fee."""
    return _line_detail(_lines(spark, folder))


def dedup_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One row per platform and order id, with the first line's order-level amounts."""
    return _dedup(_lines(spark, folder)).select(*ORDER_COLUMNS)


def union_platforms(spark: SparkSession, folder: str) -> DataFrame:
    """All platforms' orders stacked by column name, nothing merged across platforms."""
    return dedup_orders(spark, folder)


def load_platform_orders(spark: SparkSession, folder: str, platform: str = "shopify") -> DataFrame:
    """One platform's orders, reading only that platform's export."""
    spec = platform_spec(platform)
    return _dedup(normalize_lines(read_export(spark, folder, spec.name), spec)).select(*ORDER_COLUMNS)


def load_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger in normalised form, its five amount columns parsed."""
    return _load_settlements(read_ledger(spark, folder)).select(*LEDGER_COLUMNS)


def ingest_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of every present export with their fixed platform rank; no export or no ledger is an error."""
    run = run_of(spark, folder)
    return run.orders.select("order_id", "platform", F.col("source_rank").cast("int"), "total", "platform_fee", "currency")


def source_counts(spark: SparkSession, folder: str) -> DataFrame:
    """SKU lines and orders per platform, their totals, and the ledger's row count."""
    run = run_of(spark, folder)
    return analysis.source_counts(run.orders, run.ledger)


def order_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and distinct SKUs behind each order."""
    return analysis.order_line_counts(_lines(spark, folder))


def inconsistent_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Multi-line orders whose lines disagree on total or fee."""
    return analysis.inconsistent_order_totals(_lines(spark, folder))


def invalid_amounts(spark: SparkSession, folder: str, run_id: str | None = None, output_root: str | None = None) -> DataFrame:
    """Money cells that are not numbers, per table, column and source row, written to their own table under a run id."""
    cells = analysis.invalid_amounts(output.raw_tables(ingest(spark, folder)))
    return output.write_output(cells, output_root or default_output_root(spark), "quarantine", run_id or output.new_run_id())


def repeated_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Source positions loaded more than once, per raw table."""
    return analysis.repeated_source_rows(output.raw_tables(ingest(spark, folder)))


def approx_distinct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct order ids per export and related ids in the ledger."""
    inputs = ingest(spark, folder)
    return analysis.approx_distinct_orders(inputs.exports, inputs.ledger)


# -- matching and classifying -----------------------------------------------

def match_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with each payment naming its id, or alone when none does."""
    return run_of(spark, folder).matched.select(*MATCH_COLUMNS)


def net_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Expected net and the signed gap to what was received, per order-payment row."""
    return run_of(spark, folder).classified.select(*NET_COLUMNS)


def orphan_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Payments whose order id belongs to no order on any platform."""
    run = run_of(spark, folder)
    return _orphans(run.lines, run.ledger).select(*LEDGER_COLUMNS)


def classify(spark: SparkSession, folder: str, threshold=None) -> DataFrame:
    """Every order-payment row classified matched, fee, review or missing."""
    return run_of(spark, folder, _rules(threshold)).classified.select(*CLASSIFY_COLUMNS)


def fee_subtag(spark: SparkSession, folder: str, threshold=None) -> DataFrame:
    """Classified rows with the fee source of each fee-class gap."""
    return run_of(spark, folder, _rules(threshold)).classified.select(*SUBTAG_COLUMNS)


def anomaly_filter(spark: SparkSession, folder: str, threshold=None) -> DataFrame:
    """Rows whose gap exceeds the threshold, whatever their class."""
    return run_of(spark, folder, _rules(threshold)).anomalies.select(*SUBTAG_COLUMNS)


def anomalies_ranked(spark: SparkSession, folder: str, threshold=None) -> DataFrame:
    """Anomalies with a global rank by gap, largest first."""
    return run_of(spark, folder, _rules(threshold)).ranked_anomalies().select(*RANK_COLUMNS)


def top_anomalies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k largest anomalies."""
    run = run_of(spark, folder)
    return cl.top_anomalies(run.classified, k, run.rules).select(*RANK_COLUMNS)


def top_anomalies_per_platform(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each platform's k largest anomalies."""
    run = run_of(spark, folder)
    return cl.top_anomalies_per_platform(run.classified, k, run.rules).select("platform_rank", *CLASSIFY_COLUMNS)


def reconcile_one_platform(spark: SparkSession, folder: str, platform: str = "shopify", threshold=None) -> DataFrame:
    """One platform's orders checked against the whole ledger."""
    spec = platform_spec(platform)
    inputs = RawInputs({spec.name: read_export(spark, folder, spec.name)}, read_ledger(spark, folder))
    return reconcile(inputs, _rules(threshold)).classified.select(*SUBTAG_COLUMNS)


def split_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Orders matched by two or more payments."""
    return analysis.split_payments(run_of(spark, folder).classified)


def cross_platform_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids used on more than one platform, with their ledger row counts."""
    run = run_of(spark, folder)
    return analysis.cross_platform_ids(run.orders, run.ledger)


def missing_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders nobody has paid, with the amount expected."""
    run = run_of(spark, folder)
    return analysis.missing_orders(unpaid_orders(run.orders, run.ledger))


def review_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Review rows split into underpaid and overpaid."""
    return analysis.review_direction(run_of(spark, folder).classified)


def platform_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and money per platform and class."""
    return analysis.platform_class_counts(run_of(spark, folder).classified)


def fee_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Fee-class rows and amounts per fee source."""
    return analysis.fee_breakdown(run_of(spark, folder).classified)


def threshold_sweep(spark: SparkSession, folder: str, thresholds=analysis.DEFAULT_THRESHOLDS) -> DataFrame:
    """Class counts at several thresholds, from one pass."""
    return analysis.threshold_sweep(run_of(spark, folder).classified, thresholds)


def approx_difference_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of the signed gap per platform."""
    return analysis.approx_difference_quantiles(run_of(spark, folder).classified)


def payment_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Days from order creation to payment, per platform."""
    return analysis.payment_lag(run_of(spark, folder).classified)


def latest_load_day(inputs: RawInputs):
    """The UTC day of the latest load across the inputs, as a scalar subquery column."""
    from ledgerlens.functions.text import utc_day
    from ledgerlens.operators.normalize import union_all

    days = union_all([df.select(F.max("loaded_at").alias("t")) for df in [*inputs.exports.values(), inputs.ledger]])
    return days.select(utc_day(F.max("t"))).scalar()


def missing_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Unpaid orders by days waited at the latest load."""
    inputs = ingest(spark, folder)
    return analysis.missing_aging(reconcile(inputs).classified, latest_load_day(inputs))


# -- run figures and reports ----------------------------------------------------

def _figures(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    run = run_of(spark, folder, rules)
    return summary.figures_of_stack(summary.stacked_rows(run.stacked), run.rules)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The run's figures, footer line and verdict in one row."""
    return _figures(spark, folder).select(*summary.SUMMARY_COLUMNS)


def class_counts(spark: SparkSession, folder: str, threshold=None) -> DataFrame:
    """Rows per class and anomalies."""
    run = run_of(spark, folder, _rules(threshold))
    return summary.class_counts(run.classified, run.rules)


def difference_range(spark: SparkSession, folder: str) -> DataFrame:
    """Largest and smallest signed gap."""
    return summary.difference_range(run_of(spark, folder).classified)


def missing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, amount and platforms of unpaid orders."""
    return _figures(spark, folder).select("missing_count", "missing_amount", F.col("missing_platforms").alias("platforms"))


def review_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count of review rows and the one with the largest gap."""
    return _figures(spark, folder).select("review_count", "top_order_id", "top_platform", "top_difference", "top_total")


def most_urgent_order(spark: SparkSession, folder: str) -> DataFrame:
    """The unpaid order with the most money at stake."""
    return _figures(spark, folder).select(F.col("urgent_order_id").alias("order_id"))


def orphan_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count and signed total of orphan payments."""
    run = run_of(spark, folder)
    return summary.orphan_summary(_orphans(run.lines, run.ledger))


def platform_list(spark: SparkSession, folder: str) -> DataFrame:
    """The run's platforms in fixed order, as one text."""
    return summary.platforms_of(_lines(spark, folder))


def data_stamp(spark: SparkSession, folder: str) -> str:
    """A run id for the data as it stands: the latest load time as YYYYMMDD_HHMMSS."""
    inputs = ingest(spark, folder)
    parts = [df.select(F.max("loaded_at").alias("t")) for df in [*inputs.exports.values(), inputs.ledger]]
    latest = parts[0]
    for p in parts[1:]:
        latest = latest.unionByName(p)
    tz = spark.conf.get("spark.sql.session.timeZone")
    row = latest.agg(utc_text(F.max("t"), "yyyyMMdd_HHmmss", tz).alias("s")).first()
    return row["s"] or output.new_run_id()


def narrative_report(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """The run's plain-language report text."""
    return report.narrative_text(_figures(spark, folder), run_id or data_stamp(spark, folder))


def alert_outbox(spark: SparkSession, folder: str, run_id: str | None = None, channel: str = "feishu",
                 webhook_url: str | None = None) -> DataFrame:
    """The run's one alert message and webhook payload."""
    return report.alert_outbox(_figures(spark, folder), run_id or data_stamp(spark, folder), channel, webhook_url)


def report_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The main result sheet: rounded amounts, labels and severity, numbered in input order."""
    return report.report_detail(run_of(spark, folder).classified)


def report_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """The anomaly sheet, largest gap first."""
    return report.report_anomalies(run_of(spark, folder).ranked_anomalies())


def report_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """The orphan sheet with a suggested action."""
    run = run_of(spark, folder)
    return report.report_orphans(_orphans(run.lines, run.ledger), summary.platforms_of(run.lines))


# -- history ----------------------------------------------------------------

# Cutoffs carry their zone, so they mean the same instant in any session time zone.
DEFAULT_CUTOFF = "2026-03-31T23:59:59+00:00"
DEFAULT_CUTOFFS = ("2026-03-31T23:59:59+00:00", "2026-06-30T23:59:59+00:00")


def as_of_reconcile(spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """The classified rows as the run would have seen the data at a cutoff."""
    return history.as_of(ingest(spark, folder), cutoff).classified.select(*SUBTAG_COLUMNS)


def class_changes(spark: SparkSession, folder: str, a=DEFAULT_CUTOFFS[0], b=DEFAULT_CUTOFFS[1]) -> DataFrame:
    """Orders whose classes differ between two cutoffs."""
    return history.class_changes(ingest(spark, folder), a, b)


def backfill_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Class and orphan counts of the run as of the end of every day."""
    return history.daily_counts(ingest(spark, folder))


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Past runs in a report folder listing, newest first, with their narratives."""
    return output.run_history(read_report_files(spark, folder))


# -- writing runs -----------------------------------------------------------------

def default_output_root(spark: SparkSession) -> str:
    return f"{require_checkpoint_dir(spark).rstrip('/')}/reconciliation_runs"


def write_run(spark: SparkSession, folder: str, run_id: str | None = None, output_root: str | None = None) -> DataFrame:
    """Write one run's outputs under its run id and return its manifest."""
    run = run_of(spark, folder)
    return output.write_run(run, output_root or default_output_root(spark), run_id)


def reconcile_run(spark: SparkSession, folder: str, run_id: str | None = None, output_root: str | None = None,
                  threshold=None, channel: str = "feishu", webhook_url: str | None = None) -> DataFrame:
    """The whole run: write every output, then return its classified rows."""
    run = run_of(spark, folder, _rules(threshold))
    return output.reconcile_run(run, output_root or default_output_root(spark), run_id, channel, webhook_url)


def monthly_close(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Write one run per month as the data stood at its end, then list the written runs with their narratives."""
    root = output_root or f"{state_folder(spark, 'monthly_close', folder)}"
    inputs = ingest(spark, folder)
    months = history.months(inputs)
    if months:
        rows, anomalies = history.month_ends(inputs, months[-1][0])
        output.write_runs(rows, root, anomalies=anomalies)
    return output.written_runs(spark, root, [month for month, _ in months])  # not those of an earlier, longer history


# -- CSV downloads ------------------------------------------------------------------

def _downloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_files").select("file_id", "file_name", "content")


def load_csv_orders(spark: SparkSession, folder: str, platform: str = "shopify") -> tuple[DataFrame, DataFrame]:
    """One platform's CSV downloads in one load: its lines with their orders' amounts, and its orders."""
    spec = platform_spec(platform)
    records = csv.stored_records(_downloads(spark, folder), (spec.name,))
    lines = normalize_lines(csv.raw_rows(records, spec.name), spec)
    orders = _dedup(lines)
    detail = _line_detail(lines, orders).select(*csv.file_and_record(F.col("src_row")), *LINE_COLUMNS[:-1])
    return detail, orders.select(*ORDER_COLUMNS)


def load_csv_export(spark: SparkSession, folder: str, platform: str = "shopify") -> DataFrame:
    """Every SKU line of one platform's CSV downloads, with its order's amounts."""
    return load_csv_orders(spark, folder, platform)[0]


def rejected_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """CSV downloads and records that can't be read."""
    return csv.rejected_records(csv.csv_records(_downloads(spark, folder)))


def reconcile_csv(spark: SparkSession, files: DataFrame, run_id: str | None = None, output_root: str | None = None,
                  threshold=None, channel: str = "feishu", webhook_url: str | None = None) -> DataFrame:
    """The whole run over CSV downloads given as rows (file_id, file_name, content); unreadable parts are written beside it."""
    records = csv.stored_records(files)
    run, rejected = reconcile(csv.ingest_records(records), _rules(threshold)), csv.rejected_records(records)
    return output.reconcile_run(run, output_root or default_output_root(spark), run_id, channel, webhook_url, {"rejected": rejected})


def reconcile_csv_files(spark: SparkSession, folder: str, run_id: str | None = None, output_root: str | None = None,
                        threshold=None) -> DataFrame:
    """The whole run from the folder's table of CSV downloads."""
    return reconcile_csv(spark, _downloads(spark, folder), run_id, output_root, threshold)


def reconcile_incremental(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    """Bring the incremental state up to date with every landed batch, then return its current rows."""
    from ledgerlens.streaming.incremental import IncrementalReconciler

    rec = IncrementalReconciler(spark, state_root or state_folder(spark, "incremental_buckets", folder))
    rec.run_until_done(ingest(spark, folder))
    return rec.classified()
