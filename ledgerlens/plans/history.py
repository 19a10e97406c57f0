"""Reconciliation as of past moments: one cutoff, two cutoffs, or every day.

Inputs carry ``loaded_at``, so the state of any past run is the same
pipeline over the rows that had landed by then - a filter that Parquet
pushes into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import utc_day
from ledgerlens.config import CLASSES, DEFAULT_RULES, FEE, LEDGER_COLUMNS, MATCHED, MISSING, REVIEW, SUBTAG_COLUMNS, Rules
from ledgerlens.operators.classify import anomaly_filter, anomaly_order, classify, is_anomaly, with_difference, with_subtag
from ledgerlens.operators.match import ORPHAN, ROW, load_settlements, match_orders, paired_rows, reconcile_join
from ledgerlens.operators.normalize import normalize_by_mapping, union_all
from ledgerlens.plans.run import Run, reconcile
from ledgerlens.sources.paths import require_checkpoint_dir, stored
from ledgerlens.sources.tables import RawInputs, loaded_by


def as_of(inputs: RawInputs, cutoff, rules: Rules = DEFAULT_RULES) -> Run:
    """The run as it would have been with only the rows loaded by ``cutoff``."""
    return reconcile(inputs.where(loaded_by(cutoff)), rules)


def months(inputs: RawInputs) -> list[tuple[str, str]]:
    """The UTC months from the first load to the last: (YYYYMM, the moment the month ends)."""
    loads = union_all([df.select(utc_day("loaded_at").alias("d")) for df in [*inputs.exports.values(), inputs.ledger]])
    first, last = loads.agg(F.min("d"), F.max("d")).first()
    if first is None:
        return []
    numbers = range(12 * first.year + first.month - 1, 12 * last.year + last.month)
    return [(f"{n // 12}{n % 12 + 1:02d}", f"{(n + 1) // 12}-{(n + 1) % 12 + 1:02d}-01T00:00:00+00:00") for n in numbers]


def _orders_at(lines: DataFrame, a, b) -> DataFrame:
    """Orders as of b, with the total and fee they had as of a (``at_a`` is null for an order not loaded by then)."""
    amounts = F.struct("total", "platform_fee")
    early = F.when(loaded_by(a), F.col("src_row"))
    orders = lines.where(loaded_by(b)).groupBy("source_rank", "platform", "order_id").agg(
        F.min_by(amounts, "src_row").alias("at_b"), F.min_by(amounts, early).alias("at_a"), F.min("src_row").alias("order_pos"))
    return orders.select("source_rank", "platform", "order_id", "order_pos", "at_a", "at_b.total", "at_b.platform_fee")


def class_changes(inputs: RawInputs, a, b, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Orders whose multiset of classes differs between cutoffs a and b (a before b).

    One join serves both cutoffs: what had landed by b carries the order's
    amounts as of a and whether the payment had landed by then.  Per order only
    a count per class is kept; the lists are written out from these counts.
    """
    ledger = load_settlements(inputs.ledger.where(loaded_by(b))).withColumn(
        "paid_at_a", F.col("ledger_loaded_at") <= F.lit(a).cast("timestamp"))
    rows = match_orders(_orders_at(normalize_by_mapping(inputs.exports), a, b), ledger)
    rows = classify(with_difference(rows), rules).withColumnRenamed("classification", "class_b")
    earlier = rows.withColumns({"total": F.col("at_a.total"), "platform_fee": F.col("at_a.platform_fee")})
    rows = classify(with_difference(earlier), rules).withColumn(
        "class_a", F.when(F.col("at_a").isNotNull() & F.col("paid_at_a"), F.col("classification")))
    per_order = rows.groupBy("platform", "order_id").agg(
        F.max(F.col("at_a").isNotNull()).alias("known"), F.count("class_a").alias("paid"),
        *(F.count_if(F.col(f"class_{s}") == k).alias(f"{k}_{s}") for s in "ab" for k in CLASSES))
    unpaid = F.when(F.col("known") & (F.col("paid") == 0), 1).otherwise(0)  # known by a, but nothing had come for it
    per_order = per_order.withColumn(f"{MISSING}_a", unpaid)

    def classes(side: str) -> Column:
        return F.flatten(F.array(*(F.array_repeat(F.lit(k), F.col(f"{k}_{side}").cast("int")) for k in sorted(CLASSES))))

    changed = F.lit(False)
    for k in CLASSES:
        changed = changed | (F.col(f"{k}_a") != F.col(f"{k}_b"))
    return per_order.where(changed).select("platform", "order_id", classes("a").alias("classes_a"), classes("b").alias("classes_b"))


COUNTERS = ("total", MATCHED, FEE, REVIEW, MISSING, "anomalies", "orphan_count")


def _order_versions(lines: DataFrame, day: Column | None = None) -> DataFrame:
    """Per order, each day its first line (lowest src_row among lines loaded so far) changes.

    Lines are first reduced to one row per (order, load day); the running
    minimum then runs over at most one row per day an order received lines,
    and days that leave the first line as it was give no version.  Another
    period than the day, such as the number of the month, can be given.
    """
    day = utc_day("loaded_at") if day is None else day
    per_day = lines.groupBy("source_rank", "platform", "order_id", day.alias("day")).agg(
        F.min("src_row").alias("_pos"), F.min_by("total", "src_row").alias("_total"),
        F.min_by("platform_fee", "src_row").alias("_fee"),
    ).withColumn("_first", F.struct(F.col("_pos").alias("src_row"), F.col("_total").alias("total"),
                                    F.col("_fee").alias("platform_fee")))
    per_day = per_day.repartition("order_id")  # serves every window over an id or an order
    w = Window.partitionBy("platform", "order_id").orderBy("day")
    first = F.min("_first").over(w.rowsBetween(Window.unboundedPreceding, 0))
    running = per_day.select("source_rank", "platform", "order_id", "day", first.alias("_run"))
    changed = running.withColumn("_last", F.lag("_run.src_row").over(w)).where("_last IS NULL OR _last <> _run.src_row")
    versions = changed.select(
        "source_rank", "platform", "order_id", F.col("day").alias("v_start"), F.lead("day").over(w).alias("v_end"), "_run")
    return versions.select(
        "source_rank", "platform", "order_id", "v_start", "v_end",
        F.col("_run.total").alias("total"), F.col("_run.platform_fee").alias("platform_fee"),
        F.col("_run.src_row").alias("order_pos"),
    )


def _later(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def _earlier(a: Column, b: Column) -> Column:
    """The earlier of two end days, a null end meaning 'never'."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.least(a, b))


def _first_day_by_id(df: DataFrame, day: Column, name: str) -> DataFrame:
    return df.groupBy(F.col("order_id").alias("_oid")).agg(F.min(day).alias(name))


def daily_counts(inputs: RawInputs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Class counts and orphan count of the run as of the end of every day.

    Instead of replaying one run per day, each row of any daily run gets a
    validity interval [start, end) of days:

    * an order version is valid from the day its first line was set until
      a later-loaded line with a lower ``src_row`` replaces it;
    * an (order version, payment) pair from the later of the two load days
      until the version ends;
    * a missing row for a version until its first payment lands;
    * an orphan from its load day until an order with its id appears.

    Each interval emits +1 at its start and -1 at its end for its class;
    a running sum over the calendar of days gives every day's counts.  The
    calendar has one row per day of the data's span, so the final window is
    bounded by the span, not by the data.
    """
    lines = normalize_by_mapping(inputs.exports)
    ledger = load_settlements(inputs.ledger).withColumn("l_day", utc_day("ledger_loaded_at"))
    versions = _order_versions(lines)

    pairs = with_difference(paired_rows(versions, ledger).withColumn("has_settlement", F.lit(True)))
    pairs = classify(pairs, rules).select(
        _later(F.col("v_start"), F.col("l_day")).alias("start"), F.col("v_end").alias("end"),
        "classification", is_anomaly(rules).alias("anomaly"), F.lit(False).alias("orphan"))
    pairs = pairs.where(F.col("end").isNull() | (F.col("start") < F.col("end")))

    first_paid = _first_day_by_id(ledger, F.col("l_day"), "paid_day")
    unpaid = versions.join(first_paid, versions["order_id"].eqNullSafe(first_paid["_oid"]), "left")
    unpaid = with_difference(unpaid.withColumn("settlement_amount", F.lit(None).cast("decimal(18,4)")))
    missing = unpaid.select(
        F.col("v_start").alias("start"), _earlier(F.col("v_end"), F.col("paid_day")).alias("end"),
        F.lit(MISSING).alias("classification"), is_anomaly(rules).alias("anomaly"), F.lit(False).alias("orphan"))
    missing = missing.where(F.col("end").isNull() | (F.col("start") < F.col("end")))

    first_order = _first_day_by_id(versions, F.col("v_start"), "order_day")
    orph = ledger.join(first_order, ledger["order_id"].eqNullSafe(first_order["_oid"]), "left").select(
        F.col("l_day").alias("start"), F.col("order_day").alias("end"),
        F.lit(None).cast("string").alias("classification"), F.lit(False).alias("anomaly"), F.lit(True).alias("orphan"))
    orph = orph.where(F.col("end").isNull() | (F.col("start") < F.col("end")))

    intervals = union_all([pairs, missing, orph])
    events = intervals.select(
        "classification", "anomaly", "orphan",
        F.explode(F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("sign")),
                          F.struct(F.col("end").alias("day"), F.lit(-1).alias("sign")))).alias("e"),
    ).where(F.col("e.day").isNotNull())
    sign = F.col("e.sign")
    is_row = ~F.col("orphan")
    deltas = events.groupBy(F.col("e.day").alias("day")).agg(
        F.sum(F.when(is_row, sign).otherwise(0)).alias("total"),
        *(F.sum(F.when(F.col("classification") == k, sign).otherwise(0)).alias(k) for k in CLASSES),
        F.sum(F.when(F.col("anomaly"), sign).otherwise(0)).alias("anomalies"),
        F.sum(F.when(F.col("orphan"), sign).otherwise(0)).alias("orphan_count"),
    )

    days = union_all([df.select(utc_day("loaded_at").alias("d")) for df in [*inputs.exports.values(), inputs.ledger]])
    calendar = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("run_date"))
    w = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    joined = calendar.join(deltas, calendar["run_date"] == deltas["day"], "left")
    return joined.select(
        "run_date", *(F.sum(F.coalesce(F.col(k), F.lit(0))).over(w).cast("bigint").alias(k) for k in COUNTERS))


def _month_number(time: str) -> Column:
    """Months since year 0 at a moment, in UTC."""
    day = utc_day(time)
    return 12 * F.year(day) + F.month(day) - 1


def _held_rows(inputs: RawInputs, rules: Rules) -> DataFrame:
    """Classified rows and orphans, each once, with the months [start, end) at whose ends it holds (a null end: for ever).

    As in ``daily_counts``, a payment of an order holds while both have landed
    and the order keeps its amounts, an unpaid order until its first payment,
    an orphan until an order with its id.  Rows without a load time belong to
    no month.
    """
    inputs = inputs.where(F.col("loaded_at").isNotNull())
    by_id = Window.partitionBy("order_id").orderBy("v_start", "source_rank")  # one row per version of an order
    versions = _order_versions(normalize_by_mapping(inputs.exports), _month_number("loaded_at")).withColumn(
        "opens_id", F.row_number().over(by_id) == 1)
    ledger = load_settlements(inputs.ledger).withColumn("paid_in", _month_number("ledger_loaded_at")).drop("ledger_loaded_at")
    joined = stored(reconcile_join(versions, ledger), "month_ends")

    rows, settled = joined.where(F.col("kind") == ROW), F.col("has_settlement")
    order = ["source_rank", "platform", "order_id", "order_pos", "total", "platform_fee", "v_start", "v_end"]
    paid = rows.where(settled).withColumns({"start": _later(F.col("v_start"), F.col("paid_in")), "end": F.col("v_end")})
    unpaid = rows.groupBy(*order).agg(F.min("paid_in").alias("paid_in")).withColumns({
        "start": F.col("v_start"), "end": _earlier(F.col("v_end"), F.col("paid_in")), "has_settlement": F.lit(False)})
    # most orders are paid in the month they land: their unpaid rows go before anything is worked out for them
    classified = union_all([df.where(_holds()) for df in (paid.drop("kind", "opens_id"), _with_columns_of(paid.drop("kind", "opens_id"), unpaid))])
    classified = with_subtag(classify(with_difference(classified), rules), rules).withColumn("kind", F.lit(ROW))

    payment = [*LEDGER_COLUMNS, "ledger_pos", F.col("paid_in").alias("start")]
    never = joined.where(F.col("kind") == ORPHAN).select(*payment, F.lit(None).cast("int").alias("end"))
    at_first = rows.where(settled & F.col("opens_id")).select(*payment, F.col("v_start").alias("end"))
    orphans = never.unionByName(at_first).where(_holds()).withColumn("kind", F.lit(ORPHAN))
    held = classified.unionByName(orphans, allowMissingColumns=True)
    return stored(held.drop("v_start", "v_end", "paid_in"), "month_ends")


def _holds() -> Column:
    return F.col("end").isNull() | (F.col("start") < F.col("end"))


def _with_columns_of(like: DataFrame, df: DataFrame) -> DataFrame:
    """The frame with the columns of another one, null where it has none."""
    return df.select(*(F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in like.schema))


def _month_numbers(held: DataFrame, last_month: str) -> range:
    last = 12 * int(last_month[:4]) + int(last_month[4:]) - 1
    first = held.agg(F.min("start")).first()[0]
    return range(last if first is None else min(first, last), last + 1)


def _at_end_of(held: DataFrame, month: int) -> DataFrame:
    return held.where((F.col("start") <= month) & (F.col("end").isNull() | (F.col("end") > month)))


def _run_id(month: int) -> Column:
    return F.lit(f"{month // 12:04d}{month % 12 + 1:02d}")


def _month_rows(held: DataFrame, months: range) -> DataFrame:
    return union_all([_at_end_of(held, m).drop("start", "end").withColumn("run_id", _run_id(m)) for m in months])


def _month_anomalies(held: DataFrame, months: range, rules: Rules) -> DataFrame:
    """The anomalies at the end of every month with their rank in it.

    All of them are sorted once.  A month's anomalies keep that order, so
    their ranks follow from their places in each sorted part and from how many
    the parts before it have in that month.
    """
    require_checkpoint_dir(held.sparkSession)
    order = anomaly_order()
    kept = anomaly_filter(held.where(F.col("kind") == ROW), rules).select(*SUBTAG_COLUMNS, "start", "end")
    # a checkpoint keeps the rows in their order
    fixed = kept.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    parts = fixed.groupBy("_part").agg(*(F.count_if(
        (F.col("start") <= m) & (F.col("end").isNull() | (F.col("end") > m))).alias(f"_{m}") for m in months))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per sorted part
    offsets = parts.select("_part", *(F.coalesce(F.sum(f"_{m}").over(before), F.lit(0)).alias(f"_{m}") for m in months)).checkpoint()
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))  # the lower 33 bits count the rows of a partition
    return union_all([
        _at_end_of(fixed, m).withColumn("_place", place).join(F.broadcast(offsets.select("_part", F.col(f"_{m}").alias("_before"))), "_part")
        .select(_run_id(m).alias("run_id"), (F.col("_before") + F.col("_place") + 1).alias("rank"), *SUBTAG_COLUMNS) for m in months])


def month_end_rows(inputs: RawInputs, last_month: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The rows of the runs at the end of every month up to ``last_month`` (YYYYMM), from one join of orders and ledger.

    ``run_id`` is the month, ``kind`` tells classified rows from orphan
    payments as in ``Run.stacked``.  Each row is stored once, with the months
    at whose ends it holds, and read again for each of them, so what is stored
    and shuffled doesn't grow with their number.
    """
    held = _held_rows(inputs, rules)
    return _month_rows(held, _month_numbers(held, last_month))


def month_ends(inputs: RawInputs, last_month: str, rules: Rules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame]:
    """``month_end_rows``, and the ranked anomalies among them from one sort for all months."""
    held = _held_rows(inputs, rules)
    months = _month_numbers(held, last_month)
    return _month_rows(held, months), _month_anomalies(held, months, rules)
