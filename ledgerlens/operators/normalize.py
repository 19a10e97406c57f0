"""Map order exports onto the standard line schema and reduce them to orders.

Each export has its own column names; a ``PlatformSpec`` says which column
holds which standard field, so adding a marketplace is adding one spec.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import (
    AMOUNT_FIELDS, MONEY, PLATFORMS, REQUIRED_FIELDS, PlatformSpec,
)
from ledgerlens.functions.money import parse_cell


def platform_spec(name: str, platforms: Mapping[str, PlatformSpec] = PLATFORMS) -> PlatformSpec:
    """The mapping of a platform by name; an unknown name is an error."""
    try:
        return platforms[name]
    except KeyError:
        raise ValueError(f"unknown platform {name!r}; known platforms: {', '.join(platforms)}") from None


def _source(df: DataFrame, name: str | None, field: str, required: bool, what: str) -> Column | None:
    if name is not None and name in df.columns:
        return F.col(f"`{name}`")
    if required:
        raise ValueError(f"{what}: required column {name or field!r} (standard field {field!r}) is absent")
    return None


def blank_to_null(c: Column) -> Column:
    """Ids: empty text means no id; any other text is kept exactly."""
    return F.when(c != "", c)


def normalize_lines(raw: DataFrame, spec: PlatformSpec, columns: Mapping[str, str] | None = None) -> DataFrame:
    """One standard row per export row (repeats kept), amounts parsed exactly.

    Besides the standard columns it carries ``source_rank`` (the platform's
    fixed position), ``src_row`` (file position) and ``loaded_at`` (when the
    row landed, null when the source has no such column).
    """
    columns = spec.columns if columns is None else columns
    what = f"{spec.name} export"
    cols: dict[str, Column] = {}
    for field in ("order_id", "sku", "created_at"):
        c = _source(raw, columns.get(field), field, field in REQUIRED_FIELDS, what)
        c = F.lit(None).cast("string") if c is None else c.cast("string")
        cols[field] = blank_to_null(c) if field == "order_id" else c
    for field in AMOUNT_FIELDS:
        c = _source(raw, columns.get(field), field, field in REQUIRED_FIELDS, what)
        cols[field] = F.lit(None).cast(MONEY) if c is None else parse_cell(raw, columns[field])
    src_row = _source(raw, "src_row", "src_row", True, what).cast("bigint")  # it says which line of an order is first
    loaded = F.col("loaded_at") if "loaded_at" in raw.columns else F.lit(None).cast("timestamp")
    return raw.select(
        cols["order_id"].alias("order_id"),
        F.lit(spec.name).alias("platform"),
        cols["sku"].alias("sku"),
        *(cols[f].alias(f) for f in AMOUNT_FIELDS),
        F.lit(spec.currency).alias("currency"),
        cols["created_at"].alias("created_at"),
        src_row.alias("src_row"),
        F.lit(spec.rank).alias("source_rank"),
        loaded.alias("loaded_at"),
    )


def normalize_by_mapping(raws: Mapping[str, DataFrame], names: Iterable[str] | None = None,
                         platforms: Mapping[str, PlatformSpec] = PLATFORMS) -> DataFrame:
    """Union of the named platforms' normalised lines (UNION ALL by name)."""
    names = list(raws) if names is None else list(names)
    specs = [platform_spec(n, platforms) for n in names]
    parts = [normalize_lines(raws[s.name], s) for s in specs if s.name in raws]
    if not parts:
        raise ValueError("no order export to normalise")
    return union_all(parts)


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def dedup_orders(lines: DataFrame) -> DataFrame:
    """One row per (platform, order_id): the order-level amounts of its first line.

    Totals repeat on every SKU line, so they are taken, never summed: the
    line with the lowest ``src_row`` wins.  All null ids of a platform form
    one order.  ``min_by`` keeps a fixed-width buffer, so this is a hash
    aggregate with a map-side partial step: repeated lines of an order
    collapse before the shuffle.
    """
    return lines.groupBy("source_rank", "platform", "order_id").agg(
        F.min_by("total", "src_row").alias("total"),
        F.min_by("platform_fee", "src_row").alias("platform_fee"),
        F.min("src_row").alias("order_pos"),
        F.count(F.lit(1)).alias("lines"),
        F.min_by("created_at", "src_row").alias("created_at"),
        F.min_by(created_day(F.col("created_at")), "src_row").alias("created_day"),
        F.min_by("currency", "src_row").alias("currency"),
    )


def created_day(created_at: Column) -> Column:
    """The calendar day an order was placed: the leading YYYY-MM-DD of its timestamp text (null if none)."""
    return F.try_to_date(F.substring(created_at, 1, 10), "yyyy-MM-dd")


def line_detail(lines: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    """Every SKU line, with total and platform fee replaced by its order's first-line values.

    Expressed as a join to the (pre-aggregated) orders rather than a window:
    an order with a huge number of lines then becomes a skewed join
    partition, which adaptive execution splits, instead of one window group
    that a single task must buffer.
    """
    orders = dedup_orders(lines) if orders is None else orders
    o = orders.select(
        F.col("platform").alias("_p"), F.col("order_id").alias("_o"),
        F.col("total").alias("_total"), F.col("platform_fee").alias("_fee"),
    )
    joined = lines.join(o, (lines["platform"] == o["_p"]) & lines["order_id"].eqNullSafe(o["_o"]), "inner")
    return joined.select(
        "order_id", "platform", "sku", "item_total", "shipping", "tax",
        F.col("_total").alias("total"), F.col("_fee").alias("platform_fee"),
        "currency", "created_at", "src_row",
    )
