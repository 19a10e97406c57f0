"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the expected number of its copies in the mix.
Among all rates that give a source its target of words, entropy balancing
takes those closest to one copy of each document.  These are exponentially
tilted by document size: with at most ``most`` copies and sizes relative to
the source's mean, the odds of each copy are ``exp(multiplier * size)`` times
those of the plain corpus.  The multipliers, one per source, solve a convex
dual by Newton steps.

A rate depends on the source and the size alone.  The Newton sums therefore
run over a table of the distinct sizes of each source with their counts, and a
step is one distributed aggregation that serves all sources at once.  Rates
are then rounded into whole copies.  Everything is built from DataFrame
functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.ranks import rank_within
from ledgerlens.sources.paths import require_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: int) -> DataFrame:
    """One row (source, source_no, source_size, target) per source of ``sizes`` (columns source, size and n documents).

    The sources, by code point and null last, take the weights in turn,
    repeating them, and divide ``share`` times all words.  A target stops at
    ``most`` times its source's words; what is left over goes to the other
    sources by weight, until none is above that.
    """
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    # from here on there is one row per source
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    rows = totals.withColumn("source_no", number).withColumn("weight", weight).withColumn("room", F.col("source_size") * float(most))
    # sources fill up in the order of room per weight; the first that does not fill sets the level for the rest
    by_room = Window.orderBy(F.col("room") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(
        F.sum("room").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    level = left / F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = rows.withColumn("level", level)
    shared = F.max(F.when(F.col("level") * F.col("weight") <= F.col("room"), F.col("level"))).over(everything)
    target = F.coalesce(F.least(F.col("room"), shared * F.col("weight")), F.col("room"))
    return rows.select("source", "source_no", "source_size", target.alias("target"))


def _rate(most: int) -> Column:
    return most / (1 + F.exp(-F.col("multiplier") * F.col("relative")))


def balanced_rates(classes: DataFrame, most: int, tolerance: float = 1e-7, steps: int = 100) -> DataFrame:
    """Add ``rate`` to rows (source_no, size, n, source_size, target): n documents of a source have this size.

    Newton steps that would leave the bracket around a solution are replaced
    by its middle, so every source converges.  The steps end when each source
    is within ``tolerance`` of its target.  Sources whose target is all they
    can give take every document ``most`` times.
    """
    full = F.col("target") >= F.col("source_size") * float(most) * (1 - 1e-9)
    documents = F.sum("n").over(Window.partitionBy("source_no"))
    rows = classes.withColumn("full", full).withColumn("relative", F.col("size") * documents / F.greatest(F.col("source_size"), F.lit(1))).checkpoint()
    open_rows = rows.filter("not full and size > 0")
    odds = F.col("target") / (F.col("source_size") * float(most) - F.col("target"))
    found = open_rows.groupBy("source_no").agg(F.first("target").alias("target"), F.first("source_size").alias("source_size")).select(
        "source_no", "target", F.log(F.greatest(odds, F.lit(1e-12))).alias("multiplier"),
        F.lit(-math.inf).alias("low"), F.lit(math.inf).alias("high"), F.lit(False).alias("done"),
    )
    words, rate = F.col("size") * F.col("n"), F.col("rate")
    for _ in range(steps):
        sums = (
            open_rows.join(found.select("source_no", "multiplier"), "source_no")
            .withColumn("rate", _rate(most))
            .groupBy("source_no")
            .agg(F.sum(rate * words).alias("taken"), F.sum(rate * (1 - rate / most) * F.col("relative") * words).alias("slope"))
        )
        at, off = F.col("multiplier"), F.col("taken") - F.col("target")
        low, high = F.when(off < 0, at).otherwise(F.col("low")), F.when(off > 0, at).otherwise(F.col("high"))
        newton = at - off / F.greatest(F.col("slope"), F.lit(1e-300))
        # the middle of a bracket that is still open on one side lies twice as far out
        middle = F.when(high == math.inf, low * 2 + 1).when(low == -math.inf, high * 2 - 1).otherwise((low + high) / 2)
        done = F.abs(off) <= tolerance * F.greatest(F.col("target"), F.lit(1.0))
        moved = F.when(done, at).when((newton > low) & (newton < high), F.greatest(at - 20, F.least(at + 20, newton))).otherwise(middle)
        found = found.join(sums, "source_no").select(
            "source_no", "target", moved.alias("multiplier"), low.alias("low"), high.alias("high"), done.alias("done")
        ).checkpoint()
        if found.filter("not done").isEmpty():
            break
    solved = rows.join(found.select("source_no", "multiplier"), "source_no", "left")
    rate = F.when(F.col("full"), F.lit(float(most))).when(F.col("size") > 0, _rate(most)).otherwise(1.0)
    return solved.withColumn("rate", rate).select("source_no", "size", "n", "source_size", "target", "rate")


def whole_copies(rates: DataFrame, most: int) -> DataFrame:
    """Add ``class_copies`` to rows with ``rate``: the copies that the n documents of one source and size get together.

    Fractions are carried from one size to the next.  What then separates a
    source from its target, less than about its longest document, is made up
    with its shortest documents, so that it misses by less than one of those.
    """
    upto = Window.partitionBy("source_no").orderBy("size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    source, size, n, copies = Window.partitionBy("source_no"), F.col("size"), F.col("n"), F.col("class_copies")
    total = F.sum(F.col("rate") * n).over(upto)
    carried = F.floor(total + 0.5) - F.floor(total - F.col("rate") * n + 0.5)
    rounded = rates.withColumn("class_copies", F.greatest(F.lit(0), F.least(carried, most * n)))
    lacking = F.round(F.col("target")).cast("bigint") - F.sum(copies * size).over(source)
    open_copies = F.when(size == 0, 0).when(F.col("lacking") > 0, most * n - copies).otherwise(copies)
    rows = rounded.withColumn("lacking", lacking).withColumn("open", open_copies)
    left = F.abs("lacking") - (F.sum(F.col("open") * size).over(upto) - F.col("open") * size)
    moved = F.greatest(F.lit(0), F.least(F.col("open"), F.floor(left / F.greatest(size, F.lit(1)))))
    return rows.withColumn("class_copies", copies + F.signum("lacking").cast("bigint") * moved).drop("lacking", "open")


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2,
    id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, rate and the whole number of ``copies`` the mix takes.

    The size is the number of words, 0 for a null text.  A null source is a
    source of its own.  Which documents of one source and size get a copy more
    is drawn from the hash of their ids, so reruns agree.  Repeated rows are
    documents of their own; an empty input gives an empty result.
    """
    require_checkpoint_dir(documents.sparkSession)
    sized = documents.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
    ).checkpoint()  # the texts are read once
    classes = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    targets = source_targets(classes, weights, share, most).checkpoint()
    named = classes.alias("c").join(targets.alias("t"), F.expr("c.source <=> t.source"))
    rates = balanced_rates(named.select("source_no", "c.size", "n", "source_size", "target"), most)
    copies = whole_copies(rates, most).checkpoint()
    numbers = targets.select(F.col("source").alias("name"), "source_no")
    keyed = sized.join(numbers, F.col("source").eqNullSafe(F.col("name"))).select("doc_id", "source_no", "size")
    ranked = rank_within(keyed, ["source_no", "size"], ["doc_id"], "rank")
    own = F.floor(F.col("class_copies") / F.col("n")) + (F.col("rank") < F.col("class_copies") % F.col("n")).cast("bigint")
    return ranked.join(copies, ["source_no", "size"]).select(
        "doc_id", "size", "source_size", "target", "rate", own.cast("bigint").alias("copies")
    )
