"""Mixing of sources to target weights, with a limit on how often a text is repeated.

Every source gets words in proportion to its weight, as water fills vessels side by
side. One that is full, because its texts would be repeated too often, is clamped, and
what it can't take raises the level in the others until all is poured or all are full.

A source's share is then drawn from its documents: all of them as many whole times as
fit, and the rest by the hash of their ids. The documents of a source lie in numbered
bins; those in the first bins are taken once more, and those in the bin at the border
in part, so that a source comes out at its target and not only near it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalflow.llm.texts import stored
from fiscalflow.operators.ids import with_row_index

BINS = 1024
_BLANKS = r"\x20\x09-\x0D"


def count_words(text: Column) -> Column:
    """Number of words between blanks, tabs and line ends; 0 for null."""
    bare = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    marks = F.regexp_replace(bare, f"[^{_BLANKS}]+[{_BLANKS}]*", ".")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def measure(docs: DataFrame, seed: int) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and ``bin`` of every row, written so that texts are read once."""
    chosen = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BINS)).alias("bin")
    return stored(docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), chosen), "sizes")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add ``weight``: the given ones in turn, by code points of ``source`` and with null last."""
    placed = with_row_index(sources, [F.col("source").isNull(), F.col("source")], "_place")
    turn = F.element_at(F.array(*(F.lit(float(weight)) for weight in weights)), (F.col("_place") % len(weights) + 1).cast("int"))
    return placed.withColumn("weight", turn).drop("_place")


def fill(sources: DataFrame, total: float, epochs: float) -> DataFrame:
    """Add ``target``: the words that each source gives to a mix of ``total`` words.

    ``sources`` has ``source_size`` and ``weight``. No target exceeds ``epochs`` times the
    size; a source with a null weight or none above 0 gives nothing. Each round clamps the
    sources that the level overflows and spreads their excess by weight over the others.
    """
    room = F.col("source_size") * F.lit(float(epochs))
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(0.0)
    level, clamped = 0.0, -1
    while True:
        full = room <= weight * F.lit(level)
        state = sources.where(weight > 0).agg(
            F.count_if(full).alias("clamped"), F.sum(F.when(full, room).otherwise(0.0)).alias("held"),
            F.sum(F.when(full, 0.0).otherwise(weight)).alias("open"),
        ).first()
        if state["clamped"] == clamped or not state["open"]:
            break
        # The level only rises, so a source that is full stays full.
        clamped, level = state["clamped"], max(level, (total - state["held"]) / state["open"])
    return sources.withColumn("target", F.least(room, weight * F.lit(level)))


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, epochs: float = 2, seed: int = 12) -> DataFrame:
    """How often each document goes into a mix of ``share`` times all words.

    ``docs`` has ``doc_id``, ``text`` and ``source``; documents without a source form one of
    their own. Sources take the ``weights`` in turn, and none is repeated more than ``epochs``
    times. Returns for every row ``doc_id``, ``source``, ``size`` (its words), ``source_size``,
    ``target`` (its source's words in the mix), ``copies`` (how often it is taken whole) and
    ``rest`` (words taken from it once more, fewer than it has). The same ``seed`` gives the
    same mix; rows that share a ``doc_id`` are taken alike.
    """
    sized = measure(docs, seed)
    sources = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = fill(stored(cyclic_weights(sources, weights), "weights"), total, epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("copies", whole).withColumn("more", F.col("target") - F.col("copies") * F.col("source_size"))

    # The bin at which the words taken once more are reached; at most BINS rows a source.
    bins = sized.groupBy("source", "bin").agg(F.sum("size").alias("held"))
    before = F.sum("held").over(Window.partitionBy("source").orderBy("bin")) - F.col("held")
    bins = bins.withColumn("before", before).withColumnRenamed("source", "_source")
    at_border = F.col("source").eqNullSafe(F.col("_source")) & (F.col("before") <= F.col("more")) & (F.col("more") < F.col("before") + F.col("held"))
    border = targets.join(bins, at_border, "left").select(
        F.col("source").alias("_source"), "source_size", "target", "copies", F.coalesce("bin", F.lit(BINS)).alias("border"),
        F.coalesce((F.col("more") - F.col("before")) / F.col("held"), F.lit(0.0)).alias("part"),
    )
    taken = sized.join(stored(border, "borders"), F.col("source").eqNullSafe(F.col("_source")))
    once_more = F.col("bin") < F.col("border")
    rest = F.when(F.col("bin") == F.col("border"), F.round(F.col("size") * F.col("part")).cast("long")).otherwise(0)
    full = once_more | (rest == F.col("size")) & (rest > 0)
    return taken.select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") + full.cast("long")).alias("copies"),
        F.when(full, 0).otherwise(rest).cast("long").alias("rest"),
    )


def repeat(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The texts of a mix: ``doc_id``, ``copy`` from 0 and ``text``, with the first ``rest`` words as the last copy.

    Needs a unique ``doc_id``.
    """
    rows = docs.select("doc_id", "text").join(mixed.select("doc_id", "copies", "rest"), "doc_id")
    last = F.col("copies") - F.when(F.col("rest") > 0, 0).otherwise(1)
    rows = rows.where(last >= 0).withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    start = F.array_join(F.slice(F.split(F.btrim("text", F.lit(" \t\n\x0b\f\r")), f"[{_BLANKS}]+"), F.lit(1), F.col("rest").cast("int")), " ")
    return rows.select("doc_id", "copy", F.when(F.col("copy") < F.col("copies"), F.col("text")).otherwise(start).alias("text"))
