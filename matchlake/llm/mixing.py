"""Mixing sources to target weights, by thresholds on a hash of each document.

Words are summed by source and hash bucket. Running through the buckets in
order, a source's budget ends inside one of them; only that bucket is split
into finer ones, and so on. What results is one threshold per source, and a
document is taken when its hash lies below it. Nothing is sorted, and the same
documents are taken on every run. Raising a budget only adds documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

#: Bits of the hash read at each refinement, and their number: 48 bits tell documents apart.
_BITS, _LEVELS = 12, 4


def word_count(text: Column) -> Column:
    """Number of runs without white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: Sequence[float], total_share: float, most_repeats: float) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``.

    ``sizes`` holds ``source`` and ``size``. Sources in code-point order (null
    last) take the ``weights`` in turn and share ``total_share`` times all
    words. No source gets more than ``most_repeats`` times its own words; what
    it can't take is shared among the others by weight.

    With the budget ``level`` per unit of weight, a source takes
    ``min(most_repeats * size, weight * level)``. Sources reach their limits in
    the order of ``limit / weight``, so running sums over that order give the level.
    """
    each = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # one row per source: few enough for one task
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights)
    each = each.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    each = each.withColumn("limit", most_repeats * F.col("source_size"))
    everything = Window.partitionBy()
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    each = (each.withColumn("budget", total_share * F.sum("source_size").over(everything))
            .withColumn("left", F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
            .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
            .withColumn("level", F.col("left") / F.col("open")))
    # the first source that does not reach its limit sets the level of all after it
    free = F.when(F.col("level") * F.col("weight") < F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))
    each = each.withColumn("level", F.min(free).over(everything)["level"])
    return each.select("source", "source_size",
                       F.least("limit", F.coalesce(F.col("weight") * F.col("level"), F.col("limit"))).alias("target"))


def _digits(level: int) -> Column:
    """The hash bits that tell buckets apart at ``level``."""
    return F.shiftright(F.col("hash"), _BITS * (_LEVELS - 1 - level)).bitwiseAND((1 << _BITS) - 1)


def thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source, the ``threshold`` below which documents add up nearest to ``budget``.

    ``rows`` holds ``source``, ``hash`` (48 bits) and ``size``; ``budgets`` holds ``source`` and ``budget``.
    """
    found = budgets.select("source", "budget", F.lit(0).cast("long").alias("threshold"))
    for level in range(_LEVELS):
        if level:
            prefix = F.shiftright(F.col("hash"), _BITS * (_LEVELS - level))
            here = rows.alias("r").join(
                F.broadcast(found.select(F.col("source").alias("s"), F.shiftright("threshold", _BITS * (_LEVELS - level)).alias("p"))),
                F.col("source").eqNullSafe(F.col("s")) & (prefix == F.col("p"))).select("source", "hash", "size")
        else:
            here = rows
        buckets = here.groupBy("source", _digits(level).alias("bucket")).agg(F.sum("size").alias("size"))
        running = Window.partitionBy("source").orderBy("bucket")
        buckets = buckets.withColumn("upto", F.sum("size").over(running)).withColumnRenamed("source", "s")
        # the last bucket that begins within the budget
        at = (found.join(buckets, F.col("source").eqNullSafe(F.col("s")), "left")
              .where("upto is null or upto - size <= budget")
              .groupBy("source", "budget", "threshold")
              .agg(F.max(F.struct("bucket", "size", "upto")).alias("last")))
        step = 1 << (_BITS * (_LEVELS - 1 - level))
        inside = F.col("budget") - (F.col("last.upto") - F.col("last.size"))
        bucket = F.coalesce(F.col("last.bucket"), F.lit(0))
        if level == _LEVELS - 1:  # one document: take it if that comes nearer
            bucket = bucket + F.coalesce((inside * 2 >= F.col("last.size")).cast("long"), F.lit(0))
        found = at.select("source", F.coalesce(inside, F.lit(0.0)).alias("budget"),
                          (F.col("threshold") + bucket * step).alias("threshold"))
    return found.select("source", "threshold")


def _sized(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Add ``size`` (words) and ``hash``, by which a document is taken or left."""
    rows = documents.withColumn("size", word_count(F.col(text)))
    return rows.withColumn("hash", F.shiftrightunsigned(F.xxhash64(key, "size"), 64 - _BITS * _LEVELS))


def _plan(rows: DataFrame, weights: Sequence[float], total_share: float, most_repeats: float) -> DataFrame:
    """For each source how often all its documents are taken (``whole``) and up to which hash once more."""
    wanted = targets(rows, weights, total_share, most_repeats).checkpoint()
    plan = wanted.withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
    budgets = plan.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    plan = plan.withColumnRenamed("source", "planned source")
    return plan.join(thresholds(rows, budgets), F.col("planned source").eqNullSafe(F.col("source"))).drop("source").checkpoint()


def _repeats(most_repeats: int) -> Column:
    return F.least(F.col("whole") + (F.col("hash") < F.col("threshold")).cast("long"), F.lit(most_repeats)).cast("int")


def mix(documents: DataFrame, *, key: str = "doc_id", text: str = "text", source: str = "source",
        weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5, most_repeats: int = 2) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of the
    document's source, in words) and ``taken`` (words the mix takes of it,
    repeats counted). A source that needs more words than it has takes all
    documents once, and some of them again.

    Null keys and sources are values of their own; a null text has no words.
    Rows with equal key and size are taken or left together. An empty table
    gives an empty result. A source without words adds none to the mix.
    """
    rows = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"), F.col(source).alias("source"))
    # the words are counted once; what follows reads only these narrow rows
    rows = _sized(rows, "doc_id", "text").drop("text").checkpoint()
    plan = _plan(rows, weights, total_share, most_repeats)
    # one row per source
    return (rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("planned source")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * _repeats(most_repeats)).alias("taken")))


def mixed(documents: DataFrame, *, key: str = "doc_id", text: str = "text", source: str = "source",
          weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5, most_repeats: int = 2) -> DataFrame:
    """The documents that the mix takes, each as often as it is taken, with their columns unchanged."""
    names = documents.columns
    rows = documents.select(F.struct(*names).alias("document"), F.col(key).alias("doc_id"), F.col(text).alias("text"),
                            F.col(source).alias("source"))
    rows = _sized(rows, "doc_id", "text")
    plan = _plan(rows.select("source", "size", "hash").checkpoint(), weights, total_share, most_repeats)
    copies = F.explode(F.array_repeat("document", _repeats(most_repeats)))
    return (rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("planned source")))
            .select(copies.alias("document")).select(*[F.col("document")[name].alias(name) for name in names]))
