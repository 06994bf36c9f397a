"""Mix sources to target weights by Pareto order sampling.

Every source has a target number of words. Its documents first get the whole
copies that the target certainly holds; the remainder goes to a sample of them.
The odds of being in it grow in proportion to a document's words, so long texts,
which give a model more context, are preferred to short ones. Documents are
ranked by random odds divided by the odds of their inclusion, and the first ones
are taken until their words fill the remainder. The random number is a hash of
the document's id, so a rerun takes the same documents.

No document is moved for this: the ranks are summed up in a fixed number of
intervals per source, the interval that holds the limit is searched exactly, and
what remains is one limit per source to compare each document with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.llm.stored import stored

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
INTERVALS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def words(text: str = "text") -> Column:
    """Number of words (runs other than ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` in words, for every source of
    ``docs`` (columns source and size).

    In code-point order, null last, the sources weigh ``weights`` over and over.
    They share the sum of all sizes by weight. None gets more than ``max_copies``
    times its own size; the excess is shared among the others by weight.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    most = F.col("source_size") * max_copies
    # Those with the least room per weight reach their limit first. A source is at
    # its limit if all sources together hold no more than the total at the share
    # per weight at which it gets there.
    so_far = Window.orderBy("room").rangeBetween(Window.unboundedPreceding, 0)
    everywhere = Window.partitionBy()
    table = sizes.withColumn("weight", weight).withColumn("room", most / F.col("weight"))
    table = table.withColumns({"total": F.sum("source_size").over(everywhere), "all_weight": F.sum("weight").over(everywhere),
                               "low_most": F.sum(most).over(so_far), "low_weight": F.sum("weight").over(so_far)})
    full = F.col("low_most") + F.col("room") * (F.col("all_weight") - F.col("low_weight")) <= F.col("total")
    table = table.withColumn("full", full)
    open_words = F.first("total").over(everywhere) - F.sum(F.when(F.col("full"), most).otherwise(0)).over(everywhere)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everywhere)
    shared = F.least(most, F.try_divide(open_words * F.col("weight"), open_weight))
    return table.select("source", "source_size", F.when(F.col("full"), most).otherwise(shared).cast("double").alias("target"))


def _rank(chance: Column, mean_size: Column, seed: int) -> Column:
    """Random odds over inclusion odds, mapped from (0, infinity) to (0, 1); null without a chance.

    A document of mean size is included with the source's ``chance``; the odds of
    the others differ as their sizes do. Empty ones count as one word."""
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    inclusion = chance / (1 - chance) * F.greatest("size", F.lit(1)) / mean_size
    odds = F.try_divide(uniform / (1 - uniform), inclusion)
    return odds / (1 + odds)


def _limits(slim: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """``targets`` with ``whole`` copies, the ``chance`` of one more, and the rank
    up to which documents get it (``limit``)."""
    size, target = F.col("source_size"), F.col("target")
    times = F.coalesce(F.try_divide(target, size), F.lit(0.0))
    means = slim.groupBy(F.col("source").alias("name")).agg(F.greatest(F.avg("size"), F.lit(1.0)).alias("mean_size"))
    targets = (targets.join(means, F.col("source").eqNullSafe(F.col("name"))).drop("name")
               .withColumn("whole", F.floor(times)).withColumn("chance", times - F.floor(times)))
    drawn = targets.where("chance > 0").select(F.col("source").alias("name"), "chance", "mean_size", (F.col("chance") * size).alias("wanted"))
    ranked = (slim.join(drawn, F.col("source").eqNullSafe(F.col("name"))).withColumn("rank", _rank(F.col("chance"), F.col("mean_size"), seed))
              .withColumn("interval", F.least(F.lit(INTERVALS - 1), F.floor(F.col("rank") * INTERVALS)).cast("int")))
    sums = ranked.groupBy("name", "wanted", "interval").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("name").orderBy("interval").rowsBetween(Window.unboundedPreceding, -1)
    at_limit = (sums.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
                .where("before <= wanted and before + words > wanted")
                .select(F.col("name").alias("at_name"), F.col("interval").alias("at_interval"), "before"))
    inside = ranked.join(at_limit, F.col("name").eqNullSafe(F.col("at_name")) & (F.col("interval") == F.col("at_interval")))
    so_far = F.sum("size").over(Window.partitionBy("name").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    taken = F.col("before") + so_far - F.col("size") / 2 <= F.col("wanted")
    limits = (inside.withColumn("taken", taken).groupBy("name")
              .agg(F.max(F.when(F.col("taken"), F.col("rank"))).alias("last"), F.max("interval").alias("interval"))
              .select("name", F.coalesce("last", F.col("interval") / INTERVALS).alias("limit")))
    return targets.join(limits, F.col("source").eqNullSafe(F.col("name")), "left").drop("name")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """All rows of ``docs`` with ``size``, ``source_size``, ``target`` and ``copies``,
    how often the mix takes the document (0 to ``max_copies``).

    The words taken from a source differ from its target by less than one document.
    Null texts have size 0. Rows with equal doc_id, source and size are taken or left
    together. Columns with the names of the new ones are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    slim = stored(docs.select("doc_id", "source", words().alias("size")), "document-sizes")
    limits = stored(_limits(slim, source_targets(slim, weights, max_copies), seed), "source-limits")
    own = _unused_name(docs)
    limits = limits.select(F.struct("*").alias(own))
    joined = docs.withColumn("size", words()).join(limits, F.col("source").eqNullSafe(F.col(f"{own}.source")))
    chance = F.col(f"{own}.chance")
    one_more = (chance > 0) & (_rank(chance, F.col(f"{own}.mean_size"), seed) <= F.col(f"{own}.limit"))
    copies = F.col(f"{own}.whole") + F.coalesce(one_more.cast("int"), F.lit(0))
    return joined.select(*docs.columns, "size", f"{own}.source_size", f"{own}.target", copies.cast("int").alias("copies"))


def _unused_name(docs: DataFrame) -> str:
    return "_" * (1 + max(map(len, docs.columns)))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    return (mix(docs, weights, max_copies, seed).where("copies > 0")
            .withColumn(_unused_name(docs), F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns))
