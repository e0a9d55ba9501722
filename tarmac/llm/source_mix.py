"""Mix documents to target shares per source, by weighted sampling without replacement.

A source's target is its weighted share of all words, but at most
``MAX_EPOCHS`` times what it holds; what it can't give goes to the others by
weight. Every document is taken as often as the target holds complete epochs
of its source. The rest of the target is filled by Efraimidis-Spirakis
sampling: each document draws an exponential key, divided by its quality
weight, and the smallest keys come first until the rest is reached. The
document in which that happens is taken if that ends nearer to the target.

Keys come from a hash of the document's id and text, so reruns agree. A source's
documents are never sorted as a whole: counts per narrow key range show in
which range the rest of the target ends, and only that range is sorted.

A null or empty text has size 0 and is taken 0 words; documents without a
source form one of their own, named null. Repeated ids and rows are fine: each
row is its own document, and rows equal in id and text are taken together or
in an order that makes no difference. Clashing column names aren't read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tarmac.llm.tables import WORD_PATTERN, stored

WEIGHTS = (1, 2, 3)
LEAST_QUALITY = 0.2
MAX_EPOCHS = 3
# Key ranges per source; the range that is sorted holds about one part in so many of a source.
KEY_RANGES = 1 << 12
# Copies of the per-source figures, so that the rows of a large source meet them in many tasks.
SALTS = 64


def text_size(text: Column | str) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def quality_weight(text: Column | str) -> Column:
    """Between ``LEAST_QUALITY`` and 1: lower the more of a text's bytes are symbols rather than prose."""
    size = F.octet_length(text)
    symbols = size - F.octet_length(F.translate(text, "#*$%&|<>!", ""))
    return F.coalesce(F.greatest(F.lit(LEAST_QUALITY), 1 - 4 * symbols / F.nullif(size, F.lit(0))), F.lit(LEAST_QUALITY))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from columns ``source`` and ``size``.

    Weights go round the sources in name order, null last. Sources fill up in
    the order of how soon they reach their limit; once the next one stays
    below its limit, all further ones share what is left by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    sources = sources.withColumn("weight", weight).withColumn("limit", max_epochs * F.col("source_size"))
    soonest = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = soonest.rowsBetween(W.unboundedPreceding, -1)
    onward = soonest.rowsBetween(W.currentRow, W.unboundedFollowing)
    everything = W.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    sources = sources.withColumn("level", left / F.sum("weight").over(onward))
    sources = sources.withColumn("place", F.row_number().over(soonest))
    # The level at which the first source stays below its limit holds for all after it.
    free = F.col("level") * F.col("weight") <= F.col("limit")
    level = F.min(F.when(free, F.struct("place", "level"))).over(everything)
    shared = level.getField("level") * F.col("weight")
    target = F.least(F.col("limit").cast("double"), F.coalesce(shared, F.col("limit").cast("double")))
    return sources.select("source", "source_size", target.alias("target"))


def draw_keys(docs: DataFrame) -> DataFrame:
    """Each document as a struct ``doc``, with its size, sampling key and what ties are broken by."""
    draw = F.xxhash64(F.col("doc_id"), F.col("text"))
    # Uniform in (0, 1) from the upper 52 bits of the hash.
    uniform = (F.shiftrightunsigned(draw, 12) + 0.5) * F.lit(2.0**-52)
    keyed = docs.select(
        F.struct("*").alias("doc"),
        F.col("source"),
        text_size("text").alias("size"),
        F.struct((-F.log(uniform) / quality_weight("text")).alias("key"), F.col("doc_id"), draw.alias("draw")).alias("order"),
    )
    # This scale spreads the keys of documents of any quality over the ranges, none of which gets many.
    position = (1 - F.exp(-LEAST_QUALITY * F.col("order.key"))) * KEY_RANGES
    return keyed.withColumn("range", F.least(F.floor(position), F.lit(KEY_RANGES - 1)).cast("int"))


def source_cuts(keyed: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per source: its size, target, complete epochs, and the last document taken once more.

    ``keyed`` has the columns ``source``, ``size``, ``order`` and ``range`` and is read twice.
    """
    ranges = stored(keyed.groupBy("source", "range").agg(F.sum("size").alias("size")), "mix-ranges")
    targets = source_targets(ranges, weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs.cast("long"))
    targets = targets.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))

    running = W.partitionBy("source").orderBy("range").rowsBetween(W.unboundedPreceding, W.currentRow)
    ranges = ranges.withColumn("before", F.sum("size").over(running) - F.col("size")).drop("size")
    targets = targets.withColumnRenamed("source", "name")
    reached = ranges.join(targets, F.col("source").eqNullSafe(F.col("name"))).filter("before <= rest")
    figures = ["source", "source_size", "target", "epochs", "rest"]
    cuts = stored(reached.groupBy(*figures).agg(F.max("range").alias("last"), F.max("before").alias("before")), "mix-cuts")

    # Only the range in which a source's rest ends is sorted, to find the last document taken.
    cut = cuts.select(F.col("source").alias("name"), "last", "before", "rest")
    ending = keyed.select("source", "size", "order", "range").join(
        cut, (F.col("range") == F.col("last")) & F.col("source").eqNullSafe(F.col("name"))
    )
    order = W.partitionBy("source").orderBy("order", "size").rowsBetween(W.unboundedPreceding, W.currentRow)
    ending = ending.withColumn("start", F.col("before") + F.sum("size").over(order) - F.col("size"))
    nearer = F.col("rest") - F.col("start") > F.col("size") / 2
    ends = ending.filter(nearer).groupBy(F.col("source").alias("name")).agg(F.max("order").alias("last_order"))
    return cuts.join(ends, F.col("source").eqNullSafe(F.col("name")), "left").drop("name", "before", "rest")


def taken(keyed: DataFrame, cuts: DataFrame) -> DataFrame:
    """The keyed documents with ``source_size``, ``target`` and ``copies``, the number of times each is taken.

    A source's figures are joined through ``SALTS`` groups, so that a large source is dealt over many tasks.
    """
    salted = keyed.withColumn("salt", F.pmod(F.col("order.draw"), F.lit(SALTS)).cast("int"))
    figures = cuts.withColumnRenamed("source", "name")
    figures = figures.withColumn("figures_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    same = (F.col("salt") == F.col("figures_salt")) & F.col("source").eqNullSafe(F.col("name"))
    once_more = (F.col("range") < F.col("last")) | (
        (F.col("range") == F.col("last")) & F.coalesce(F.col("order") <= F.col("last_order"), F.lit(False))
    )
    joined = salted.join(figures, same).withColumn("copies", F.col("epochs") + once_more.cast("long"))
    return joined.select(*keyed.columns, "source_size", "target", "copies")


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The documents of the mix, each as many times as it is taken, with their own columns."""
    keyed = draw_keys(docs)
    cuts = stored(source_cuts(stored(keyed.drop("doc"), "mix-keys"), weights, max_epochs), "mix-cuts")
    repeated = taken(keyed, cuts).filter("copies > 0")
    return repeated.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("doc.*")
