"""Mix the sources of a corpus to target weights.

Every source gets a budget of words. Whole epochs of the source come first;
the rest of its budget is a weighted sample without replacement after
Efraimidis and Spirakis: a document's key is an exponential variate divided by
its quality weight, and documents are taken in key order until their prefix sum
of words is nearest to the budget.

A source may hold a third of all documents, so no task sorts a whole source.
Its keys fall into about sqrt(n) ranges. Sums per range show in which range the
budget ends; only that range is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.runtime import materialize

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_EPOCHS = 2
#: Quality weights count between these; only their ratios matter.
LEAST_WEIGHT, MOST_WEIGHT = 1e-9, 1e9

SYMBOLS = "#$%&*+<>=@^_{}|~\\"
QUALITY_WORDS = 50


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_quality(text: str = "text") -> Column:
    """Relative weight 1 to 4: a point each for QUALITY_WORDS words, usual word lengths and few symbols."""
    length, words = F.length(text), word_count(text)
    symbols = length - F.length(F.translate(text, SYMBOLS, ""))
    points = [words >= QUALITY_WORDS, length.between(3 * words, 12 * words), symbols * 100 <= length]
    return sum((F.coalesce(point, F.lit(False)).cast("double") for point in points), F.lit(1.0))


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    share: float = SHARE,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Add `target` to one row per source (source, source_size).

    Sources in code point order, NULL last, weigh `weights` in turn. They share
    `share` times all words by weight; a target stops at max_epochs times its
    source, and what is left over is shared among the others by weight. With
    sources in order of cap / weight, the common level (words per unit of
    weight) is the largest of the levels left after capping each prefix. A
    share above max_epochs leaves every source at its cap.
    """
    everything = Window.partitionBy()  # one row per source, not per document
    turn = (F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    cap = F.col("source_size") * F.lit(float(max_epochs))
    weighed = sizes.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    ).withColumn("cap", cap)
    order = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    levels = weighed.withColumn("level", (total - before) / open_weight)
    level = F.max("level").over(everything)
    return levels.withColumn("target", F.least("cap", level * F.col("weight"))).drop("weight", "cap", "level")


def draw(docs: DataFrame, quality: Column | None = None, seed: int = 42) -> DataFrame:
    """Rows (doc, source, size, key): the whole row as a struct, its words and its sampling key.

    quality is a column of docs, a relative weight of any positive scale; by
    default text_quality. Documents with a weight of NULL, NaN, zero or less
    come after all others, in random order.
    """
    quality = text_quality() if quality is None else quality.cast("double")
    known = F.nanvl(quality, F.lit(0.0))
    weight = F.least(F.greatest(known, F.lit(LEAST_WEIGHT)), F.lit(MOST_WEIGHT))
    bits = F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.col("text"), F.lit(seed)), 11)
    uniform = (bits + 0.5) / F.lit(float(2**53))
    return docs.select(
        F.struct("*").alias("doc"), "source", word_count().alias("size"), (-F.log(uniform) / weight).alias("key")
    )


def plan_mix(
    rows: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    share: float = SHARE,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """What to take of each source, one row per source, from rows (source, size, key).

    epochs counts whole passes. Of the part after them, ranges before
    last_range are taken whole, and last_range up to the (key, size) of `cut`.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = materialize(
        source_targets(sizes, weights, share, max_epochs)
        .withColumn("epochs", epochs.cast("long"))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
        .withColumn("ranges", F.ceil(F.sqrt("documents")))
        .drop("documents")
    )
    ranged = _with_source(rows, sources.select("source", "ranges", "rest")).withColumn("range", _range())
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    last = materialize(
        sums.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
        .select("source", F.col("range").alias("last_range"), "before")
    )
    in_order = Window.partitionBy("source").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        _with_source(ranged, last)
        .where(F.col("range") == F.col("last_range"))
        .withColumn("start", F.col("before") + F.coalesce(F.sum("size").over(in_order), F.lit(0)))
        .where(F.col("start") + F.col("size") / 2 <= F.col("rest"))
        .groupBy("source")
        .agg(F.max(F.struct("key", "size")).alias("cut"))
    )
    return materialize(_with_source(_with_source(sources, last.drop("before")), cut))


def count_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's source_size and target, copies and taken (= copies * size) to rows (source, size, key)."""
    sampled = (_range() < F.col("last_range")) | (
        (_range() == F.col("last_range")) & (F.struct("key", "size") <= F.col("cut"))
    )
    return (
        _with_source(rows, plan)
        .withColumn("copies", F.col("epochs") + F.coalesce(sampled, F.lit(False)).cast("long"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .drop("epochs", "rest", "ranges", "last_range", "cut", "key")
    )


def mix_report(docs: DataFrame, quality: Column | None = None, seed: int = 42, **shares) -> DataFrame:
    """Decide how often each document goes into the mix; shares are plan_mix's arguments.

    docs needs doc_id, source and text. Returns one row per row of docs:
    doc_id, source, size (words), source_size, target (words wanted of its
    source), copies and taken (= copies * size).

    Whole documents are taken, so a source misses its target by half a document
    at most. The draw hashes a row's id, text and the seed: reruns agree, and
    repeated rows are taken or left together. NULL text has no words; NULL
    source is a source; an empty table gives an empty result.
    """
    rows = materialize(draw(docs, quality, seed).select("doc.doc_id", "source", "size", "key"))
    return count_copies(rows, plan_mix(rows, **shares))


def mix_documents(docs: DataFrame, quality: Column | None = None, seed: int = 42, **shares) -> DataFrame:
    """The mix itself: the rows of docs, all columns kept, each repeated as often as mix_report says.

    The text never moves: only sizes and keys are shuffled, and a small plan
    comes back to the rows.
    """
    rows = draw(docs, quality, seed)
    plan = plan_mix(materialize(rows.select("source", "size", "key")), **shares)
    taken = count_copies(rows, plan).where(F.col("copies") > 0)
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def _range() -> Column:
    """Equal steps of log(key): whatever the weights, a step of 1 / ranges holds at most 0.37 / ranges of the documents."""
    return F.floor(F.log(F.greatest("key", F.lit(1e-300))) * F.col("ranges")).cast("long")


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Left join on source, where NULL equals NULL."""
    sources = sources.withColumnRenamed("source", "_source")
    return rows.join(sources, rows.source.eqNullSafe(sources["_source"]), "left").drop("_source")
