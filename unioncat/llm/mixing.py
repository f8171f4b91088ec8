"""A training mixture in which every source gets its target share of words.

1. ``source_targets`` shares out the mixture by weight. No source gets more than ``repeats`` times its size; what is
   left over is shared again by weight.
2. Each source's documents are put in a random order that depends on id and seed only. Their words form one stream,
   which is cut into blocks of ``block_words``.
3. Slot *i* of the mixture takes the point ``frac(i * golden ratio)``. These points fill the unit interval evenly, so
   mapped through the cumulative weights they give every stretch of the mixture nearly the target shares.
4. A source's *n*-th slot joins the *n*-th block of its stream, which starts again when it is used up. The last slot is
   cut so that the source meets its target to the word.

Nulls and odd rows: a null text has no words and is never taken. Rows with a null source form a source of their own,
which comes last. Rows that repeat an id count on their own. Other columns play no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .tables import WORD, free_name, running_total, stored

#: Slot *i* has the point ``i * STEP / STEPS`` modulo 1. The step is the golden ratio of the steps, and odd; whole numbers
#: keep the points exact for any slot.
STEPS = 1 << 31
STEP = 1327217885

#: Cells of the unit interval by which points find their source; a join on the cell replaces a search of all sources.
CELLS = 4096


def source_targets(sizes: DataFrame, weights: tuple = (3, 1, 2), share: float = 1.5, repeats: float = 2.0) -> DataFrame:
    """``source, source_no, source_size, target`` from rows of ``source, size``.

    Sources in code-point order take the weights in turn. ``target`` is ``least(repeats * size, weight * level)``, with
    the one level at which all targets add up to ``share`` of all words. Filling sources from the one that is full
    first, the level is the highest of those that the rest would share out at any step.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    everything = by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_fill.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    return (
        sources.withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights) + 1))
        .withColumn("cap", F.col("source_size") * F.lit(float(repeats)))
        .withColumn("level", left / F.sum("weight").over(rest))
        .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_no", "source_size", "target")
    )


def schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """``slot, source_no, block, cut``: which block each slot takes, up to which word of the source's stream.

    A source that the points have given too few slots gets the missing ones at the end; a slot too many stays unused.
    """
    spark = sources.sparkSession
    size, target = F.col("source_size"), F.floor("target").cast("long")
    blocks = F.ceil(size / block_words).cast("long")
    wanted = (
        sources.where((size > 0) & (target > 0))
        .withColumns({"blocks": blocks, "rounds": F.floor(target / size).cast("long")})
        .withColumn("rest", target - F.col("rounds") * size)
        .withColumn("slots", F.col("rounds") * F.col("blocks") + F.ceil(F.col("rest") / block_words).cast("long"))
        .select("source_no", "source_size", "blocks", "rounds", "rest", "slots")
    )
    total = wanted.agg(F.sum("slots")).first()[0] or 0
    up_to = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    ends = wanted.withColumn("high", F.sum("slots").over(up_to) / F.lit(float(max(total, 1))))
    ranges = ends.withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("source_no")), F.lit(0.0))).withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1))))
    )
    points = (
        spark.range(total)
        .withColumn("point", F.col("id") % STEPS * STEP % STEPS / STEPS)
        .withColumn("cell", F.floor(F.col("point") * CELLS))
    )
    hits = points.join(ranges.select("cell", "low", "high", "source_no"), "cell").where("point >= low AND point < high")
    hits = hits.select(F.col("id").alias("slot"), "source_no", F.expr("id div 65536").alias("part"), F.lit(1).alias("one"))
    ranked = running_total(hits, ["source_no"], "part", ["slot"], "one", "rank").select("slot", "source_no", "rank")
    given = ranked.groupBy("source_no").agg(F.count(F.lit(1)).alias("given"))
    missing = (
        wanted.join(given, "source_no", "left")
        .withColumn("given", F.coalesce("given", F.lit(0)))
        .where("given < slots")
        .select(F.lit(total).alias("slot"), "source_no", F.explode(F.expr("sequence(given, slots - 1)")).alias("rank"))
    )
    round_no = F.expr("rank div blocks")
    return (
        ranked.unionByName(missing)
        .join(wanted, "source_no")
        .where("rank < slots")
        .select(
            "slot",
            "source_no",
            (F.col("rank") % F.col("blocks")).alias("block"),
            F.when(round_no < F.col("rounds"), F.col("source_size")).otherwise(F.col("rest")).alias("cut"),
        )
    )


def mix_sources(docs: DataFrame, text: str = "text", id: str = "doc_id", source: str = "source", block_words: int = 256,
                seed: int = 0, **targets) -> DataFrame:
    """The mixture: which words of which document each slot takes.

    One row per slot and document: ``doc_id, size, source_size, target, place, slot, from_word, to_word``; ``place`` is
    the document's first word in its source's stream. Every document has one more row, with a null slot and no words, so
    that those that are never taken appear too.
    """
    sized = stored(
        docs.select(
            F.col(id).alias("doc_id"),
            F.col(source).alias("source"),
            F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "mixture-sizes",
    )
    sources = stored(source_targets(sized, **targets), "mixture-sources")
    numbered = sized.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    shuffled = numbered.withColumn("shuffle", F.xxhash64("doc_id", F.lit(seed))).withColumn(
        "part", F.shiftrightunsigned("shuffle", 52)
    )
    placed = running_total(shuffled, ["source_no"], "part", ["shuffle", "doc_id", "size"], "size", "place")
    columns = ["doc_id", "size", "source_size", "target", "source_no", "place"]
    blocks = F.expr(f"sequence(place div {block_words}, greatest(place, place + size - 1) div {block_words})")
    pieces = placed.select(*columns, F.explode(blocks).alias("block"))
    start = F.greatest("place", F.col("block") * block_words)
    end = F.least(F.col("place") + F.col("size"), (F.col("block") + 1) * block_words)
    taken = (
        pieces.where("size > 0")
        .join(schedule(sources, block_words), ["source_no", "block"])
        .withColumns({"from_word": start - F.col("place"), "to_word": F.least(end, "cut") - F.col("place")})
        .where("to_word > from_word")
        .select(*columns, "slot", "from_word", "to_word")
    )
    none = {"slot": F.lit(None).cast("long"), "from_word": F.lit(0).cast("long"), "to_word": F.lit(0).cast("long")}
    return taken.unionByName(placed.select(*columns).withColumns(none))


def words_taken(mixture: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken``, repeated words counted each time."""
    row = ["source_no", "place", "doc_id", "size", "source_size", "target"]
    single = mixture.where("size > 0").groupBy(*row).agg(F.sum(F.expr("to_word - from_word")).alias("taken"))
    empty = mixture.where("size = 0").select(*row, F.lit(0).cast("long").alias("taken"))
    return single.unionByName(empty).select("doc_id", "size", "source_size", "target", "taken")


def take_documents(docs: DataFrame, text: str = "text", id: str = "doc_id", source: str = "source", **options) -> DataFrame:
    """The rows of ``docs`` as often as the mixture takes them, with all their columns.

    A document of which the mixture takes a part only is rounded to the nearest number of times.
    """
    key = free_name(docs, "row_key")
    keyed = docs.withColumn(key, F.xxhash64(id, text))
    n = free_name(keyed, "times")
    taken = words_taken(mix_sources(keyed, text, key, source, **options)).where("taken > 0")
    times = taken.groupBy(F.col("doc_id").alias(key)).agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias(n)).where(F.col(n) > 0)
    return keyed.join(times, key).withColumn(n, F.explode(F.sequence(F.lit(1), n))).drop(key, n)
