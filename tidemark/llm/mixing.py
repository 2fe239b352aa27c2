"""Mix sources to target shares by pivotal dependent rounding.

A document that should be taken 1.4 times is taken once or twice, so that each source
still meets its target. Fractions are rounded in pairs: a random transfer of words
between two documents makes one of their fractions whole and leaves both expectations
and the sum of words as they are. Blocks of documents reduce in parallel to one
fractional document each, and those reduce again until one is left for a source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.graph import stored

BLOCK = 256  # documents that one fold rounds, on average
_UNIT = "struct<key:bigint,row:bigint,size:bigint,whole:bigint,part:double>"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and tab to carriage return; null has none."""
    blanks = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     ")
    return F.size(F.filter(F.split(blanks, " +"), lambda w: w != "")).cast("long")


def target_sizes(sources: DataFrame, total: Column, most: float) -> DataFrame:
    """Share ``total`` among ``sources`` (``source``, ``source_size``, ``weight``) by weight.

    No target exceeds ``most`` times the source's size; what a full source cannot take is
    shared again by weight. The sources that fill up are those with the least room for
    their weight, so one pass over them in that order finds the common level. The window
    holds one row for a source, never one for a document.
    """
    room = F.lit(most) * F.col("source_size")
    by_room = Window.orderBy(room / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = total - F.coalesce(F.sum(room).over(before), F.lit(0.0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (
        sources.withColumn("level", left / weights)
        .withColumn("open", room / F.col("weight") >= F.col("level"))
        .withColumn("common", F.first(F.when(F.col("open"), F.col("level")), True).over(by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn("target", F.when(F.col("open"), F.col("common") * F.col("weight")).otherwise(room).cast("double"))
        .drop("level", "open", "common")
    )


def _fold(seed: int) -> str:
    """SQL that rounds the array ``units`` pair by pair.

    The state is the document whose fraction is still open and the list of those that
    are settled. With ``words`` of fractional mass in a pair, either the one or the other
    takes as much of it as it can hold; the odds keep both expectations.
    """
    draw = f"((xxhash64(x.key, a.open.key, {seed}) & 1048575) + 0.5D) / 1048576D"
    return f"""
      aggregate(units,
        cast(named_struct('open', null, 'done', array()) as struct<open:{_UNIT},done:array<{_UNIT}>>),
        (a, x) -> if(a.open is null, named_struct('open', x, 'done', a.done),
          element_at(transform(array(named_struct(
              'words', a.open.part * a.open.size + x.part * x.size,
              'up', least(1D - a.open.part, x.part * x.size / a.open.size),
              'down', least(a.open.part, (1D - x.part) * x.size / a.open.size))), m ->
            element_at(transform(array(if({draw} * (m.up + m.down) < m.down, a.open.part + m.up, a.open.part - m.down)), p ->
              element_at(transform(array(named_struct(
                  'o', named_struct('key', a.open.key, 'row', a.open.row, 'size', a.open.size, 'whole', a.open.whole, 'part', p),
                  'x', named_struct('key', x.key, 'row', x.row, 'size', x.size, 'whole', x.whole,
                                    'part', greatest(0D, least(1D, (m.words - p * a.open.size) / x.size))))), r ->
                if(least(r.o.part, 1D - r.o.part) * a.open.size <= least(r.x.part, 1D - r.x.part) * x.size,
                   named_struct('open', r.x, 'done', concat(a.done, array(r.o))),
                   named_struct('open', r.o, 'done', concat(a.done, array(r.x))))), 1)), 1)), 1)))"""


def _toss(seed: int) -> Column:
    """A number between 0 and 1 for a unit."""
    return (F.xxhash64("unit.key", F.lit(seed)).bitwiseAND(1048575) + 0.5) / 1048576


def _round(docs: DataFrame, seed: int) -> DataFrame:
    """Whole copies of ``docs`` (``row``, ``key``, ``source``, ``size`` > 0, ``copies``)."""
    part = F.col("copies") - F.floor("copies")
    level = docs.select("source", F.struct("key", "row", "size", F.floor("copies").alias("whole"), part.alias("part")).alias("unit"))
    settled = []
    blocks = 2
    while blocks > 1:
        seed += 1
        most = level.groupBy("source").count().agg(F.max("count")).first()[0] or 0
        blocks = -(-most // BLOCK)
        block = F.pmod(F.xxhash64("unit.key", F.lit(seed)), F.lit(max(blocks, 1)))
        folded = stored(
            level.groupBy("source", block.alias("block")).agg(F.array_sort(F.collect_list("unit")).alias("units"))
            .select("source", F.expr(_fold(seed)).alias("state")),
            "rounding",
        )
        settled.append(folded.select("source", F.explode("state.done").alias("unit")))
        level = folded.select("source", F.col("state.open").alias("unit"))
    # The last open document of a source is taken by the toss of its own fraction.
    settled.append(level.withColumn("unit", F.col("unit").withField("part", F.when(_toss(seed) < F.col("unit.part"), 1.0).otherwise(0.0))))
    return reduce(DataFrame.union, settled).select(
        "source", "unit.row", "unit.size", (F.col("unit.whole") + F.round("unit.part").cast("long")).alias("copies")
    )


def copies_for_targets(docs: DataFrame, targets: DataFrame, seed: int = 11) -> DataFrame:
    """Choose how often to take each document: ``row`` and ``copies``.

    ``docs`` has ``row`` (unique), ``key`` (what its random numbers hang on), ``source`` and
    ``size``; ``targets`` has ``source``, ``source_size`` and ``target``; sources are not null. The
    larger documents of a source are rounded first. What the last of them leaves over or takes
    too much is made up by the smaller half of the words, so that a source misses its
    target by one small document. Documents without words are left out.
    """
    targets = targets.where("source_size > 0")
    docs = docs.where("size > 0").withColumn("scale", F.floor(F.log2("size")))
    scales = docs.groupBy("source", "scale").agg(F.sum("size").alias("held"))
    scales = scales.withColumn("so_far", F.sum("held").over(Window.partitionBy("source").orderBy("scale")))
    small = scales.join(targets, "source").where("2 * so_far <= source_size").groupBy("source")
    small = small.agg(F.max("scale").alias("small_to"), F.max("so_far").alias("small_size"))
    shares = stored(targets.join(small, "source", "left").withColumn("copies", F.col("target") / F.col("source_size")), "shares")
    docs = docs.join(shares.select("source", "copies", "small_to"), "source").withColumn("small", F.expr("coalesce(scale <= small_to, false)"))
    large = stored(_round(docs.where("not small"), seed), "large")
    taken = large.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"))
    needed = (F.col("target") - F.coalesce("taken", F.lit(0))) / F.col("small_size")
    rest = shares.where("small_size is not null").join(taken, "source", "left").select(
        "source", F.greatest(F.lit(0.0), F.least(F.ceil("copies").cast("double"), needed)).alias("copies")
    )
    smaller = _round(docs.where("small").drop("copies").join(stored(rest, "rest"), "source"), seed + 100)
    return large.union(smaller).select("row", "copies")


def weighted_mixture(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
                     weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, row_column: str | None = None) -> DataFrame:
    """Mix ``docs`` to weighted shares of words.

    Sources in code-point order, null last, take ``weights`` in turn, and share ``share`` times all
    words; a source gives at most ``most`` times its own. Returns for every row the id, ``size``
    (words), ``source_size``, ``target`` and ``copies``, which is 0 for texts without words. Random
    numbers hang on the ids, so repeated runs agree. To tell rows apart that have no id or share one, name
    a ``row_column`` of distinct longs; it is returned as ``row``.
    """
    source = F.struct(F.col(source_column).alias("name"))  # a null source is a source like any other
    row = F.col(row_column) if row_column else F.monotonically_increasing_id()
    sized = docs.select(F.col(id_column).alias("id"), source.alias("source"), word_count(F.col(text_column)).alias("size"), row.alias("row"))
    sized = stored(sized.withColumn("key", F.when(F.col("id").isNull(), F.col("row")).otherwise(F.xxhash64("id"))), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source.name").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    total = F.lit(share) * F.sum("source_size").over(Window.partitionBy())
    targets = stored(target_sizes(sources.withColumn("weight", weight), total, most), "targets")
    return (
        sized.join(copies_for_targets(sized, targets), "row", "left").join(targets, "source")
        .select(*(["row"] if row_column else []), F.col("id").alias(id_column), "size", "source_size", "target", F.coalesce("copies", F.lit(0)).cast("long").alias("copies"))
    )


def document_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a 150 per cent mixture takes from each document."""
    return weighted_mixture(spark.read.parquet(f"{tables}/documents.parquet")).withColumn("taken", F.col("copies") * F.col("size")).drop("copies")
