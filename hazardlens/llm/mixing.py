"""Mixing the sources of a corpus to target weights.

The words of each source form one long stream, cut into blocks of fixed
length.  A source's target says how many of its blocks the mix takes: each of
these takes is a slot.  The slots of every source are dealt to the output
shards at random, so a shard's counts per source are a multinomial draw while
each source's total is exactly its target, to within a block.  Documents stay
whole: all that one round over a document takes goes to the shard and the place
in it that were drawn for its first taken block.  A pseudorandom
permutation of the source's block numbers turns slots into blocks, so no block
is taken twice before every other was taken once, and blocks are then joined by
number.  Draws depend only on the seed and the documents: reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.llm.quality import SPACES, let, words_of
from hazardlens.session import stored

WEIGHTS = (3, 1, 2)
SHARE, MOST_REPEATS = 1.5, 2
BLOCK_WORDS, SHARD_SLOTS = 128, 8192
SLOTS_PER_ROW = 1 << 14


def _sizes(texts: DataFrame) -> DataFrame:
    """Rows (row, id, source, size) with each document's first word in its source's stream as ``start``.

    Two passes: documents are numbered inside hash buckets, and the buckets'
    totals are summed up per source.  No task sees a whole source's documents.
    """
    buckets = int(texts.count() ** 0.5) + 1
    rows = texts.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)))
    totals = rows.groupBy("source", "bucket").agg(F.sum("size").alias("total"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(F.col("source").alias("of"), F.col("bucket").alias("in"),
                           F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("source", "bucket").orderBy("id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(totals, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in")))
            .select("row", "id", "source", "size", (F.col("base") + F.col("inside")).alias("start")))


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, rank, source_size, target) from rows with ``source`` and ``size``.

    Sources weigh 3, 1, 2, repeating, in code point order with null last, and
    share 1.5 times all words.  A target stops at twice its source's size; the
    excess goes to the other sources by weight until none is above.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on: the windows run over that small table.
    weights = F.array(*map(F.lit, WEIGHTS))
    ranked = (sources.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
              .withColumn("weight", F.get(weights, F.col("rank") % len(WEIGHTS)))
              .withColumn("most", MOST_REPEATS * F.col("source_size"))
              .withColumn("level", F.col("most") / F.col("weight")))
    # In order of the weight share at which they fill up, the full sources come
    # first; the rest share what these leave.
    order = Window.orderBy("level", "rank")
    full = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = SHARE * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(full), F.lit(0))
    weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (ranked.withColumn("offer", left / weight)
            .withColumn("final", F.min(F.when(F.col("offer") <= F.col("level"), F.struct("level", "rank", "offer")))
                        .over(everything)["offer"])
            .select("source", "rank", "source_size",
                    F.least(F.col("most").cast("double"), F.col("weight") * F.col("final")).alias("target")))


def permuted(index: Column, count: Column, *seeds: Column) -> Column:
    """A pseudorandom permutation of 0..count-1, computed for one index at a time.

    The index is split into two digits, and each is shifted in turn by a hash
    of the other.  The digits span slightly more than ``count`` numbers; a
    number outside goes on through the permutation until it is inside.
    """
    high = F.ceil(F.sqrt(count)).cast("long")
    low = F.ceil(count / high).cast("long")

    def shuffle(value: Column) -> Column:
        digits = F.struct(F.floor(value / low).cast("long").alias("h"), (value % low).alias("l"))
        for turn in range(3):
            digits = let(digits, lambda d: F.struct(
                F.pmod(d["h"] + F.pmod(F.xxhash64(d["l"], F.lit(2 * turn), *seeds), high), high).alias("h"), d["l"].alias("l")))
            digits = let(digits, lambda d: F.struct(
                d["h"].alias("h"), F.pmod(d["l"] + F.pmod(F.xxhash64(d["h"], F.lit(2 * turn + 1), *seeds), low), low).alias("l")))
        return let(digits, lambda d: d["h"] * low + d["l"])

    return F.aggregate(F.sequence(F.lit(1), F.lit(16)), shuffle(index),
                       lambda value, _: F.when(value < count, value).otherwise(shuffle(value)))


def slots(targets: DataFrame, seed: int = 0) -> DataFrame:
    """(rank, block, turn, shard, place): each slot of the mix with its source's block, its shard and its place there.

    ``turn`` counts the rounds over the source's blocks.
    """
    size, target = F.col("source_size"), F.col("target")
    rounds = F.floor(target / size).cast("long")
    part = F.round((target - rounds * size) / BLOCK_WORDS).cast("long")
    counted = (targets.where("source_size > 0").withColumn("blocks", F.ceil(size / BLOCK_WORDS).cast("long"))
               .withColumn("takes", rounds * F.col("blocks") + F.least(part, F.col("blocks"))))
    counted = counted.withColumn("shards", F.ceil(F.sum("takes").over(Window.partitionBy()) / SHARD_SLOTS).cast("long"))
    # A large source's slots are made by many tasks.
    chunks = (counted.where("takes > 0")
              .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("takes") - 1) / SLOTS_PER_ROW))))
              # A fixed number of partitions: these few rows would otherwise be put together again before they grow.
              .repartition(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "rank", "chunk"))
    first = F.col("chunk") * SLOTS_PER_ROW
    return (chunks.withColumn("slot", F.explode(F.sequence(first, F.least(first + SLOTS_PER_ROW, F.col("takes")) - 1)))
            .select("rank",
                    permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("rank"),
                             F.floor(F.col("slot") / F.col("blocks"))).alias("block"),
                    F.floor(F.col("slot") / F.col("blocks")).alias("turn"),
                    F.pmod(F.xxhash64("rank", "slot", F.lit(seed)), F.col("shards")).alias("shard"),
                    F.xxhash64("slot", "rank", F.lit(seed + 1)).alias("place")))


def _takes(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """(row, begin, length, takes) for each part of a document that lies in one taken block.

    ``takes`` holds the (turn, shard, place) of every slot that takes the block.
    """
    # Stored, so that the join is planned by the real size of this table, not by that of the few sources it grows from.
    taken = stored(slots(targets, seed).groupBy("rank", "block").agg(
        F.sort_array(F.collect_list(F.struct("turn", "shard", "place"))).alias("takes")), "mixing-takes")
    end = F.col("start") + F.col("size")
    parts = (sizes.where("size > 0").join(targets.select(F.col("source").alias("of"), "rank"), F.col("source").eqNullSafe(F.col("of")))
             .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS)))))
    begin = F.greatest(F.col("start"), F.col("block") * BLOCK_WORDS)
    return (parts.join(taken, ["rank", "block"])
            .select("row", (begin - F.col("start")).alias("begin"),
                    (F.least(end, (F.col("block") + 1) * BLOCK_WORDS) - begin).alias("length"), "takes"))


def _measured(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       F.coalesce(F.size(words_of(F.col(text_col))), F.lit(0)).cast("long").alias("size"))


def mixture_report(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   seed: int = 0) -> DataFrame:
    """Per document its size in words, its source's size and target, and how many of its words the mix takes.

    Repeats count, so ``taken`` reaches up to twice the size.  Null and empty
    texts have size 0 and a null source is a source of its own.  Repeated rows
    each count.
    """
    rows = stored(_measured(docs, id_col, text_col, source_col).withColumn("row", F.monotonically_increasing_id()), "mixing-words")
    sizes = stored(_sizes(rows), "mixing-sizes")
    targets = stored(source_targets(sizes), "mixing-targets")
    taken = _takes(sizes, targets, seed).groupBy("row").agg(F.sum(F.col("length") * F.size("takes")).alias("taken"))
    return (sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).join(taken, "row", "left")
            .select(F.col("id").alias(id_col), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    seed: int = 0) -> DataFrame:
    """The mix as documents with the columns of ``docs``: a row holds the parts that one round over a document takes.

    A document all of whose blocks are taken twice gives two equal rows; one
    that is taken in part gives a row with the words of the taken blocks.  Rows
    are in order of their shard and their place in it, and no partition holds
    only a part of a shard, so the sources are mixed in every stretch of rows.
    """
    kept = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "mixing-documents")
    measured = kept.select("row", F.col("doc")[id_col].alias("id"), F.col("doc")[source_col].alias("source"),
                           F.coalesce(F.size(words_of(F.col("doc")[text_col])), F.lit(0)).cast("long").alias("size"))
    sizes = stored(_sizes(measured), "mixing-sizes")
    targets = stored(source_targets(sizes), "mixing-targets")
    parts = (_takes(sizes, targets, seed).select("row", "begin", "length", F.explode("takes").alias("slot"))
             .groupBy("row", "slot.turn")
             .agg(F.sort_array(F.collect_list(F.struct("begin", "length"))).alias("parts"), F.sum("length").alias("taken"),
                  F.min_by("slot", "begin").alias("slot"))
             .select("row", "parts", "taken", "slot.shard", "slot.place"))
    text = F.col("doc")[text_col]
    pieces = F.regexp_extract_all(text, F.lit(f"[^{SPACES}]+[{SPACES}]*"), F.lit(0))
    some = let(pieces, lambda words: F.array_join(F.transform("parts", lambda p: F.array_join(
        F.slice(words, (p["begin"] + 1).cast("int"), p["length"].cast("int")), "")), ""))
    return (kept.join(parts, "row").join(sizes.select("row", "size"), "row")
            .select(F.col("doc").withField(text_col, F.when(F.col("taken") == F.col("size"), text).otherwise(some)).alias("doc"), "shard", "place")
            .repartitionByRange("shard").sortWithinPartitions("shard", "place").select("doc.*"))
