"""Cutting a corpus into shards that fit a byte limit, by extendible hashing.

A document's shard is a prefix of its hash.  The directory starts with one
bucket for everything, and only buckets above the limit split on another bit,
so shards stay near the limit whatever the documents' sizes.  A document's
shard never depends on where the document is stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.session import stored

LIMIT_BYTES = 4 << 20
HASH_BITS = 63
# Bits by which the directory can grow in one pass over the documents still unplaced.
PASS_BITS = 12


def _prefix(code: Column, length: int) -> Column:
    """The first ``length`` of the hash's 63 bits, as a number."""
    return F.shiftright(code, HASH_BITS - length)


def shards(docs: DataFrame, limit: int = LIMIT_BYTES, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, shard, n_bytes, shard_bytes, shard_documents) for every row of ``docs``.

    ``shard`` is the bucket's hash prefix in binary digits, '' if everything
    fits one shard.  A shard exceeds ``limit`` bytes of text only if it holds
    one document that does.  Null texts have no bytes.  Rows with equal ids
    share the first 32 bits; after these, they are told apart by their place
    in the input, so repeated rows can't overfill a shard either.
    """
    own = F.shiftright(F.xxhash64(id_col), 1).bitwiseAND((1 << HASH_BITS) - 1)
    place = F.xxhash64(F.monotonically_increasing_id())
    code = own.bitwiseAND(((1 << 32) - 1) << (HASH_BITS - 32)).bitwiseOR(place.bitwiseAND((1 << (HASH_BITS - 32)) - 1))
    left = stored(docs.select(F.col(id_col).alias("id"), code.alias("code"),
                              F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes")), "shard-sizes")
    size, count = left.agg(F.coalesce(F.sum("n_bytes"), F.lit(0)), F.count("*")).first()
    placed = []
    if size <= limit or count <= 1:
        placed.append(left.select("id", F.lit("").alias("shard"), "n_bytes", F.lit(size).cast("long").alias("shard_bytes"),
                                  F.lit(count).cast("long").alias("shard_documents")))
        left = None
    depth = 0
    while left is not None:
        first, depth = depth + 1, min(depth + PASS_BITS, HASH_BITS)
        fine = left.groupBy(_prefix(F.col("code"), depth).alias("fine")).agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("documents"))
        # Every bucket on the way from the last directory to the fine prefixes, with what it would hold.
        bucket = Window.partitionBy("bits", "bucket")
        ways = (fine.withColumn("bits", F.explode(F.sequence(F.lit(first), F.lit(depth))))
                .withColumn("bucket", F.expr(f"shiftright(fine, {depth} - bits)"))
                .withColumn("shard_bytes", F.sum("bytes").over(bucket)).withColumn("shard_documents", F.sum("documents").over(bucket)))
        fits = (F.col("shard_bytes") <= limit) | (F.col("shard_documents") == 1) | F.lit(depth == HASH_BITS) & (F.col("bits") == depth)
        directory = (ways.where(fits).groupBy("fine")
                     .agg(F.min(F.struct("bits", "bucket", "shard_bytes", "shard_documents")).alias("found")).select("fine", "found.*"))
        found = stored(left.withColumn("fine", _prefix(F.col("code"), depth)).join(directory, "fine", "left").drop("fine"), "shard-places")
        placed.append(found.where("bits IS NOT NULL").select(
            "id", F.lpad(F.bin("bucket"), F.col("bits"), F.lit("0")).alias("shard"), "n_bytes", "shard_bytes", "shard_documents"))
        left = found.where("bits IS NULL").select("id", "code", "n_bytes")
        if left.isEmpty():
            left = None
    return reduce(DataFrame.unionByName, placed).withColumnRenamed("id", id_col)
