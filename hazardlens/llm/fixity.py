"""Fixity audits of web archives: find damaged records by comparing hash trees.

Every record has a place, the hash of its id and url, and lies in its archive in
the order of places.  So a range of places is a range of offsets, also where
damage has changed the length of a record and moved all that follow.  Ranges
are hashed over their records, ranges of ranges over these, and so on up to one
root for about each file.  Two replicas with equal roots are equal.  Where roots
differ, only the branches that differ are followed down to the records, so
little more than the roots of a sound replica is ever compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.session import stored

FILE_BYTES = 64 << 20
# A place has so many bits.  Each level of the tree tells 2**FAN_BITS ranges apart below every node.
PLACE_BITS, FAN_BITS, LEVELS = 63, 5, 2
# A range's digest adds up so many 32-bit parts of its records' digests.
PARTS = 4


def warc_record(url: Column, html: Column) -> Column:
    """A page as a WARC response record."""
    body = F.coalesce(html, F.lit(""))
    return F.concat(F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
                    F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))


def _place(id_: Column, url: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(id_, url), 1)


def archive_index(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Where each page's record lies when the pages are archived: (file, offset, length, digest, id, url).

    Pages lie in the order of their places, in files of 32 to 64 MiB on average.
    Only lengths and hashes are shuffled.  Null urls and pages count as empty.
    """
    record = warc_record(F.col(url_col), F.col(html_col))
    rows = stored(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.octet_length(record).cast("long").alias("length"),
                               F.sha2(record, 256).alias("digest")), "archive-records")
    bits = int((rows.agg(F.sum("length")).first()[0] or 0) // FILE_BYTES).bit_length()
    place = _place(F.col("id"), F.col("url"))
    before = Window.partitionBy("file").orderBy(place, "id", "url", "length", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("file", F.shiftright(place, PLACE_BITS - bits))
            .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
            .select("file", "offset", "length", "digest", "id", "url"))


def hash_tree(records: DataFrame, leaf_bits: int) -> list[DataFrame]:
    """Tables (node, digest) from the leaves, which cover ranges of places, up to the roots.

    A leaf adds up its records' digests, so that Spark can combine them before
    the shuffle however many records share a place.
    """
    mark = F.sha2(F.concat_ws(":", F.col("place").cast("string"), "digest"), 256)
    parts = [F.conv(F.substring("mark", 1 + 8 * i, 8), 16, 10).cast("long") for i in range(PARTS)]
    leaves = (records.select(F.shiftright("place", PLACE_BITS - leaf_bits).alias("node"), mark.alias("mark")).groupBy("node")
              .agg(F.sha2(F.concat_ws(":", F.count("*").cast("string"), *(F.sum(part).cast("string") for part in parts)), 256).alias("digest")))
    tree = [stored(leaves, "fixity-ranges")]
    for _ in range(LEVELS):
        below = F.sort_array(F.collect_list(F.struct("node", "digest")))
        text = F.array_join(F.transform(below, lambda c: F.concat_ws(":", c["node"].cast("string"), c["digest"])), ",")
        tree.append(tree[-1].groupBy(F.shiftright("node", FAN_BITS).alias("above")).agg(F.sha2(text, 256).alias("digest"))
                    .withColumnRenamed("above", "node"))
    return tree


def _unmatched(records: DataFrame, others: DataFrame) -> DataFrame:
    """Records that the other side lacks, numbered within their place."""
    order = Window.partitionBy("place").orderBy("digest", "file", "offset")
    return (records.join(others.select("place", "digest", "copy"), ["place", "digest", "copy"], "left_anti")
            .withColumn("turn", F.row_number().over(order)))


def damaged_records(original: DataFrame, replica: DataFrame) -> DataFrame:
    """One row for each record in which two replicas differ, with where it lies and its digest on both sides.

    Both are indexes as ``archive_index`` makes them.  Columns: id, url, file,
    offset, original_digest, then replica_file, replica_offset, replica_digest.
    A record that one side lacks has nulls there.  Records are told apart by id
    and url, nulls included; of several that share both, those that differ are
    paired in the order of their digests, and each lost copy is a row.
    """
    sides = [side.withColumn("place", _place(F.col("id"), F.col("url"))).withColumn("digest", F.coalesce("digest", F.lit("")))
             for side in (original, replica)]
    files = max(side.agg(F.max("file")).first()[0] or 0 for side in sides)
    leaf_bits = int(files).bit_length() + LEVELS * FAN_BITS
    trees = [hash_tree(side, leaf_bits) for side in sides]
    suspects = None
    for left, right in zip(*map(reversed, trees)):
        if suspects is not None:
            left, right = (side.withColumn("above", F.shiftright("node", FAN_BITS)).join(suspects, "above", "left_semi").drop("above")
                           for side in (left, right))
        suspects = (left.join(right.withColumnRenamed("digest", "other"), "node", "full").where("NOT digest <=> other")
                    .select(F.col("node").alias("above")))
    suspects = stored(suspects, "fixity-suspects")
    leaf = F.shiftright("place", PLACE_BITS - leaf_bits)
    copy = F.row_number().over(Window.partitionBy("place", "digest").orderBy("file", "offset"))
    left, right = (side.withColumn("above", leaf).join(suspects, "above", "left_semi").withColumn("copy", copy) for side in sides)
    lost, found = _unmatched(left, right).alias("o"), _unmatched(right, left).alias("r")
    return (lost.join(found, ["place", "turn"], "full")
            .select(F.coalesce("o.id", "r.id").alias("id"), F.coalesce("o.url", "r.url").alias("url"), "o.file", "o.offset",
                    F.col("o.digest").alias("original_digest"), F.col("r.file").alias("replica_file"),
                    F.col("r.offset").alias("replica_offset"), F.col("r.digest").alias("replica_digest")))
