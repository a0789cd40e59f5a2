"""Setting aside rows without a match before a join of large tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The marks of all keys take 16 MB at most, however many keys there are.
MARKS = 1 << 27


def possible_match(rows: DataFrame, columns: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """``rows`` that may have a match, and those that certainly have none.

    ``columns`` maps columns of ``rows`` to tables whose only column holds the
    keys to be found; one possible match is enough.  Every key sets the mark
    of its hash.  Only rows that meet a mark need to be shuffled for the exact
    join; a few of them have no match.  Texts must compare exactly.
    """
    marked, found = rows, F.lit(False)
    for n, (name, keys) in enumerate(columns.items()):
        marks, bucket = f"_marks{n}", f"_bucket{n}"
        place = _place(keys[keys.columns[0]])
        table = keys.groupBy(F.bitmap_bucket_number(place).alias(bucket)).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias(marks))
        own = _place(F.col(name))
        marked = marked.join(F.broadcast(table), F.bitmap_bucket_number(own) == F.col(bucket), "left")
        bit = F.bitmap_bit_position(own)
        byte = F.conv(F.hex(F.substring(marks, (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        found = found | (F.coalesce(F.getbit(byte, (bit % 8).cast("int")), F.lit(0)) == 1)
    return marked.where(found).select(rows.columns), marked.where(~found).select(rows.columns)


def _place(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(MARKS)) + 1
