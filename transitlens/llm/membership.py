"""Telling rows that may be in a list of ids from those that are not, without moving any.

A join on ids sends whole rows, texts included, over the network once the list
is too long for every task.  A bitmap of hashed ids takes two bytes an id.  It
passes every listed row and about one in sixteen of the others, so only the few
rows that pass are left for an exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm.naming import free_name

BITS = 16        # for each id


def split_by_ids(rows: DataFrame, column: str, ids: DataFrame, most_bytes: int = 64 << 20) -> tuple[DataFrame, DataFrame]:
    """Rows of ``rows`` whose integer ``column`` may be among that of ``ids``, and rows where it is not.

    Every row is in one of both; a null is in no list.  ``ids`` is read twice.  A list with
    more ids than the largest bitmap has room for lets more rows pass, but loses none.
    """
    bucket, bits = free_name(rows, "bucket"), free_name(rows, "bits")
    size = min(max(BITS * ids.count(), 1), 8 * most_bytes)

    def place(name: str) -> Column:
        number = F.pmod(F.xxhash64(F.col(name).cast("long")), F.lit(size)) + 1
        return F.when(F.col(name).isNotNull(), number)

    listed = ids.where(F.col(column).isNotNull()).select(place(column).alias("place"))
    bitmaps = F.broadcast(listed.groupBy(F.bitmap_bucket_number("place").alias(bucket))
                          .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias(bits)))
    at = F.bitmap_bit_position(place(column))
    byte = F.conv(F.hex(F.substring(bits, F.floor(at / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    hit = (F.bitmap_bucket_number(place(column)) == F.col(bucket)) & (F.getbit(byte, (at % 8).cast("int")) == 1)
    return rows.join(bitmaps, hit, "left_semi"), rows.join(bitmaps, hit, "left_anti")
