"""Join helpers that minimize shuffling and handle skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.sql import alias_columns, quoted
from tickertone.llm.lineage import settled
from tickertone.operators.skew import BROADCAST_ROWS, SLICE, with_salt

# Bits per id in the bitmap filter, which is stored as 4 KB Spark bitmaps and capped at 128 MB.
BITMAP_BITS_PER_ID = 64
_BITMAP_BITS = 32_768
_MAX_BITMAPS = 32_768


def _split_by_bitmap_filter(
    docs: DataFrame, ids: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split `docs`, without shuffling it, into possible matches and definite misses for `ids`."""
    num_bitmaps = min(count * BITMAP_BITS_PER_ID // _BITMAP_BITS + 1, _MAX_BITMAPS)

    def get_bit_position(df: DataFrame) -> tuple[Column, Column]:
        id_hash = F.xxhash64(df["doc_id"].cast("long"))
        return F.shiftrightunsigned(id_hash, 32) % num_bitmaps, F.pmod(
            id_hash, F.lit(_BITMAP_BITS)
        )

    bitmap_idx, bit = get_bit_position(ids)
    bitmap_filter = settled(
        ids.groupBy(bitmap_idx.alias("number")).agg(
            F.bitmap_construct_agg(bit).alias("bitmap")
        )
    )
    bitmap_idx, bit = get_bit_position(docs)
    byte = F.substr(
        bitmap_filter["bitmap"], F.shiftright(bit, 3).cast("int") + 1, F.lit(1)
    )
    is_set = (
        F.bit_get(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
    )
    condition = (bitmap_filter["number"] == bitmap_idx) & is_set
    bitmap_filter = F.broadcast(bitmap_filter)
    return docs.join(bitmap_filter, condition, "left_semi"), docs.join(
        bitmap_filter, condition, "left_anti"
    )


def semi_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is in the materialized table `ids`.

    A small `ids` table is broadcast. For a large one, a size-bounded bitmap filter is broadcast
    instead, and only the rows that pass it are shuffled for the exact join.
    """
    if (count := ids.count()) <= BROADCAST_ROWS:
        return _join_on_doc_id(docs, F.broadcast(ids), "left_semi")
    candidates, _ = _split_by_bitmap_filter(docs, ids, count)
    return _join_on_doc_id(candidates, ids.hint("merge"), "left_semi")


def anti_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows that `semi_join_ids` excludes, including null ids, at the same cost."""
    if (count := ids.count()) <= BROADCAST_ROWS:
        return _join_on_doc_id(docs, F.broadcast(ids), "left_anti")
    candidates, unmatched = _split_by_bitmap_filter(docs, ids, count)
    return unmatched.union(_join_on_doc_id(candidates, ids.hint("merge"), "left_anti"))


def _join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return docs.join(ids, "doc_id", how).select(*map(quoted, docs.columns))


def join_group_aggregates(
    rows: DataFrame,
    key: str,
    *,
    spread_by: str,
    having: str = "true",
    how: str = "inner",
    **aggregates: str,
) -> DataFrame:
    """Join each row to the `aggregates` of its `key`, for the keys that satisfy `having`.

    Rows are salted by `spread_by`, so a hot key is not collected into one partition. Each key's
    aggregates are combined map-side and replicated to every salt value that the key uses.
    """
    salted = with_salt(rows, spread_by)
    aggregated = (
        salted.groupBy(key)
        .agg(*alias_columns(**aggregates), F.collect_set(SLICE).alias(SLICE))
        .filter(having)
        .withColumn(SLICE, F.explode(SLICE))
    )
    return salted.join(aggregated.hint("merge"), [key, SLICE], how).drop(SLICE)
