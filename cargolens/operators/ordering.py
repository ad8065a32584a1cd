"""Order-dependent operators that stay distributed.

A window with no partition, or one partitioned by a handful of markets,
runs in one or a few tasks whatever the cluster size.  These forms get the
same answers from aggregates, small prefix sums and joins instead:

* ``number_by_sequence`` numbers rows by an integer sequence, and ``number_listed`` those of them that a list has.
* ``number_rows`` numbers rows in any order through a range-partitioned sort.
* ``rank_desc`` / ``dense_rank_desc`` rank by value-count tables whose size is
  bounded by the number of distinct values, not the number of rows.
* ``prefix_sums`` sums up earlier rows over range partitions, however large a group is.
* ``number_runs`` numbers runs of equal rows in an ordered group, however large it is.
* ``running_sum`` adds earlier-bucket totals to a running sum inside small buckets.
* ``quartile_tiers`` turns a global row number into ``ntile``-style tiers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.sinks.files import stored

_BLOCK_BITS = 15  # what a bitmap of Spark's holds
_PIECE_BITS = 9  # what the piece of a bitmap holds that a row is looked up in
_PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _prefix_before(counts: DataFrame, order: Column, value: str, name: str) -> DataFrame:
    """Sum of ``value`` over earlier rows of a table with one row per bucket or partition."""
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn(name, F.coalesce(F.sum(value).over(w), F.lit(0)))


def prefix_sums(table: DataFrame, part_cols: Sequence[str], order: Sequence[Column], sums: dict[str, str]) -> DataFrame:
    """Add sums over all earlier rows of the group in ``order``; 0 for its first row.

    ``sums`` maps value columns to the columns added.  A sort by group and order lays
    the rows out over range partitions, each partition's total per group is summed up
    over the partitions before it, and a window inside each piece does the rest.  A
    group as large as the table is therefore spread over all partitions.
    """
    return _earlier_sums(lay_out(table, part_cols, order), part_cols, sums).select(*table.columns, *sums.values())


def lay_out(table: DataFrame, part_cols: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The rows sorted over range partitions and written; ``__mono`` is their order, ``__piece`` their partition."""
    laid_out = table.orderBy(*part_cols, *order).withColumn("__mono", F.monotonically_increasing_id())
    return stored(laid_out, "ordered").withColumn("__piece", F.shiftright("__mono", _PART_BITS))


def _earlier_sums(laid_out: DataFrame, part_cols: Sequence[str], sums: dict[str, str]) -> DataFrame:
    """Add sums over all earlier rows of the group to rows that ``lay_out`` has sorted."""
    piece = [*part_cols, "__piece"]
    totals = laid_out.groupBy(*piece).agg(*(F.sum(value).alias(name) for value, name in sums.items()))
    pieces_before = Window.partitionBy(*part_cols).orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*piece, *(F.sum(name).over(pieces_before).alias(f"__before_{name}") for name in sums.values()))
    rows_before = Window.partitionBy(*piece).orderBy("__mono").rowsBetween(Window.unboundedPreceding, -1)
    within = laid_out.select("*", *(F.sum(value).over(rows_before).alias(f"__within_{value}") for value in sums))
    joined = _join_back(within, totals, piece)
    added = [(F.coalesce(f"__before_{name}", F.lit(0)) + F.coalesce(f"__within_{value}", F.lit(0))).alias(name)
             for value, name in sums.items()]
    return joined.select(*laid_out.columns, *added)


def number_runs(table: DataFrame, part_cols: Sequence[str], order: Sequence[Column], same: Sequence[str], name: str) -> DataFrame:
    """Number the runs of neighbouring rows that agree in ``same``, from 1 in each group.

    A row starts a run if it differs from the row before it (nulls are equal).  For the
    first row of a partition that is the group's last row in an earlier one, taken from a
    table with one row per group and partition, so a group as large as the table is spread
    over all partitions.
    """
    laid_out, value = lay_out(table, part_cols, order), F.struct(*same)
    piece = [*part_cols, "__piece"]
    ends = laid_out.groupBy(*piece).agg(F.max_by(value, "__mono").alias("__end"))
    pieces = Window.partitionBy(*part_cols).orderBy("__piece")
    joined = _join_back(laid_out, ends.select(*piece, F.lag("__end").over(pieces).alias("__end")), piece)
    before = F.coalesce(F.lag(value).over(Window.partitionBy(*piece).orderBy("__mono")), F.col("__end"))
    starts = joined.withColumn("__starts", F.when(before.isNull() | (before != value), 1).otherwise(0)).drop("__end")
    numbered = _earlier_sums(stored(starts, "runs"), part_cols, {"__starts": "__earlier"})
    return numbered.select(*table.columns, (F.col("__earlier") + F.col("__starts")).alias(name))


def number_by_sequence(df: DataFrame, seq_col: str, name: str) -> DataFrame:
    """1-based row number in ``seq_col`` order, for a unique integer sequence that is the same each time ``df`` is read."""
    return number_listed(df, df, seq_col, name)


def number_listed(df: DataFrame, listed: DataFrame, seq_col: str, name: str) -> DataFrame:
    """The rows of ``df`` whose ``seq_col`` is also in ``listed``, with their 1-based number in its order.

    Only the sequence values are shuffled, not the rows: they become one bitmap for each
    block of ``2**15`` consecutive values.  These are cut into short pieces, each with the
    count of values before it, so that a row meets 64 bytes and not a whole bitmap.  A row's
    number is that count plus the bits up to its own.  That takes little more than one bit per
    row, so the rows usually stay where they are and the pieces are broadcast to them.
    """
    mask = F.lit((1 << _BLOCK_BITS) - 1)
    values = listed.select(F.shiftright(seq_col, _BLOCK_BITS).alias("__block"), F.col(seq_col).bitwiseAND(mask).alias("__bit"))
    bitmaps = values.repartition("__block").groupBy("__block").agg(F.bitmap_construct_agg("__bit").alias("__bits"))
    pieces = stored(_bitmap_pieces(stored(bitmaps, "sequence-bitmaps")), "sequence-pieces")
    place = F.col(seq_col).bitwiseAND(F.lit((1 << _PIECE_BITS) - 1))
    located = df.withColumns({
        "__slice": F.shiftright(seq_col, _PIECE_BITS),
        "__byte": F.shiftright(place, 3).cast("int"),
        "__bit": place.bitwiseAND(F.lit(7)).cast("int"),
    })
    byte = F.conv(F.hex(F.substring("__bits", F.col("__byte") + 1, F.lit(1))), 16, 10).cast("int")
    # The lowest bit of a byte is its first value.
    up_to = byte.bitwiseAND(F.call_function("shiftleft", F.lit(2), F.col("__bit")) - 1)
    before = F.bitmap_count(F.substring("__bits", F.lit(1), F.col("__byte")))
    return (
        located.join(pieces, "__slice")
        .where(F.call_function("getbit", byte, F.col("__bit")) == 1)
        .withColumn(name, F.col("__offset") + before + F.bit_count(up_to))
        .drop("__slice", "__byte", "__bit", "__bits", "__offset")
    )


def _bitmap_pieces(bitmaps: DataFrame) -> DataFrame:
    """The bitmaps cut into pieces of ``2**_PIECE_BITS`` values, empty ones left out, with the count of all values before each."""
    counts = bitmaps.select("__block", F.bitmap_count("__bits").alias("__n"))
    offsets = _prefix_before(counts, F.col("__block"), "__n", "__offset").select("__block", "__offset")
    each, width = 1 << (_BLOCK_BITS - _PIECE_BITS), 1 << (_PIECE_BITS - 3)
    cut = bitmaps.join(offsets, "__block").withColumn("__i", F.explode(F.sequence(F.lit(0), F.lit(each - 1))))
    start = F.col("__i") * width
    return cut.select(
        (F.col("__block") * each + F.col("__i")).alias("__slice"),
        F.substring("__bits", start + 1, F.lit(width)).alias("__bits"),
        (F.col("__offset") + F.bitmap_count(F.substring("__bits", F.lit(1), start))).alias("__offset"),
    ).where(F.bitmap_count("__bits") > 0)


def number_rows(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """1-based global row number in ``order`` without a single-task window.

    Spark's range-partitioned sort lays the rows out across ordered
    partitions; ``monotonically_increasing_id`` then gives each row its
    partition and its position inside it.  Partition sizes are counted,
    prefix-summed and broadcast (one row per partition).  The sorted rows are
    checkpointed to the shared folder first, so both uses see one layout and
    a lost executor cannot renumber them.  ``order`` should make rows unique.
    """
    tagged = (
        df.orderBy(*order)
        .withColumn("__mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("__mono"), _PART_BITS)
    local = F.col("__mono").bitwiseAND(F.lit((1 << _PART_BITS) - 1))
    counts = tagged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = _prefix_before(counts, F.col("__part"), "__n", "__offset").select("__part", "__offset")
    return (
        tagged.withColumn("__part", part)
        .join(F.broadcast(offsets), "__part")
        .withColumn(name, F.col("__offset") + local + F.lit(1))
        .drop("__mono", "__part", "__offset")
    )


def _join_back(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join a key-bounded table back onto the rows, null-safely on ``keys``.

    The table is written once first, so Spark broadcasts it only if its real size allows.
    """
    table = stored(table, "joined-back")
    renamed = table.select(*[F.col(k).alias(f"__j_{k}") for k in keys], *[c for c in table.columns if c not in keys])
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(renamed[f"__j_{k}"])
        cond = c if cond is None else cond & c
    return df.join(renamed, cond, "inner").drop(*[f"__j_{k}" for k in keys])


def rank_desc(
    df: DataFrame, part_cols: Sequence[str], value_col: str, name: str, population: DataFrame | None = None
) -> DataFrame:
    """``rank()`` by ``value_col`` descending (nulls last) within ``part_cols``.

    The rank of a value is 1 plus the number of rows with a greater value in
    the group, read off a table of (group, value, count).  With
    ``population`` given, ranks are taken among its rows and attached to ``df``.
    """
    source = df if population is None else population
    counts = source.groupBy(*part_cols, value_col).agg(F.count(F.lit(1)).alias("__n"))
    order = [F.col(value_col).desc_nulls_last()]
    ranks = prefix_sums(counts, part_cols, order, {"__n": "__before"})
    ranks = ranks.select(*part_cols, value_col, (F.col("__before") + F.lit(1)).alias(name))
    return _join_back(df, ranks, [*part_cols, value_col])


def dense_rank_desc(df: DataFrame, value_col: str, name: str, population: DataFrame | None = None) -> DataFrame:
    """``dense_rank()`` over all rows by ``value_col`` descending, nulls last.

    The distinct values are numbered in order and joined back; with
    ``population`` given, values are ranked among its rows.
    """
    values = (df if population is None else population).select(value_col).distinct()
    numbered = number_rows(values, [F.col(value_col).desc_nulls_last()], "__dense")
    numbered = numbered.select(value_col, F.col("__dense").alias(name))
    return _join_back(df, numbered, [value_col])


def running_sum(
    df: DataFrame,
    part_cols: Sequence[str],
    order_cols: Sequence[str],
    id_col: str,
    value_col: str,
    name: str,
    bucket_bits: int = 16,
) -> DataFrame:
    """Running sum of ``value_col`` within ``part_cols``, rows ordered by
    ``order_cols`` (ascending, nulls first) and then ``id_col``.

    Rows are grouped into buckets of (group, order values, ``id_col`` range).
    Bucket totals are prefix-summed per group over the bucket table, joined
    back, and a window inside each bucket finishes the sum.  Nulls are skipped;
    the sum stays null until the first non-null value.
    """
    bucket_keys = [*part_cols, *order_cols, "__bucket"]
    tagged = df.withColumn("__bucket", F.shiftright(F.col(id_col), bucket_bits))
    totals = tagged.groupBy(*bucket_keys).agg(
        F.sum(value_col).alias("__bsum"), F.count(value_col).alias("__bcnt")
    )
    order = [*[F.col(c).asc_nulls_first() for c in order_cols], F.col("__bucket")]
    offsets = prefix_sums(totals, part_cols, order, {"__bsum": "__off", "__bcnt": "__offcnt"})
    offsets = offsets.select(*bucket_keys, "__off", "__offcnt")
    within = Window.partitionBy(*bucket_keys).orderBy(id_col).rowsBetween(Window.unboundedPreceding, 0)
    joined = _join_back(tagged, offsets, bucket_keys)
    local_sum = F.sum(value_col).over(within)
    local_cnt = F.count(value_col).over(within)
    return (
        joined.withColumn(
            name,
            F.when(
                F.col("__offcnt") + local_cnt > 0,
                F.coalesce(F.col("__off"), F.lit(0)) + F.coalesce(local_sum, F.lit(0)),
            ),
        )
        .drop("__bucket", "__off", "__offcnt")
    )


def quartile_tiers(df: DataFrame, row_number_col: str, name: str, tiers: int = 4) -> DataFrame:
    """``ntile(tiers)`` from a global 1-based row number: equal-count tiers,
    the earlier tiers taking one extra row each until the remainder is used."""
    total = df.agg(F.count(F.lit(1))).scalar()
    r = F.col(row_number_col)
    q = F.floor(total / tiers)
    m = total - q * tiers
    big = m * (q + 1)
    tier = F.when(r <= big, F.floor((r - 1) / (q + 1)) + 1).otherwise(m + F.floor((r - 1 - big) / q) + 1)
    return df.withColumn(name, tier.cast("int"))
