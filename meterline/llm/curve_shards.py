"""Shards of equal row counts along a Hilbert curve, for pruning files by several columns at once.

Each column is quantised into levels that hold about equally many rows. The levels of a
row name a cell of a grid, and cells are numbered along a Hilbert curve, on which neighbours
are also neighbours in the grid. Rows sorted by that number are cut into runs, so every run
covers a small range of every column, and a reader can skip most files whichever of the
columns it filters by.

Only DataFrame functions are used. A cell that holds a large share of all rows is spread
over tasks, as rows are sorted by ``id_column`` within a cell.

Nulls take the lowest level. Texts are ordered by their bytes; those that agree in the first
six bytes after what all of the column's texts begin with share a level. Repeated rows and
ids are rows of their own. An empty table gives no rows. Further columns are kept; existing
columns named ``shard``, ``slot`` or ``cell`` are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.tables import stored

# Each column has two to the power of this many levels.
LEVEL_BITS = 5
_TEXT_BYTES = 6
# monotonically_increasing_id() counts the rows of a partition in the lower bits.
_ROW_BITS = 33


def hilbert_steps(dimensions: int) -> list[int]:
    """The curve's next step for each orientation and corner, as ``orientation * corners + rank``.

    An orientation is the corner where the curve enters a cube and the axis along which it
    leaves. Within a cube the corners follow a Gray code, which changes one axis at a time.
    The list is indexed by ``orientation * corners + corner``.
    """
    corners = 1 << dimensions

    def turned(value: int, by: int) -> int:
        by %= dimensions
        return ((value << by) | (value >> (dimensions - by))) & (corners - 1)

    def gray(rank: int) -> int:
        return rank ^ (rank >> 1)

    def changed_axis(rank: int) -> int:
        return (gray(rank) ^ gray(rank + 1)).bit_length() - 1

    rank_of = {gray(rank): rank for rank in range(corners)}
    steps = []
    for enters in range(corners):
        for axis in range(dimensions):
            for corner in range(corners):
                rank = rank_of[turned(corner ^ enters, -(axis + 1))]
                inner_enters = gray((rank - 1) // 2 * 2) if rank else 0
                inner_axis = changed_axis((rank - 1) | 1) if rank else 0
                orientation = (enters ^ turned(inner_enters, axis + 1)) * dimensions + (axis + inner_axis + 1) % dimensions
                steps.append(orientation * corners + rank)
    return steps


def hilbert_index(levels: list[Column], bits: int = LEVEL_BITS) -> Column:
    """The place along the curve of the cell with these levels (each from 0 to ``2**bits - 1``)."""
    n = len(levels)
    steps = F.array(*map(F.lit, hilbert_steps(n)))
    digits = [sum((F.getbit(level, F.lit(bit)).cast("int") * (1 << k) for k, level in enumerate(levels)), F.lit(0)) for bit in reversed(range(bits))]

    def walked(state: Column, digit: Column) -> Column:
        step = F.get(steps, F.shiftright(state["step"], n) * (1 << n) + digit)
        return F.struct(step.alias("step"), (state["place"] * (1 << n) + step % (1 << n)).alias("place"))

    start = F.struct(F.lit(0).alias("step"), F.lit(0).cast("long").alias("place"))
    return F.aggregate(F.array(*digits), start, walked, lambda state: state["place"])


def _numbers(docs: DataFrame, columns: list[str]) -> dict[str, Column]:
    """Each column, of numbers or text, as a number in the column's own order."""
    texts = [c for c in columns if docs.schema[c].dataType.typeName() == "string"]
    numbers = {c: F.col(c).cast("double") for c in columns if c not in texts}
    if texts:
        ends = docs.agg(*(f(c).alias(f"{name}_{c}") for c in texts for name, f in (("low", F.min), ("high", F.max)))).first()
        for c in texts:
            # What the first and the last text begin with, all texts between them do.
            low, high = ((ends[f"{name}_{c}"] or "").encode() for name in ("low", "high"))
            shared = next((k for k, (x, y) in enumerate(zip(low, high, strict=False)) if x != y), min(len(low), len(high)))
            part = F.substring(F.col(c).cast("binary"), shared + 1, _TEXT_BYTES)
            numbers[c] = F.conv(F.rpad(F.hex(part), 2 * _TEXT_BYTES, "0"), 16, 10).cast("double")
    return numbers


def quantised(docs: DataFrame, columns: list[str], bits: int = LEVEL_BITS) -> list[Column]:
    """Each column's level: how many of the column's ``2**bits - 1`` quantiles lie below the value."""
    numbers = _numbers(docs, columns)
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    cuts = docs.agg(*(F.percentile_approx(number, shares).alias(c) for c, number in numbers.items())).first()

    def level(number: Column, cuts: list[float] | None) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < number)) if cuts else F.lit(0)

    return [level(number, cuts[c]) for c, number in numbers.items()]


def curve_shards(docs: DataFrame, columns: list[str], shards: int, folder: str, id_column: str = "doc_id", bits: int = LEVEL_BITS) -> DataFrame:
    """``docs`` with ``cell`` (its place on the curve), ``shard`` and ``slot`` (the place in the shard, from 0).

    The numbers of rows of two shards differ by one at most. Rows go through one shuffle and
    are written once below ``folder``; leave out wide columns that the result does not need.
    """
    docs = docs.drop("cell", "shard", "slot")
    cells = docs.withColumn("cell", hilbert_index(quantised(docs, columns, bits), bits))
    order = ["cell", id_column]
    placed = stored(cells.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), folder)
    # One row for each partition of the sort.
    parts = placed.groupBy(F.shiftright("_at", _ROW_BITS).alias("_part")).agg(F.count("*").alias("_n")).select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"), F.sum("_n").over(Window.partitionBy()).alias("_total"))
    rank = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    ranked = placed.join(F.broadcast(parts), F.shiftright("_at", _ROW_BITS) == F.col("_part")).withColumn("_rank", rank)
    # Shard s holds the ranks from ceil(s * total / shards) on.
    ranked = ranked.withColumn("shard", F.expr(f"int(_rank * {shards} div _total)"))
    return ranked.withColumn("slot", F.expr(f"_rank - (shard * _total + {shards - 1}) div {shards}")).drop(
        "_at", "_part", "_before", "_total", "_rank")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`curve_shards` as one folder of files for each shard, rows in the order of the curve."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
