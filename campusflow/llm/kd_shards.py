"""Shards of nearly equal size by recursive splits at weighted medians.

All rows start in one node of a k-d tree. Each node is cut in two along the metadata
column in which it is widest, relative to the whole table, at the weighted median of its
rows, until every leaf holds about the target size. A weighted median is found by narrowing
an interval with histograms, so each step is one map-side aggregation over a narrow table,
and the driver sees at most BINS rows for each node. Ties are cut by row number: no key
value, source or group of copies can make a leaf too large.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.llm.stored import stored

BINS = 512


@dataclass
class _Search:
    """A node's search for its cut: the interval that holds it, and the weight below."""

    axis: int
    target: float
    low: int
    high: int
    below: int = 0


def ordinal(column: Column, data_type: str) -> Column:
    """A whole number that sorts like the column: text by its first six bytes, null first.

    Fractions are spread by their logarithm, so that small ones stay apart; NaN sorts last.
    """
    if data_type == "string":
        column = F.conv(F.rpad(F.hex(F.substring(F.encode(column, "UTF-8"), 1, 6)), 12, "0"), 16, 10)
    elif data_type == "date":
        column = F.unix_date(column)
    elif data_type in ("float", "double") or data_type.startswith("decimal"):
        size = F.least(F.log1p(F.abs(column.cast("double"))), F.lit(710.0))
        column = F.nanvl(F.signum(column.cast("double")) * size, F.lit(711.0)) * 2.0**40
    return F.coalesce(column.cast("long"), F.lit(-1).cast("long"))


def _of_node(values: list, node: Column) -> Column:
    return F.get(F.lit(values), node)


def _cuts(rows: DataFrame, value: Column, searches: dict[int, _Search]) -> None:
    """Narrow every search until its interval holds one value."""
    count = max(searches) + 1
    while waiting := {k: s for k, s in searches.items() if s.low < s.high}:
        low, high = [0] * count, [-1] * count
        for k, s in waiting.items():
            low[k], high[k] = s.low, s.high
        start, end = _of_node(low, F.col("node")), _of_node(high, F.col("node"))
        share = (value - start).cast("double") / (end - start + 1)
        found = rows.where(value.between(start, end)) \
            .groupBy("node", F.least(F.floor(share * BINS), F.lit(BINS - 1)).alias("bin")) \
            .agg(F.sum("weight").alias("weight"), F.min(value).alias("low"), F.max(value).alias("high"))
        for row in sorted(found.collect(), key=lambda r: (r["node"], r["bin"])):
            s = waiting.get(row["node"])
            if s is None:
                continue
            s.low, s.high = row["low"], row["high"]
            if s.below + row["weight"] >= s.target:
                del waiting[row["node"]]
            else:
                s.below += row["weight"]


def _split(rows: DataFrame, axes: int, parts: list[int], widths: list[int]) -> tuple[Column, list[int]]:
    """Cut every node of more than one part; return the new node of a row and their parts."""
    ranges = [f(F.get("at", F.lit(i))).alias(f"{name}{i}")
              for i in range(axes) for name, f in (("low", F.min), ("high", F.max))]
    first: dict[int, _Search] = {}
    for row in rows.groupBy("node").agg(F.sum("weight").alias("weight"), *ranges).collect():
        if parts[row["node"]] > 1:
            wide = [(row[f"high{i}"] - row[f"low{i}"]) / max(1, widths[i]) for i in range(axes)]
            axis = wide.index(max(wide))
            half = row["weight"] * (parts[row["node"]] // 2) / parts[row["node"]]
            first[row["node"]] = _Search(axis, half, row[f"low{axis}"], row[f"high{axis}"])
    if not first:
        return F.col("node"), [1] * len(parts)
    axis = _of_node([first[k].axis if k in first else 0 for k in range(len(parts))], F.col("node"))
    value = F.get("at", axis)
    _cuts(rows, value, first)

    # Rows that share the median's value are cut by their number.
    at = [first[k].low if k in first else -2 for k in range(len(parts))]
    ties = rows.where(value == _of_node(at, F.col("node")))
    second = {row["node"]: _Search(0, first[row["node"]].target, row["low"], row["high"],
                                   first[row["node"]].below)
              for row in ties.groupBy("node").agg(F.min("row").alias("low"), F.max("row").alias("high")).collect()}
    _cuts(ties, F.col("row"), second)
    last = ties.where(F.col("row") == _of_node([second[k].low if k in second else -1
                                                for k in range(len(parts))], F.col("node")))
    ends = [-1] * len(parts)
    for row in last.select("node", "row", "weight").collect():
        s = second[row["node"]]  # the row at the median goes to the side that it unbalances less
        ends[row["node"]] = row["row"] - (s.below + row["weight"] / 2 > s.target)

    here, own = _of_node(at, F.col("node")), F.col("node")
    right = (value > here) | ((value == here) & (F.col("row") > _of_node(ends, own)))
    starts, after = [], []
    for k, n in enumerate(parts):
        starts.append(len(after))
        after += [n // 2, n - n // 2] if k in first else [n]
    cut = F.lit([k in first for k in range(len(parts))])
    return _of_node(starts, own) + (F.get(cut, own) & right).cast("int"), after


def kd_shards(rows: DataFrame, weight: str, dimensions: list[str], target: int | None = None,
              shards: int | None = None) -> DataFrame:
    """Add `shard` (from 0) and `slot` (from 0 without gaps in each shard) to the rows.

    Give either the target weight of a shard or the number of shards. `weight` is a column of
    positive whole numbers; `dimensions` are number, text, date or boolean columns, and null
    sorts first. Every row gets a place, repeated rows too. An empty table gives an empty
    result. Only the columns of `rows` are stored, so leave out large ones; `shard` and `slot`
    are replaced.
    """
    types = dict(rows.dtypes)
    kept = [F.col(c) for c in rows.columns if c.lower() not in ("shard", "slot")]
    table = stored(rows.select(
        F.struct(*kept).alias("data"), F.monotonically_increasing_id().alias("row"),
        F.col(weight).cast("long").alias("weight"),
        F.array(*[ordinal(F.col(c), types[c]) for c in dimensions]).alias("at")), "shard-rows")
    ranges = [F.max(F.get("at", F.lit(i))) - F.min(F.get("at", F.lit(i))) for i in range(len(dimensions))]
    whole = table.agg(F.sum("weight"), *ranges).first()
    if shards is None:
        shards = max(1, -(-(whole[0] or 0) // target))
    parts, table = [shards], table.withColumn("node", F.lit(0))
    while whole[0] and max(parts) > 1:
        node, parts = _split(table, len(dimensions), parts, list(whole[1:]))
        table = table.withColumn("node", node)

    # Rows are numbered within small random parts of a shard; the parts' sizes give the offsets.
    spread = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    table = table.select("data", "row", F.col("node").alias("shard"), F.pmod(F.xxhash64("row"), F.lit(spread)).alias("part"))
    sizes = table.groupBy("shard", "part").agg(F.count("*").alias("held"))
    spark = rows.sparkSession
    return spark.sql("""
        SELECT data.*, p.shard, p.place + s.before AS slot
        FROM (SELECT *, row_number() OVER (PARTITION BY shard, part ORDER BY row) - 1 AS place
              FROM {table}) p
        JOIN (SELECT shard, part, sum(held) OVER (PARTITION BY shard ORDER BY part) - held AS before
              FROM {sizes}) s
        ON p.shard = s.shard AND p.part = s.part""", table=table, sizes=sizes)
