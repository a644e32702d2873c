"""Find the smallest column sets that identify a row."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed

# Where the parts begin and end in which combinations of values are counted. The first is small, as it rules out most sets.
PARTS = (0, 1, 4, 8, 12, 16)


def _combination(df: DataFrame, columns: tuple[str, ...]) -> Column:
    """A 96-bit fingerprint of the values in ``columns``; NULLs are equal to each other only."""
    values = [F.col(c) + 0.0 if df.schema[c].dataType.simpleString() == "double" else F.col(c) for c in columns]
    present = [F.col(c).isNull() for c in columns]
    return F.struct(F.xxhash64(*values, *present).alias("a"), F.hash(*values, *present).alias("b"))


def _repeats(rows: DataFrame, sets: dict[int, tuple[str, ...]], most: float) -> dict[int, int]:
    """The rows that repeat an earlier row's values, for those of the numbered column sets with ``most`` at most.

    The combinations of values are counted in parts. A set drops out as soon as its repeats
    exceed ``most``, so all its rows are only shuffled if it is a key.
    """
    repeated = dict.fromkeys(sets, 0)
    for first, end in zip(PARTS, PARTS[1:]):
        if not repeated:
            break
        numbered = F.explode(F.array(*[F.struct(F.lit(i).alias("set"), _combination(rows, sets[i]).alias("values")) for i in repeated]))
        part = F.pmod("values.a", F.lit(PARTS[-1]))
        own = rows.select(numbered.alias("of")).select("of.*").filter((part >= first) & (part < end))
        own = own.select("set", "values.a", "values.b").groupBy("set", "a", "b").agg(F.count("*").alias("n"))
        for row in own.groupBy("set").agg(F.sum(F.col("n") - 1).alias("repeated")).collect():
            repeated[row["set"]] += row["repeated"]
        repeated = {i: n for i, n in repeated.items() if n <= most}
    return repeated


def discover_keys(df: DataFrame, max_repeat_share: float = 0.01) -> DataFrame:
    """The minimal keys of a table: ``key_columns`` and ``repeated_rows``.

    Rows repeated whole count once. A column set is a key if at most ``max_repeat_share``
    of the rows repeat an earlier row's values in it, and minimal if no part of it is a key.
    Sets are tried level by level, all sets of one size together, and only those that
    hold no key already found.
    """
    rows = checkpointed(df.distinct())
    total = rows.count()
    found: list[tuple[tuple[str, ...], int]] = []
    for size in range(1, len(df.columns) + 1 if total else 1):
        level = [s for s in combinations(df.columns, size) if not any(set(key) <= set(s) for key, _ in found)]
        if not level:
            break
        repeats = _repeats(rows, dict(enumerate(level)), max_repeat_share * total)
        found += [(level[i], repeated) for i, repeated in repeats.items()]
    keys = [(",".join(key), repeated) for key, repeated in found]
    return df.sparkSession.createDataFrame(keys, "key_columns string, repeated_rows bigint")
