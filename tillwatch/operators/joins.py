"""Joining a large table to one with a row per key, however unevenly its rows fall on the keys."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillwatch.operators.skew import (
    SAMPLES_PER_RANGE,
    is_small,
    key_hash,
    sample_for_balance,
    sort_prefix,
)
from tillwatch.sources.scratch import materialize
from tillwatch.sources.sizes import fits_broadcast


@dataclass
class HotKeys:
    """The keys that hold many of `rows`, for each of `key_sets`. One sample finds all, when a join first needs them."""

    rows: DataFrame
    key_sets: Sequence[Sequence[str]]

    def of(self, keys: Sequence[str]) -> list[tuple[int, int]]:
        """The hash of each hot value of `keys`, and how often the sample has it."""
        wanted = str(self.key_sets.index(keys))
        return [
            (key, count) for key_set, key, count in self._found if key_set == wanted
        ]

    @cached_property
    def _found(self) -> list[Row]:
        hashes = [
            key_hash(keys).alias(str(index)) for index, keys in enumerate(self.key_sets)
        ]
        with sample_for_balance(self.rows.select(hashes)) as sample:
            if sample is None:
                return []
            counts = (
                sample.unpivot([], sample.columns, "keySet", "key")
                .groupBy("keySet", "key")
                .count()
            )
            return counts.filter(F.col("count") >= 2 * SAMPLES_PER_RANGE).collect()


@dataclass
class SkewedRows:
    """The large side of one or more joins on `keys`. The `spread_by` columns should vary within a key.

    A chain of joins should share the `hot_keys` of its first table, or each sample runs the joins before it again.
    """

    rows: DataFrame
    keys: Sequence[str]
    spread_by: Sequence[str]
    hot_keys: HotKeys | None = None

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """An inner, left, semi or anti join in which null keys match each other.

        The lookup is broadcast if its size is within the session's broadcast threshold. Otherwise
        both sides are shuffled, and the rows of each hot key are dealt out over lanes that each get
        a copy of its lookup row. The lane is a hash of the row, so a retried task deals the same way.
        """
        if not is_small(self.rows) and is_small(lookup) and not fits_broadcast(lookup):
            # The estimate for a joined lookup is far too high; storing it tells its true size.
            lookup = materialize(lookup)
        if fits_broadcast(lookup):
            return join_on_keys(self.rows, F.broadcast(lookup), self.keys, how)
        if self.lanes is None:
            return join_on_keys(self.rows, lookup, self.keys, how)
        dealt = self.rows.withColumn(
            "_lane", F.pmod(F.hash(*self.spread_by), self.lanes)
        )
        copied = lookup.withColumn(
            "_lane", F.explode(F.sequence(F.lit(0), self.lanes - 1))
        )
        return join_on_keys(dealt, copied, [*self.keys, "_lane"], how).drop("_lane")

    @cached_property
    def lanes(self) -> Column | None:
        """The number of lanes of a row's key, a power of two near its number of pieces; None if no key is hot."""
        hot_keys = self.hot_keys or HotKeys(self.rows, [self.keys])
        keys_by_lanes = defaultdict(list)
        for key, count in hot_keys.of(self.keys):
            keys_by_lanes[2 ** (count // SAMPLES_PER_RANGE).bit_length()].append(key)
        cases = [
            F.when(key_hash(self.keys).isin(keys), lanes)
            for lanes, keys in keys_by_lanes.items()
        ]
        return F.coalesce(*cases, F.lit(1)) if cases else None


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """A single `SkewedRows.join`."""
    return SkewedRows(rows, keys, spread_by, hot_keys).join(lookup, how)


def join_on_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """A plain join on equal `keys`, null being equal to null. The key columns are those of `rows`."""
    theirs = {key: f"_other_{key}" for key in keys}
    matches = [F.col(key).eqNullSafe(F.col(name)) for key, name in theirs.items()]
    same_prefix = sort_prefix(keys) == sort_prefix(list(theirs.values()))
    return rows.join(
        other.withColumnsRenamed(theirs), [same_prefix, *matches], how
    ).drop(*theirs.values())
