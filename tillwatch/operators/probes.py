"""Card-testing detection: a small probe payment followed shortly by a large payment from the same user."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, TimestampType

from tillwatch.functions.times import to_micros
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.running import with_running_aggregates, sum_before
from tillwatch.operators.skew import materialize_if_needed
from tillwatch.schemas import PAYMENT_SCHEMA, select_fields, record
from tillwatch.settings import DEFAULT_RULES

CANDIDATE_SCHEMA = select_fields(
    PAYMENT_SCHEMA, ["transactionId", "userId", "amount", "eventTime"]
)
MATCH_SCHEMA = record(
    probeId=StringType(),
    largeId=StringType(),
    userId=StringType(),
    probeTime=TimestampType(),
    largeTime=TimestampType(),
    probeAmount=DoubleType(),
    largeAmount=DoubleType(),
)

# Large payments per range-join block. Each probe joins to fewer than two blocks' worth of non-matching rows.
_BLOCK_SIZE = 64


@dataclass(frozen=True)
class ProbePattern:
    """A payment of at most `probe_limit`, strictly followed by one above `large_limit` at most `within` later."""

    probe_limit: float = 5.0
    large_limit: float = DEFAULT_RULES.amount_limit
    within: timedelta = timedelta(minutes=10)

    @property
    def is_probe(self) -> Column:
        """Whether the amount is at most `probe_limit`."""
        return F.col("amount") <= self.probe_limit

    @property
    def is_large(self) -> Column:
        """Whether the amount exceeds `large_limit`."""
        return F.col("amount") > self.large_limit

    @property
    def is_candidate(self) -> Column:
        """Whether the payment has a user ID and is either a probe or a large payment."""
        return F.isnotnull("userId") & (self.is_probe | self.is_large)


DEFAULT_PATTERN = ProbePattern()


def match_probe_pattern(
    silver: DataFrame,
    pattern: ProbePattern = DEFAULT_PATTERN,
    is_new: Column | None = None,
) -> DataFrame:
    """Return all payment pairs matching `pattern`. If `is_new` is given, at least one of the two must be new.

    Each user's large payments are indexed by event time, so a probe matches a range of indices.
    The cost therefore scales with the number of pairs, regardless of timestamp ties, and a
    high-volume user's ranges are distributed across all tasks.
    """
    markers = materialize_if_needed(
        _build_indexed_markers(silver.filter(pattern.is_candidate), pattern, is_new)
    )
    large_index = F.col("number")
    block = F.floor(large_index / _BLOCK_SIZE).alias("block")
    large_payments = markers.filter(~F.col("isProbe")).select(
        *_columns_for_role("large"), large_index, block
    )
    blocks = F.sequence(
        F.floor(F.col("first") / _BLOCK_SIZE), F.floor(F.col("last") / _BLOCK_SIZE)
    )
    probes = (
        markers.filter("isProbe")
        .groupBy(_columns_for_role("probe"))
        .agg(F.min(large_index).alias("first"), (F.max(large_index) - 1).alias("last"))
        .filter(F.col("first") <= F.col("last"))
        .withColumn("block", F.explode(blocks))
    )
    pairs = lookup_join(
        probes, large_payments, ["userId", "probeIsNew", "block"], ["probeId"]
    )
    return pairs.filter(large_index.between(F.col("first"), F.col("last"))).select(
        MATCH_SCHEMA.names
    )


def _build_indexed_markers(
    candidates: DataFrame, pattern: ProbePattern, is_new: Column | None
) -> DataFrame:
    """Emit markers for each large payment and both bounds of each probe's window; `number` counts preceding large payments.

    New probes are matched against all large payments, and old probes against new ones only.
    """
    event_micros = F.unix_micros("eventTime")
    is_new = F.lit(True) if is_new is None else is_new

    def build_marker(
        condition: Column, is_probe: bool, marker_micros: Column, probe_is_new: Column
    ) -> Column:
        fields = [
            F.lit(is_probe).alias("isProbe"),
            marker_micros.alias("at"),
            probe_is_new.alias("probeIsNew"),
        ]
        return F.when(condition, F.struct(fields))

    marker_array = F.array(
        build_marker(pattern.is_probe, True, event_micros, is_new),
        build_marker(
            pattern.is_probe, True, event_micros + to_micros(pattern.within), is_new
        ),
        build_marker(pattern.is_large, False, event_micros, F.lit(True)),
        build_marker(pattern.is_large & is_new, False, event_micros, F.lit(False)),
    )
    markers = candidates.select(
        *CANDIDATE_SCHEMA.names, F.inline(F.array_compact(marker_array))
    )
    prior_large_count = sum_before((~F.col("isProbe")).cast("int"))
    return with_running_aggregates(
        markers,
        ["userId", "probeIsNew"],
        ["at", "isProbe", "transactionId"],
        number=prior_large_count,
    )


def _columns_for_role(role: str) -> list[Column]:
    suffixes = {"transactionId": "Id", "eventTime": "Time", "amount": "Amount"}
    return [
        F.col("userId"),
        F.col("probeIsNew"),
        *(F.col(name).alias(role + suffix) for name, suffix in suffixes.items()),
    ]
