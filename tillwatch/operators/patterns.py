"""Detect fraud patterns in the sequence of a user's payments rather than in a single amount."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.codes import normalize_channel, normalize_country, is_non_empty
from tillwatch.functions.moments import Moments
from tillwatch.functions.rules import exceeds_with_tolerance, threshold_rule
from tillwatch.functions.times import MINUTE, WEEK, to_micros, micros_between
from tillwatch.operators.clean import require_fields
from tillwatch.operators.detect import aggregate_windows
from tillwatch.operators.running import (
    min_before,
    previous,
    with_running_aggregates,
    sum_before,
    with_trailing_sums,
)
from tillwatch.operators.skew import materialize_if_needed, sort_prefix
from tillwatch.settings import DEFAULT_RULES, Rules

PAYMENT_ORDER = ("eventTime", "transactionId")
IN_PERSON_CHANNELS = ("pos", "atm")

TRAVEL_TIME = timedelta(minutes=30)


def velocity_bursts(
    silver: DataFrame, lookback: timedelta = MINUTE, min_payments: int = 10
) -> DataFrame:
    """Return payments that bring their user's count within `lookback` to at least `min_payments`, as in card testing."""
    payments = require_fields(silver, ["userId"]).select(
        "transactionId", "userId", "eventTime", "amount"
    )
    recent = Moments.in_columns()
    return (
        with_trailing_sums(
            payments,
            "userId",
            "eventTime",
            lookback,
            Moments.of(F.col("amount")).named(),
            include_now=True,
        )
        .filter(recent.payments >= min_payments)
        .select(
            *payments.columns,
            recent.payments.alias("recentCount"),
            recent.total.alias("recentAmount"),
        )
        .drop("amount")
    )


def detect_split_payments(silver: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return windows in which a user's total at one merchant exceeds the limit but no single payment does."""
    group_keys = ["userId", "merchantId"]
    totals = aggregate_windows(
        require_fields(silver, group_keys),
        rules.window,
        group_keys,
        F.count("*").alias("txCount"),
        F.sum("amount").alias("totalAmount"),
        F.max("amount").alias("maxAmount"),
    )
    is_split = ~threshold_rule(rules.amount_limit) & exceeds_with_tolerance(
        F.col("totalAmount"), rules.amount_limit
    )
    return totals.filter(is_split).drop("windowEnd")


def country_switches(silver: DataFrame, max_gap: timedelta = TRAVEL_TIME) -> DataFrame:
    """Detect impossible travel: in-person payments whose user's previous one was in another country at most `max_gap` earlier."""
    in_person = (
        require_fields(silver, ["userId"])
        .filter(normalize_channel().isin(*IN_PERSON_CHANNELS))
        .select(
            "transactionId", "userId", "eventTime", normalize_country().alias("country")
        )
        .filter(is_non_empty("country"))
    )
    payment_struct = F.struct("transactionId", "country", "eventTime")
    return (
        with_running_aggregates(
            in_person, ["userId"], PAYMENT_ORDER, before=previous(payment_struct)
        )
        .select(
            *in_person.columns,
            F.col("before.transactionId").alias("previousId"),
            F.col("before.country").alias("previousCountry"),
            micros_between("before.eventTime", "eventTime").alias("gapMicros"),
        )
        .filter(
            (F.col("country") != F.col("previousCountry"))
            & (F.col("gapMicros") <= to_micros(max_gap))
        )
    )


def detect_new_device_payments(
    silver: DataFrame, min_tenure: timedelta = WEEK
) -> DataFrame:
    """Return a user's first payment on each device, if it is at least `min_tenure` after their first on any device."""
    payments = silver.filter(is_non_empty("userId") & is_non_empty("deviceId")).select(
        "transactionId", "userId", "deviceId", "eventTime", "amount"
    )
    first_device_payments = (
        with_running_aggregates(
            payments, ["userId"], PAYMENT_ORDER, earlierPayments=sum_before(F.lit(1))
        )
        .groupBy(sort_prefix(["userId", "deviceId"]), "userId", "deviceId")
        .agg(
            F.min(
                F.struct("earlierPayments", "transactionId", "eventTime", "amount")
            ).alias("first")
        )
        .select("userId", "deviceId", "first.*")
    )
    return (
        with_running_aggregates(
            materialize_if_needed(first_device_payments),
            ["userId"],
            ["earlierPayments"],
            knownDevices=sum_before(F.lit(1)),
            firstSeen=min_before(F.col("eventTime")),
        )
        .filter(micros_between("firstSeen", "eventTime") >= to_micros(min_tenure))
        .select(*payments.columns, "earlierPayments", "knownDevices")
    )
