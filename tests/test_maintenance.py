"""Tests that backfills, merges, corrections and compaction are idempotent and leave unrelated data unchanged."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    collect_column,
    list_data_files,
    collect_mapping,
    payment,
    collect_rows,
    count_rows_read,
    create_df,
)
from tillwatch.operators.detect import detect_anomalies
from tillwatch.plans import maintenance
from tillwatch.plans.star import StarSchemaExport
from tillwatch.schemas import ALERT_SCHEMA, PAYMENT_SCHEMA
from tillwatch.settings import Rules
from tillwatch.sources.archive import ArchiveReader
from tillwatch.sources.tables import (
    Table,
    append_table,
    read_table,
    replace_partitions,
    store,
)


def test_backfill_overwrites_previous_backfill(spark, lake):
    silver = create_df(spark, [payment(2500), payment(900, userId="bob")])
    assert (
        maintenance.backfill_alerts(
            silver, lake.alerts, Rules(amount_limit=800)
        ).count()
        == 2
    )
    assert collect_column(
        maintenance.backfill_alerts(silver, lake.alerts), "userId"
    ) == ["ann"]


def test_quarantine_is_idempotent(spark, lake):
    bronze = create_df(spark, [payment(-1)] * 2 + [payment()])
    assert [
        maintenance.quarantine_rejected(bronze, lake).count() for _ in range(2)
    ] == [2, 2]


def test_merge_inserts_complete_rows_once_without_rewriting_files(spark, lake):
    existing = payment(1)
    new = payment(2, currency="chf", deviceId=None)
    store(create_df(spark, [existing]), lake.silver)
    original_files = list_data_files(lake.silver)
    backlog = create_df(
        spark,
        [
            {**existing, "amount": 9.0},
            {**new, "eventTime": at("11:00")},
            new,
            payment(-3),
        ],
    )
    for _ in range(2):
        assert_same_rows(
            collect_rows(maintenance.merge_backlog(backlog, lake.silver)),
            [existing, {**new, "currency": "CHF"}],
        )
    assert original_files <= list_data_files(lake.silver)


def test_merge_into_compacted_table_populates_event_date(spark, lake):
    maintenance.compact_by_date(create_df(spark, [payment()]), lake)
    merged = maintenance.merge_backlog(
        create_df(spark, [payment(time=at("10:00", "2001-01-01"))]), lake.silver_by_date
    )
    assert collect_column(merged, "eventDate") == [date(2001, 1, 1), date(2025, 3, 3)]


def test_corrected_alerts_match_full_recomputation(spark, lake):
    withdrawn_start, raised_start, updated_start, unchanged_start = (
        at("10:00", f"2025-03-0{day}") for day in (1, 2, 3, 4)
    )
    burst = [
        payment(amount, withdrawn_start, userId=None) for amount in [10] * 10 + [1500]
    ]
    silver = create_df(
        spark,
        [
            *burst,
            payment(5, raised_start),
            payment(2500, updated_start),
            payment(2500, unchanged_start),
        ],
    )
    late_payments = [
        payment(1500, withdrawn_start, userId=None),
        payment(2100, raised_start),
        payment(7, updated_start),
        payment(7, "23:00"),
    ]
    backlog = create_df(spark, late_payments)
    maintenance.backfill_alerts(silver, lake.alerts_by_date)
    unchanged_files = {
        name for name in list_data_files(lake.alerts_by_date) if "2025-03-04" in name
    }
    for _ in range(2):
        changes = collect_mapping(
            maintenance.correct_alerts(backlog, silver, lake), "windowStart", "change"
        )
        assert changes == {
            withdrawn_start: "withdrawn",
            raised_start: "raised",
            updated_start: "updated",
        }
        corrected = read_table(spark, lake.alerts_by_date).select(ALERT_SCHEMA.names)
        assert_same_rows(
            collect_rows(corrected),
            collect_rows(detect_anomalies(silver.union(backlog))),
        )
    assert unchanged_files <= list_data_files(lake.alerts_by_date)


def test_compaction_preserves_rows_and_writes_one_file_per_date(
    spark, lake, awkward_dir
):
    silver = ArchiveReader(spark, awkward_dir).silver()
    summary = maintenance.compact_by_date(silver.repartition(8), lake)
    assert len(list_data_files(lake.silver_by_date)) == summary.count()
    assert_same_rows(
        collect_rows(
            read_table(spark, lake.silver_by_date).select(PAYMENT_SCHEMA.names)
        ),
        collect_rows(silver),
    )


def test_compaction_rewrites_only_requested_partition(spark, lake):
    around_midnight = [at("23:59:59.999999", "2025-03-01"), at("00:00", "2025-03-02")]
    silver = create_df(
        spark, [payment(time=event_time) for event_time in around_midnight]
    )
    maintenance.compact_by_date(silver, lake)
    original_files = list_data_files(lake.silver_by_date)
    maintenance.compact_by_date(silver, lake, [date(2025, 3, 2)])
    assert [
        name.partition("/")[0]
        for name in original_files & list_data_files(lake.silver_by_date)
    ] == ["eventDate=2025-03-01"]
    assert read_table(spark, lake.silver_by_date).count() == 2


def test_compaction_and_correction_handle_extreme_dates(spark, lake):
    payments = create_df(
        spark,
        [
            payment(2500, at("10:00", day))
            for day in ("0001-01-01", "1969-12-31", "9999-12-31")
        ],
    )
    assert (
        maintenance.compact_by_date(
            payments, lake, [date.min, date(1969, 12, 31), date.max]
        ).count()
        == 3
    )
    maintenance.correct_alerts(payments, create_df(spark, []), lake)
    assert read_table(spark, lake.alerts_by_date).count() == 3


def test_compaction_raises_on_data_loss(spark, lake, monkeypatch):
    monkeypatch.setattr(
        maintenance,
        "replace_partitions",
        lambda df, table: replace_partitions(df.limit(1), table),
    )
    with pytest.raises(RuntimeError, match="2025-03-03"):
        maintenance.compact_by_date(create_df(spark, [payment(), payment()]), lake)


def test_star_load_is_idempotent_and_preserves_surrogate_keys(spark, lake):
    star = StarSchemaExport(lake)
    first_batch = [
        payment(1, "10:01", userId="cy"),
        payment(2, userId=None),
        payment(3, userId="di"),
    ]
    star.load(create_df(spark, first_batch), 0)
    original_files = {
        name for name in list_data_files(Table(lake.root)) if "_staged" not in name
    }
    for _ in range(2):
        star.load(
            create_df(
                spark,
                [
                    *first_batch,
                    payment(4, "09:00", userId="cy"),
                    payment(5, "09:00", userId=""),
                ],
            ),
            1,
        )
    assert collect_mapping(star.read(spark), "amount", "userKey") == {
        1: 2,
        2: 0,
        3: 1,
        4: 2,
        5: 3,
    }
    assert original_files <= list_data_files(Table(lake.root))


@pytest.mark.usefixtures("as_if_large")
def test_star_export_does_not_rescan_payments_per_dimension(spark, lake):
    star, row_count = StarSchemaExport(lake), 5000
    silver = store(
        create_df(spark, [payment() for _ in range(row_count)]).coalesce(1), lake.silver
    )
    # One scan each to stage the payments, extract their IDs, sample hot keys, write the facts,
    # check that the facts are non-empty, and validate the keys.
    assert count_rows_read(spark, lambda: star.load(silver, 0)) // row_count <= 6
    assert (
        count_rows_read(spark, lambda: collect_rows(star.read(spark))) // row_count == 2
    )


def test_star_dimensions_distinguish_overlapping_null_and_empty_ids(spark, lake):
    star = StarSchemaExport(lake)
    duplicate = payment(1, "10:00", userId="x", merchantId="", deviceId=None)
    without_id = payment(
        2, "09:00", transactionId=None, userId="", merchantId=None, deviceId="x"
    )
    without_time = payment(3, None, userId=None, merchantId="x", deviceId="X")
    star.load(create_df(spark, []), 0)
    star.load(create_df(spark, [duplicate, duplicate, without_id, without_time]), 1)
    facts = star.read(spark)
    keys = sorted(
        map(
            tuple,
            facts.select("amount", "userKey", "merchantKey", "deviceKey").collect(),
        )
    )
    assert keys == [(1, 2, 2, 0), (1, 2, 2, 0), (2, 1, 0, 2), (3, 0, 1, 1)]
    assert_same_rows(
        collect_rows(facts.select(PAYMENT_SCHEMA.names)),
        [duplicate, duplicate, without_id, without_time],
    )


@pytest.mark.parametrize(("key", "device"), [(1, "phone"), (None, "watch")])
def test_star_load_raises_unless_key_matches_exactly_one_dimension_row(
    spark, lake, key, device
):
    star = StarSchemaExport(lake)
    star.load(create_df(spark, [payment()]), 0)
    # Inject a synthetic dimension row with a duplicate or null surrogate key.
    corrupt_df = spark.range(1).select(
        F.lit(key).cast("long").alias("deviceKey"), F.lit("watch").alias("deviceId")
    )
    append_table(corrupt_df, lake.table("gold", "star/devices/batchId=0"))
    with pytest.raises(RuntimeError, match=f"deviceKey {key} does not have"):
        star.load(create_df(spark, [payment(deviceId=device)]), 1)
