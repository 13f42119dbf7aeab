"""Helpers for building small test datasets and comparing results."""

import io
import json
import math
from collections.abc import Callable, Hashable, Iterable, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.schemas import MESSAGE_SCHEMA, PAYMENT_SCHEMA
from tillwatch.sources import files
from tillwatch.sources.archive import EXPORT_SCHEMAS
from tillwatch.sources.scratch import get_checkpoint_directory
from tillwatch.sources.tables import Checkpoint, Table, read_table_stream

_id_counter = count()


def at(time_of_day: str, day: str = "2025-03-03") -> datetime:
    """An instant in UTC, from a time of day such as `10:05` or `10:04:59.999999`."""
    return datetime.fromisoformat(f"{day}T{time_of_day}").replace(tzinfo=UTC)


def payment(
    amount: float | None = 10.0, time: datetime | str | None = "10:00", **others: object
) -> dict:
    """Build a payment with valid defaults and a unique transaction ID. Arguments override individual fields."""
    event_time = at(time) if isinstance(time, str) else time
    return {
        "transactionId": f"tx{next(_id_counter):07d}",
        "userId": "ann",
        "merchantId": "shop",
        "amount": None if amount is None else float(amount),
        "currency": "CHF",
        "country": "CH",
        "channel": "pos",
        "timestamp": event_time and event_time.isoformat(),
        "deviceId": "phone",
        "isInjectedAnomaly": False,
        "eventTime": event_time,
        **others,
    }


def message(
    body: dict | bytes | str | None,
    enqueued_time: datetime | str = "12:00",
    partition: int = 0,
) -> dict:
    """Build a broker message with the next sequence number. A payment passed as `body` is serialized to JSON."""
    if isinstance(body, dict):
        body = json.dumps(
            {
                name: value
                for name, value in body.items()
                if name in MESSAGE_SCHEMA.names
            }
        )
    return {
        "enqueuedTime": (
            at(enqueued_time) if isinstance(enqueued_time, str) else enqueued_time
        ),
        "partitionId": partition,
        "sequenceNumber": next(_id_counter),
        "body": body.encode() if isinstance(body, str) else body,
    }


def alert(
    start: datetime | str,
    user: str | None = "ann",
    amount: float = 2500.0,
    **others: object,
) -> dict:
    """Build an alert for a window containing a single large payment."""
    window_start = at(start) if isinstance(start, str) else start
    stats = {
        "avgAmount": amount,
        "stdAmount": None,
        "maxAmount": amount,
        "txCount": 1,
        "isAnomaly": True,
    }
    return {
        "windowStart": window_start,
        "windowEnd": window_start + timedelta(minutes=5),
        "userId": user,
        **stats,
        **others,
    }


def is_valid(row: dict) -> bool:
    """Return whether a Bronze row passes Silver validation."""
    if any(
        row[name] is None
        for name in ("transactionId", "eventTime", "amount", "currency")
    ):
        return False
    return 0 < row["amount"] < 10_000 and row["currency"].upper() == "CHF"


def group_rows(
    rows: Iterable[dict], key: Callable[[dict], Hashable]
) -> dict[Hashable, list[dict]]:
    groups = {}
    for row in rows:
        groups.setdefault(key(row), []).append(row)
    return groups


def list_data_files(table: Table) -> set[str]:
    """List the table's Parquet files as paths relative to its directory."""
    return {
        str(path.relative_to(table.path))
        for path in Path(table.path).rglob("*.parquet")
    }


def list_scratch_dirs(spark: SparkSession) -> set[str]:
    """List the session's current scratch tables and other working directories."""
    return set(files.list_directory(spark, get_checkpoint_directory(spark)))


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = PAYMENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_archive(folder: Path, **exports: Iterable[dict]) -> str:
    """Write the given exports to an archive directory and return its path. Omitted exports are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in EXPORT_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(exports.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_export(folder: str, name: str) -> list[dict]:
    return _arrow_to_rows(pq.read_table(f"{folder}/{name}.parquet"))


class FileStreamSource:
    """A streaming source backed by a directory that tests add Parquet files to."""

    def __init__(
        self, spark: SparkSession, folder: Path, schema: StructType = PAYMENT_SCHEMA
    ) -> None:
        folder.mkdir(parents=True)
        self._folder, self._schema = folder, schema
        self.stream = read_table_stream(spark, Table(str(folder), schema=schema))

    def add(self, *rows: dict) -> None:
        pq.write_table(
            _to_arrow_table(rows, self._schema),
            self._folder / f"{next(_id_counter)}.parquet",
        )


def delete_last_commit(checkpoint: Checkpoint) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch's output and committing it."""
    commits = [
        path
        for path in Path(checkpoint.path, "commits").iterdir()
        if path.name.isdigit()
    ]
    max(commits, key=lambda path: int(path.name)).unlink()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return _arrow_to_rows(df.toArrow())


def collect_column(df: DataFrame, name: str) -> list:
    """Collect the values of one column, sorted with nulls first."""
    return sorted(
        (row[name] for row in collect_rows(df.select(name))),
        key=lambda value: (value is not None, value),
    )


def collect_mapping(df: DataFrame, key_column: str, value_column: str) -> dict:
    """Collect a dict mapping `key_column` to `value_column`. Keys must be unique."""
    pairs = [(row[key_column], row[value_column]) for row in collect_rows(df)]
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the rows that Spark tasks read from files while `action` runs."""
    context = spark.sparkContext
    tag = f"counted{next(_id_counter)}"
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    tracker = context.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_context.statusTracker().getJobIdsForTag(tag))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    executed_stage_ids = [
        stage.stageId for stage in stages if stage and stage.numCompletedTasks
    ]
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in executed_stage_ids
    )


def run_sql(statement: str, folder: str) -> list[dict]:
    """Run a DuckDB statement against the Parquet files in `folder` and return the result rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return _arrow_to_rows(connection.sql(statement).to_arrow_table())


def assert_same_rows(actual: Sequence[dict], expected: Sequence[dict]) -> None:
    """Assert that rows and columns match, ignoring row order and allowing a small floating-point tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row}\ninstead of\n{expected_row}"


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def _arrow_to_rows(table: pa.Table) -> list[dict]:
    timestamp_type = pa.timestamp("us", "UTC")
    fields = [
        field.with_type(timestamp_type) if pa.types.is_timestamp(field.type) else field
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def _sort_key(row: dict) -> tuple:
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, float | datetime)
    ]
    timestamps = [
        value.timestamp() for value in row.values() if isinstance(value, datetime)
    ]
    return (
        exact_values,
        timestamps,
        [f"{value:.6e}" for value in row.values() if isinstance(value, float)],
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected
