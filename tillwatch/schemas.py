"""Schemas for the wire format and storage layers. Column names are part of the public API."""

from collections.abc import Collection

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def record(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by one nullable field per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, names: Collection[str]) -> StructType:
    """Return a schema with only the named fields, preserving their order in `schema`."""
    return StructType([field for field in schema if field.name in names])


# Payment message payload, with field names as sent by producers.
MESSAGE_SCHEMA = record(
    transactionId=StringType(),
    userId=StringType(),
    merchantId=StringType(),
    amount=DoubleType(),
    currency=StringType(),
    country=StringType(),
    channel=StringType(),
    timestamp=StringType(),
    deviceId=StringType(),
    isInjectedAnomaly=BooleanType(),
)

# A message's broker position. Sorting by these columns gives arrival order.
POSITION_SCHEMA = record(
    enqueuedTime=TimestampType(), partitionId=LongType(), sequenceNumber=LongType()
)
ARRIVAL_ORDER_COLUMNS = tuple(POSITION_SCHEMA.names)

ENVELOPE_SCHEMA = record(POSITION_SCHEMA, body=BinaryType())

# Bronze and Silver share a schema; Silver adds data quality guarantees.
PAYMENT_SCHEMA = record(MESSAGE_SCHEMA, eventTime=TimestampType())

USER_WINDOW_SCHEMA = record(
    windowStart=TimestampType(), windowEnd=TimestampType(), userId=StringType()
)

WINDOW_STATS_SCHEMA = record(
    USER_WINDOW_SCHEMA, avgAmount=DoubleType(), txCount=LongType()
)

ALERT_SCHEMA = record(
    USER_WINDOW_SCHEMA,
    avgAmount=DoubleType(),
    stdAmount=DoubleType(),
    maxAmount=DoubleType(),
    txCount=LongType(),
    isAnomaly=BooleanType(),
)

DAILY_STATS_SCHEMA = record(
    eventDate=DateType(),
    anomalyCount=LongType(),
    usersWithAnomalies=LongType(),
    avgAnomalyAmount=DoubleType(),
    maxAnomalyAmount=DoubleType(),
)
