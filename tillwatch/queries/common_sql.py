"""Shared SQL fragments for the query modules. All timestamps are timezone-naive UTC.

`HUB_CTE`, `PARSED_CTE`, `BRONZE_CTE`, `SILVER_CTE`, `ALERTS_CTE` and `DELIVERED_CTE` define the
corresponding CTEs (`hub`, `parsed`, etc.). `USER_WINDOWS_CTE` defines `user_windows` and requires
a relation named `silver`, which `FIRST_ARRIVALS_CTE` can derive from the raw messages.
"""

HUB_CTE = "hub AS (SELECT * REPLACE (make_timestamp(epoch_us(enqueuedTime)) AS enqueuedTime) FROM hub_messages)"

BRONZE_CTE = "bronze AS (SELECT * REPLACE (make_timestamp(epoch_us(eventTime)) AS eventTime) FROM bronze_transactions)"

SILVER_CTE = "silver AS (SELECT * REPLACE (make_timestamp(epoch_us(eventTime)) AS eventTime) FROM silver_transactions)"

ALERTS_CTE = """alerts AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(windowStart)) AS windowStart, make_timestamp(epoch_us(windowEnd)) AS windowEnd)
    FROM alert_history)"""

MESSAGE_COLUMNS = """transactionId, userId, merchantId, amount, currency, country, channel, "timestamp", deviceId,
    isInjectedAnomaly"""

EVENT_TIME = r"""make_timestamp(epoch_us(try_cast(CASE
    WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)') THEN "timestamp"
    WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?') THEN "timestamp" || 'Z'
    END AS TIMESTAMPTZ)))"""

PARSED_CTE = f"""{HUB_CTE},
decoded AS (SELECT *, try(decode(body)) AS text FROM hub),
objects AS (SELECT *, CASE WHEN json_type(try_cast(text AS JSON)) = 'OBJECT' THEN text END AS object FROM decoded),
fields AS (
    SELECT *,
        object ->> 'transactionId' AS transactionId,
        object ->> 'userId' AS userId,
        object ->> 'merchantId' AS merchantId,
        CASE WHEN json_type(object, 'amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(object ->> 'amount' AS DOUBLE) END AS amount,
        object ->> 'currency' AS currency,
        object ->> 'country' AS country,
        object ->> 'channel' AS channel,
        object ->> 'timestamp' AS "timestamp",
        object ->> 'deviceId' AS deviceId,
        CASE WHEN json_type(object, 'isInjectedAnomaly') = 'BOOLEAN'
            THEN (object ->> 'isInjectedAnomaly') = 'true' END AS isInjectedAnomaly
    FROM objects),
parsed AS (SELECT *, {EVENT_TIME} AS eventTime FROM fields)"""

IS_VALID = """coalesce(transactionId IS NOT NULL AND eventTime IS NOT NULL AND amount > 0 AND amount < 10000
    AND upper(currency) = 'CHF', false)"""

ARRIVAL = "enqueuedTime, partitionId, sequenceNumber"

FIRST_ARRIVALS_CTE = f"""{PARSED_CTE},
silver AS (
    SELECT * FROM parsed WHERE {IS_VALID}
    QUALIFY row_number() OVER (PARTITION BY transactionId ORDER BY {ARRIVAL}) = 1)"""

WINDOW_START = "time_bucket(INTERVAL 5 MINUTE, eventTime)"

PROFILE_AGGREGATES = """avg(amount) AS avgAmount,
    CASE WHEN count(*) > 1 AND min(amount) = max(amount) THEN 0 ELSE stddev_samp(amount) END AS stdAmount,
    max(amount) AS maxAmount, count(*) AS txCount"""

SIGMA_HIT = "(stdAmount > 0 AND maxAmount > avgAmount + 3 * stdAmount)"
THRESHOLD_HIT = "(maxAmount > 2000)"
IS_ANOMALY = f"({SIGMA_HIT} OR {THRESHOLD_HIT})"

USER_WINDOWS_CTE = f"""user_windows AS (
    SELECT *, {IS_ANOMALY} AS isAnomaly FROM (
        SELECT {WINDOW_START} AS windowStart, {WINDOW_START} + INTERVAL 5 MINUTE AS windowEnd, userId, {PROFILE_AGGREGATES}
        FROM silver GROUP BY ALL))"""

IS_CLOSED = "windowEnd <= (SELECT max(eventTime) FROM silver) - INTERVAL 10 MINUTE"

PERIOD_STATS = """count(*) AS anomalyCount, count(DISTINCT userId) AS usersWithAnomalies,
    avg(maxAmount) AS avgAnomalyAmount, max(maxAmount) AS maxAnomalyAmount"""

DELIVERED_CTE = f"""{PARSED_CTE},
valid AS (SELECT *, time_bucket(INTERVAL 6 HOUR, enqueuedTime) AS deliveryStart FROM parsed WHERE {IS_VALID}),
deliveries AS (
    SELECT deliveryStart, date_trunc('millisecond', max(max(eventTime)) OVER (
        ORDER BY deliveryStart ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - INTERVAL 10 MINUTE AS watermark
    FROM valid GROUP BY deliveryStart),
delivered AS (SELECT * FROM valid JOIN deliveries USING (deliveryStart))"""
