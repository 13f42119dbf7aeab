"""Export payments for BI tools as a star schema with stable surrogate keys."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tillwatch.operators.joins import HotKeys, join_on_keys, lookup_join
from tillwatch.operators.running import with_running_aggregates, cumulative_sum
from tillwatch.operators.skew import materialize_if_needed
from tillwatch.schemas import PAYMENT_SCHEMA, select_fields, record
from tillwatch.sources.lake import Lake
from tillwatch.sources.scratch import materialize, releasing
from tillwatch.sources.tables import Table
from tillwatch.streaming.batches import append_batch_once, read_batches

# Maps each dimension's natural key to the surrogate key that replaces it in the fact table.
SURROGATE_KEYS = {
    "userId": "userKey",
    "merchantId": "merchantKey",
    "deviceId": "deviceKey",
}
FACT_SCHEMA = record(
    select_fields(PAYMENT_SCHEMA, set(PAYMENT_SCHEMA.names) - set(SURROGATE_KEYS)),
    **dict.fromkeys(SURROGATE_KEYS.values(), LongType()),
)


@dataclass(frozen=True)
class StarSchemaExport:
    """A fact table and three dimensions. Null ids get surrogate key 0; other keys start at 1 in first-seen order."""

    lake: Lake

    def load(self, silver: DataFrame, number: int) -> None:
        """Incrementally load new ids and payments. `number` increases with each load; rerunning a load adds nothing.

        Raises RuntimeError if a foreign key in the loaded facts does not match exactly one dimension row.
        """
        spark = silver.sparkSession
        with releasing():
            existing_facts = read_batches(spark, self._facts, last=number - 1)
            facts = payments = materialize_if_needed(
                silver.join(existing_facts, "transactionId", "left_anti")
            )
            first_seen_times = materialize(_compute_first_seen_times(payments))
            hot_keys = HotKeys(
                payments, [[natural_key] for natural_key in SURROGATE_KEYS]
            )
            for natural_key in SURROGATE_KEYS:
                self._add_ids(first_seen_times, natural_key, number)
                dimension = read_batches(spark, self._dimension(natural_key))
                facts = lookup_join(
                    facts, dimension, [natural_key], ["transactionId"], "left", hot_keys
                )
            self._check_keys(
                append_batch_once(facts.select(FACT_SCHEMA.names), self._facts, number)
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the fact table, joined to its dimensions to restore the natural keys."""
        facts = read_batches(spark, self._facts)
        hot_keys = HotKeys(
            facts, [[surrogate_key] for surrogate_key in SURROGATE_KEYS.values()]
        )
        for natural_key, surrogate_key in SURROGATE_KEYS.items():
            dimension = read_batches(spark, self._dimension(natural_key))
            facts = lookup_join(
                facts, dimension, [surrogate_key], ["transactionId"], hot_keys=hot_keys
            )
        return facts

    @property
    def _facts(self) -> Table:
        return self.lake.table("gold", "star/payments", FACT_SCHEMA)

    def _dimension(self, natural_key: str) -> Table:
        schema = record(
            **{SURROGATE_KEYS[natural_key]: LongType(), natural_key: StringType()}
        )
        return self.lake.table(
            "gold", f"star/{natural_key.removesuffix('Id')}s", schema
        )

    def _add_ids(
        self, first_seen_times: DataFrame, natural_key: str, number: int
    ) -> None:
        table = self._dimension(natural_key)
        has_id = F.isnotnull(natural_key)
        existing_ids = read_batches(
            first_seen_times.sparkSession, table, last=number - 1
        )
        incoming_ids = first_seen_times.filter(F.col("idColumn") == natural_key).select(
            F.col("id").alias(natural_key), "firstTime"
        )
        new_ids = materialize_if_needed(
            join_on_keys(incoming_ids, existing_ids, [natural_key], "left_anti")
        )
        ranked = with_running_aggregates(
            new_ids,
            [],
            ["firstTime", natural_key],
            rank=cumulative_sum(has_id.cast("int")),
        )
        max_key = existing_ids.agg(F.max(SURROGATE_KEYS[natural_key])).first()[0] or 0
        key_expr = F.when(has_id, F.col("rank") + max_key).otherwise(0)
        append_batch_once(
            ranked.select(key_expr.alias(SURROGATE_KEYS[natural_key]), natural_key),
            table,
            number,
        )

    def _check_keys(self, facts: DataFrame) -> None:
        """Check that each foreign key matches exactly one dimension row, in a single pass over the facts."""
        keys = facts.unpivot(
            F.lit(True).alias("isFact"),
            list(SURROGATE_KEYS.values()),
            "keyColumn",
            "key",
        )
        for natural_key, surrogate_key in SURROGATE_KEYS.items():
            dimension = read_batches(facts.sparkSession, self._dimension(natural_key))
            keys = keys.unionByName(
                dimension.unpivot(
                    F.lit(False).alias("isFact"), surrogate_key, "keyColumn", "key"
                )
            )
        match_count = F.count_if(~F.col("isFact") & F.isnotnull("key"))
        key_counts = keys.groupBy("keyColumn", "key").agg(
            F.bool_or("isFact").alias("isUsed"), match_count.alias("matches")
        )
        if violation := key_counts.filter(
            F.col("isUsed") & (F.col("matches") != 1)
        ).first():
            raise RuntimeError(
                f"{violation.keyColumn} {violation.key} does not have exactly one row in its dimension"
            )


def _compute_first_seen_times(payments: DataFrame) -> DataFrame:
    """Compute the earliest event time for each user, merchant and device id in a single pass."""
    ids = payments.unpivot("eventTime", list(SURROGATE_KEYS), "idColumn", "id")
    return ids.groupBy("idColumn", "id").agg(F.min("eventTime").alias("firstTime"))
