"""Feed activity monitors: account statistics, hourly volume, quick forwards and alert hits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import cleaning
from ledgerlens.functions.cleaning import SECONDS_PER_DAY, SECONDS_PER_HOUR
from ledgerlens.functions.tallies import FeatureAggregator
from ledgerlens.network.edges import filter_inter_account_transfers
from ledgerlens.operators.filters import (
    FINGERPRINT_COLUMNS,
    build_fingerprint_columns,
    bloom_prefilter,
)
from ledgerlens.operators.grouping import split_by_hot_keys, sum_duplicates
from ledgerlens.operators.joins import lookup_join
from ledgerlens.operators.lists import tag_account_list
from ledgerlens.operators.relation_reports import get_listed_transfers
from ledgerlens.operators.relations import PAID, RECEIVED, explode_legs
from ledgerlens.schema import ALERT, TRANSFER_COLUMNS
from ledgerlens.sources.stored_table import INITIAL_BATCH, StoredTable
from ledgerlens.streaming.monitor import (
    Monitor,
    SeenTransfers,
    build_day_partition_expr,
    deduplicate_stream,
    write_stateful_batch,
)


class AccountStats(Monitor):
    """Per-account count, amount, date and frequency statistics over sent and received transfers."""

    stateful = True
    _FIGURES = ("txn_amt", "txn_date")

    def __init__(self, spark: SparkSession, directory: str) -> None:
        super().__init__(spark, directory)
        self._tallies = StoredTable(
            spark, f"{directory}/results", ["acct"], FeatureAggregator().merged()
        )

    def changes(self, feed: DataFrame) -> DataFrame:
        return deduplicate_stream(feed, "from_acct", "to_acct", *self._FIGURES)

    def absorb(self, batch_df: DataFrame, batch_name: str) -> None:
        legs_by_account = explode_legs(batch_df, *self._FIGURES).groupBy(
            F.col("via").alias("acct")
        )
        write_stateful_batch(
            self._tallies,
            legs_by_account.agg(*FeatureAggregator().of_rows()),
            batch_name,
        )

    def results(self) -> DataFrame:
        return self._tallies.read().select("acct", *FeatureAggregator().features())


class HourlyChannelVolume(Monitor):
    """Transfer counts per day, hour and channel, including how many first arrived late."""

    stateful = True
    _KEY = ("txn_date", "txn_hour", "channel_type")

    def __init__(
        self, spark: SparkSession, directory: str, grace_days: int = 2
    ) -> None:
        super().__init__(spark, directory)
        self.grace_days = grace_days
        agg_funcs = {"txn_count": F.sum, "late_count": F.sum, "txn_amt_max": F.max}
        merge_exprs = [
            agg_func(name).alias(name) for name, agg_func in agg_funcs.items()
        ]
        self._volumes = StoredTable(
            spark, f"{directory}/results", self._KEY, merge_exprs
        )

    def changes(self, feed: DataFrame) -> DataFrame:
        valid_df = feed.dropna(subset=["txn_date"]).filter(
            cleaning.is_time_of_day(F.col("txn_time"))
        )
        # Each transfer emits one row for the total, plus another if any delivery was on time.
        # The late count is the difference, so it does not depend on arrival order.
        is_on_time = f"bigint(delivery_day) - txn_date <= {self.grace_days}"
        on_time_flags = F.expr(
            f"explode(IF({is_on_time}, array(false, true), array(false)))"
        )
        return deduplicate_stream(
            valid_df.withColumn("in_time", on_time_flags),
            "txn_date",
            cleaning.extract_hour(F.col("txn_time")).alias("txn_hour"),
            cleaning.normalize_channel(F.col("channel_type")).alias("channel_type"),
            cleaning.nan_to_null(F.col("txn_amt")).alias("txn_amt"),
            "in_time",
            per="in_time",
        )

    def absorb(self, batch_df: DataFrame, batch_name: str) -> None:
        delta_df = batch_df.groupBy(*self._KEY).agg(
            F.expr("count_if(NOT in_time) AS txn_count"),
            F.expr("count_if(NOT in_time) - count_if(in_time) AS late_count"),
            F.max("txn_amt").alias("txn_amt_max"),
        )
        write_stateful_batch(self._volumes, delta_df, batch_name)

    def results(self) -> DataFrame:
        return self._volumes.read()


class QuickForwards(Monitor):
    """Per-account statistics on outgoing payments made within an hour after an incoming transfer.

    A receipt can arrive long after the payment it precedes in event time, so each batch recomputes
    the account-hours it affects. Joining receipts to payments would produce every pair; instead,
    each payment looks up only the latest receipt, in a window covering at most two hours at
    one-second granularity.

    Duplicate receipts do not affect the result, so only the few quick payments need deduplicating.
    The stream therefore keeps no per-transfer state other than the stored transfers themselves.
    """

    _HOUR = ["via", "hour"]

    def __init__(self, spark: SparkSession, directory: str) -> None:
        super().__init__(spark, directory)
        day_partition = build_day_partition_expr(f"moment / {SECONDS_PER_DAY}")
        self._transfers = StoredTable(
            spark, f"{directory}/transfers", partition=day_partition
        )
        self._hours = StoredTable(spark, f"{directory}/results", self._HOUR)

    def changes(self, feed: DataFrame) -> DataFrame:
        event_time = cleaning.to_event_seconds(F.col("txn_date"), F.col("txn_time"))
        valid_df = (
            filter_inter_account_transfers(feed)
            .withColumn("moment", event_time)
            .dropna(subset=["moment"])
        )
        return valid_df.select(
            "from_acct", "to_acct", "moment", *build_fingerprint_columns()
        )

    def absorb(self, batch_df: DataFrame, batch_name: str) -> None:
        new_df = self._transfers.add(batch_df, batch_name)
        events_df = self._events(new_df)
        if self._transfers.names()[0] != batch_name:
            margin_seconds = 2 * SECONDS_PER_HOUR
            bounds_df = new_df.selectExpr(
                f"explode(array(moment - {margin_seconds}, moment + {margin_seconds})) AS moment"
            )
            affected_hours_df = events_df.select(*self._HOUR).distinct()
            history_df = bloom_prefilter(
                self._events(self._transfers.read(before=batch_name, near=bounds_df)),
                affected_hours_df,
            )
            events_df = events_df.unionByName(
                lookup_join(history_df, affected_hours_df, self._HOUR, "left_semi")
            )
        hot_df, cold_df = split_by_hot_keys(events_df, self._HOUR)
        per_second_df = sum_duplicates(
            hot_df.distinct().drop(*FINGERPRINT_COLUMNS), "payments"
        )
        events_df = cold_df.unionByName(per_second_df, allowMissingColumns=True)
        # Sort payments first within a second, so they cannot match a receipt from the same second.
        window = Window.partitionBy(*self._HOUR).orderBy("moment", F.desc("payments"))
        receipt_time = F.expr("IF(payments = 0, moment, NULL)")
        last_receipt_time = F.max(receipt_time).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        gaps_df = events_df.withColumn("gap", F.col("moment") - last_receipt_time)
        forwards_df = gaps_df.filter(
            f"payments > 0 AND gap <= {SECONDS_PER_HOUR}"
        ).distinct()
        forwards_df = forwards_df.selectExpr(
            *self._HOUR,
            "payments AS quick_forwards",
            "gap AS shortest_gap",
            "moment AS first_forward",
        )
        self._hours.add(self._summed(forwards_df, self._HOUR), batch_name)

    def results(self) -> DataFrame:
        return self._summed(self._hours.read(), ["via"]).withColumnRenamed(
            "via", "acct"
        )

    @staticmethod
    def _events(transfers_df: DataFrame) -> DataFrame:
        """Bucket payments by hour, and receipts by both their own hour and the next."""
        hour = f"floor(moment / {SECONDS_PER_HOUR})"
        hour_buckets = (
            f"explode(sequence({hour}, {hour} + int(side = '{RECEIVED}'))) AS hour"
        )
        is_payment = f"side = '{PAID}'"
        fingerprint_exprs = (
            f"IF({is_payment}, {column}, NULL) AS {column}"
            for column in FINGERPRINT_COLUMNS
        )
        return explode_legs(transfers_df, "moment", *FINGERPRINT_COLUMNS).selectExpr(
            "via",
            "moment",
            hour_buckets,
            f"bigint({is_payment}) AS payments",
            *fingerprint_exprs,
        )

    @staticmethod
    def _summed(df: DataFrame, group_keys: list[str]) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            F.sum("quick_forwards").alias("quick_forwards"),
            F.min("shortest_gap").alias("shortest_gap"),
            F.min("first_forward").alias("first_forward"),
        )


class AlertHits(Monitor):
    """Report, once each, the transfers to or from alerted accounts that are not in the ledger.

    The ledger is scanned for alerted accounts' transfers only once. Each batch is then deduplicated
    against the fingerprints of those transfers and of earlier hits, reading only its own days.
    """

    def __init__(
        self, spark: SparkSession, directory: str, ledger: DataFrame, alerts: DataFrame
    ) -> None:
        super().__init__(spark, directory)
        self._alerts = StoredTable(spark, f"{directory}/alerts").add(
            tag_account_list(alerts, ALERT), INITIAL_BATCH
        )
        self._booked = self._touching(ledger)
        self._seen = SeenTransfers(spark, f"{directory}/seen", self._booked)
        self._hits = StoredTable(spark, f"{directory}/results")

    def absorb(self, batch_df: DataFrame, batch_name: str) -> None:
        self._hits.add(self._seen.add(self._touching(batch_df), batch_name), batch_name)

    def results(self) -> DataFrame:
        return self._hits.read(like=self._booked)

    def _touching(self, transfers_df: DataFrame) -> DataFrame:
        return get_listed_transfers(transfers_df, self._alerts).selectExpr(
            *TRANSFER_COLUMNS,
            "payer_listed AS payer_alerted",
            "payee_listed AS payee_alerted",
        )
