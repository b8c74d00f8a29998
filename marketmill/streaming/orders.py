"""Streaming ingestion of order messages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, year, zeroifnull

from marketmill.plans.files.imports import ORDER_MESSAGE_BINDING, bind_order_messages
from marketmill.runtime import run_concurrently, materialize
from marketmill.sources.merged import MergedTable, month_partition
from marketmill.streaming.batches import BatchLog, StreamJob

TOTAL_COLUMNS = ("n_bound", "n_rejected", "total_num")


class OrderImport(StreamJob):
    """Ingests each message once into ``orders`` or ``rejected_orders`` and updates daily totals.

    Redeliveries can arrive arbitrarily late, so a watermark cannot bound the deduplication state.
    The two output tables serve as that state instead. Duplicates share the original's ``sent_at``,
    so each batch is deduplicated against the IDs in only the month partitions it touches.
    """

    name = "order_import"
    streams = ("csv_records",)

    @property
    def table(self) -> MergedTable:
        """Control totals per send date."""
        schema = "sent_on date, n_bound bigint, n_rejected bigint, total_num bigint"
        return MergedTable(
            self.output, "order_totals", schema, ["sent_on"], year("sent_on")
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.withColumn("month", month_partition("sent_at"))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        order_log = BatchLog(self.output, "orders", ["month"])
        reject_log = BatchLog(self.output, "rejected_orders", ["month"])
        messages = materialize(bind_order_messages(batch.distinct()))
        if batch_id > 0:
            ids = messages.select("record_id", "month")
            processed_ids = order_log.before(batch_id, ids).union(
                reject_log.before(batch_id, ids)
            )
            messages = materialize(
                messages.join(processed_ids, "record_id", "left_anti")
            )

        order_columns = ORDER_MESSAGE_BINDING.columns.names
        is_valid = isnull("reason")
        valid_orders = messages.filter(is_valid).select(
            "record_id", "sent_at", *order_columns, "month"
        )
        run_concurrently(
            self.output.spark,
            partial(order_log.store, valid_orders, batch_id),
            partial(
                reject_log.store,
                messages.filter(~is_valid).drop(*order_columns),
                batch_id,
            ),
            partial(self._add_to_totals, messages, batch_id),
        )

    def _add_to_totals(self, messages: DataFrame, batch_id: int) -> None:
        is_valid = isnull("reason")
        batch_totals = messages.groupBy(col("sent_at").cast("date")).agg(
            count_if(is_valid), count_if(~is_valid), zeroifnull(F.sum("num"))
        )
        log = BatchLog(self.output, "order_counts")
        self.table.upsert(
            log.add_up(
                batch_totals.toDF("sent_on", *TOTAL_COLUMNS), batch_id, "sent_on"
            )
        )
