"""Streaming job that serves lookup requests against the keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, year, zeroifnull

from marketmill.plans.keys.loading import name_table, refused_name_table
from marketmill.runtime import materialize
from marketmill.sources.merged import MergedTable
from marketmill.streaming.batches import BatchLog, StreamJob

OUTCOMES = ("found", "refused", "unknown")
TOTAL_COLUMNS = ("n_requests", *(f"n_{outcome}" for outcome in OUTCOMES), "value_sum")


class LookupService(StreamJob):
    """Serves each request once from the keyed table loaded into the same output folder.

    Each request appends a row to ``lookup_answers`` with its value and ``outcome``: ``found``,
    ``refused`` (the name appears only in rejected batches) or ``unknown``. Each micro-batch looks
    up only its own names and sees all loads completed by that point.
    """

    name = "lookup_service"
    streams = ("key_lookups",)

    @property
    def table(self) -> MergedTable:
        """Outcome counts and the sum of matched values per request date."""
        schema = ", ".join(
            ["request_day date", *(f"{name} bigint" for name in TOTAL_COLUMNS)]
        )
        key = "request_day"
        return MergedTable(self.output, "lookup_totals", schema, [key], year(key))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        name_lookups = materialize(name_table(self.output).look_up(materialize(batch)))
        outcome = when(col("is_found"), "found").when(col("is_refused"), "refused")
        results = refused_name_table(self.output).look_up(name_lookups, "is_refused")
        results = results.select(
            *batch.columns, outcome.otherwise("unknown").alias("outcome"), "i"
        )
        stored_results = BatchLog(self.output, "lookup_answers").store(
            results, batch_id
        )
        self._add_to_totals(stored_results, batch_id)

    def _add_to_totals(self, results: DataFrame, batch_id: int) -> None:
        counts = (count_if(col("outcome") == outcome) for outcome in OUTCOMES)
        by_day = results.groupBy(col("requested_at").cast("date"))
        batch_totals = by_day.agg(count("*"), *counts, zeroifnull(F.sum("i")))
        log = BatchLog(self.output, "lookup_counts")
        self.table.upsert(
            log.add_up(
                batch_totals.toDF("request_day", *TOTAL_COLUMNS),
                batch_id,
                "request_day",
            )
        )
