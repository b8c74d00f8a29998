"""Streaming jobs that process crawler fetches."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    struct,
    when,
)

from marketmill.operators.joins import salted_join
from marketmill.operators.latest import get_latest_records
from marketmill.plans.funding import documents
from marketmill.plans.funding.crawl import (
    FETCH_ORDER,
    is_document,
    filter_successful_fetches,
)
from marketmill.plans.funding.extraction import parse_document_links
from marketmill.plans.funding.upkeep import get_funding_table
from marketmill.runtime import run_concurrently, materialize, materialize_and_count
from marketmill.sources.merged import MergedTable
from marketmill.sources.versions import IS_DELETED, VersionedTable
from marketmill.streaming.batches import StreamJob

_VERSION_SCHEMA = "fetch_id bigint, fetched_at timestamp_ntz"
_TOTALS_KEY = ["currency_code", "funded_year"]
_TOTALS_SCHEMA = (
    "currency_code string, funded_year int, n_rounds bigint, n_companies bigint,"
    " total_amount decimal(28,2), largest_amount decimal(18,2), _n_amounts bigint"
)
_SUM_COLUMNS = ("n_rounds", "n_companies", "total_amount", "_n_amounts")


class FundingTotals(StreamJob):
    """Incrementally updates ``funding_rounds`` and ``funding_totals`` from fetched documents.

    ``document_versions`` tracks the source fetch of each document's rounds, so stale, late-arriving
    fetches are skipped before parsing. A document's rejected records stay in ``rejected_fetches``
    until a newer fetch replaces them.

    Each batch reads only the stored rounds it replaces and applies the delta to the totals. The
    full table is rescanned only when a year's maximum amount is removed.
    """

    name = "funding_totals"
    streams = ("crawl_pages",)

    @property
    def versions(self) -> MergedTable:
        """The latest fetch of each document."""
        return self.bucketed_table(
            "document_versions", f"json_url string, {_VERSION_SCHEMA}", "json_url"
        )

    @property
    def rejects(self) -> MergedTable:
        """Invalid documents and rejected rounds from each document's latest fetch."""
        schema = "json_url string, fetch_id bigint, round_no int, reason string, raw_text string"
        return self.bucketed_table("rejected_fetches", schema, "json_url")

    @property
    def _totals(self) -> VersionedTable:
        return VersionedTable(
            self.output.spark, self.output.path_of("funding_totals"), _TOTALS_KEY
        )

    def totals(self) -> DataFrame:
        """Return round and company counts and total and maximum amounts per currency and year."""
        return self._totals.read(_TOTALS_SCHEMA).drop("_n_amounts")

    def prepare(self, fetches: DataFrame) -> DataFrame:
        successful_fetches = filter_successful_fetches(
            fetches.filter(is_document(col("url")))
        )
        return successful_fetches.withColumnRenamed("url", "json_url")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(
            documents.parse_documents(self._not_outdated(batch, batch_id))
        )
        rejects = documents.extract_rejects(parsed, "json_url", "fetch_id")
        run_concurrently(
            self.output.spark,
            partial(self._replace_rounds, parsed, batch_id),
            partial(self.rejects.upsert, rejects, keys=parsed),
            partial(self.versions.upsert, parsed),
        )

    def _not_outdated(self, batch: DataFrame, batch_id: int) -> DataFrame:
        latest_fetches = get_latest_records(batch, ["json_url"], FETCH_ORDER)
        if batch_id == 0:
            return latest_fetches
        version = struct(*FETCH_ORDER)
        stored_versions = self.versions.rows_of(batch).select(
            "json_url", version.alias("known")
        )
        # Accept equal versions too: they mean this batch is being replayed after a restart.
        is_current = isnull("known") | (version >= col("known"))
        return (
            latest_fetches.join(stored_versions, "json_url", "left")
            .filter(is_current)
            .drop("known")
        )

    def _replace_rounds(self, parsed: DataFrame, batch_id: int) -> None:
        table = get_funding_table(self.output)
        urls = parsed.select("json_url")
        new_rounds = materialize(documents.extract_typed_rounds(parsed))
        # The delta can only be computed before the upsert, so write the totals first.
        # A batch replayed after a restart keeps any totals it has already committed.
        if self._totals.last_version() <= batch_id:
            self._totals.append(
                self._next_totals(table, urls, new_rounds, batch_id), batch_id + 1
            )
        table.upsert(new_rounds, keys=urls)

    def _next_totals(
        self, table: MergedTable, urls: DataFrame, new_rounds: DataFrame, batch_id: int
    ) -> DataFrame:
        # The first batch initializes the totals from any rows already written by a batch job.
        previous_totals = (
            self._totals.read(_TOTALS_SCHEMA)
            if batch_id
            else _aggregate_totals(table.read())
        )
        parts = {
            "old": previous_totals,
            "new": _aggregate_totals(new_rounds),
            "gone": _aggregate_totals(table.rows_of(urls)),
        }
        labelled = (df.withColumn("part", lit(name)) for name, df in parts.items())
        part = col("part")
        max_amount = col("largest_amount")
        sign = when(part == "gone", -1).otherwise(1)
        # Break ties on amount by preferring added rounds, then removed rounds, then previous totals.
        max_entry = F.max(
            struct(max_amount, array_position(lit(["old", "gone", "new"]), part), part)
        )
        sums = (F.sum(sign * col(name)).alias(name) for name in _SUM_COLUMNS)
        totals = (
            reduce(DataFrame.unionByName, labelled)
            .groupBy(*_TOTALS_KEY)
            .agg(*sums, max_entry.alias("top"))
        )

        is_max_stale = (col("top.part") == "gone") & (col("_n_amounts") > 0)
        totals, n_stale = materialize_and_count(totals, is_max_stale)
        totals = totals.withColumn("largest_amount", col("top.largest_amount"))
        if n_stale:
            rounds = (
                table.read().join(urls, "json_url", "left_anti").unionByName(new_rounds)
            )
            recomputed_max = _aggregate_totals(rounds).select(*_TOTALS_KEY, max_amount)
            totals = totals.drop(max_amount).join(recomputed_max, _TOTALS_KEY, "left")
        has_amounts = col("_n_amounts") > 0
        return totals.select(
            *_TOTALS_KEY,
            "n_rounds",
            "n_companies",
            when(has_amounts, col("total_amount"))
            .cast("decimal(28,2)")
            .alias("total_amount"),
            when(has_amounts, max_amount).alias("largest_amount"),
            "_n_amounts",
            (col("n_rounds") == 0).alias(IS_DELETED),
        )


def _aggregate_totals(rounds: DataFrame) -> DataFrame:
    return (
        rounds.dropna(subset=_TOTALS_KEY)
        .groupBy(*_TOTALS_KEY)
        .agg(
            count("*").alias("n_rounds"),
            count_distinct("json_url").alias("n_companies"),
            F.sum("amount").alias("total_amount"),
            F.max("amount").alias("largest_amount"),
            count("amount").alias("_n_amounts"),
        )
    )


class LinkResolution(StreamJob):
    """Joins watch-list links to their document fetches, regardless of arrival order.

    A stream-stream join would pair every link with every fetch of its URL. Instead, a stateful
    aggregation counts fetches per URL, and each link is joined to the stored counts on arrival
    and whenever its URL's count changes.
    """

    name = "link_resolution"
    streams = ("link_lines", "crawl_pages")

    @property
    def table(self) -> MergedTable:
        """The fetch count and latest fetch for each link."""
        schema = f"line_id bigint, json_url string, n_fetches bigint, {_VERSION_SCHEMA}"
        return self.bucketed_table("watched_links", schema, "json_url", "line_id")

    @property
    def fetched_urls(self) -> MergedTable:
        """The fetch count and latest fetch for each URL, even if no link references it yet."""
        schema = f"json_url string, n_fetches bigint, {_VERSION_SCHEMA}"
        return self.bucketed_table("fetched_urls", schema, "json_url")

    def prepare(self, lines: DataFrame, fetches: DataFrame) -> DataFrame:
        links = (
            parse_document_links(lines)
            .filter(isnull("reason"))
            .select("line_id", "json_url")
        )
        fetch_counts = (
            filter_successful_fetches(fetches)
            .groupBy(col("url").alias("json_url"))
            .agg(
                count("*").alias("n_fetches"), F.max(struct(*FETCH_ORDER)).alias("last")
            )
            .select("json_url", "n_fetches", "last.*")
        )
        return links.unionByName(fetch_counts, allowMissingColumns=True)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        updates = materialize(batch)
        fetch_counts = updates.filter(isnull("line_id"))
        self.fetched_urls.upsert(fetch_counts)

        candidate_links = self.table.read_partitions_of(fetch_counts)
        stale_links = salted_join(
            candidate_links, fetch_counts, "json_url", "left_semi"
        )
        link_keys = (df.select("line_id", "json_url") for df in (updates, stale_links))
        pending_links = materialize(DataFrame.union(*link_keys).dropna().distinct())
        resolved = salted_join(
            pending_links,
            self.fetched_urls.read_partitions_of(pending_links),
            "json_url",
            "left",
        )
        self.table.upsert(resolved.fillna(0, "n_fetches"))
