"""Check that a stream run in three increments with an interruption matches a single run.

Single-run results are verified against SQL and reference models in other tests.
"""

import shutil
from concurrent.futures import ThreadPoolExecutor, wait
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from marketmill.plans.keys.loading import load_batches
from marketmill.sources.catalog import read_table
from marketmill.sources.output import OutputFolder
from marketmill.streaming.funding import FundingTotals, LinkResolution
from marketmill.streaming.lookups import LookupService
from marketmill.streaming.orders import OrderImport
from marketmill.streaming.prices import (
    FeedHealth,
    LiveValuation,
    PriceFileImport,
    ReturnScores,
)
from tests.support.frames import assert_same_rows
from tests.support.runs import MAX_CONCURRENT_QUERIES

STORED_TABLES = {
    LiveValuation: ["live_valuation"],
    ReturnScores: ["live_scores"],
    FeedHealth: ["feed_health", "unkeyed_quotes"],
    PriceFileImport: ["file_prices", "refused_price_files", "faulty_price_files"],
    FundingTotals: ["funding_totals", "funding_rounds", "rejected_fetches"],
    LinkResolution: ["watched_links"],
    OrderImport: ["order_totals", "orders", "rejected_orders"],
    LookupService: ["lookup_totals", "lookup_answers"],
}


def copy_part_to_inbox(job, source, inbox, part):
    for name in job.streams:
        (inbox / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        part_file = f"{name}.parquet/part-{part}.parquet"
        shutil.copy(Path(source) / part_file, inbox / part_file)


def make_job_stopping_before_checkpoint(kind):
    class InterruptedJob(kind):
        def handle(self, batch, batch_id):
            super().handle(batch, batch_id)
            raise InterruptedError

    return InterruptedJob


def run_at_once_and_in_steps(spark, odd_dir, folder, kind):
    baseline, incremental = (
        OutputFolder(spark, str(folder / name)) for name in ("once", "steps")
    )
    if kind is LookupService:
        for output in (baseline, incremental):
            load_batches(
                read_table(spark, odd_dir, "key_inserts"), output, index_refused=True
            )
    kind(baseline).catch_up(odd_dir)

    inbox = folder / "inbox"
    for name in kind.lookups:
        shutil.copytree(f"{odd_dir}/{name}.parquet", inbox / f"{name}.parquet")
    copy_part_to_inbox(kind, odd_dir, inbox, 2)
    kind(incremental).catch_up(str(inbox))
    copy_part_to_inbox(kind, odd_dir, inbox, 0)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        make_job_stopping_before_checkpoint(kind)(incremental).catch_up(str(inbox))
    copy_part_to_inbox(kind, odd_dir, inbox, 1)
    kind(incremental).catch_up(str(inbox))
    return baseline, incremental


@pytest.fixture(scope="module")
def runs(spark, odd_dir, tmp_path_factory):
    """Run the first job alone while PySpark initializes streaming, then the rest concurrently."""
    futures = {}
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        for kind in STORED_TABLES:
            folder = tmp_path_factory.mktemp(kind.name)
            futures[kind] = pool.submit(
                run_at_once_and_in_steps, spark, odd_dir, folder, kind
            )
            if len(futures) == 1:
                wait(futures.values())
    return futures


@pytest.mark.parametrize("kind", STORED_TABLES, ids=lambda kind: kind.name)
def test_restarts_do_not_lose_or_duplicate_rows(runs, kind):
    baseline, incremental = runs[kind].result()
    for name in STORED_TABLES[kind]:
        assert_same_rows(
            *(
                folder.read_table(name).drop("batch_id")
                for folder in (incremental, baseline)
            )
        )
