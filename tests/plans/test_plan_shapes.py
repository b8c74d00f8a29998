"""Check the physical plan properties that the main jobs need to scale to large tables."""

import datetime
import re

import pytest

from marketmill.operators.records import file_records
from marketmill.plans import factors
from marketmill.plans.files import queries as files
from marketmill.plans.files.exports import export_in_encodings
from marketmill.plans.funding import queries as funding
from marketmill.plans.ranking import queries as ranking
from marketmill.runtime import materialize
from marketmill.sources.catalog import read_table
from tests.support.frames import count_shuffles, get_executed_plan

FORBIDDEN_PLAN_NODES = (
    "Python",
    "InArrow",
    "InPandas",
    "Cartesian",
    "NestedLoop",
    "Exchange SinglePartition",
)


@pytest.mark.parametrize(
    "query",
    [
        ranking.return_scores,
        ranking.fiscal_growth,
        funding.top_funded_companies,
        funding.page_navigation_links,
        files.statement_import,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partition(
    spark, data_dir, query
):
    plan = get_executed_plan(query(spark, data_dir))
    assert [node for node in FORBIDDEN_PLAN_NODES if node in plan] == []


def test_main_ranking_shuffles_prices_once(
    spark, data_dir, stored_plans, as_on_a_cluster
):
    ranking.four_factor_ranking(spark, data_dir)
    assert [
        node for node in FORBIDDEN_PLAN_NODES if node in "".join(stored_plans)
    ] == []
    (price_history_plan,) = [plan for plan in stored_plans if "adj_close" in plan]
    assert count_shuffles(price_history_plan) == 1


def test_funding_job_deduplicates_extracted_links_instead_of_html(
    spark, data_dir, stored_plans
):
    funding.funding_extraction(spark, data_dir)
    assert [
        node for node in FORBIDDEN_PLAN_NODES if node in "".join(stored_plans)
    ] == []
    latest_fetch_aggs = re.findall(
        r"partial_max\(struct\(fetched_at.*", "".join(stored_plans)
    )
    assert len(latest_fetch_aggs) == 6 and not any(
        "html" in agg for agg in latest_fetch_aggs[:5]
    )


def test_valuation_pushes_down_date_and_period_filters(spark, data_dir):
    prices, earnings = (
        read_table(spark, data_dir, name) for name in ("eod_prices", "fiscal_eps")
    )
    plan = get_executed_plan(
        factors.price_to_earnings(prices, earnings, datetime.date(2012, 3, 8))
    )
    assert "EqualTo(eod_date,2012-03-08)" in plan and "EqualTo(period,TTM)" in plan
    assert "adj_close" not in plan


def test_well_partitioned_files_are_parsed_without_shuffle(spark, data_dir):
    parallelism = spark.sparkContext.defaultParallelism
    files_df = materialize(
        read_table(spark, data_dir, "csv_files").repartition(parallelism)
    )
    assert "Exchange" not in get_executed_plan(file_records(files_df))


def test_export_readback_is_not_broadcast(spark, output):
    df = spark.range(200).selectExpr("id", "repeat('x', 50) AS text")
    plan = get_executed_plan(export_in_encodings(df, ["KOI8-R"], output))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
