import math
import random
import statistics

import pytest

from marketmill.functions.moments import (
    NullPolicy,
    deviation,
    merge_summaries,
    sharpe,
    summarize,
)
from marketmill.functions.numbers import finite, squared_norm
from tests.support.frames import assert_column_results, create_df


def summarize_values(spark, values):
    return create_df(spark, "x double", [(x,) for x in values]).agg(*summarize("x"))


def test_null_policy_affects_only_standard_deviation(spark):
    scores = (
        summarize_values(spark, [1.0, 0.0, None])
        .select(*map(sharpe, NullPolicy))
        .first()
    )
    assert list(scores) == pytest.approx(
        [1.0, 0.5 / math.sqrt(2 / 9), 0.5 / math.sqrt(1 / 6)]
    )


@pytest.mark.parametrize("values", [[0.1] * 3, [0.3], [None], []])
def test_sharpe_is_null_for_constant_or_empty_series(spark, values):
    assert (
        list(summarize_values(spark, values).select(*map(sharpe, NullPolicy)).first())
        == [None] * 3
    )


@pytest.mark.parametrize("spread", [1.0, 1e-9, 0.0])
def test_merged_summaries_match_overall_statistics(spark, spread):
    rng = random.Random(1)
    rows = [
        (int(rng.random() ** 3 * 9), 0.1 + spread * rng.random()) for _ in range(200)
    ]
    grouped = create_df(spark, "part int, x double", [*rows, (99, None)]).groupBy(
        "part"
    )
    merged = (
        grouped.agg(*summarize("x"))
        .agg(*merge_summaries())
        .select("n_rows", "mean", deviation())
        .first()
    )
    values = [x for _, x in rows]
    expected = [201, statistics.mean(values), statistics.pstdev(values)]
    assert list(merged) == pytest.approx(expected, rel=1e-6, abs=1e-15)


def test_non_finite_values_become_null(spark):
    cases = {math.nan: None, math.inf: None, -math.inf: None, -1e308: -1e308}
    assert_column_results(spark, finite, cases, "double")


def test_large_ranks_do_not_overflow(spark):
    assert_column_results(
        spark, lambda rank: squared_norm(rank, rank), {2**40: 2.0**81}, "bigint"
    )
