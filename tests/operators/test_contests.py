import random
import tracemalloc

import pytest

from marketmill.operators import contests
from tests.support.frames import create_df, get_max_partition_fraction

CLAIMS_SCHEMA = "key string, claimant int"


def find_contested_sequentially(keys_by_claimant):
    claimed_keys = set()
    for claimant, keys in enumerate(keys_by_claimant):
        if claimed_keys.isdisjoint(keys):
            claimed_keys.update(keys)
        else:
            yield claimant


def run_contested(spark, keys_by_claimant):
    claims = [
        (str(key), claimant)
        for claimant, keys in enumerate(keys_by_claimant)
        for key in keys
    ]
    return contests.find_conflicting_claims(create_df(spark, CLAIMS_SCHEMA, claims))


@pytest.mark.parametrize("n_claims", [0, 10**9], ids=["one_group", "many_groups"])
def test_losing_claimants_match_sequential_reference(
    spark, monkeypatch, as_on_a_cluster, n_claims
):
    rng = random.Random(4)
    keys_by_claimant = [
        {(n % 60, rng.randrange(25)) for _ in range(3)} for n in range(1200)
    ]
    keys_by_claimant += [{"hot", n} for n in range(600)]
    max_partition_fractions = []
    original_sweep = contests._swept

    def spy_sweep(claims_df):
        max_partition_fractions.append(get_max_partition_fraction(claims_df))
        return original_sweep(claims_df)

    monkeypatch.setattr(contests, "_swept", spy_sweep)
    losers_df = contests.find_losing_claimants(
        run_contested(spark, keys_by_claimant), n_claims
    )
    assert sorted(claimant for (claimant,) in losers_df.collect()) == list(
        find_contested_sequentially(keys_by_claimant)
    )
    assert max_partition_fractions[0] < 0.3 or not n_claims


def test_deduplicates_conflicts_with_identical_claimants(spark):
    keys_by_claimant = [range(3000), range(1000, 4000), range(2000, 5000), ["alone"]]
    assert run_contested(spark, keys_by_claimant).count() == 2 + 3 + 2


def test_sweep_resolves_conflict_chain_in_constant_memory():
    chain = ((n, key, key) for n in range(100_000) for key in (n, n + 1))
    tracemalloc.start()
    counts_by_parity = [0, 0]
    for loser in contests.sweep_claims(chain):
        counts_by_parity[loser % 2] += 1
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert counts_by_parity == [0, 50_000] and peak_bytes < 500_000
