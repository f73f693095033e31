import random
from itertools import combinations

import pytest

from govlake.operators.similarity import find_similar_owners
from govlake.sources.scratch import Scratch
from tests.building import make_df
from tests.comparing import row_multiset


def find_similar_pairs(spark, item_sets: dict, threshold: float, min_size: int):
    rows = [(owner, str(item)) for owner, items in item_sets.items() for item in items]
    memberships = make_df(spark, "owner string, item string", rows + rows[::7])
    return find_similar_owners(memberships, threshold, min_size, Scratch(spark))


@pytest.mark.parametrize("threshold, least_size", [(0.8, 3), (0.5, 1), (1, 2)])
def test_finds_all_pairs_meeting_jaccard_threshold(spark, threshold, least_size):
    rng, item_sets = random.Random(3), {}
    for size in (1, 3, 4, 5, 8, 10, 16, 20, 24, 40, 45, 50, 55, 120):
        base_items = rng.sample(range(150), size)
        for variant in range(9):
            sampled_items = rng.sample(base_items, size - rng.randint(0, size // 4))
            item_sets[f"{size}-{variant}"] = {
                *sampled_items,
                *rng.sample(range(12), rng.randint(0, 2)),
            }
    expected = [
        (a, b, len(item_sets[a] & item_sets[b]), len(item_sets[a] | item_sets[b]))
        for a, b in combinations(
            sorted(owner for owner in item_sets if len(item_sets[owner]) >= least_size),
            2,
        )
        if len(item_sets[a] & item_sets[b]) / len(item_sets[a] | item_sets[b])
        >= threshold
    ]
    assert expected
    assert row_multiset(
        find_similar_pairs(spark, item_sets, threshold, least_size)
    ) == row_multiset(expected)


def test_many_identical_sets_produce_each_pair_once(spark):
    duplicate_count = 1100
    item_sets = {f"copy-{i}": range(4) for i in range(duplicate_count)} | {
        "wider": range(5)
    }
    pairs = find_similar_pairs(spark, item_sets, 0.8, 3).filter("owner_a < owner_b")
    counts = pairs.selectExpr("count(*)", "count(DISTINCT owner_a, owner_b)").first()
    assert tuple(counts) == (duplicate_count * (duplicate_count + 1) // 2,) * 2
