"""Tests that compare packed link records with direct NumPy computations on the same links."""

import numpy as np
import pyarrow as pa
import pytest

from rankloom.operators import packed

WIDTH = 300
RULES = [
    packed.PropagationRule([1.0, 0.5, 0.0], "old", 0.01, 0.85),
    packed.PropagationRule([0.25, 1.0, 0.75], "new", 0.01, 0.85),
]


def random_links(count):
    rng = np.random.default_rng(count)
    return {
        "source": rng.integers(0, WIDTH, count),
        "target": (WIDTH * rng.random(count) ** 4).astype(int),
        "type_index": rng.integers(0, 3, count),
        "copies_old": rng.choice([0.0, 1.0, 2.5], count),
        "copies_new": rng.choice([1.0, 2.0**40], count),
    }


def make_packed_record(links):
    return next(
        packed.records(
            pa.Table.from_pylist([packed.encode_arrays(packed.pack_links(links))])
        )
    )


@pytest.mark.parametrize("count", [1, 5000])
def test_weighted_sums_computes_all_scenarios_in_one_call(count):
    links = random_links(count)
    contributions = np.random.default_rng(0).random((WIDTH, len(RULES)))
    sums = packed.weighted_sums(
        [make_packed_record(links)] * 2, RULES, WIDTH, contributions
    )
    for actual, scenario_contributions, rule in zip(sums.T, contributions.T, RULES):
        expected = 2 * np.bincount(
            links["target"],
            scenario_contributions[links["source"]] * rule.weights(links),
            WIDTH,
        )
        assert actual == pytest.approx(expected, rel=1e-12)


def test_weight_is_computed_once_for_links_differing_only_in_endpoints():
    assert (
        len(RULES[0].weights(packed.decoded(make_packed_record(random_links(5000)))))
        == 3 * 3 * 2
    )


def test_unpack_links_between_filters_by_source_and_target_masks():
    links = random_links(5000)
    source_mask = np.arange(WIDTH) % 2 == 0
    target_mask = np.arange(WIDTH) % 3 == 0
    actual = packed.unpack_links_between(
        make_packed_record(links), source_mask, target_mask
    )
    link_mask = source_mask[links["source"]] & target_mask[links["target"]]
    assert sorted(zip(*(actual[name] for name in links))) == sorted(
        zip(*(values[link_mask] for values in links.values()))
    )
