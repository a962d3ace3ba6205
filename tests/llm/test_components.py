import itertools
import random
from collections import defaultdict
from collections.abc import Iterable

import pytest

from pannier.llm import components
from pannier.session import create_local_df


def brute_force_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    neighbours, roots = defaultdict(set), {}
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack.extend(neighbours[node])
    return roots


@pytest.mark.parametrize("links_per_part", [100, 10**6])
def test_matches_brute_force_on_path_star_and_random_graphs(
    spark, monkeypatch, links_per_part
):
    monkeypatch.setattr(components, "LINKS_PER_PART", links_per_part)
    rng = random.Random(0)
    edges = [
        *itertools.pairwise(range(-500, 0)),
        *itertools.pairwise(rng.sample(range(2**62, 2**63 - 1), 500)),
    ]
    edges += [(3000, leaf) for leaf in range(2000, 3000)] + [
        rng.choices(range(1000), k=2) for _ in range(600)
    ]
    result = components.connected_components(
        create_local_df(spark, [*edges, *edges[:9], (1, None)], "a bigint, b bigint")
    )
    assert sorted(result.collect()) == sorted(
        pair for pair in brute_force_components(edges).items() if pair[0] != pair[1]
    )
