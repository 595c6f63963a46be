import random

import pytest

from tastemap.operators import flow_grid
from tastemap.operators.columns import create_literal_df
from tastemap.operators.walk_analysis import personalized_pagerank
from tests import brute_force
from tests.comparison import collect_rows


def test_tiled_pagerank_matches_brute_force_without_reshuffling_edges(
    spark, as_if_large, monkeypatch, shuffled_for_tables
):
    monkeypatch.setattr(flow_grid, "_EDGES_PER_TILE", 500)
    monkeypatch.setattr(flow_grid, "_EDGES_PER_ROW", 420)
    rng = random.Random(1)
    edges = {(src, dst): rng.randint(1, 9) for src in range(40) for dst in range(42)}
    rows = [(*edge, cnt) for edge, cnt in edges.items()]
    scores = dict(
        collect_rows(
            personalized_pagerank(
                create_literal_df(spark, "src long, dst long, cnt long", rows)
            )
        )
    )
    assert scores == pytest.approx(brute_force.walk_rank(edges), rel=0.001, abs=0)
    assert 0 < shuffled_for_tables[-1] < len(edges) / 10
