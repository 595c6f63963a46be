import random
from collections import Counter
from itertools import pairwise

import pytest

from tastemap.operators.columns import create_literal_df
from tastemap.operators.transitions import transition_count_deltas
from tastemap.scratch import materialize
from tests.comparison import assert_rows_equal


def count_transitions(likes: list[tuple]) -> Counter:
    return Counter((a[2], b[2]) for a, b in pairwise(sorted(likes)) if a[0] == b[0])


@pytest.mark.parametrize("split", [False, True], ids=["whole users", "split user"])
def test_late_likes_update_transitions_in_one_shuffle(
    spark, request, shuffled_for_tables, split
):
    if split:
        request.getfixturevalue("as_if_large")
    randrange = random.Random(2).randrange
    likes = [
        (randrange(2) * randrange(150), randrange(30), randrange(4))
        for _ in range(1200)
    ]
    old, new = likes[:800], likes[800:]
    dfs = (
        create_literal_df(spark, "user_id long, ts long, movie_id long", rows)
        for rows in (old, new)
    )
    deltas_df = materialize(transition_count_deltas(*dfs))
    assert split or sum(shuffled_for_tables) < 1.5 * len(likes)
    expected = count_transitions(likes)
    expected.subtract(count_transitions(old))
    assert_rows_equal(
        deltas_df, [(*pair, delta) for pair, delta in expected.items() if delta]
    )
