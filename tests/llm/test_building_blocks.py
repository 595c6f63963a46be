import random

import pyarrow as pa

from tastemap.llm.arrays import Words, iter_slice_bounds
from tastemap.llm.components import connected_components
from tastemap.llm.joins import split_by_key_bitmap
from tests.comparison import executed_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    connected_component_ids,
    table,
    split_words,
)


def test_word_hashes_match_iff_words_are_equal():
    texts = [
        "unused",
        *EDGE_CASE_TEXTS,
        "abcdefgh abcdefghi abcdefgh\x00 \x00 \x00\x00",
        random_text(3000, 0),
    ]
    actual = Words.of(pa.array(texts)[1:])
    expected = [word for text in texts[1:] for word in split_words(text)]
    assert actual.counts.tolist() == [len(split_words(text)) for text in texts[1:]]
    assert [
        bytes(actual.data[start:end]).decode()
        for start, end in zip(actual.starts, actual.ends)
    ] == expected
    assert (
        len(set(actual.hashes()))
        == len(set(zip(actual.hashes(), expected)))
        == len(set(expected))
    )


def test_slices_cover_every_text_once():
    texts = pa.array(EDGE_CASE_TEXTS * 5)
    slices = [texts[bounds] for bounds in iter_slice_bounds(texts, 2000)]
    assert len(slices) > 5 and pa.concat_arrays(slices) == texts
    assert not list(iter_slice_bounds(texts[:0]))


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(60)] + [
        (500, leaf) for leaf in range(400, 450)
    ]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    edges = [edge for edge in edges if edge[0] != edge[1]]
    df = table(spark, "a long, b long", [*edges, (7, None), (900, 900)])
    actual = connected_components(df, links_per_task=40)
    assert dict(collect_rows(actual)) == connected_component_ids(
        {node for edge in edges for node in edge}, edges
    )


def test_bitmap_split_preserves_rows_and_shuffles_only_keys(spark):
    df = spark.range(2000).selectExpr("nullif(id, 1) AS id", "0 AS bitmap_word")
    candidates, unmatched = split_by_key_bitmap(df, "id", spark.range(0, 2000, 100))
    assert sorted(collect_rows(candidates)) == [(key, 0) for key in range(0, 2000, 100)]
    assert unmatched.count() == 1980
    assert executed_plan(unmatched).count("Exchange hashpartitioning") == 1
