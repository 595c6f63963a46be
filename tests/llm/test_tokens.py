import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from tastemap.llm import queries
from tastemap.llm.grammar import compress
from tastemap.llm.shard_file import ShardReader, encode_shard
from tastemap.llm.token_shards import (
    read_manifest,
    read_token_range,
    read_token_shards,
    write_token_shards,
)
from tastemap.llm.tokens import Encoder, get_tokenizer_path
from tests.comparison import assert_rows_equal, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text, token_ids

WORD_BPE = "word_bpe_49k.json"


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(0)
    encoder = Encoder(get_tokenizer_path(name), 2)
    fragments = [*"  \n\t,.'sd7ΣİéÁ  \x85\x1c🙂", "the", "<|endoftext|>"]
    for _ in range(3):
        texts = EDGE_CASE_TEXTS + [
            "".join(rng.choices(fragments, k=n % 30)) for n in range(2000)
        ]
        ids, lengths = encoder.encode(pa.array(texts))
        expected = [token_ids(name, text) for text in texts]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, lengths.cumsum()[:-1])
        ] == expected


def test_encodes_full_text_when_tokenizer_merges_across_spaces(tmp_path):
    vocabulary = {"e": 0, " ": 1, "e ": 3}
    Tokenizer(models.BPE(vocabulary, [("e", " ")])).save(
        str(tmp_path / "spanning.json")
    )
    ids, _ = Encoder(str(tmp_path / "spanning.json"), 2).encode(pa.array(["e e", None]))
    assert ids.tolist() == [3, 0, 2, 2]


@pytest.mark.parametrize(
    "ids",
    [
        [5],
        [0] * 1001,
        [1, 2, 3] * 700,
        np.random.default_rng(0).zipf(1.5, 30_000) % 70_000,
    ],
    ids=["one id", "a run", "a cycle", "skewed"],
)
def test_shard_supports_arbitrary_range_reads(ids):
    ids, rng = np.array(ids, "<u4"), random.Random(0)
    reader = ShardReader(
        pa.BufferReader(encode_shard(pa.array([7]), np.array([len(ids)]), ids))
    )
    ranges = [sorted(rng.choices(range(len(ids) + 3), k=2)) for _ in range(200)]
    for start, stop in [
        (0, len(ids)),
        *ranges,
        *((start, start + 1) for start, _ in ranges),
    ]:
        assert np.array_equal(reader.read(start, stop), ids[start:stop])


def test_compress_creates_rule_for_most_frequent_overlapping_pair():
    ids = np.array(
        [token for n in range(10, 15) for token in (1, 2, 3, n, 2, 3, n + 10)], "<u4"
    )
    grammar, symbols = compress(ids)
    assert grammar.rules.tolist() == [[2, 3], [1, grammar.terminals]]
    assert grammar.lengths[grammar.terminals :].tolist() == [2, 3]
    assert len(symbols) == 20


def test_corpus_round_trips_in_doc_id_order(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(500, 0) * 40,
        *(random_text(30 + n, n) for n in range(60)),
    ]
    rows = [
        *enumerate(texts, start=-3),
        (99, texts[9]),
        (99, texts[9]),
        (None, "Last."),
    ]
    shuffled_df = make_documents(spark, random.Random(0).sample(rows, len(rows)))
    path = f"file://{tmp_path}/a corpus"
    encoder = Encoder(get_tokenizer_path(WORD_BPE), 2)
    write_token_shards(
        shuffled_df.withColumn("start", F.lit(0)), encoder, path, shard_tokens=600
    )
    # Simulate a failed task by leaving a corrupt orphan file that is not in the manifest.
    (tmp_path / "a corpus/shards/000000-00000-lost.tokens").write_bytes(b"half")

    actual = sorted(read_token_shards(spark, path).collect(), key=lambda row: row.start)
    expected = [token_ids(WORD_BPE, text) for _, text in rows]
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == np.cumsum(
        [*map(len, expected)]
    ).tolist()

    all_tokens = sum(expected, [])
    manifest = read_manifest(spark, path).collect()
    assert (
        read_token_range(spark, path, 70, len(all_tokens) - 900).tolist()
        == all_tokens[70:-900]
    )
    assert len(manifest) > 10 and sum(shard.n_bytes for shard in manifest) < 2 * len(
        all_tokens
    )
    with pytest.raises(FileExistsError):
        write_token_shards(shuffled_df, encoder, path)


def test_token_digest_query_matches_tokenizer(spark, small_dir):
    expected, start = [], 0
    for doc_id, text in run_sql(
        "SELECT doc_id, text FROM documents ORDER BY 1", small_dir
    ):
        ids = np.array(token_ids(WORD_BPE, text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(queries.stored_token_digests(spark, small_dir), expected)


def test_empty_corpus_round_trips(spark, tmp_path):
    write_token_shards(
        make_documents(spark, []),
        Encoder(get_tokenizer_path(WORD_BPE), 2),
        str(tmp_path),
    )
    assert_rows_equal(read_token_shards(spark, str(tmp_path)), [])
