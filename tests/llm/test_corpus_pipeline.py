import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tastemap.scratch import materialize
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, table, token_ids

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Synthetic address, not real PII.
EMAIL_ADDRESS = "nobody.17@mail.example.org"


@pytest.fixture
def data_folder(spark, tmp_path):
    def write_inputs(rows: list[tuple], labels: list[tuple]) -> str:
        table(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        table(spark, "doc_id long, quality int", labels).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        return str(tmp_path)

    return write_inputs


def test_each_stage_processes_previous_stage_output(spark, data_folder):
    texts = {n: random_text(100 + n, n) for n in range(100)}
    texts |= {n: random_text(n, n).replace(" ", "### ") for n in range(100, 140)}
    texts |= {
        200: texts[0],
        201: f"{texts[1]} End.",
        202: f"{random_text(400, 202)} {EMAIL_ADDRESS}",
    }
    rows = [
        (n, text, None, ["a", "b", None][n % 3], len(text)) for n, text in texts.items()
    ]
    rows += [
        rows[2],
        *(
            (None, text, None, "a", None)
            for text in [*EDGE_CASE_TEXTS, random_text(150, 300)]
        ),
    ]
    data_dir = data_folder(rows, [(n, int(n < 100)) for n in range(140)])

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = []
    docs_df = docs_df.withColumns(
        dict.fromkeys(["n_replaced", "size", "kept"], F.lit("own"))
    )
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns[5:] == ["n_replaced", "size", "kept"]
        docs_df = materialize(stage(spark, docs_df, data_dir))
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, pseudonymized, mixed, packed = stage_outputs

    assert {row.doc_id for row in filtered} == {*range(100), 200, 201, 202, None}
    assert sorted(row.doc_id for row in deduplicated if row.doc_id is not None) == [
        *range(100),
        202,
    ]
    (changed_row,) = set(pseudonymized) - set(deduplicated)
    assert (
        changed_row.doc_id == 202
        and EMAIL_ADDRESS not in changed_row.text
        and "@" in changed_row.text
    )
    assert set(mixed) <= set(pseudonymized) and len(mixed) == pytest.approx(
        1.5 * len(pseudonymized), rel=0.1
    )

    expected = Counter()
    for row in mixed:
        ids = np.array(token_ids("byte_bpe_50k.json", row.text), "<u4")
        pieces = np.split(ids, range(len(ids) % 1024 or 1024, len(ids), 1024))
        expected.update((row.doc_id, zlib.crc32(piece)) for piece in pieces)
    assert Counter((row.doc_id, row.ids_crc32) for row in packed) == expected


def test_pipeline_handles_empty_corpus(spark, data_folder):
    assert_rows_equal(corpus_pipeline.run(spark, data_folder([], [])), [])
