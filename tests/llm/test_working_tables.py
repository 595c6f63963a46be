from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tastemap.llm.near_duplicates import near_duplicate_components
from tastemap.llm.sentence_spans import remove_repeated_spans
from tastemap.llm.surrogates import replace_personal_data
from tastemap.scratch import new_scratch_path
from tests.llm.corpus import make_documents, random_text

# Synthetic address, not real PII.
EMAIL_ADDRESS = "nobody.17@mail.example.org"


@pytest.mark.parametrize(
    "operator",
    [
        near_duplicate_components,
        remove_repeated_spans,
        lambda df: replace_personal_data(df, b"made up"),
    ],
    ids=["near duplicates", "repeated spans", "surrogates"],
)
def test_only_one_scratch_table_remains_and_contains_no_pii(spark, operator):
    text = f"{random_text(40, 0)} {EMAIL_ADDRESS}"
    scratch_dir = Path(urlparse(new_scratch_path(spark)).path).parent
    existing_paths = set(scratch_dir.iterdir())
    result_df = operator(make_documents(spark, [(1, text), (2, text)]))
    (remaining_path,) = set(scratch_dir.iterdir()) - existing_paths
    assert EMAIL_ADDRESS not in str(pq.read_table(remaining_path).to_pylist())
    assert len(result_df.collect()) == 2
