import random
import re

from pyspark.sql import functions as F

from tastemap.llm.sentence_spans import SpanRule, remove_repeated_spans
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_words, random_text


def brute_force(rows: list[tuple], rule: SpanRule) -> list[tuple]:
    seen_spans, cleaned_rows = set(), []
    for doc_id, text in sorted(rows):
        sentences = re.findall(r"[^.\n]+(?:[.\n]\s*|$)", text)
        duplicate_indices, repeat_count = set(), 0
        for start in range(len(sentences)):
            for stop in range(start + rule.sentences, len(sentences) + 1):
                if (
                    len(span := tuple("".join(sentences[start:stop]).split()))
                    >= rule.words
                ):
                    duplicate_indices.update(
                        range(start, stop) if span in seen_spans else ()
                    )
                    repeat_count += span in seen_spans
                    seen_spans.add(span)
                    break
        retained_sentences = (
            sentence
            for i, sentence in enumerate(sentences)
            if i not in duplicate_indices
        )
        cleaned_rows.append((doc_id, "".join(retained_sentences), repeat_count))
    return cleaned_rows


def test_span_removal_matches_brute_force(spark, as_if_large):
    rng = random.Random(0)
    rule = SpanRule(sentences=3, words=10)
    sentence_pool = [
        " ".join(random_words(rng.randint(1, 7), seed)) for seed in range(12)
    ]
    terminators = [". ", ".  ", ".\n", "\n"]
    rows = [
        (
            doc_id,
            "".join(
                s + rng.choice(terminators) for s in rng.choices(sentence_pool, k=30)
            ),
        )
        for doc_id in rng.sample(range(-50, 50), 80)
    ]
    expected = brute_force(rows, rule)
    assert 20 < sum(repeat_count > 0 for *_, repeat_count in expected) < 80
    assert_rows_equal(
        remove_repeated_spans(make_documents(spark, rows), rule), expected
    )


def test_removes_repeated_passages_within_sentences_and_without_punctuation(spark):
    passage = random_text(64, 0)
    unpunctuated = " ".join(random_words(120, 1))
    cjk_text = "".join(f"第{number}句。" for number in range(25))
    texts = [
        passage,
        f"Own words {passage} go on",
        unpunctuated,
        f"before it {unpunctuated} after it",
    ]
    texts += [cjk_text, f"前言。{cjk_text}结束。", random_text(30_000, 2)]
    rows = collect_rows(remove_repeated_spans(make_documents(spark, enumerate(texts))))
    cleaned_texts = [text for _, text, _ in sorted(rows)]
    assert cleaned_texts[::2] == texts[::2]
    assert cleaned_texts[1] == f"Own words {random_text(8, 0)} go on"
    assert re.fullmatch(r"before it (\w+ ){0,35}after it", cleaned_texts[3])
    assert cleaned_texts[5] == "前言。结束。"


def test_detects_unpunctuated_fifty_word_repeats_regardless_of_vocabulary_size(spark):
    rng, rows = random.Random(1), []
    for i, vocabulary_size in enumerate([1, 2, 3, 5, 50] * 40):
        passage = rng.choices(random_words(vocabulary_size, i), k=50)
        for doc_id in (i, 1000 + i):
            prefix, suffix = (
                random_words(rng.randint(0, 9), rng.random()) for _ in range(2)
            )
            rows.append((doc_id, " ".join(prefix + passage + suffix)))
    duplicates_df = remove_repeated_spans(make_documents(spark, rows)).filter(
        "doc_id >= 1000"
    )
    assert_rows_equal(
        duplicates_df.select(F.col("n_repeated_spans") > 0), [(True,)] * 200
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    text = random_text(40, 3)
    rows = [*enumerate(EDGE_CASE_TEXTS * 2), (20, text), (20, text), (21, "Short.")]
    duplicate_rows = [(21, text), (None, text)]
    colliding_columns = dict.fromkeys(
        ["n_repeated_spans", "edit_key", "key", "a.b"], F.lit(9)
    )
    cleaned_df = remove_repeated_spans(
        make_documents(spark, rows + duplicate_rows).withColumns(colliding_columns)
    )
    emptied_rows = [(doc_id, "", 3, 9, 9, 9) for doc_id, _ in duplicate_rows]
    assert_rows_equal(cleaned_df, [(*row, 0, 9, 9, 9) for row in rows] + emptied_rows)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(remove_repeated_spans(make_documents(spark, [])), [])
