"""Tests for PII pseudonymization. All names, addresses, numbers and tokens are synthetic."""

import re
from ipaddress import ip_address

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tastemap.llm import entities, names, queries
from tastemap.llm.surrogate_values import propose_surrogate, render
from tastemap.llm.surrogates import assign_surrogates, replace_personal_data
from tests.comparison import assert_rows_equal, collect_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    random_text,
    table,
)

SECRET = b"made up"


@pytest.mark.parametrize(
    ("text", "kind", "shape"),
    [
        (
            "to kim.42@mail.example.org.",
            "email",
            r"to [a-z]{3}\.\d\d@[a-z]{4}\.[a-z]{7}\.org\.",
        ),
        ("...bo@example.org", "email", r"\.\.\.[a-z]{2}@[a-z]{7}\.org"),
        ("202 555 0143", "phone", r"\d{3} \d{3} \d{4}"),
        ("иван@пример.рф", "email", r"[а-я]{4}@[а-я]{6}\.рф"),
        (
            "Kim.Lee@Example.org",
            "email",
            r"[A-Z][a-z]{2}\.[A-Z][a-z]{2}@[A-Z][a-z]{6}\.org",
        ),
        ("用户@例子.测试", "email", r"[一-鿿]{2}@[一-鿿]{2}\.测试"),
        ("უცნობი@example.org", "email", r"[ა-ჿ]{6}@[a-z]{7}\.org"),
        (
            "请写信给" * 20 + "bo@example.org谢谢",
            "email",
            r"(请写信给){20}[a-z]{2}@[a-z]{7}\.org谢谢",
        ),
        ("電話は202-555-0143です", "phone", r"電話は\d{3}-\d{3}-\d{4}です"),
        ("サーバー192.0.2.17へ", "ipv4", r"サーバー\d{3}\.\d\.\d\.\d\dへ"),
        ("+1 (202) 555-0143!!", "phone", r"\+1 \(\d{3}\) \d{3}-\d{4}!!"),
        ("+49 30 5550123", "phone", r"\+49 \d\d \d{7}"),
        ("at 192.0.2.17.", "ipv4", r"at \d{3}\.\d\.\d\.\d\d\."),
        ("2001:db8::8a2e:7334", "ipv6", r"[0-9a-f]+:[0-9a-f]+::[0-9a-f]+:[0-9a-f]+"),
        ("4111 1111 1111 1111", "card", r"4\d{3}( \d{4}){3}"),
        ("900-12-3456", "ssn", r"\d{3}-\d\d-\d{4}"),
        ("GB82 WEST 1234 5698 7654 32", "iban", r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d"),
        ('token = "00ff00ff00ff00ff"', "secret", r'token = "[0-9a-f]{16}"'),
        ("Mr. Quibble", "family_name", r"Mr\. [A-Z][a-z]+"),
        ("My name is Quibble.", "given_name", r"My name is [A-Z][a-z]+\."),
        ("my name is Dr. Quibble", "family_name", r"my name is Dr\. [A-Z][a-z]+"),
        ("Меня зовут Зоряна", "given_name", r"Меня зовут [А-Я][а-я]+"),
        ("Госпожа Петрова", "family_name", r"Госпожа [А-Я][а-я]+ова"),
    ],
)
def test_surrogate_preserves_entity_type_and_format(text, kind, shape):
    (mention,) = entities.find_mentions(text)
    original = text[mention.start : mention.end]
    replaced = text.replace(
        original,
        render(kind, original, propose_surrogate(SECRET, kind, mention.value, 5)),
    )
    assert replaced != text and re.fullmatch(shape, replaced)
    assert [m.kind for m in (mention, *entities.find_mentions(replaced))] == [
        kind,
        kind,
    ]
    assert pc.match_substring_regex(
        text, f"{entities.STRUCTURED_PII_PREFILTER}|{entities.NAME_PREFILTER}"
    ).as_py()


@pytest.mark.parametrize(
    "text",
    [
        "Version 2.0 of 2024-05-17 at 12:30:45 costs 1,234,567.89, up +12.5 in 1999 2000 2001.",
        "Section 1.2.3.4.5, or 300.1.1.1, or 0.1234567890123456, or 1700000000001 ms.",
        "The token is missing. Apache License. Anna went home. std::vector @handle",
    ],
)
def test_ordinary_numbers_and_words_are_not_detected_as_pii(text):
    assert entities.find_mentions(text) == []


def test_surrogates_pass_checksum_and_format_validation():
    for attempt in range(100):
        assert (
            entities.luhn_remainder(
                propose_surrogate(SECRET, "card", "4111111111111111", attempt)
            )
            == 0
        )
        iban = propose_surrogate(SECRET, "iban", "GB82WEST12345698765432", attempt)
        assert entities.iban_remainder(iban) == 1
        assert (
            ip_address(
                propose_surrogate(SECRET, "ipv4", "192.0.2.200", attempt)
            ).version
            == 4
        )
        phone = propose_surrogate(SECRET, "phone", "2025550143", attempt)
        assert (
            re.fullmatch(r"[2-9]\d\d[2-9]\d+", phone)
            and len(phone) == 10 + attempt // 32
        )
        ssn = propose_surrogate(SECRET, "ssn", "900123456", attempt)
        assert re.fullmatch(r"(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}", ssn)


def test_surrogates_are_consistent_across_mentions_and_preserve_gender(spark):
    texts = [
        "é Anna Weber met John Smith. Ms. Weber said ANNA has (202) 555-0143.",
        f"{random_text(20_000, 0)} Dr. Weber: +1 202.555.0143",
        "Ольга Иванова и Сергей Иванов",
    ]
    rows = [
        *enumerate(texts),
        (2, texts[2]),
        (None, texts[2]),
        *enumerate(EDGE_CASE_TEXTS, start=2),
    ]
    docs_df = make_documents(spark, rows).withColumns(
        {"edit_list": F.lit(1), "n_replaced": F.lit(-1)}
    )
    replaced_rows = replace_personal_data(docs_df, SECRET).collect()
    first_text, second_text = (
        next(row.text for row in replaced_rows if row.doc_id == n) for n in range(2)
    )

    pattern = r"é (\w+) (\w+) met (\w+) (\w+)\. Ms\. \2 said (\w+) has \((\d+)\) (\d+)-(\d+)\."
    (
        female_name,
        family_name,
        male_name,
        other_family_name,
        uppercase_name,
        *phone_parts,
    ) = re.fullmatch(pattern, first_text).groups()
    assert uppercase_name == female_name.upper() and family_name != other_family_name
    assert not {female_name, family_name, male_name, other_family_name} & {
        "Anna",
        "Weber",
        "John",
        "Smith",
    }
    assert female_name.lower() in names.LATIN.names["female_name"]
    assert male_name.lower() in names.LATIN.names["male_name"]
    assert (
        second_text
        == f"{random_text(20_000, 0)} Dr. {family_name}: +1 {'.'.join(phone_parts)}"
    )

    russian_texts = [row.text for row in replaced_rows if row.n_replaced == 4]
    assert len(russian_texts) == 3 and len(set(russian_texts)) == 1
    assert re.fullmatch(r"[А-я]+[ая] ([А-я]+)а и [А-я]+ \1", russian_texts[0])
    assert sorted(str(r.text) for r in replaced_rows if not r.n_replaced) == sorted(
        map(str, EDGE_CASE_TEXTS)
    )


def test_uses_large_custom_given_name_lookup_and_preserves_gender(spark):
    gender_by_name = dict.fromkeys(random_words(20_000, 9), "either") | {
        "Tovrish": "female"
    }
    docs_df = make_documents(
        spark, [(1, "Tovrish Quibble came. Quibble left."), (2, "Tovrish alone.")]
    )
    replaced_df = replace_personal_data(docs_df, SECRET, given_names=gender_by_name)
    (_, first_text, n_replaced), second_row = sorted(collect_rows(replaced_df))
    given_name, family_name = re.fullmatch(
        r"(\w+) (\w+) came\. \2 left\.", first_text
    ).groups()
    assert (
        given_name.lower() in names.LATIN.names["female_name"]
        and family_name != "Quibble"
    )
    assert n_replaced == 3 and second_row == (2, "Tovrish alone.", 0)
    assert entities.find_mentions("Tovrish Quibble came.") == []


def test_collision_prone_values_get_unique_surrogates_determined_by_secret(spark):
    originals = [("ipv4", ".".join(str(number))) for number in range(1111, 4000)]
    originals += [("female_name", name) for name in names.LATIN.names["female_name"]]
    entities_df = table(spark, "kind string, value string", originals * 2)
    assignments = collect_rows(assign_surrogates(entities_df, SECRET))
    assert sorted(row[:2] for row in assignments) == sorted(originals)
    assert len(
        {row[2] for row in assignments} - {value for _, value in originals}
    ) == len(originals)
    assert_rows_equal(
        assign_surrogates(entities_df.repartition(5), SECRET), assignments
    )
    assert propose_surrogate(SECRET, "ssn", "900123456", 0) != propose_surrogate(
        b"another", "ssn", "900123456", 0
    )


def test_surrogate_query_replaces_pii_and_leaves_other_texts_unchanged(
    spark, medium_dir
):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\d{16}|(?:\d+\.){3}\d+|\(\d{3}\) 555-\d{4}|[0-9a-f]{40}"
    )
    original_texts = dict(run_sql("SELECT doc_id, text FROM documents", medium_dir))
    replaced_texts = dict(
        collect_rows(queries.surrogate_texts(spark, medium_dir).drop("n_replaced"))
    )
    for doc_id, text in original_texts.items():
        assert (replaced_texts[doc_id] != text) == bool(pii_pattern.search(text))
        assert not any(
            value in replaced_texts[doc_id] for value in pii_pattern.findall(text)
        )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(replace_personal_data(make_documents(spark, []), SECRET), [])
