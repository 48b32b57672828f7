"""Tests for PII detection by format and context. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import pytest

from shelfcast.llm import queries
from shelfcast.llm.pii import (
    BootstrapSettings,
    bootstrap,
    find_personal_data,
    redact_personal_data,
)
from shelfcast.llm.pii_mentions import find_mentions
from shelfcast.llm.tables import read_corpus_table
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_prose,
    table,
)


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    reversed_digits = extract_digits(value)[::-1]
    luhn_sum = sum(reversed_digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def detect_identifiers(docs, **options) -> set[str]:
    rows = find_personal_data(docs, **options).collect()
    return {
        row.text[span.start : span.end]
        for row in rows
        for span in row.spans
        if span.kind == "identifier"
    }


def test_query_matches_reference_regexes(spark, sample_dir):
    rows = collect_by_id(queries.personal_data(spark, sample_dir))
    for doc in read_corpus_table(spark, sample_dir, "documents").collect():
        spans, row = reference_spans(doc.text), rows[doc.doc_id]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_FORMATS
        )


def test_format_detection_matches_reference_regexes_on_fuzzed_text(spark):
    fragments = "a@b.c _d@e.f 1.2.3.4 256 0001 4111111111111111 +1 (020) 555-0100 é 😀 @ . - x".split()
    rng = random.Random(1)
    texts = ["".join(rng.choices([*fragments, " ", " "], k=12)) for _ in range(600)]
    mentions = (
        find_mentions(make_documents(spark, texts))
        .where("kind != 'identifier'")
        .collect()
    )
    expected = {
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in reference_spans(text)
    }
    assert {
        (row.document.doc_id, row.kind, row.start, row.end) for row in mentions
    } == expected
    assert {span[1] for span in expected} == REFERENCE_FORMATS.keys()


@pytest.fixture(scope="module")
def forum(spark):
    handles = [f"@user_{n}" for n in range(6)]
    lines = [
        *[f"reach me at someone{n}@example.com" for n in range(16)],
        *[f"reach me at {value}" for value in (*handles, "10:30:00", "covid-19")],
        *[f"signed as {value}" for value in (*handles, "XK-42-Z9")],
        *[f"part number AB-{n}000" for n in range(9)],
        "part number one@example.com",
        "XK-42-Z9",
        *["covid-19"] * 30,
    ]
    texts = [
        f"{generate_prose(5, n)} {line} {generate_prose(5, n + 100)}"
        for n, line in enumerate(lines)
    ]
    return make_documents(spark, texts), set(handles)


def test_bootstrap_iteratively_discovers_identifiers_from_seeds(forum):
    docs, handles = forum
    assert detect_identifiers(docs, settings=BootstrapSettings(iterations=1)) == handles
    result = bootstrap(docs)
    identifiers = [
        row.value for row in result.mentions.where("kind = 'identifier'").collect()
    ]
    assert sorted(identifiers) == sorted([*handles, "XK-42-Z9"] * 2)
    patterns = dict(result.patterns.collect())
    assert {
        "reach me at _",
        "signed as _",
    } <= patterns.keys() and "part number _" not in patterns


def test_learns_new_identifier_type_from_explicit_seeds(spark, forum):
    seeds_df = table(spark, [(f"AB-{n}000",) for n in range(6)], "value string")
    assert "AB-8000" in detect_identifiers(
        forum[0], seeds=seeds_df, settings=BootstrapSettings(iterations=1)
    )


def test_duplicates_of_one_seed_yield_no_identifiers(spark):
    texts = ["write to me@example.com"] * 50 + ["write to room_101"]
    assert (
        detect_identifiers(
            make_documents(spark, texts), settings=BootstrapSettings(iterations=1)
        )
        == set()
    )


def test_redaction_masks_all_spans_and_preserves_other_text(spark):
    expected_by_input = {
        'é😀 me@example.com, token = "0a1b2c3d4e" ü': 'é😀 [EMAIL], token = "[IDENTIFIER]" ü',
        "x 10.0.0.1@example.com 4111 1111 1111 1111": "x [EMAIL] [CARD]",
        "é +44 20 7946 0000 " * 20_000: "é [PHONE] " * 20_000,
        "version 1.2.3.999 of 2024-01-05": "version 1.2.3.999 of 2024-01-05",
        None: None,
    }
    rows = collect_by_id(redact_personal_data(make_documents(spark, expected_by_input)))
    assert [rows[doc_id].text for doc_id in range(len(expected_by_input))] == list(
        expected_by_input.values()
    )


def test_redacts_assigned_credentials_even_if_short_or_alphabetic(spark):
    # These are fake credentials for testing.
    expected_by_input = {
        'password = "correcthorse"': 'password = "[IDENTIFIER]"',
        "db_password: 'correct horse' é": "db_password: '[IDENTIFIER]' é",
        "Username: zoë, PIN=4821.": "Username: [IDENTIFIER], PIN=[IDENTIFIER].",
        "passwd=pa$$word": "passwd=[IDENTIFIER]",
        "spin: up, note: a password in room 4821": "spin: up, note: a password in room 4821",
    }
    rows = collect_by_id(redact_personal_data(make_documents(spark, expected_by_input)))
    assert [rows[doc_id].text for doc_id in range(len(expected_by_input))] == list(
        expected_by_input.values()
    )


def test_query_plan_has_no_python_udfs(spark, capsys):
    find_mentions(make_documents(spark, ["text"])).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(
        spark, "spans", "kind", "value", "_document", "_cuts"
    )
    docs = docs.replace(
        {generate_prose(80, seed=5): "a@b.cd", generate_prose(80, seed=6): "1.1.1.1"},
        subset="text",
    )
    rows = find_personal_data(docs).collect()
    assert len(rows) == 8
    assert sorted(
        (row.doc_id or 0, *span[:3]) for row in rows for span in row.spans
    ) == [
        (0, "ip", 0, 7),
        (5, "email", 0, 6),
        (5, "email", 0, 6),
    ]
    redacted_df = redact_personal_data(docs)
    assert redacted_df.columns == docs.columns
    assert collect_by_id(redacted_df)[5][1:4] == ("[EMAIL]", "web", "theirs")
    assert find_personal_data(make_documents(spark, [])).collect() == []
