"""Test PII rules against reference regexes, and pattern bootstrapping on injected identifiers.

All addresses, numbers and keys here are synthetic.
"""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
    collect_texts,
)
from tillroll.llm.corpus import read_corpus
from tillroll.llm.personal_data import (
    find_personal_data,
    personal_data_spans,
    redact,
    find_seed_spans,
)


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def is_card(text: str) -> bool:
    luhn_terms = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    ]
    return (
        16 <= len(luhn_terms) <= 19
        and sum(n // 10 + n % 10 for n in luhn_terms) % 10 == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"a@.-+ (é017",
    "@b.c",
    ".25",
    "256",
    "1.2.3",
    "+1 555",
    "4111111111111111",
]


def reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def detect_personal_data(spark, texts: dict, **options) -> dict:
    rows = find_personal_data(make_corpus(spark, texts), **options).collect()
    return {
        doc_id: [(s.kind, texts[doc_id][s.start : s.end]) for s in spans]
        for doc_id, spans in rows
    }


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_seed_rules_match_reference_regexes(text):
    assert list(find_seed_spans(text)) == reference_spans(text)


def test_detects_personal_data_in_sample_corpus(spark, tables):
    texts = collect_texts(read_corpus(spark, tables))
    result = personal_data_spans(spark, tables)
    seed_spans = {
        doc_id: [":".join(map(str, span)) for span in reference_spans(texts[doc_id])]
        for doc_id in texts
    }
    expected = [
        (
            doc_id,
            *(sum(span.startswith(kind) for span in spans) for kind in RULES),
            digest.hexdigest(),
        )
        for doc_id, spans in seed_spans.items()
        for digest in [hashlib.sha256(",".join(spans).encode())]
    ]
    assert_rows(result.drop("spans"), expected)
    for doc_id, spans in result.select("doc_id", "spans").collect():
        assert spans.startswith(",".join(seed_spans[doc_id]))
        assert not spans or re.search(r"@|\d.*\d.*\d", texts[doc_id])


def test_bootstrapping_discovers_identifiers_over_multiple_rounds(spark):
    passages = [f"Reach me at user{n}@example.com today." for n in range(40)]
    passages += [
        f"Reach me at ZX-{n}-4471 today. My pager: ZX-{n}-4471" for n in range(10, 18)
    ]
    passages += [f"My pager: +1 555 010 99{n}" for n in range(10, 18)]
    passages += [f"See order AB{n}00123 for details." for n in range(30)]
    passages += ["See order a@example.com for details."] * 50
    passages += ["My pager: 77-1234-99", "77-1234-99"]
    texts = {
        i: f"{generate_text(i, 12)}\n{passage}" for i, passage in enumerate(passages)
    }
    first_round = detect_personal_data(spark, texts, rounds=1)
    all_rounds = detect_personal_data(spark, texts)
    assert first_round[0] == [("email", "user0@example.com")]
    assert first_round[40] == [("identifier", "ZX-10-4471")] * 2
    assert not first_round[136] and all_rounds[136] == all_rounds[137] == [
        ("identifier", "77-1234-99")
    ]
    assert not any(all_rounds[i] for i in range(56, 86))


def test_redaction_handles_edge_cases(spark):
    extra_texts = {
        20: 'é😀 jo@1.2.3.4, 4111 1111 1111 1111 and token = "0123456789abcdef0123456789".',
        21: "9" * 200_000 + " " + "a" * 200_000 + " @ " + "0" * 9000 + "1.2.3.4",
    }
    docs = make_edge_case_corpus(spark, EDGE_CASE_TEXTS | extra_texts)
    detections = find_personal_data(docs)
    assert detections.count() == len(EDGE_CASE_TEXTS) + 2
    texts = collect_texts(redact(docs, detections).where("doc_id != 2"))
    assert texts.pop(20) == 'é😀 <EMAIL>, <CARD> and token = "<SECRET>".'
    assert texts.pop(21).endswith("a @ <IP>")
    assert texts == {
        doc_id: text for doc_id, text in EDGE_CASE_TEXTS.items() if doc_id != 2
    }


def test_handles_empty_input(spark):
    assert not detect_personal_data(spark, {})
