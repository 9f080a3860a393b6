import math
import random
import re
from collections import defaultdict

import pytest

from mailscope.llm.identifiers import IdentifierType
from mailscope.llm.personal_data import (
    REDACTION_PLACEHOLDER,
    RedactionPolicy,
    find_personal_data,
    find_disclosing_terms,
    sanitise,
)
from mailscope.llm.tables import BROADCAST_BYTES
from mailscope.session import temporary_settings
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, prose
from tests.support.compare import assert_rows
from tests.support.frames import get_executed_plan

# All addresses, numbers and names below are synthetic test data.
TEXT_FRAGMENTS = [
    *"a@b.c_d@e.f ann+x@mail.example 1.2.3.4 256.1.1.1 0001.02.3.255 4111111111111111".split(),
    *[
        "4111 1111-1111 1111",
        "4111111111111112",
        "+1 (555) 010-9999",
        "+12.3.4.5678",
        "+1 2",
    ],
    *"7 - . @ + x é 😀".split(),
    " ",
    "\n",
]


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
]


def brute_force(text):
    return [
        (*match.span(), kind)
        for kind, pattern, is_valid in RULES
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans(spark, rows, policy):
    span_rows = find_personal_data(make_documents_df(spark, rows), policy).collect()
    return [(doc_id, [span[:3] for span in spans]) for doc_id, spans in span_rows]


def test_identifiers_match_brute_force(spark):
    rng = random.Random(6)
    sizes = [*(rng.randint(1, 12) for _ in range(400)), 3000]
    rows = [
        *enumerate("".join(rng.choices(TEXT_FRAGMENTS, k=size)) for size in sizes),
        *EDGE_CASE_ROWS,
    ]
    expected = [(doc_id, brute_force(text)) for doc_id, text in rows]
    assert_rows(collect_spans(spark, rows, RedactionPolicy(max_disclosure=2)), expected)


def test_handles_long_character_runs_and_many_spans(spark):
    rows = [
        (1, "a" * 200_000 + " @"),
        (2, "1 " * 100_000),
        (3, "7" * 200_000),
        (4, "a@b" + ".c" * 50_000),
        (5, "".join(f"u{n:05}@x.example " for n in range(5000))),
    ]
    email_spans = [(17 * n, 17 * n + 16, "email") for n in range(5000)]
    expected = [
        (1, []),
        (2, []),
        (3, []),
        (4, [(0, 100_003, "email")]),
        (5, email_spans),
    ]
    assert_rows(collect_spans(spark, rows, RedactionPolicy()), expected)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(7)
    texts = [f"Write to us, Dortha. {prose(rng, 30)}" for _ in range(200)]
    texts += [f"{n} Write to Dorwina Zyxler, dz@x.example" for n in range(10)]
    texts += ["😀 ZYXLER was here"] + ["Oddment copied@x.example"] * 20
    return list(enumerate(texts))


def test_disclosure_is_pmi_divided_by_information_content(spark, corpus):
    partial_disclosure = 1 + math.log(10 / 11) / math.log(len(corpus) / 10)
    expected = [
        ("dorwina", 1.0, "dor*"),
        ("zyxler", partial_disclosure, REDACTION_PLACEHOLDER),
        ("dz", 1.0, REDACTION_PLACEHOLDER),
    ]
    assert_rows(find_disclosing_terms(make_documents_df(spark, corpus)), expected)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_sanitise_redacts_identifiers_and_disclosing_terms(
    spark, corpus, broadcast_bytes
):
    rows = [*corpus, *EDGE_CASE_ROWS, (999, "call +1 10.20.30.40 55 or a@b.c")]
    docs_df = make_documents_df(spark, rows)
    with temporary_settings(spark, {BROADCAST_BYTES.key: str(broadcast_bytes)}):
        redacted_df = sanitise(docs_df)
    redacted_texts = {
        200 + n: f"{n} Write to dor* [REDACTED], [EMAIL]" for n in range(10)
    }
    redacted_texts |= {211 + n: "Oddment [EMAIL]" for n in range(20)}
    redacted_texts |= {210: "😀 [REDACTED] was here", 999: "call [PHONE] or [EMAIL]"}
    expected = [(doc_id, redacted_texts.get(doc_id, text)) for doc_id, text in rows]
    assert redacted_df.columns == docs_df.columns
    assert_rows(redacted_df.select("doc_id", "text"), expected)
    assert "Python" not in get_executed_plan(redacted_df)


def test_redacts_name_far_from_its_email_address(spark):
    body = "and so on " * 30
    rows = [(n, f"Dear Dorwina, {body}{n} dz@x.example") for n in range(3)]
    clean_rows = [(n, f"Dear all, {body}x example") for n in range(3, 20)]
    expected = [(n, f"Dear [REDACTED], {body}{n} [EMAIL]") for n in range(3)]
    redacted_df = sanitise(make_documents_df(spark, rows + clean_rows))
    assert_rows(redacted_df.select("doc_id", "text"), expected + clean_rows)


def brute_force_disclosures(texts, policy):
    texts_by_entity = defaultdict(set)
    texts_by_term = defaultdict(list)
    for text in texts:
        for start, end, _ in brute_force(text):
            texts_by_entity[text[start:end]].add(text)
        for term in set(re.findall(r"\w+", text.lower())):
            texts_by_term[term].append(text)
    for term, term_texts in texts_by_term.items():
        max_score = -math.inf
        for entity_texts in texts_by_entity.values():
            if (
                support := len(entity_texts.intersection(term_texts))
            ) >= policy.min_support:
                posterior = support / (
                    support + sum(text not in entity_texts for text in term_texts)
                )
                max_score = max(
                    max_score,
                    1 - math.log(posterior) / math.log(len(entity_texts) / len(texts)),
                )
        if max_score >= policy.max_disclosure - 1e-9:
            yield term, max_score


def test_disclosing_terms_match_brute_force_under_either_plan(spark, either_plan):
    rng = random.Random(8)
    policy = RedactionPolicy(max_disclosure=0.7)
    texts = [f"name{rng.randrange(60)} {prose(rng, 30)}" for _ in range(100)]
    for _ in range(60):
        person_ids = rng.choices(range(30), range(30, 0, -1), k=rng.randint(1, 4))
        addresses = " ".join(f"u{n}@x.example" for n in person_ids)
        texts += [f"name{person_ids[0]} {prose(rng, 30)} {addresses}"] * rng.choice(
            [1, 1, 1, 5]
        )
    expected = list(brute_force_disclosures(texts, policy))
    assert any(term.startswith("name") for term, _ in expected)
    terms_df = find_disclosing_terms(make_documents_df(spark, enumerate(texts)), policy)
    assert_rows(terms_df.select("term", "disclosure"), expected)


def test_supports_custom_identifier_types(spark):
    policy = RedactionPolicy([IdentifierType("illness", r"(?i)\bmorbus\b")])
    rows = [(n, f"{n} Morbus tablex" if n < 3 else str(n)) for n in range(9)]
    expected = [
        (n, [(2, 8, "illness"), (9, 15, "term")] if n < 3 else []) for n in range(9)
    ]
    assert_rows(collect_spans(spark, rows, policy), expected)


def test_empty_table(spark):
    assert sanitise(make_documents_df(spark, [])).collect() == []
