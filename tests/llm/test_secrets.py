import random
import re
import string

import pytest

from mailscope.llm.secret_findings import FINDINGS_SCHEMA, bootstrap_findings
from mailscope.llm.secrets import find_secrets, fit_scanner, redact_secrets
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, prose
from tests.support.compare import assert_rows
from tests.support.frames import make_df

# All credentials below are synthetic test data.
TEXT_FRAGMENTS = [
    *"Password API_KEY apikey ſecret token = : ' \" short hunter22 é 😀 .".split(),
    *["AKIA", "MADEUP0123456789", "0123456789abcdef", "deadbeef", " ", "\n", "token: "],
]
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def brute_force(text):
    spans = [
        (*match.span(), kind)
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def make_fake_key(rng):
    return "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 50))
    )


@pytest.fixture(scope="module")
def scanner(spark):
    rng = random.Random(15)
    rows = [
        (n, f"{prose(rng, 50)} token={make_fake_key(rng)} kalomiratensuvone")
        for n in range(50)
    ]
    return fit_scanner(
        bootstrap_findings(make_documents_df(spark, rows + EDGE_CASE_ROWS))
    )


def test_rule_spans_match_brute_force(spark, scanner):
    rng = random.Random(16)
    sizes = [*(rng.randint(1, 30) for _ in range(1000)), 200_000]
    rows = [
        *enumerate("".join(rng.choices(TEXT_FRAGMENTS, k=size)) for size in sizes),
        *EDGE_CASE_ROWS,
    ]
    span_rows = find_secrets(make_documents_df(spark, rows), scanner).collect()
    rule_spans = [
        (n, [span[:3] for span in spans if span.kind != "model"])
        for n, spans in span_rows
    ]
    assert_rows(rule_spans, [(doc_id, brute_force(text)) for doc_id, text in rows])


def test_model_detects_unseen_keys_and_ignores_long_words(scanner):
    rng = random.Random(17)
    texts_with_keys = [
        f"{prose(rng, 9)} {make_fake_key(rng)} {prose(rng, 9)}".encode()
        for _ in range(300)
    ]
    assert sum(map(bool, scanner.spans(texts_with_keys))) >= 0.97 * len(texts_with_keys)
    benign_text = "internationalisation of src/main/resources/settings.yaml in AbstractButtonFactory"
    assert scanner.spans([benign_text.encode(), b"order 1234567890123456"]) == [[], []]


def test_detects_key_at_end_of_long_candidate(scanner):
    text = "path/to/some/" * 50 + "q7ZxV2mK9pLr4TbW8nYc3HdG6sJf1AeU5oQi0XvBzN7k"
    assert [span[:3] for span in scanner.spans([text.encode()])[0]] == [
        (0, len(text), "model")
    ]


def test_oversized_finding_is_reported_but_not_sampled(spark, scanner):
    hex_dump = "0123456789abcdef" * 20_000
    docs_df = make_documents_df(spark, [(1, hex_dump), (2, hex_dump[:32])])
    assert_rows(bootstrap_findings(docs_df, augmented=0), [("", hex_dump[:32], "", 1)])
    assert scanner.spans([hex_dump.encode()]) == [[(0, len(hex_dump), "hex", None)]]


def test_redaction(spark, scanner):
    rows = [
        (1, f"é token = {'0f' * 15}, and q7ZxV2mK9pLr4TbW8nYc3HdG."),
        *EDGE_CASE_ROWS,
    ]
    docs_df = make_documents_df(spark, rows)
    redacted_df = redact_secrets(docs_df, scanner)
    assert redacted_df.columns == docs_df.columns
    assert_rows(
        redacted_df.select("doc_id", "text"),
        [(1, "é [SECRET], and [SECRET]."), *EDGE_CASE_ROWS],
    )


def test_empty_tables(spark):
    scanner = fit_scanner(
        bootstrap_findings(make_documents_df(spark, []), augmented=50)
    )
    assert find_secrets(make_documents_df(spark, []), scanner).collect() == []
    with pytest.raises(ValueError):
        fit_scanner(
            make_df(
                spark, FINDINGS_SCHEMA, [(None, None, None, 1), ("", "a", "", None)]
            )
        )
