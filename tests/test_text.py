import random

import pytest
from pyspark.sql.functions import lit

from mailscope.functions import addresses, text
from mailscope.functions.markup import html_to_text, strip_markup
from tests.support import mail
from tests.support.frames import evaluate_column_function

EDGE_CASE_CHARACTERS = "".join(
    map(chr, (0x1C, 0x1F, 0x85, 0xA0, 0xE9, 0x2003, 0x200B, 0x2028, 0x1F600))
)


def make_random_texts(alphabet, count=3000):
    rng = random.Random(7)
    return ["".join(rng.choices(alphabet, k=rng.randrange(16))) for _ in range(count)]


def test_flatten_whitespace_and_clean_body_match_reference_implementation(spark):
    texts = make_random_texts("ab1    \t\n\r\v\f-!@._\\[" + EDGE_CASE_CHARACTERS)
    flattened = [mail.flatten(value) for value in texts]
    assert evaluate_column_function(spark, text.flatten_whitespace, texts) == flattened
    assert evaluate_column_function(spark, text.clean_body, flattened) == [
        mail.clean_text(value) for value in flattened
    ]


def test_compose_message_cleans_subject_and_body(spark):
    bodies = ["a-----b!", "one\n\n two", "a\tb", "x — y", None]
    composed = evaluate_column_function(
        spark, lambda body: text.compose_message(lit("Café:"), body), bodies
    )
    assert composed == ["Caf: a  b ", "Caf: one two", "Caf: a b", "Caf: x  y", "Caf: "]


def test_is_blank_and_is_filled_handle_null_empty_and_whitespace(spark):
    values = [None, "", " \t\xa0", " a "]
    assert evaluate_column_function(spark, text.is_blank, values) == [
        True,
        True,
        True,
        False,
    ]
    assert evaluate_column_function(spark, text.is_filled, values) == [
        False,
        False,
        True,
        True,
    ]


def test_very_long_texts_are_not_truncated(spark):
    long_texts = ["a" + "\t " * 500_000 + "b", "word\n" * 500_000]
    flattened = evaluate_column_function(spark, text.flatten_whitespace, long_texts)
    assert flattened == [mail.flatten(value) for value in long_texts]
    assert evaluate_column_function(
        spark, addresses.extract_addresses, ["a" * 1_000_000 + " b@c"]
    ) == [["b@c"]]


def test_extract_addresses_matches_reference_regex(spark):
    headers = [*make_random_texts("aB1@@.-_+' ,<é"), '"z@x.test" <a+tag@x.test.>']
    expected = [mail.ADDRESS_PATTERN.findall(header) for header in headers]
    assert expected[-1] == ["z@x.test", "tag@x.test."]
    assert evaluate_column_function(
        spark, addresses.extract_addresses, [*headers, None]
    ) == [*expected, []]


def test_parses_senders_address_lists_and_domains(spark):
    address_lists = ["A@x,b@x", " A@x ", " ,b@x", "", None]
    assert evaluate_column_function(spark, addresses.sender, address_lists) == [
        "a@x",
        " a@x ",
        None,
        None,
        None,
    ]
    split_lists = evaluate_column_function(
        spark, addresses.split_addresses, ["a,,a,", "", None]
    )
    assert split_lists == [["a", "", "a", ""], [], []]
    assert evaluate_column_function(
        spark, addresses.domain, ["a@b@X.Test..", "nobody", "a@"]
    ) == ["x.test", "", ""]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>one</p><p>two", "onetwo"),
        ("Ann <ann@x.test> wrote", "Ann  wrote"),
        ("1 < 2, 3 <4 and <é>", "1 < 2, 3 <4 and <é>"),
        ("<!DOCTYPE html><?php x ?><title>T</title><!-- <b> > -->x", "Tx"),
        ("a<SCRIPT type='>'>if (a<b) '</p>'</Script >b<style>p{}</style>c", "abc"),
        ("<scripture>kept</scripture>", "kept"),
        ('<a title="a > b" href=it\'s>link</a>', "link"),
        ("&amp;lt; &copy &#x41;&#66; &nosuch; &lt;b&gt;", "&lt; © AB &nosuch; <b>"),
        ("&am<b>p;", "&amp;"),
        ("<!-->a<!--->b</>c", "abc"),
        ("if a <b then stop", "if a <b then stop"),
    ],
)
def test_markup_is_stripped(html, expected):
    assert strip_markup(html) == expected


def test_malformed_markup_does_not_raise_or_hang():
    # Synthetic, deliberately malformed HTML.
    assert strip_markup("&#" + "9" * 10_000 + ";") == "\N{REPLACEMENT CHARACTER}"
    for fragment in ("<a ", '<a b="', "<script ", "<!--", "<style>"):
        assert strip_markup(fragment * 100_000) in ("", fragment * 100_000)


def test_html_to_text_preserves_nulls(spark):
    assert evaluate_column_function(spark, html_to_text, ["<b>é</b>", "", None]) == [
        "é",
        "",
        None,
    ]


def test_html_to_text_decodes_control_character_references(spark):
    html_texts = [
        "a&#11;b",
        "&#1;&#xFFFE;&#0;&#128;",
        "&am<b>p;&#3<i>8;",
        "&lt;!&gt;&amp;lt;",
    ]
    actual = evaluate_column_function(
        spark, lambda html: text.flatten_whitespace(html_to_text(html)), html_texts
    )
    assert actual == ["a b", "\x01\ufffe\ufffd€", "&amp;\x038;", "<!>&lt;"]


def test_html_to_text_matches_python_strip_markup(spark):
    fragments = [
        *"<<>>/!?-='\"& \na",
        "<!--",
        "-->",
        "<SCRIPT>",
        "</script",
        "amp;",
        "#65",
        "<p",
    ]
    html_texts = make_random_texts(fragments)
    assert evaluate_column_function(spark, html_to_text, html_texts) == [
        strip_markup(html) for html in html_texts
    ]
