"""All messages in this file, including the malformed ones, are synthetic test data."""

from hashlib import sha256

from pyspark.sql.functions import col

from mailscope.operators import messages
from mailscope.operators.address_book import build_address_book
from mailscope.operators.digests import split_digests
from mailscope.operators.edges import count_links_by_recipient_type
from mailscope.operators.threads import find_threads, reply_times
from mailscope.plans import mail as reports
from tests.support import mail
from tests.support.compare import assert_rows, collect_rows, read_table_rows
from tests.support.frames import make_df, get_executed_plan, make_raw_messages_df
from tests.support.mail import ReferenceMail, flatten, make_mail, html_to_text


def make_multipart_mail(*parts, subtype="mixed", boundary="B", closed=True, **headers):
    body = "".join(f"--{boundary}\n{part}\n" for part in parts) + (
        f"--{boundary}--\n" * closed
    )
    return make_mail(
        body=body, Content_Type=f"multipart/{subtype};\n boundary={boundary}", **headers
    )


PLAIN_PART = "Content-Type: text/plain\n\nplain"
HTML_PART = "Content-Type: text/html\n\n<p>rich &eacute;</p>"
ATTACHED_TEXT = (
    "Content-Type: text/plain\nContent-Disposition: ATTACHMENT; filename=a\n\nfile"
)
ATTACHED_MAIL = (
    "Content-Type: message/rfc822\n\nFrom: inner@x.test\nSubject: Inner\n\ninside"
)

MESSAGE_TEXTS = {
    make_mail(
        subject="Vote", body="Hi, team! See a.b@x.test."
    ): "Vote Hi team See a.b@x.test.",
    make_mail(
        subject="=?utf-8?q?Caf=C3=A9_plan?=",
        body="Vm90ZSB0b2RheSE=",
        Content_Transfer_Encoding="BASE64 ",
    ): "Caf plan Vote today ",
    make_mail(
        subject="S",
        body="a =E2=80=\n=94 b",
        Content_Transfer_Encoding="quoted-printable",
    ): "S a  b",
    make_multipart_mail(
        HTML_PART, PLAIN_PART, subtype="alternative", subject="Re: both"
    ): "Re: both plain",
    make_multipart_mail(HTML_PART, subject="News"): "News ",
    make_multipart_mail(
        ATTACHED_TEXT, ATTACHED_MAIL, PLAIN_PART, subject="S"
    ): "S plain",
    make_multipart_mail(PLAIN_PART, closed=False, subject="Open"): "Open plain",
    make_mail(subject=None, body="Ann <ann@x.test> wrote"): " Ann wrote",
    make_mail(subject="Two\n\tlines", body="naïve"): "Two\tlines nave",
    b"From a@x.test Mon Jan 3\n"
    + make_mail(subject="Boxed", body=">From me"): "Boxed  From me",
    b"Subject: Only": "Only ",
    b"": " ",
}


def test_parses_message_text_with_lf_and_crlf_line_endings(spark):
    raw_messages = [
        *MESSAGE_TEXTS,
        *(raw.replace(b"\n", b"\r\n") for raw in MESSAGE_TEXTS),
    ]
    parsed_df = messages.parse_messages(make_raw_messages_df(spark, raw_messages))
    assert_rows(
        parsed_df.select("file_id", "message"), enumerate([*MESSAGE_TEXTS.values()] * 2)
    )


def test_header_parsing_follows_message_format_rules(spark):
    raw_messages = [
        b"dAtE:  first \nDate: second\nFROM: J\xc3\xb6 <j@x>\nTo: a@x,\r\n\tb@x\n\nTo: body@x\n",
        b"Date:\nX-To: other@x\nSubject: =?utf-8?B?ww==?=\n =?UTF-8?q?=A9?= x =?bogus?q?y?=\n\n",
        b"\nFrom: body@x\n",
        b"Subject: s\nno header\nFrom: body@x\n",
        b"Subject: s\n\xff\nFrom: body@x\n",
        b"To: =?utf-8?q?a=40x?=\nSubject: =?utf-8?b?!?= =?utf-8?b?Y?=\n",
        b"Date: old\r style\rSubject: s\r\rFrom: body@x\r",
    ]
    decoded_df = messages.decode_messages(
        make_raw_messages_df(spark, raw_messages)
    ).drop("body", "parse_error")
    assert sorted(collect_rows(decoded_df)) == [
        (0, "first", "J <j@x>", "a@x,\tb@x", None),
        (1, "", None, None, "é x y"),
        (2, None, None, None, None),
        (3, None, None, None, "s"),
        (4, None, None, None, "s"),
        (5, None, None, "=?utf-8?q?a=40x?=", "=?utf-8?b?!?= =?utf-8?b?Y?="),
        (6, "old style", None, None, "s"),
    ]


def test_decodes_declared_charset_and_replaces_undecodable_bytes(spark):
    raw_messages = [
        make_mail(
            body="=E9",
            Content_Type=f"text/plain; charset={charset}",
            Content_Transfer_Encoding="quoted-printable",
        )
        for charset in ("ISO-8859-1", "x-unknown", "utf-8", "base64", "idna")
    ]
    bodies_df = messages.decode_messages(
        make_raw_messages_df(spark, raw_messages)
    ).select("file_id", "body")
    assert_rows(bodies_df, enumerate(["é", *["\N{REPLACEMENT CHARACTER}"] * 4]))


def test_malformed_messages_are_kept_with_parse_error(spark):
    nested = "".join(
        f"Content-Type: multipart/mixed; boundary={n}\n\n--{n}\n" for n in range(1500)
    )
    raw_messages = [
        make_mail(),
        f"From: a@x\n{nested}".encode(),
        make_multipart_mail(PLAIN_PART, closed=False),
    ]
    parsed_df = messages.parse_messages(make_raw_messages_df(spark, raw_messages))
    assert_rows(
        parsed_df.select("file_id", "from_addrs", col("parse_error").isNotNull()),
        [(0, "ann@x.test", False), (1, "a@x", True), (2, "ann@x.test", True)],
    )


def test_bodies_are_decoded_once_and_only_if_needed(spark, tables_dir):
    parsed_df = messages.parse_messages(
        spark.read.parquet(f"{tables_dir}/eml_files.parquet")
    )
    assert get_executed_plan(parsed_df).count("ArrowEvalPython") == 1
    assert (
        get_executed_plan(parsed_df.filter(messages.has_text())).count(
            "ArrowEvalPython"
        )
        == 1
    )
    assert "Exchange" not in get_executed_plan(parsed_df)
    assert "Python" not in get_executed_plan(parsed_df.select("from_addrs", "to_addrs"))


def test_full_text_keeps_unicode_and_falls_back_to_html(spark):
    raw_messages = [
        make_mail(subject="Café", body="<b>Déjà</b>,\n vu!"),
        make_multipart_mail(HTML_PART, subject=None),
        make_multipart_mail(ATTACHED_TEXT),
        b"Subject: \xff\n\n",
    ]
    assert sorted(
        collect_rows(
            messages.extract_full_text(make_raw_messages_df(spark, raw_messages))
        )
    ) == [
        (0, "Café", "plain", "<b>Déjà</b>, vu!"),
        (1, None, "html", "rich é"),
        (2, "Hello", "none", None),
        (3, "\N{REPLACEMENT CHARACTER}", "plain", ""),
    ]


def test_flags_parse_losses(spark):
    raw_messages = [
        make_mail(),
        b"Date:\nTo: nobody:;\n\n\xc3",
        make_multipart_mail(HTML_PART),
    ]
    assert sorted(
        collect_rows(
            messages.flag_parse_losses(make_raw_messages_df(spark, raw_messages))
        )
    ) == [
        (0, False, False, False, False, False),
        (1, True, True, True, False, True),
        (2, False, False, False, True, False),
    ]


def test_parse_loss_report_deduplicates_files(spark, tmp_path):
    files = [
        (1, "in", b""),
        (1, "in", b""),
        (2, "in", make_mail()),
        (3, "In", make_multipart_mail(HTML_PART)),
    ]
    files_df = make_df(spark, "file_id bigint, folder string, raw_bytes binary", files)
    files_df.write.parquet(f"{tmp_path}/eml_files.parquet")
    report_df = reports.parse_loss_report(spark, str(tmp_path))
    assert_rows(report_df, [("in", 2, 1, 1, 1, 0, 0), ("In", 1, 0, 0, 0, 1, 0)])


def test_extracts_header_addresses(spark):
    raw_messages = [make_mail('"z@x" <A@x>', "b+t@x, b+t@x"), make_mail(None, "nobody")]
    addresses_df = messages.extract_header_addresses(
        messages.extract_headers(make_raw_messages_df(spark, raw_messages)), "file_id"
    )
    expected = [
        ("from", 0, "z@x"),
        ("from", 1, "A@x"),
        ("to", 0, "t@x"),
        ("to", 1, "t@x"),
    ]
    assert_rows(addresses_df, [(0, *row) for row in expected])


def test_links_are_counted_once_per_file_and_recipient_type(spark):
    raw_messages = [
        b"From: A@x, z@x\nTo: b@x, B@x\nCC: b@x\ncc: c@x\nBcc: a@x\n\n",
        make_mail("a@x", "b@x"),
        make_mail(None, "b@x"),
    ]
    headers_df = messages.extract_headers(make_raw_messages_df(spark, raw_messages))
    assert_rows(
        count_links_by_recipient_type(headers_df.union(headers_df), "file_id"),
        [
            ("a@x", "b@x", 2, 1, 0, 2),
            ("a@x", "c@x", 0, 1, 0, 1),
            ("a@x", "a@x", 0, 0, 1, 1),
        ],
    )


def test_find_threads_handles_long_chains_and_missing_parents(spark, tiny_limits):
    chain = [
        make_mail(Message_ID=f"<c{n}>", In_Reply_To=f"<c{n + 1}>") for n in range(200)
    ]
    replies = [make_mail(References=f"<r{n}>\n <absent>") for n in range(30)]
    singletons = [make_mail(), make_mail(), make_mail(Message_ID="<C0>")]
    headers_df = messages.extract_headers(
        make_raw_messages_df(spark, chain + replies + singletons)
    )
    expected = [(0, 200)] * 200 + [(200, 30)] * 30 + [(230, 1), (231, 1), (232, 1)]
    threads_df = find_threads(headers_df.union(headers_df), "file_id")
    assert_rows(
        threads_df, [(file_id, *thread) for file_id, thread in enumerate(expected)]
    )


def test_reply_times(spark, tiny_limits):
    def make_dated_mail(minute, sender, **headers):
        return make_mail(sender, Date=f"3 Jan 2022 10:{minute:02d} GMT", **headers)

    raw_messages = [
        make_dated_mail(10, "a@x", Message_ID="<q>"),
        make_dated_mail(12, "a@x", Message_ID="<q>"),
        *(
            make_dated_mail(minute, "B@x", In_Reply_To="<q> <other>")
            for minute in range(11, 20)
        ),
        make_dated_mail(5, "early@x", In_Reply_To="<q>"),
        make_dated_mail(99, "undated@x", In_Reply_To="<q>"),
        make_dated_mail(20, "orphan@x", In_Reply_To="<absent>"),
        make_dated_mail(20, None, In_Reply_To="<q>"),
    ]
    headers_df = messages.extract_headers(make_raw_messages_df(spark, raw_messages))
    assert_rows(
        reply_times(headers_df.union(headers_df), "file_id"),
        [("b@x", 9, 60, 300.0, 540)],
    )


def test_extracts_attachment_metadata(spark):
    image_headers = 'Content-Type: image/png; name="=?utf-8?q?=C3=A9?="\nContent-Transfer-Encoding: base64'
    raw_messages = [
        make_multipart_mail(
            ATTACHED_TEXT, PLAIN_PART, f"{image_headers}\n\n/wA=", ATTACHED_MAIL
        ),
        make_mail(),
        b"",
    ]
    inner_message = ATTACHED_MAIL.partition("\n\n")[2].encode()
    assert sorted(
        collect_rows(
            messages.extract_attachments(make_raw_messages_df(spark, raw_messages))
        )
    ) == [
        (0, 0, "a", "text/plain", 4, sha256(b"file").hexdigest(), None),
        (0, 1, "é", "image/png", 2, sha256(b"\xff\x00").hexdigest(), None),
        (
            0,
            2,
            None,
            "message/rfc822",
            len(inner_message),
            sha256(inner_message).hexdigest(),
            None,
        ),
    ]


def test_failed_attachment_extraction_records_error(spark):
    part_template = "Content-Type: multipart/mixed; boundary={0}\n\n--{0}\n"
    deeply_nested = "".join(map(part_template.format, range(2000)))
    ((*_, checksum, error),) = collect_rows(
        messages.extract_attachments(
            make_raw_messages_df(spark, [deeply_nested.encode()])
        )
    )
    assert checksum is None and "RecursionError" in error


def test_build_address_book(spark, tiny_limits):
    encoded_name = "=?utf-8?q?Ann_?= =?utf-8?q?Lee?="
    raw_messages = [
        make_mail(
            '"Lee,\n  Ann" <Ann+x@x.test.>',
            "Team: o'é@x.test (at (a, b) work);, Robot <>",
        ),
        make_mail(
            "Ann Lee <ann+x@x.test>",
            '"z@x.test <q>" <bob@x.test>',
            Cc="A <ann+x@x.test>",
        ),
        make_mail(None, f"{encoded_name} <al@x.test>", Bcc='"B \\"é\\"" <bob@x.test>'),
        b"To: Z\xff <z@x.test>\nto: Y <z@x.test>, nobody\n\nCc: body@x.test",
        b"",
    ]
    files_df = make_raw_messages_df(spark, raw_messages)
    assert sorted(
        collect_rows(build_address_book(files_df.union(files_df), "file_id"))
    ) == [
        ("al@x.test", 1, "Ann Lee", "ann+x@x.test"),
        ("ann+x@x.test", 2, "Ann Lee", "ann+x@x.test"),
        ("bob@x.test", 2, 'B "é"', "bob@x.test"),
        ("o'é@x.test", 1, None, "o'é@x.test"),
        ("z@x.test", 1, "Y", "z@x.test"),
    ]


def test_address_book_report_matches_stdlib_reference(spark, tables_dir):
    raw_by_file_id = {
        row[0]: row[4] for row in read_table_rows(tables_dir, "eml_files")
    }
    assert_rows(
        reports.address_book(spark, tables_dir),
        mail.address_book(raw_by_file_id.values()),
    )


def test_digests_are_split_into_members(spark):
    separator = "\n\n" + "-" * 30 + "\n\n"
    members = [
        "Date: today\nFrom: one@x\nSubject: First\n\nalpha",
        "From: two@x\nDate: now\n\nbeta",
    ]
    raw_messages = [
        make_mail(
            subject="Digest",
            body=separator.join(["intro\n\nFrom: me\n\nstill intro", *members]),
        ),
        make_multipart_mail(PLAIN_PART, ATTACHED_MAIL),
        make_multipart_mail(
            "\nFrom: three@x\nSubject: Third\n\ngamma", subtype="digest"
        ),
    ]
    members_df = split_digests(make_raw_messages_df(spark, raw_messages)).drop(
        "date_header", "to_addrs", "parse_error"
    )
    assert sorted(collect_rows(members_df)) == [
        (0, 0, "mailbox", "ann@x.test", "Digest intro From me still intro"),
        (0, 1, "digest", "one@x", "First alpha"),
        (0, 2, "digest", "two@x", " beta"),
        (1, 0, "mailbox", "ann@x.test", "Hello plain"),
        (1, 1, "attachment", "inner@x.test", "Inner inside"),
        (2, 0, "mailbox", "ann@x.test", "Hello "),
        (2, 1, "attachment", "three@x", "Third gamma"),
    ]


def test_header_like_lines_do_not_affect_digest_splitting(spark):
    quote = "-----Original Message-----\nFrom: quoted@x\nSubject: Old\n\ntext"
    body = f"{quote}\n\nPlace: here\nAgenda: none\n\nFrom: one@x\nDate: now\n\nalpha"
    members_df = split_digests(make_raw_messages_df(spark, [make_mail(body=body)]))
    assert_rows(
        members_df.select("member_no", "from_addrs"), [(0, "ann@x.test"), (1, "one@x")]
    )


def test_decoded_messages_and_html_text_match_stdlib_reference(spark, tables_dir):
    reference_messages = {
        row[0]: ReferenceMail(row[4])
        for row in read_table_rows(tables_dir, "eml_files")
    }
    assert_rows(
        reports.decode_messages(spark, tables_dir).drop("parse_error"),
        [
            (
                file_id,
                *map(msg.header, ("date", "from", "to")),
                msg.subject(),
                msg.body(),
            )
            for file_id, msg in reference_messages.items()
        ],
    )
    assert_rows(
        reports.html_to_text(spark, tables_dir),
        [
            (page_id, flatten(html_to_text(html)))
            for page_id, _, html in read_table_rows(tables_dir, "pages")
        ],
    )
