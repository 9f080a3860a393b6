"""Compare reports with their reference SQL on stored tables and synthetic edge-case rows."""

import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from mailscope.operators.co_recipients import co_recipient_pairs
from mailscope.plans import (
    mail,
    mail_sql,
    messages,
    messages_sql,
    network,
    network_sql,
    ranks,
    ranks_sql,
    terms,
    terms_sql,
    topics,
)
from mailscope.plans.catalog import REPORTS
from mailscope.schemas import TABLE_SCHEMAS
from mailscope.sources import delimited
from mailscope.sources.tables import read_table, table_path
from tests.support.compare import assert_matches_sql, assert_rows, collect_rows, run_sql
from tests.support.frames import make_df, get_executed_plan
from tests.support.topic_quality import TopicQualityChecker

REPORT_REFERENCE_SQL = {
    mail.clean_body_text: mail_sql.CLEANED_DOCUMENTS,
    messages.preview_messages: messages_sql.FIRST_MESSAGES,
    messages.profile_messages: messages_sql.MESSAGE_PROFILE,
    messages.message_content: messages_sql.MESSAGE_CONTENT,
    messages.addressed_messages: messages_sql.ADDRESSED_MESSAGES,
    messages.dated_message_table: messages_sql.SENT_TIMES,
    network.message_edges: network_sql.MESSAGE_EDGES,
    network.distinct_links: network_sql.DISTINCT_LINKS,
    network.node_list: network_sql.NODE_LIST,
    network.numbered_links: network_sql.NUMBERED_LINKS,
    network.correspondent_activity: network_sql.CORRESPONDENT_ACTIVITY,
    network.co_recipient_pairs: network_sql.CO_RECIPIENT_PAIRS,
    network.adjacency_lists: network_sql.ADJACENCY_LISTS,
    network.address_degrees: network_sql.ADDRESS_DEGREES,
    network.top_contacts: network_sql.TOP_CONTACTS,
    network.domain_flows: network_sql.DOMAIN_FLOWS,
    network.mutual_pairs: network_sql.MUTUAL_PAIRS,
    network.triangle_counts: network_sql.TRIANGLE_COUNTS,
    ranks.pagerank_all: ranks_sql.ALL_RANKS,
    ranks.pagerank_weighted: ranks_sql.WEIGHTED_RANKS,
    ranks.pagerank_by_month: ranks_sql.MONTHLY_TOP_RANKS,
    ranks.central_correspondents: ranks_sql.CENTRAL_CORRESPONDENTS,
    ranks.rank_contributions: ranks_sql.RANK_CONTRIBUTIONS,
    ranks.rank_dropouts: ranks_sql.RANK_DROPOUTS,
    ranks.central_subgraph: ranks_sql.CENTRAL_SUBGRAPH,
    terms.message_tokens: terms_sql.MESSAGE_TOKENS,
    terms.lemmatized_tokens: terms_sql.MESSAGE_LEMMAS,
    terms.build_vocabulary: terms_sql.VOCABULARY,
    terms.term_idf: terms_sql.TERM_IDF,
    terms.term_counts: terms_sql.TERM_COUNTS,
    terms.tf_idf_weights: terms_sql.TF_IDF_WEIGHTS,
    terms.message_keywords: terms_sql.MESSAGE_KEYWORDS,
    terms.term_top_messages: terms_sql.TERM_TOP_MESSAGES,
    terms.term_cooccurrence: terms_sql.TERM_COOCCURRENCE,
    terms.monthly_distinctive_terms: terms_sql.MONTHLY_DISTINCTIVE_TERMS,
    terms.central_sender_terms: terms_sql.CENTRAL_SENDER_TERMS,
    terms.search_archive: terms_sql.BEST_MATCHES,
}

ADDRESSES = [
    "a@x",
    "A@x",
    " a@x",
    "b@X.",
    "c@y@z",
    "É@x",
    "é@x",
    "～@x",
    "😀@x",
    "nobody",
    "",
    "\xa0",
]
DATES = [
    None,
    "",
    "None",
    "31 Jan 2022 23:30 -0100",
    "30 Feb 2022 10:00 GMT",
    "1 Jan 1970 00:00 +0100",
]
TEXTS = [
    None,
    "",
    " ",
    "the of",
    "Geese\tand\nboxes boxes",
    'a|b \\ "wolves" a.b@x.test 12pt Ünï',
]


@pytest.fixture(scope="module")
def awkward_dir(spark, tables_dir, tmp_path_factory):
    rng = random.Random(5)

    def make_address_list():
        addresses = rng.choices(ADDRESSES, k=rng.randrange(9))
        return ",".join(addresses) if addresses else None

    edges = [(-n, *rng.choices([*ADDRESSES, None], k=2)) for n in range(1, 90)]
    edge_case_rows = {
        "mail_messages": [
            (
                -n,
                rng.choice(DATES),
                make_address_list(),
                make_address_list(),
                rng.choice(TEXTS),
            )
            for n in range(1, 60)
        ]
        + [(2**62 + n, None, "a@x", "p@x,q@x,P@x", "copy") for n in range(2)],
        "mail_edges": edges + edges[:20],
        "documents": [(-n, text) for n, text in enumerate(TEXTS, 1)],
        "stop_words": [("COPY", "custom"), (" boxes ", "custom")],
        "noun_lemmas": [("wolf",), ("wolve",)],
        "noun_exceptions": [("boxes", "wolve"), ("boxes", "wolf"), ("boxes", "wolf")],
    }
    output_dir = str(tmp_path_factory.mktemp("tables"))
    for name, rows in edge_case_rows.items():
        df = read_table(spark, tables_dir, name).union(
            make_df(spark, TABLE_SCHEMAS[name], rows)
        )
        df.repartition(2).write.parquet(table_path(output_dir, name))
    return output_dir


@pytest.mark.parametrize(
    "report", REPORT_REFERENCE_SQL, ids=lambda report: report.__name__
)
def test_report_matches_reference_sql(spark, awkward_dir, report):
    assert_matches_sql(
        report(spark, awkward_dir), REPORT_REFERENCE_SQL[report], awkward_dir
    )


@pytest.mark.parametrize("report", [network.numbered_links, terms.lemmatized_tokens])
def test_large_input_plans_match_reference_sql(spark, awkward_dir, tiny_limits, report):
    assert_matches_sql(
        report(spark, awkward_dir), REPORT_REFERENCE_SQL[report], awkward_dir
    )


def test_chunked_recipient_lists_produce_same_pairs(spark, awkward_dir, tiny_limits):
    pairs_df = co_recipient_pairs(
        read_table(spark, awkward_dir, "mail_messages"), piece_size=3
    )
    assert_matches_sql(pairs_df, network_sql.CO_RECIPIENT_PAIRS, awkward_dir)


def test_mass_mailing_is_counted_without_enumerating_all_pairs(spark):
    recipients = ",".join(f"u{n}@x" for n in range(100_000))
    rows = [
        (1, None, "news@x", recipients, ""),
        (2, None, "a@x", "u1@x,u2@x,other@x", ""),
    ]
    pairs_df = co_recipient_pairs(make_df(spark, TABLE_SCHEMAS["mail_messages"], rows))
    assert_rows(pairs_df, [("u1@x", "u2@x", 2, 2)])


def test_dated_table_is_partitioned_by_month_and_overwritten(
    spark, awkward_dir, tables_dir, tmp_path
):
    messages.dated_message_table(spark, awkward_dir, str(tmp_path))
    messages.dated_message_table(spark, tables_dir, str(tmp_path))
    stored_df = messages.dated_messages(str(tmp_path)).read(spark)
    expected_sql = (
        f"SELECT * FROM mail_messages JOIN ({messages_sql.SENT_TIMES}) USING (msg_id)"
    )
    assert_matches_sql(stored_df, expected_sql, tables_dir)
    assert all("/sent_month=" in path for path in stored_df.inputFiles())


def test_numbered_links_are_exported_with_their_nodes(spark, awkward_dir, tmp_path):
    network.numbered_links(spark, awkward_dir, str(tmp_path))
    nodes_df = delimited.read_delimited(
        spark, f"{tmp_path}/nodes", delimited.NODES_FORMAT
    )
    links_df = delimited.read_delimited(
        spark, f"{tmp_path}/links", delimited.NUMBERED_LINKS_FORMAT
    )
    assert_matches_sql(nodes_df, network_sql.NODE_LIST, awkward_dir)
    assert_matches_sql(links_df, network_sql.NUMBERED_LINKS, awkward_dir)


def test_length_quantiles_are_exact_for_small_months(spark, awkward_dir):
    _, expected = run_sql(
        f"""SELECT sent_month, count(*), quantile_disc(length(message), [0.5, 0.9, 0.99])
            FROM mail_messages JOIN ({messages_sql.SENT_TIMES}) USING (msg_id)
            WHERE message <> '' GROUP BY sent_month""",
        awkward_dir,
    )
    actual = collect_rows(messages.approx_length_quantiles(spark, awkward_dir))
    assert_rows(
        actual, [(month, count, *quantiles) for month, count, quantiles in expected]
    )


def query_weighted_messages(tables_dir, attribute_sql):
    """Map each message ID with a positive TF-IDF weight to the last column of `attribute_sql`."""
    _, weights = run_sql(terms_sql.TF_IDF_WEIGHTS, tables_dir)
    weighted_ids = {row[0] for row in weights if row[-1] > 0}
    return {
        row[0]: row[-1]
        for row in run_sql(attribute_sql, tables_dir)[1]
        if row[0] in weighted_ids
    }


def test_topic_trends_equal_monthly_means_of_written_shares(
    spark, awkward_dir, tmp_path
):
    trends_df = topics.topic_trends(spark, awkward_dir, str(tmp_path)).drop("top_terms")
    share_rows = collect_rows(spark.read.parquet(f"{tmp_path}/message_shares"))
    month_by_msg_id = query_weighted_messages(awkward_dir, messages_sql.SENT_TIMES)
    assert_rows([row[:2] for row in share_rows], month_by_msg_id.items())
    expected = []
    for month, count in Counter(month_by_msg_id.values()).items():
        means = np.mean([row[2] for row in share_rows if row[1] == month], axis=0)
        expected += [
            (month, topic, count, mean) for topic, mean in enumerate(means.tolist())
        ]
    assert_rows(trends_df, expected)


def test_sender_topics_include_all_senders_of_weighted_messages(spark, awkward_dir):
    sender_counts = Counter(
        query_weighted_messages(awkward_dir, network_sql.MESSAGE_SENDERS).values()
    )
    rank_by_email = {
        row[1]: row[2]
        for row in run_sql(ranks_sql.PLACED_CORRESPONDENTS, awkward_dir)[1]
    }
    rows = collect_rows(topics.sender_topics(spark, awkward_dir))
    expected = [
        (email, count, rank_by_email.get(email))
        for email, count in sender_counts.items()
    ]
    assert_rows([row[:3] for row in rows], expected)
    assert all(
        0.05 <= share <= 1 and len(top_terms) == 10 for *_, share, top_terms in rows
    )


@pytest.mark.parametrize(
    "name",
    ["topic_words", "topics_from_counts", "message_topic_mix", "choose_topic_count"],
)
def test_topic_reports_pass_quality_checks_without_leaking_cached_rdds(
    spark, themed_dir, name
):
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    getattr(TopicQualityChecker(themed_dir), name)(
        collect_rows(REPORTS[name](spark, themed_dir))
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_dated_table_rerun_leaves_no_duplicates_on_disk(spark, tables_dir, tmp_path):
    for _ in range(2):
        result_df = messages.dated_message_table(spark, tables_dir, str(tmp_path))
    assert_rows(
        spark.read.parquet(f"{tmp_path}/*").select(*result_df.columns),
        collect_rows(result_df),
    )


def test_readme_lists_every_report():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    section = readme.partition("### Reports")[2].partition("### Streams")[0]
    assert set(re.findall(r"`([a-z_]+)`", section)) == set(REPORTS)


def test_graph_reports_prune_message_text_column(spark, tables_dir):
    plan = get_executed_plan(network.correspondent_activity(spark, tables_dir))
    assert "struct<date_header:string,from_addrs:string,to_addrs:string>" in plan
