"""Assertions on the structure and topic quality of topic reports run on themed mail."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict
from functools import cached_property

import numpy as np
import pyarrow as pa
import pytest

from mailscope.plans import terms_sql
from tests.support import mail
from tests.support.compare import run_sql, read_table_rows


class TopicQualityChecker:
    """Validate topic reports. Each method named after a report checks that report's rows."""

    def __init__(self, sf_dir: str):
        self.sf_dir = sf_dir

    def sql(self, query):
        return run_sql(query, self.sf_dir)[1]

    def sql_over_files(self, query):
        """Run a query with ``mail_messages`` replaced by the parsed message files."""
        texts = {msg_id: parsed.fields()[3] for msg_id, parsed in self.mails.items()}
        table = pa.table({"msg_id": list(texts), "message": list(texts.values())})
        return run_sql(query, self.sf_dir, mail_messages=table)[1]

    @cached_property
    def files(self):
        return sorted(set(read_table_rows(self.sf_dir, "eml_files")))

    @cached_property
    def mails(self):
        return {row[0]: mail.ReferenceMail(row[4]) for row in self.files}

    @cached_property
    def weights(self):
        by_message = defaultdict(dict)
        for msg_id, _, term, _, weight in self.sql(terms_sql.TF_IDF_WEIGHTS):
            by_message[msg_id][term] = weight
        return by_message

    @cached_property
    def weighted_ids(self):
        return {msg_id for msg_id, terms in self.weights.items() if any(terms.values())}

    @staticmethod
    def coherence_of(messages):
        """Return a coherence function and its baseline value over the whole vocabulary.

        Coherence is the mean pairwise Jaccard similarity of the terms' message sets.
        """
        index = {
            term: i
            for i, term in enumerate({term for terms in messages for term in terms})
        }
        doc_term_matrix = np.zeros((len(messages), len(index)))
        for row, terms in zip(doc_term_matrix, messages):
            row[[index[term] for term in terms]] = 1
        co_counts = doc_term_matrix.T @ doc_term_matrix
        jaccard = co_counts / (
            np.add.outer(co_counts.diagonal(), co_counts.diagonal()) - co_counts
        )

        def coherence(terms):
            ids = [index[term] for term in terms]
            return jaccard[np.ix_(ids, ids)][np.triu_indices(len(ids), 1)].mean()

        return coherence, coherence(index)

    def good_topics(self, topic_terms, messages):
        coherence, baseline = self.coherence_of(messages)
        assert [len(set(terms)) for terms in topic_terms] == [10] * 20
        assert len({term for terms in topic_terms for term in terms}) >= 80
        assert np.mean([coherence(terms) for terms in topic_terms]) >= 3 * baseline

    def described_topics(self, rows, vocabulary, messages):
        rows = sorted(rows)
        assert [row[:2] for row in rows] == list(
            itertools.product(range(20), range(1, 11))
        )
        assert {row[2:4] for row in rows} <= {row[:2] for row in vocabulary}
        topics = list(itertools.batched(rows, 10))
        for weights in ([row[4] for row in topic] for topic in topics):
            assert weights == sorted(weights, reverse=True)
            assert weights[-1] > 0 and sum(weights) <= 1
        self.good_topics([[row[3] for row in topic] for topic in topics], messages)

    def discover_topics(self, rows):
        self.described_topics(
            rows, self.sql(terms_sql.VOCABULARY), self.weights.values()
        )

    topics_from_counts = discover_topics

    def topic_words(self, rows):
        self.discover_topics(
            [
                (topic, rank, *entry)
                for topic, *arrays in rows
                for rank, entry in enumerate(zip(*arrays), 1)
            ]
        )

    def archive_to_topics(self, rows):
        messages = defaultdict(list)
        for msg_id, _, term, *_ in self.sql_over_files(terms_sql.TF_IDF_WEIGHTS):
            messages[msg_id].append(term)
        self.described_topics(
            rows, self.sql_over_files(terms_sql.VOCABULARY), messages.values()
        )

    def choose_topic_count(self, rows):
        assert sorted(row[:2] for row in rows) == [
            (k, t) for k in (5, 10, 20, 40) for t in range(k)
        ]
        coherence, baseline = self.coherence_of(self.weights.values())
        mean_scores = Counter()
        for topic_count, _, terms, score, _ in rows:
            assert len(set(terms)) == 10 and score == pytest.approx(
                coherence(terms), abs=1e-9
            )
            mean_scores[topic_count] += score / topic_count
        ((best_count, best_score),) = mean_scores.most_common(1)
        assert (
            all(row[4] == (row[0] == best_count) for row in rows)
            and best_score >= 3 * baseline
        )

    @staticmethod
    def telling_top_terms(assignments, min_topics):
        """Assert that each topic's top terms are consistent and representative of its documents.

        Each assignment is a tuple of (topic, top terms, words of the assigned document).
        """
        topics = {(topic, tuple(terms)) for topic, terms, _ in assignments}
        assert len(topics) == len(dict(topics)) >= min_topics
        assert (
            np.mean([bool(set(terms) & set(words)) for _, terms, words in assignments])
            >= 0.7
        )

    def message_topic_mix(self, rows):
        assert sorted(row[0] for row in rows) == sorted(self.weighted_ids)
        for _, distribution, top_topic, _ in rows:
            assert (
                len(distribution) == 20
                and min(distribution) >= 0
                and math.isclose(sum(distribution), 1)
            )
            assert top_topic == np.argmax(distribution)
        self.telling_top_terms([(*row[2:], self.weights[row[0]]) for row in rows], 10)
