"""DuckDB SQL equivalents of the reports in ``mailscope.plans.ranks``."""

from mailscope.plans.messages_sql import SENT_TIMES
from mailscope.plans.network_sql import (
    ADDRESS_DEGREES,
    COUNTED_LINKS,
    DISTINCT_LINKS,
    MESSAGE_EDGES,
)

# PageRank after each of 20 iterations over links (part, src, dst, weight).
# Each value of `part` is a separate graph.
_RANK_HISTORY_TEMPLATE = """
WITH RECURSIVE shares AS (
    SELECT part, src, dst, weight / sum(weight) OVER (PARTITION BY part, src) AS share
    FROM ({links}) AS links(part, src, dst, weight)),
history(step, part, email, pagerank) AS (
    SELECT DISTINCT 0, part, src, 1::DOUBLE FROM shares
    UNION ALL
    SELECT step + 1, s.part, dst, 0.15 + 0.85 * sum(pagerank * share)
    FROM history h JOIN shares s ON s.part = h.part AND src = email
    WHERE step < 20 GROUP BY step, s.part, dst)
SELECT * FROM history
"""
_EDGE_HISTORY = _RANK_HISTORY_TEMPLATE.format(
    links=f"SELECT 0, *, 1 FROM ({DISTINCT_LINKS})"
)
_WEIGHTED_HISTORY = _RANK_HISTORY_TEMPLATE.format(
    links=f"SELECT 0, * FROM ({COUNTED_LINKS})"
)
_MESSAGE_HISTORY = _RANK_HISTORY_TEMPLATE.format(
    links=f"SELECT DISTINCT 0, src, dst, 1 FROM ({MESSAGE_EDGES})"
)
_MONTHLY_HISTORY = _RANK_HISTORY_TEMPLATE.format(
    links=f"""SELECT DISTINCT sent_month, src, dst, 1
              FROM ({MESSAGE_EDGES}) JOIN ({SENT_TIMES}) USING (msg_id)"""
)
_ROW_NUMBER_EXPR = "(row_number() OVER (PARTITION BY part ORDER BY round(pagerank, 6) DESC, email))::INT"

ALL_RANKS = f"SELECT email, pagerank FROM ({_EDGE_HISTORY}) WHERE step = 20"

WEIGHTED_RANKS = f"SELECT email, pagerank FROM ({_WEIGHTED_HISTORY}) WHERE step = 20"

TOP_RANKS = f"""
SELECT {_ROW_NUMBER_EXPR} AS place, email, pagerank
FROM ({_EDGE_HISTORY}) WHERE step = 20 QUALIFY place <= 100
"""

PLACED_CORRESPONDENTS = f"""
SELECT {_ROW_NUMBER_EXPR} AS place, email, pagerank FROM ({_MESSAGE_HISTORY}) WHERE step = 20
"""

CENTRAL_CORRESPONDENTS = f"SELECT * FROM ({PLACED_CORRESPONDENTS}) WHERE place <= 10"

MONTHLY_TOP_RANKS = f"""
SELECT part AS sent_month, {_ROW_NUMBER_EXPR} AS place, email, pagerank
FROM ({_MONTHLY_HISTORY}) WHERE step = 20 QUALIFY place <= 10
"""

RANK_CONTRIBUTIONS = f"""
SELECT src, dst, count(*) OVER (PARTITION BY src) AS out_degree,
    pagerank / out_degree AS contribution
FROM ({DISTINCT_LINKS}) JOIN ({_EDGE_HISTORY}) ON email = src AND step = 19
"""

RANK_DROPOUTS = f"""
SELECT email, max(step) AS last_round, in_degree, out_degree
FROM ({_EDGE_HISTORY}) JOIN ({ADDRESS_DEGREES}) USING (email)
GROUP BY email, in_degree, out_degree HAVING max(step) < 20
"""

CENTRAL_SUBGRAPH = f"""
WITH places AS ({TOP_RANKS})
SELECT src, dst, s.place AS src_place, d.place AS dst_place, edge_count
FROM ({COUNTED_LINKS}) JOIN places s ON s.email = src JOIN places d ON d.email = dst
"""
