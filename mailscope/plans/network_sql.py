"""DuckDB SQL equivalents of the reports in ``mailscope.plans.network``."""

from mailscope.plans.messages_sql import SENT_TIMES

NOT_BLANK_PATTERN = r"'[^\pZ\t-\r\x1c-\x1f\x85]'"

MESSAGE_SENDERS = f"""
SELECT msg_id, lower(split_part(from_addrs, ',', 1)) AS src FROM mail_messages
WHERE regexp_matches(split_part(from_addrs, ',', 1), {NOT_BLANK_PATTERN})
"""

MESSAGE_EDGES = f"""
SELECT msg_id, src, lower(piece) AS dst
FROM (SELECT DISTINCT msg_id, unnest(string_split(to_addrs, ',')) AS piece FROM mail_messages)
JOIN ({MESSAGE_SENDERS}) USING (msg_id)
WHERE regexp_matches(piece, {NOT_BLANK_PATTERN})
"""

DISTINCT_LINKS = (
    "SELECT DISTINCT src, dst FROM mail_edges WHERE src <> '' AND dst <> ''"
)

COUNTED_LINKS = """
SELECT src, dst, count(DISTINCT edge_id) AS edge_count
FROM mail_edges WHERE src <> '' AND dst <> '' GROUP BY src, dst
"""

NODE_LIST = f"""
SELECT row_number() OVER (ORDER BY email) - 1 AS node_id, email
FROM (SELECT DISTINCT unnest([src, dst]) AS email FROM ({MESSAGE_EDGES}))
"""

NUMBERED_LINKS = f"""
WITH nodes AS ({NODE_LIST})
SELECT s.node_id AS src_id, d.node_id AS dst_id, count(DISTINCT msg_id) AS messages
FROM ({MESSAGE_EDGES}) JOIN nodes s ON s.email = src JOIN nodes d ON d.email = dst
GROUP BY ALL
"""

CORRESPONDENT_ACTIVITY = f"""
WITH ends AS (
    SELECT msg_id, unnest([src, dst]) AS email, unnest([true, false]) AS sends
    FROM ({MESSAGE_EDGES}))
SELECT email,
    count(DISTINCT msg_id) FILTER (sends) AS sent_messages,
    count(DISTINCT msg_id) FILTER (NOT sends) AS received_messages,
    min(sent_at) AS first_at, max(sent_at) AS last_at,
    count(DISTINCT sent_at::DATE) AS active_days
FROM ends JOIN ({SENT_TIMES}) USING (msg_id) GROUP BY email
"""

CO_RECIPIENT_PAIRS = f"""
WITH edges AS (SELECT DISTINCT * FROM ({MESSAGE_EDGES}))
SELECT a.dst AS email_a, b.dst AS email_b, count(*) AS messages, count(DISTINCT a.src) AS senders
FROM edges a JOIN edges b ON a.msg_id = b.msg_id AND a.dst < b.dst
GROUP BY a.dst, b.dst HAVING count(*) >= 2
"""

ADJACENCY_LISTS = f"""
SELECT src, list(dst ORDER BY dst) AS neighbors, count(*) AS out_degree
FROM ({DISTINCT_LINKS}) GROUP BY src
"""

ADDRESS_DEGREES = f"""
SELECT email,
    coalesce(sum(edge_count) FILTER (sends), 0)::BIGINT AS sent_edges,
    coalesce(sum(edge_count) FILTER (NOT sends), 0)::BIGINT AS received_edges,
    count(*) FILTER (sends) AS out_degree, count(*) FILTER (NOT sends) AS in_degree
FROM (SELECT unnest([src, dst]) AS email, unnest([true, false]) AS sends, edge_count
      FROM ({COUNTED_LINKS}))
GROUP BY email
"""

TOP_CONTACTS = f"""
SELECT src, (row_number() OVER (PARTITION BY src ORDER BY edge_count DESC, dst))::INT AS place,
    dst, edge_count, edge_count / sum(edge_count) OVER (PARTITION BY src) AS fraction
FROM ({COUNTED_LINKS}) WHERE src <> dst QUALIFY place <= 5
"""

_DOMAIN_TEMPLATE = "rtrim(lower(regexp_extract({}, '@([^@]*)$', 1)), '.')"

DOMAIN_FLOWS = f"""
SELECT {_DOMAIN_TEMPLATE.format("src")} AS src_domain, {_DOMAIN_TEMPLATE.format("dst")} AS dst_domain,
    sum(edge_count)::BIGINT AS edge_count,
    count(DISTINCT src) AS senders, count(DISTINCT dst) AS recipients
FROM ({COUNTED_LINKS}) GROUP BY src_domain, dst_domain
"""

MUTUAL_PAIRS = f"""
WITH links AS ({COUNTED_LINKS})
SELECT a.src AS email_a, a.dst AS email_b, a.edge_count AS a_to_b, b.edge_count AS b_to_a,
    least(a_to_b, b_to_a) / greatest(a_to_b, b_to_a) AS balance
FROM links a JOIN links b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst
"""

TRIANGLE_COUNTS = f"""
WITH links AS ({DISTINCT_LINKS}),
pairs AS (
    SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM links WHERE src <> dst),
marks AS (
    SELECT unnest([src, dst]) AS email, 'link' AS kind FROM links
    UNION ALL SELECT unnest([a, b]), 'neighbour' FROM pairs
    UNION ALL SELECT unnest([x.a, x.b, y.b]), 'triangle'
    FROM pairs x JOIN pairs y ON y.a = x.b JOIN pairs z ON z.a = x.a AND z.b = y.b),
counts AS (
    SELECT email, count(*) FILTER (kind = 'neighbour') AS degree,
        count(*) FILTER (kind = 'triangle') AS triangles
    FROM marks GROUP BY email)
SELECT *, CASE WHEN degree < 2 THEN 0 ELSE triangles / (degree * (degree - 1) / 2) END AS clustering
FROM counts
"""
