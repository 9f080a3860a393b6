"""DuckDB SQL equivalents of the reports in ``mailscope.plans.messages``."""

FIRST_MESSAGES = "SELECT * FROM mail_messages ORDER BY msg_id LIMIT 10"

MESSAGE_PROFILE = """
WITH cells AS (
    SELECT message <> '' AS has_text, from_addrs <> '' AND to_addrs <> '' AS is_addressed,
        unnest(['msg_id', 'date_header', 'from_addrs', 'to_addrs', 'message']) AS column_name,
        unnest([msg_id::VARCHAR, date_header, from_addrs, to_addrs, message]) AS value
    FROM mail_messages),
subsets AS (
    SELECT column_name, value, unnest(['all', 'content', 'addressed']) AS subset_name,
        unnest([true, has_text, is_addressed]) AS belongs
    FROM cells)
SELECT subset_name, column_name,
    CASE column_name WHEN 'msg_id' THEN 'bigint' ELSE 'string' END AS data_type,
    count(*) FILTER (belongs AND value <> '') AS filled_count,
    count(*) FILTER (belongs) AS row_count
FROM subsets GROUP BY subset_name, column_name
"""

MESSAGE_CONTENT = """
SELECT row_number() OVER (ORDER BY msg_id) - 1 AS row_index, msg_id, message
FROM mail_messages QUALIFY message <> ''
"""

ADDRESSED_MESSAGES = """
SELECT msg_id, from_addrs, to_addrs FROM mail_messages WHERE from_addrs <> '' AND to_addrs <> ''
"""

SENT_TIMES = r"""
WITH fields AS (
    SELECT msg_id, unnest(regexp_extract(
        upper(trim(regexp_replace(date_header, '\s+', ' ', 'g'))),
        '^(?:(?:MON|TUE|WED|THU|FRI|SAT|SUN), ?)?(\d\d? [A-Z]{3} \d{4}) (\d\d):([0-5]\d)'
            || '(?::([0-5]\d))? ([+-]\d\d[0-5]\d|UTC?|GMT|[ECMP][SD]T)(?: ?\(.*\))?$',
        ['day', 'hour', 'minute', 'second', 'zone']))
    FROM mail_messages),
numbers AS (
    SELECT msg_id, try_strptime(day, '%d %b %Y') AS midnight,
        try_cast(hour AS INT) * 3600 + try_cast(minute AS INT) * 60
            + coalesce(try_cast(second AS INT), 0) AS seconds,
        CASE WHEN zone[1] IN ('+', '-')
                THEN (zone[1] || '1')::INT * (zone[2:3]::INT * 3600 + zone[4:5]::INT * 60)
            WHEN zone[1] IN ('U', 'G') THEN 0
            ELSE ((zone[2] = 'D')::INT - 4 - strpos('ECMP', zone[1])) * 3600 END AS ahead
    FROM fields),
instants AS (
    SELECT msg_id, CASE WHEN seconds < 86400 AND abs(ahead) <= 18 * 3600
        THEN midnight + to_seconds(seconds - ahead) END AS sent_at
    FROM numbers)
SELECT msg_id, sent_at, coalesce(strftime(sent_at, '%Y-%m'), 'undated') AS sent_month FROM instants
"""
