"""DuckDB SQL stating what each message-feed query returns.

DuckDB's regex engine has no look-behind, so proper nouns are found by
splitting text into maximal runs of letters, digits and underscores and
keeping the runs that are wholly one capital and lower-case Cyrillic
letters, which is the same set of matches.
"""

MENTION_CTES = """
WITH decoded AS (
    SELECT record_offset, arrival_time, value,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN
               CASE WHEN json_type(value, '$.message') = 'VARCHAR'
                    THEN json_extract_string(value, '$.message')
                    WHEN json_type(value, '$.message') IN
                         ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
                    THEN CAST(json_extract(value, '$.message') AS VARCHAR) END
           END AS message_text
    FROM feed_records),
messages AS (
    SELECT record_offset, arrival_time,
           CASE WHEN json_type(value, '$.channel') = 'VARCHAR'
                THEN json_extract_string(value, '$.channel') END AS channel,
           CASE WHEN json_type(value, '$.sender_id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(value, '$.sender_id') AS BIGINT) END AS sender_id,
           message_text AS message,
           TRY_CAST(CASE WHEN json_type(value, '$.date') = 'VARCHAR'
                         THEN json_extract_string(value, '$.date') END AS TIMESTAMPTZ) AS date
    FROM decoded WHERE length(message_text) > 0),
rejects AS (
    SELECT record_offset, arrival_time, value FROM decoded
    WHERE message_text IS NULL OR length(message_text) = 0),
stop_words AS (
    SELECT DISTINCT w AS word FROM (
        SELECT regexp_replace(line,
            '^[\\s\\p{Z}\\x{0B}\\x{85}\\x{1C}-\\x{1F}]+|[\\s\\p{Z}\\x{0B}\\x{85}\\x{1C}-\\x{1F}]+$',
            '', 'g') AS w
        FROM stopword_lines) s
    WHERE length(w) > 0),
tokens AS (
    SELECT record_offset, arrival_time, date, channel, toks[i] AS tok, i
    FROM (SELECT record_offset, arrival_time, date, channel, toks,
                 generate_subscripts(toks, 1) AS i
          FROM (SELECT record_offset, arrival_time, date, channel,
                       regexp_extract_all(message, '[\\p{L}\\p{N}_]+') AS toks
                FROM messages) m) x),
occurrences AS (
    SELECT record_offset,
           CAST(row_number() OVER (PARTITION BY record_offset ORDER BY i) AS INTEGER) AS position,
           arrival_time, date, channel,
           regexp_replace(tok, '(?i)[аеёиоуыэюяй]+$', '') AS word
    FROM tokens
    WHERE regexp_full_match(tok, '[А-ЯЁ][а-яё]+')
      AND lower(tok) NOT IN (SELECT word FROM stop_words)),
sliding AS (
    SELECT to_timestamp((epoch_us(arrival_time) // 60000000 + k) * 60) AS window_end,
           word, count(*) AS count
    FROM occurrences, range(1, 31) t(k)
    GROUP BY 1, 2),
ranked AS (
    SELECT window_end, word, count,
           CAST(row_number() OVER (PARTITION BY window_end ORDER BY count DESC, word ASC)
                AS INTEGER) AS rank
    FROM sliding)
"""

MESSAGES_DECODE_SQL = MENTION_CTES + "SELECT * FROM messages"
FEED_REJECTS_SQL = MENTION_CTES + "SELECT * FROM rejects"
STOP_WORD_SET_SQL = MENTION_CTES + "SELECT * FROM stop_words"
PROPER_NOUN_OCCURRENCES_SQL = MENTION_CTES + \
    "SELECT record_offset, position, arrival_time, word FROM occurrences"
PROPER_NOUN_COUNTS_SQL = MENTION_CTES + \
    "SELECT word, count(*) AS count FROM occurrences GROUP BY word"
MENTIONS_SLIDING_SQL = MENTION_CTES + "SELECT * FROM sliding"
MENTIONS_WINDOW_RANKED_SQL = MENTION_CTES + "SELECT * FROM ranked"

MENTIONS_SLIDING_EVENT_TIME_SQL = MENTION_CTES + """
SELECT to_timestamp((epoch_us(date) // 60000000 + k) * 60) AS window_end,
       word, count(*) AS count
FROM occurrences, range(1, 31) t(k)
WHERE date IS NOT NULL
GROUP BY 1, 2
"""

MENTIONS_SLIDING_BY_CHANNEL_SQL = MENTION_CTES + """
SELECT to_timestamp((epoch_us(arrival_time) // 60000000 + k) * 60) AS window_end,
       channel, word, count(*) AS count
FROM occurrences, range(1, 31) t(k)
GROUP BY 1, 2, 3
"""

MENTIONS_TUMBLING_HOURLY_SQL = MENTION_CTES + """
SELECT to_timestamp((epoch_us(arrival_time) // 3600000000 + 1) * 3600) AS window_end,
       word, count(*) AS count
FROM occurrences GROUP BY 1, 2
"""

MENTIONS_LATEST_TOP10_SQL = MENTION_CTES + """
SELECT rank, word, count, window_end FROM ranked
WHERE window_end = (SELECT to_timestamp((epoch_us(max(arrival_time)) // 60000000 + 1) * 60)
                    FROM occurrences)
  AND rank <= 10
"""

MENTIONS_SNAPSHOTS_SQL = MENTION_CTES + """
SELECT CAST(epoch(window_end) AS BIGINT) AS window_epoch, rank,
       word || ', ' || CAST(count AS VARCHAR) AS line
FROM ranked
"""

MENTIONS_TRENDING_SQL = MENTION_CTES + """,
bounds AS (SELECT (epoch_us(max(arrival_time)) // 60000000 + 1) * 60000000 AS e FROM occurrences),
counts AS (
    SELECT word,
           count(*) FILTER (WHERE epoch_us(arrival_time) >= e - 1800000000
                            AND epoch_us(arrival_time) < e) AS count,
           count(*) FILTER (WHERE epoch_us(arrival_time) >= e - 5400000000
                            AND epoch_us(arrival_time) < e - 3600000000) AS previous_count
    FROM occurrences, bounds GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count - previous_count DESC, word) AS INTEGER) AS rank,
       word, count, previous_count, count - previous_count AS rise,
       make_timestamp((SELECT e FROM bounds)) AS window_end
FROM counts WHERE count > 0
ORDER BY rank LIMIT 10
"""
