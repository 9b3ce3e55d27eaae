"""Reference SQL (DuckDB dialect) for the message jobs.

Lines split at the first tab (``chr(9)``); the class is field 0 and the text
field 1.  Word tokens are maximal runs of ASCII letters, digits and ``_`` of
the lower-cased text.
"""

from quarry.operators.text import CLASS_WORDS, ENGLISH_STOP_WORDS

_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in (*ENGLISH_STOP_WORDS, *CLASS_WORDS)) + "]"

_MESSAGES = r"""
raw AS (SELECT DISTINCT msg_id, received_at, line FROM sms_lines),
m AS (
  SELECT msg_id, received_at, line, strpos(line, chr(9)) > 0 AS has_tab,
         string_split(line, chr(9))[1] AS class,
         coalesce(string_split(line, chr(9))[2], '') AS text
  FROM raw)
"""

PARSE_LABELED_MESSAGES_SQL = (
    "WITH "
    + _MESSAGES
    + r""", n AS (SELECT *, lower(regexp_replace(class, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS class_norm FROM m)
SELECT msg_id, received_at, class_norm AS class, text, CASE WHEN class_norm = 'spam' THEN 1.0 ELSE 0.0 END AS label
FROM n WHERE has_tab AND class_norm IN ('spam', 'ham')"""
)

MESSAGE_CLASS_COUNTS_SQL = (
    "WITH "
    + _MESSAGES
    + """SELECT class, CASE WHEN lower(class) = 'spam' THEN 1.0 ELSE 0.0 END AS label_double, count(*) AS messages
FROM m WHERE has_tab GROUP BY class"""
)

MESSAGE_KEYWORD_COUNTS_SQL = (
    "WITH "
    + _MESSAGES
    + """SELECT count(*) AS total, count(*) FILTER (WHERE line LIKE '%spam%') AS with_spam,
       count(*) FILTER (WHERE line LIKE '%ham%') AS with_ham FROM m"""
)

SPAM_POSITIVE_MESSAGES_SQL = (
    "WITH "
    + _MESSAGES
    + "SELECT msg_id, class AS label_string, text AS feature_string FROM m WHERE has_tab AND lower(class) = 'spam'"
)

# Space split with trailing empty pieces dropped, then each piece trimmed.
_PIECES = r"""CASE WHEN regexp_replace(text, ' +$', '') = '' THEN []::VARCHAR[]
     ELSE list_transform(string_split(regexp_replace(text, ' +$', ''), ' '),
                         lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) END"""

PROFILE_MESSAGE_CORPUS_SQL = (
    "WITH "
    + _MESSAGES
    + "SELECT msg_id, class AS label_string, text AS feature_string,"
    + " CASE WHEN lower(class) = 'spam' THEN 1.0 ELSE 0.0 END AS label_double,"
    + " '[' || array_to_string("
    + _PIECES
    + ", ', ') || ']' AS feature_tokens FROM m WHERE has_tab"
)

PREPARE_SPAM_CORPUS_SQL = (
    "WITH "
    + _MESSAGES
    + r"""SELECT msg_id, CASE WHEN class = 'spam' THEN 1.0 ELSE 0.0 END AS label,
       CASE WHEN regexp_replace(text, ' +$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(text, ' +$', ''), ' ') END AS words
FROM m WHERE has_tab AND class IN ('spam', 'ham')"""
)

_TOKENS = (
    r""", tok AS (
  SELECT msg_id, lower(class) AS label_text,
         list_filter(regexp_extract_all(lower(text), '[A-Za-z0-9_]+'), lambda t: NOT list_contains("""
    + _STOP_LIST
    + """, t)) AS tokens
  FROM m)
"""
)

MESSAGE_CLEAN_TOKENS_SQL = "WITH " + _MESSAGES + _TOKENS + "SELECT msg_id, label_text, tokens FROM tok"

MESSAGE_TERM_DOC_FREQ_SQL = (
    "WITH "
    + _MESSAGES
    + _TOKENS
    + """, e AS (SELECT msg_id, unnest(tokens) AS token FROM tok),
d AS (SELECT count(*) AS n FROM tok)
SELECT token, count(DISTINCT msg_id) AS doc_freq, count(*) AS occurrences,
       ln((d.n + 1) / (count(DISTINCT msg_id) + 1)) AS idf
FROM e, d GROUP BY token, d.n"""
)

MESSAGE_TOP_TERMS_BY_CLASS_SQL = (
    "WITH "
    + _MESSAGES
    + _TOKENS
    + """, e AS (SELECT msg_id, label_text, unnest(tokens) AS token FROM tok WHERE label_text IN ('spam', 'ham')),
s AS (SELECT label_text AS class, token, count(*) AS occurrences, count(DISTINCT msg_id) AS messages
      FROM e GROUP BY label_text, token),
r AS (SELECT class, CAST(row_number() OVER (PARTITION BY class ORDER BY occurrences DESC, token ASC) AS INTEGER) AS rank,
             token, occurrences, messages FROM s)
SELECT * FROM r WHERE rank <= 20"""
)

MESSAGE_LENGTH_PROFILE_SQL = (
    "WITH "
    + _MESSAGES
    + r""", a AS (
  SELECT lower(regexp_replace(class, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS class, text,
         len(list_filter(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+'), lambda x: x <> '')) AS tokens
  FROM m WHERE has_tab)
SELECT class, count(*) AS messages, avg(length(text)) AS mean_chars, max(length(text)) AS max_chars,
       avg(tokens) AS mean_tokens, max(tokens) AS max_tokens
FROM a WHERE class IN ('spam', 'ham') GROUP BY class"""
)

# Final state of the streaming per-label counts.
STREAM_MESSAGE_CLASS_COUNTS_SQL = (
    "WITH "
    + _MESSAGES
    + """SELECT CASE WHEN lower(class) = 'spam' THEN 1.0 ELSE 0.0 END AS label_double, count(*) AS messages
FROM m WHERE has_tab GROUP BY 1"""
)
