"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each statement reads the tables as views named after them and returns the
same columns as the query of the same name. The tests compare both.
"""

from __future__ import annotations

from tickerpulse.vocab import GENERAL_SECTOR, RISK_WORDS, SECTOR_KEYWORDS

_TEXT = "lower(a.title || ' ' || coalesce(a.summary, ''))"


def _sql_list(words) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


def _sector_sql() -> str:
    hits = ",\n       ".join(
        f"len(list_filter({_sql_list(words)}, lambda w: contains(x, w))) AS {name}"
        for name, words in SECTOR_KEYWORDS)
    names = [name for name, _ in SECTOR_KEYWORDS]
    best = f"greatest({', '.join(names)})"
    pick = " ".join(f"WHEN {n} = {best} THEN '{n}'" for n in names)
    return f"""
WITH t AS (SELECT a.article_id, {_TEXT} AS x FROM articles a),
     h AS (SELECT article_id,
       {hits}
     FROM t)
SELECT article_id,
       CASE WHEN {best} = 0 THEN '{GENERAL_SECTOR}' {pick} END AS sector,
       CAST({best} AS INTEGER) AS hits
FROM h
"""

COUNTS_BY_SOURCE = """
SELECT source, count(*) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, source) AS INTEGER) AS rank
FROM articles GROUP BY source
"""

RECENT_ONLY = """
SELECT article_id, title, source, published FROM articles
WHERE published >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 30 DAY
"""

UNPROCESSED_ARTICLES = """
SELECT article_id, title, summary, source, published FROM articles WHERE NOT processed
"""

VALIDATE_ARTICLES = """
WITH one AS (SELECT DISTINCT request_id, title FROM predict_requests),
     n AS (SELECT request_id,
                  coalesce(length(regexp_replace(title, '^\\s+|\\s+$', '', 'g')), 0) AS chars
           FROM one)
SELECT request_id, chars >= 5 AS valid,
       CASE WHEN chars = 0 THEN 'title_missing' WHEN chars < 5 THEN 'title_short' END AS reason
FROM n
"""

SCAN_PRICES = """
SELECT ticker, trade_date, arg_max(close, (fetched_at, close IS NOT NULL, coalesce(close, '-infinity'::DOUBLE))) AS close
FROM price_bars WHERE close IS NOT NULL GROUP BY ticker, trade_date
"""

FORWARD_FILL = """
WITH latest AS (
  SELECT ticker, trade_date, arg_max_null(close, (fetched_at, close IS NOT NULL, coalesce(close, '-infinity'::DOUBLE))) AS close
  FROM price_bars GROUP BY ticker, trade_date)
SELECT ticker, trade_date, close,
       last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS close_filled
FROM latest
"""

MATCH_TICKER = """
WITH hits AS (
  SELECT a.article_id, t.alias, t.ticker, t.priority
  FROM articles a JOIN ticker_aliases t
    ON strpos(lower(a.title || ' ' || coalesce(a.summary, '')), t.alias) > 0)
SELECT a.article_id, arg_min(h.alias, h.priority) AS alias, arg_min(h.ticker, h.priority) AS ticker
FROM articles a LEFT JOIN hits h USING (article_id)
GROUP BY a.article_id
"""

DETECT_SECTOR = _sector_sql()

RISK_KEYWORDS = f"""
WITH t AS (SELECT a.article_id, {_TEXT} AS x FROM articles a),
     h AS (SELECT article_id,
                  list_sort(list_filter({_sql_list(sorted(RISK_WORDS))}, lambda w: contains(x, w)))
                    AS neg_keywords_hit
           FROM t)
SELECT article_id, neg_keywords_hit, CAST(len(neg_keywords_hit) AS INTEGER) AS hit_count,
       least(len(neg_keywords_hit) / 5.0, 1.0) AS keyword_risk
FROM h
"""

_PRICE_CTES = f"""
WITH hits AS (
  SELECT a.article_id, a.published, t.ticker, t.priority
  FROM articles a JOIN ticker_aliases t ON strpos({_TEXT}, t.alias) > 0),
linked AS (
  SELECT article_id, arg_min(ticker, priority) AS ticker, any_value(published) AS published
  FROM hits GROUP BY article_id),
pairs AS (SELECT DISTINCT ticker, CAST(published AS DATE) AS article_date FROM linked),
closes AS (SELECT ticker, trade_date, arg_max(close, (fetched_at, close IS NOT NULL, coalesce(close, '-infinity'::DOUBLE))) AS close
           FROM price_bars WHERE close IS NOT NULL GROUP BY ticker, trade_date),
b AS (SELECT p.ticker, p.article_date, max(c.trade_date) AS before_date,
             arg_max(c.close, c.trade_date) AS before
      FROM pairs p LEFT JOIN closes c
        ON c.ticker = p.ticker AND c.trade_date BETWEEN p.article_date - 2 AND p.article_date
      GROUP BY p.ticker, p.article_date),
ranked AS (SELECT p.ticker, p.article_date, c.close,
                  row_number() OVER (PARTITION BY p.ticker, p.article_date ORDER BY c.trade_date) AS rn
           FROM pairs p JOIN closes c
             ON c.ticker = p.ticker AND c.trade_date > p.article_date
            AND c.trade_date < p.article_date + 8),
af AS (SELECT ticker, article_date, count(*) AS n_after, avg(close) AS after
       FROM ranked WHERE rn <= 3 GROUP BY ticker, article_date),
w AS (SELECT p.ticker, p.article_date, b.before_date, b.before,
             CAST(coalesce(af.n_after, 0) AS INTEGER) AS n_after, af.after
      FROM pairs p JOIN b USING (ticker, article_date) LEFT JOIN af USING (ticker, article_date))
"""

PRICE_BEFORE = _PRICE_CTES + """
SELECT ticker, article_date, before_date, round(before, 4) AS price_before FROM w
"""

PRICE_AFTER = _PRICE_CTES + """
SELECT ticker, article_date, n_after, round(after, 4) AS price_after FROM w
"""

PRICE_MOVEMENT = _PRICE_CTES + """
SELECT ticker, article_date, round(before, 4) AS price_before, round(after, 4) AS price_after,
       round((after - before) / before * 100, 4) AS pct_change,
       CASE WHEN (after - before) / before * 100 > 1 THEN 'bullish'
            WHEN (after - before) / before * 100 < -1 THEN 'bearish' ELSE 'neutral' END
         AS price_label
FROM w WHERE before IS NOT NULL AND after IS NOT NULL
"""

# Unicode white space as Java's (?U)\s sees it, for RE2
_WS = r"[\s\p{Z}\x{0B}\x{85}]"

CLEAN_TEXT = f"""
SELECT article_id,
       regexp_replace(regexp_replace(regexp_replace(summary, '<[^>]+>', ' ', 'g'),
                                     '{_WS}+', ' ', 'g'),
                      '^{_WS}+|{_WS}+$', '', 'g') AS summary_clean
FROM articles
"""

FALLBACK_KEYWORDS = f"""
WITH one AS (SELECT DISTINCT request_id, title, summary FROM predict_requests),
     t AS (SELECT request_id,
                  lower(regexp_replace(title || ' ' || coalesce(summary, ''),
                                       '^{_WS}+|{_WS}+$', '', 'g')) AS x
           FROM one)
SELECT request_id,
       list_sort(list_distinct(list_filter(regexp_split_to_array(x, '{_WS}+'),
                                           lambda w: length(w) > 4)))[1:10] AS keywords
FROM t
"""

_RAW = f"regexp_replace(coalesce(published, publishedAt, date), '^{_WS}+|{_WS}+$', '', 'g')"
_RFC = "regexp_replace(r, '^[A-Za-z]{3},\\s*', '')"

_PUBLISHED = f"""
CASE
  WHEN r IS NULL OR r = '' THEN NULL
  WHEN regexp_full_match(r, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,9}})?)?(Z|[+-]\\d{{2}}:?\\d{{2}})?')
    THEN CAST(try_cast(r AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
  WHEN regexp_full_match(r, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?')
    THEN try_cast(r AS TIMESTAMP)
  ELSE coalesce(
    CAST(try_strptime({_RFC}, '%d %b %Y %H:%M:%S %z') AT TIME ZONE 'UTC' AS TIMESTAMP),
    try_strptime({_RFC}, '%d %b %Y %H:%M:%S GMT'))
END"""

PARSE_PUBLISHED = f"""
WITH one AS (SELECT DISTINCT ON (file_name, line_no) * FROM csv_rows),
     r AS (SELECT file_name, line_no, coalesce(published, publishedAt, date) AS published_raw,
                  {_RAW} AS r FROM one),
     p AS (SELECT file_name, line_no, published_raw, {_PUBLISHED} AS published FROM r)
SELECT file_name, line_no, published_raw, published,
       coalesce(published, TIMESTAMP '2025-07-01 00:00:00') AS published_or_now
FROM p
"""

CSV_ARTICLES = f"""
WITH one AS (SELECT DISTINCT ON (file_name, line_no) * FROM csv_rows),
     r AS (SELECT *, {_RAW} AS r FROM one WHERE title IS NOT NULL),
     m AS (SELECT file_name, line_no,
                  regexp_replace(title, '^{_WS}+|{_WS}+$', '', 'g') AS title,
                  coalesce(regexp_replace(regexp_replace(regexp_replace(
                      coalesce(summary, description, content), '<[^>]+>', ' ', 'g'),
                      '{_WS}+', ' ', 'g'), '^{_WS}+|{_WS}+$', '', 'g'), '') AS summary,
                  coalesce(source, 'csv_import') AS source,
                  coalesce(link, url, '') AS link,
                  coalesce({_PUBLISHED}, TIMESTAMP '2025-07-01 00:00:00') AS published,
                  CAST([] AS VARCHAR[]) AS tags
           FROM r)
SELECT * FROM m
WHERE length(title) >= 5 AND source <> ''
  AND published >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 30 DAY
"""

QUERIES = {
    "counts_by_source": COUNTS_BY_SOURCE,
    "recent_only": RECENT_ONLY,
    "unprocessed_articles": UNPROCESSED_ARTICLES,
    "validate_articles": VALIDATE_ARTICLES,
    "scan_prices": SCAN_PRICES,
    "forward_fill": FORWARD_FILL,
    "match_ticker": MATCH_TICKER,
    "detect_sector": DETECT_SECTOR,
    "risk_keywords": RISK_KEYWORDS,
    "price_before": PRICE_BEFORE,
    "price_after": PRICE_AFTER,
    "price_movement": PRICE_MOVEMENT,
    "clean_text": CLEAN_TEXT,
    "fallback_keywords": FALLBACK_KEYWORDS,
    "parse_published": PARSE_PUBLISHED,
    "csv_articles": CSV_ARTICLES,
}
