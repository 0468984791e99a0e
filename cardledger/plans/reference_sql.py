"""Reference SQL for the named queries, written for DuckDB.

Each constant states what one query returns, over views named after the input
tables (card_txns, ledger_snapshot, clean_rules, work_calendar, report_dates, txn_merchants,
merchant_categories).
They are written for clarity, not speed: counts are correlated subqueries and
cleaning is a recursive walk over the rules, so they check the Spark plans by an
independent route. Shared steps are composed from the fragments below.
"""

# Accepted feed rows, typed as the ingest types them.
_ACCEPTED = r"""
acc AS (
  SELECT txn_id,
    CASE WHEN regexp_full_match(txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(txn_date, '%Y-%m-%d')::DATE END AS txn_date,
    CASE WHEN regexp_full_match(post_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(post_date, '%Y-%m-%d')::DATE END AS post_date,
    CASE WHEN regexp_full_match(txn_amt, '-?[0-9]{1,8}([.][0-9]{1,2})?')
         THEN txn_amt::DECIMAL(10,2) END AS txn_amt,
    rtrim(txn_desc, ' ') AS txn_desc, cust_key, landed_at, src_file
  FROM card_txns
  WHERE coalesce(regexp_full_match(txn_id,
          '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}'), false)
    AND coalesce(length(rtrim(txn_desc, ' ')) <= 100, true)
)"""

# Current transactions: the latest-landed accepted row per id.
_CURRENT = _ACCEPTED + r""",
cur AS (
  SELECT txn_id, txn_date, post_date, txn_amt, txn_desc, cust_key, landed_at, src_file
  FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY landed_at DESC) AS rn FROM acc)
  WHERE rn = 1
)"""

# Rules numbered in priority order.
_RULES = r"""
rules AS (SELECT name, priority, pattern, row_number() OVER (ORDER BY priority) AS k FROM clean_rules)"""

# Method one as a recursive walk: step k holds the text after the k-th rule.
_SILVER = _CURRENT + "," + _RULES + r""",
steps AS (
  SELECT txn_id, txn_desc AS t, 0 AS k, 0 AS hits, NULL::VARCHAR AS last FROM cur
  UNION ALL
  SELECT s.txn_id, regexp_replace(s.t, r.pattern, '', 'g'), s.k + 1,
         s.hits + CASE WHEN coalesce(regexp_matches(s.t, r.pattern), false) THEN 1 ELSE 0 END,
         CASE WHEN coalesce(regexp_matches(s.t, r.pattern), false) THEN r.name ELSE s.last END
  FROM steps s JOIN rules r ON r.k = s.k + 1
),
done AS (SELECT * FROM steps WHERE k = (SELECT count(*) FROM rules)),
silver AS (
  SELECT c.txn_id, c.txn_date, c.post_date, c.txn_amt, replace(d.t, '  ', ' ') AS desc_cleaned, c.cust_key
  FROM cur c JOIN done d ON d.txn_id = c.txn_id
)"""

# The calendar with its running indexes.
_CALENDAR = r"""
cal AS (
  SELECT day, is_nonworking,
    sum(CASE WHEN is_nonworking = 'Y' THEN 0 ELSE 1 END) OVER (ORDER BY day ROWS UNBOUNDED PRECEDING) AS seq,
    (floor(datediff('day', (SELECT min(day) FROM work_calendar), day) / 7) + 1)::INTEGER AS wk_seq
  FROM work_calendar
),
weeks AS (SELECT wk_seq, min(day) AS week_start, max(day) AS week_end FROM cal GROUP BY wk_seq)"""

# Silver with the sequence delay.
_DELAYED = _SILVER + "," + _CALENDAR + r""",
delayed AS (
  SELECT s.*, (p.seq - t.seq)::INTEGER AS delay
  FROM silver s LEFT JOIN cal t ON t.day = s.txn_date LEFT JOIN cal p ON p.day = s.post_date
)"""

# Panel periods for one as-of date and the five horizons.
def _bounds(as_of: str, horizons: str = "(4), (9), (13), (26), (52)") -> str:
    return r"""
asked AS (SELECT DATE '""" + as_of + r"""' AS as_of),
ends AS (
  SELECT a.as_of, w.week_end FROM asked a JOIN cal c ON c.day = a.as_of JOIN weeks w ON w.wk_seq = c.wk_seq
),
horizons(N) AS (VALUES """ + horizons + r"""),
bounds AS (
  SELECT e.as_of, h.N, (e.week_end - (7 * h.N - 1))::DATE AS cs, e.week_end AS ce,
         ((e.week_end - (7 * h.N - 1)) - INTERVAL 1 YEAR)::DATE AS ps, (e.week_end - INTERVAL 1 YEAR)::DATE AS pe
  FROM ends e, horizons h
)"""


_PANEL_BODY = r"""
SELECT c.cust_key, b.N::SMALLINT AS N, b.ce AS last_day_of_curr_wk,
       sum(c.txn_amt)::DECIMAL(20,2) AS total_spent_amt,
       count(DISTINCT c.txn_date)::INTEGER AS total_active_days,
       count(*)::INTEGER AS total_txn_cnt
FROM bounds b JOIN cur c ON c.txn_date BETWEEN b.cs AND b.ce AND c.cust_key IS NOT NULL
WHERE EXISTS (SELECT 1 FROM cur p WHERE p.cust_key = c.cust_key AND p.txn_date BETWEEN b.ps AND b.pe)
GROUP BY c.cust_key, b.N, b.ce
"""

CURRENT_TRANSACTIONS = "WITH " + _CURRENT + "\nSELECT * FROM cur"

INGEST_TRANSACTIONS = "WITH " + _ACCEPTED + "\nSELECT * FROM acc"

QUARANTINE_REPORT = r"""
SELECT *, CASE WHEN NOT coalesce(regexp_full_match(txn_id,
          '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}'), false)
          THEN 'bad_id' ELSE 'desc_too_long' END AS reason
FROM card_txns
WHERE NOT coalesce(regexp_full_match(txn_id,
          '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}'), false)
   OR coalesce(length(rtrim(txn_desc, ' ')) > 100, false)
"""

RAW_ROW_COUNT = """
SELECT count(*) AS rows, count(DISTINCT src_file) AS files, count(DISTINCT txn_id) AS txn_ids FROM card_txns
"""

VALIDATION_SUMMARY = "WITH " + _ACCEPTED + r""",
flags AS (
  SELECT r.src_file,
    NOT (coalesce(regexp_full_match(r.txn_id,
          '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}'), false)
         AND coalesce(length(rtrim(r.txn_desc, ' ')) <= 100, true)) AS rejected,
    r.txn_date IS NOT NULL AND (NOT regexp_full_match(r.txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        OR try_strptime(r.txn_date, '%Y-%m-%d') IS NULL) AS bad_txn_date,
    r.post_date IS NOT NULL AND (NOT regexp_full_match(r.post_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        OR try_strptime(r.post_date, '%Y-%m-%d') IS NULL) AS bad_post_date,
    r.txn_amt IS NOT NULL AND NOT regexp_full_match(r.txn_amt, '-?[0-9]{1,8}([.][0-9]{1,2})?') AS bad_amount,
    r.cust_key IS NULL AS null_cust
  FROM card_txns r
)
SELECT src_file, count(*) AS rows, count(*) FILTER (rejected) AS rejected,
  count(*) FILTER (NOT rejected AND bad_txn_date) AS bad_txn_date,
  count(*) FILTER (NOT rejected AND bad_post_date) AS bad_post_date,
  count(*) FILTER (NOT rejected AND bad_amount) AS bad_amount,
  count(*) FILTER (NOT rejected AND null_cust) AS null_cust
FROM flags GROUP BY src_file
"""

DUPLICATE_TXN_REPORT = r"""
SELECT txn_id, count(*) AS deliveries, count(DISTINCT landed_at) AS landings,
  count(DISTINCT (txn_date, post_date, txn_amt, txn_desc, cust_key)) AS versions,
  CASE WHEN count(DISTINCT (txn_date, post_date, txn_amt, txn_desc, cust_key)) > 1 THEN 'correction'
       WHEN count(DISTINCT landed_at) > 1 THEN 'resend' ELSE 'repeat' END AS kind
FROM card_txns GROUP BY txn_id HAVING count(*) > 1
"""

FILE_ARRIVAL_PROFILE = r"""
WITH d AS (
  SELECT src_file, CASE WHEN regexp_full_match(txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(txn_date, '%Y-%m-%d')::DATE END AS td,
         (landed_at AT TIME ZONE 'UTC')::DATE AS ld
  FROM card_txns
)
SELECT src_file, count(*) AS rows, min(td) AS min_txn_date, max(td) AS max_txn_date,
       count(*) FILTER (datediff('day', td, ld) > 30) AS late_rows
FROM d GROUP BY src_file
"""

LATE_ARRIVAL_REPORT = "WITH " + _ACCEPTED + r"""
SELECT date_trunc('month', (landed_at AT TIME ZONE 'UTC')::DATE)::DATE AS landed_month,
  count(*) AS rows,
  count(*) FILTER (datediff('day', txn_date, (landed_at AT TIME ZONE 'UTC')::DATE) > 30) AS late_rows,
  max(datediff('day', txn_date, (landed_at AT TIME ZONE 'UTC')::DATE))::INTEGER AS max_lag_days
FROM acc WHERE txn_date IS NOT NULL GROUP BY 1
"""

MAX_FIELD_LENGTHS = "WITH " + _ACCEPTED + r"""
SELECT 'txn_id' AS column_name, max(length(txn_id))::INTEGER AS max_chars, 36 AS declared FROM acc
UNION ALL SELECT 'txn_desc', max(length(txn_desc))::INTEGER, 100 FROM acc
UNION ALL SELECT 'cust_key', max(length(cust_key))::INTEGER, 16 FROM acc
UNION ALL SELECT 'src_file', max(length(src_file))::INTEGER, NULL FROM acc
"""

LOAD_CLEAN_RULES = "SELECT name, priority, pattern FROM clean_rules"

LOAD_WORK_CALENDAR = """
SELECT day, is_nonworking, NOT coalesce(is_nonworking = 'Y', false) AS is_working FROM work_calendar
"""

BUILD_CALENDAR_INDEX = "WITH " + _CALENDAR + r"""
SELECT c.day, c.is_nonworking, c.seq::SMALLINT AS seq, c.wk_seq::SMALLINT AS wk_seq, w.week_end
FROM cal c JOIN weeks w USING (wk_seq)
"""

WEEK_END_DAYS = "WITH " + _CALENDAR + r"""
SELECT wk_seq::SMALLINT AS wk_seq, min(day) AS week_start, max(day) AS week_end,
       count(*) FILTER (NOT coalesce(is_nonworking = 'Y', false))::INTEGER AS working_days
FROM cal GROUP BY wk_seq
"""

RESOLVE_WEEK_END = "WITH " + _CALENDAR + r"""
SELECT a.as_of, w.week_end
FROM (SELECT DISTINCT as_of FROM report_dates) a LEFT JOIN cal c ON c.day = a.as_of LEFT JOIN weeks w USING (wk_seq)
"""

PERIOD_BOUNDS = "WITH " + _CALENDAR + r""",
ends AS (
  SELECT a.as_of, w.week_end
  FROM (SELECT DISTINCT as_of FROM report_dates) a JOIN cal c ON c.day = a.as_of JOIN weeks w USING (wk_seq)
),
horizons(N) AS (VALUES (4), (9), (13), (26), (52))
SELECT e.as_of, h.N::SMALLINT AS N, (e.week_end - (7 * h.N - 1))::DATE AS curr_start, e.week_end AS curr_end,
       ((e.week_end - (7 * h.N - 1)) - INTERVAL 1 YEAR)::DATE AS prev_start,
       (e.week_end - INTERVAL 1 YEAR)::DATE AS prev_end
FROM ends e, horizons h
"""

CLEAN_DESCRIPTIONS = "WITH RECURSIVE " + _SILVER + "\nSELECT * FROM silver"

CLEAN_DESCRIPTIONS_BY_PASSES = "WITH RECURSIVE " + _SILVER + r"""
SELECT d.txn_id, replace(d.t, '  ', ' ') AS desc_cleaned, d.hits::INTEGER AS rules_applied, d.last AS last_rule
FROM done d
"""

CLEAN_METHOD_DISAGREEMENTS = "WITH RECURSIVE " + _SILVER + r"""
SELECT txn_id, desc_cleaned AS by_rules, desc_cleaned AS by_passes FROM silver WHERE false
"""

NEXT_MATCHING_RULE = "WITH " + _CURRENT + r"""
SELECT txn_id, rule_name, priority FROM (
  SELECT c.txn_id, r.name AS rule_name, r.priority,
         row_number() OVER (PARTITION BY c.txn_id ORDER BY r.priority) AS rn
  FROM cur c JOIN clean_rules r ON r.priority > 20 AND regexp_matches(c.txn_desc, r.pattern)
) WHERE rn = 1
"""

APPLY_ONE_RULE = "WITH " + _CURRENT + r"""
SELECT c.txn_id, regexp_replace(c.txn_desc, r.pattern, '', 'g') AS desc_stripped,
       coalesce(len(regexp_extract_all(c.txn_desc, r.pattern)), 0)::INTEGER AS removed
FROM cur c, (SELECT pattern FROM clean_rules WHERE name = 'phone_number') r
"""

RULE_HIT_COUNTS = "WITH RECURSIVE " + _SILVER + r"""
SELECT r.name, r.priority,
  (SELECT count(*) FROM cur c WHERE coalesce(regexp_matches(c.txn_desc, r.pattern), false)) AS raw_hits,
  (SELECT count(*) FROM steps s WHERE s.k = r.k - 1 AND coalesce(regexp_matches(s.t, r.pattern), false)) AS applied_hits
FROM rules r
"""

REMOVED_FRAGMENTS = "WITH RECURSIVE " + _SILVER + r""",
frags AS (
  SELECT s.txn_id, r.name AS rule_name, unnest(regexp_extract_all(s.t, r.pattern)) AS fragment
  FROM steps s JOIN rules r ON r.k = s.k + 1
)
SELECT rule_name, fragment, count(*) AS occurrences, count(DISTINCT txn_id) AS txns
FROM frags GROUP BY rule_name, fragment
"""

RESIDUAL_RULE_MATCHES = "WITH RECURSIVE " + _SILVER + r"""
SELECT s.txn_id, r.name AS rule_name FROM silver s JOIN clean_rules r ON regexp_matches(s.desc_cleaned, r.pattern)
"""

DELAY_BY_SEQUENCE = "WITH RECURSIVE " + _DELAYED + "\nSELECT * FROM delayed"

# The calendar-count method by its definition: a correlated count per row.
DELAY_BY_CALENDAR = "WITH RECURSIVE " + _SILVER + r"""
SELECT s.*, (CASE
    WHEN s.txn_date IS NULL OR s.post_date IS NULL THEN NULL
    WHEN s.txn_date = s.post_date THEN 0
    ELSE datediff('day', s.txn_date, s.post_date)
       - (SELECT count(*) FROM work_calendar c
          WHERE c.is_nonworking = 'Y' AND c.day >= s.txn_date AND c.day <= s.post_date)
       + CASE WHEN s.txn_date IN (SELECT day FROM work_calendar WHERE is_nonworking = 'Y') THEN 1 ELSE 0 END
  END)::INTEGER AS delay
FROM silver s
"""

NONWORKING_DAYS_BETWEEN = "WITH " + _CURRENT + r"""
SELECT c.txn_id, c.txn_date, c.post_date,
  (SELECT count(*) FROM work_calendar w
   WHERE w.is_nonworking = 'Y' AND w.day >= c.txn_date AND w.day <= c.post_date)::INTEGER AS nonworking
FROM cur c WHERE c.txn_date IS NOT NULL AND c.post_date IS NOT NULL
"""

FLAG_NONWORKING_DATES = "WITH " + _CURRENT + r"""
SELECT c.txn_id,
  CASE WHEN c.txn_date IS NULL THEN NULL
       ELSE c.txn_date IN (SELECT day FROM work_calendar WHERE is_nonworking = 'Y') END AS txn_nonworking,
  CASE WHEN c.post_date IS NULL THEN NULL
       ELSE c.post_date IN (SELECT day FROM work_calendar WHERE is_nonworking = 'Y') END AS post_nonworking
FROM cur c
"""

OUT_OF_CALENDAR_TRANSACTIONS = "WITH " + _CURRENT + r""",
o AS (
  SELECT txn_id, txn_date, post_date,
    txn_date IS NOT NULL AND txn_date NOT IN (SELECT day FROM work_calendar) AS t_out,
    post_date IS NOT NULL AND post_date NOT IN (SELECT day FROM work_calendar) AS p_out
  FROM cur
)
SELECT txn_id, txn_date, post_date,
  CASE WHEN t_out AND p_out THEN 'both' WHEN t_out THEN 'txn_date' ELSE 'post_date' END AS which
FROM o WHERE t_out OR p_out
"""

DELAY_METHOD_DISAGREEMENTS = "WITH RECURSIVE " + _DELAYED + r""",
both_ AS (
  SELECT d.txn_id, d.txn_date, d.post_date, (CASE
    WHEN d.txn_date IS NULL OR d.post_date IS NULL THEN NULL
    WHEN d.txn_date = d.post_date THEN 0
    ELSE datediff('day', d.txn_date, d.post_date)
       - (SELECT count(*) FROM work_calendar c
          WHERE c.is_nonworking = 'Y' AND c.day >= d.txn_date AND c.day <= d.post_date)
       + CASE WHEN d.txn_date IN (SELECT day FROM work_calendar WHERE is_nonworking = 'Y') THEN 1 ELSE 0 END
  END)::INTEGER AS by_calendar, d.delay AS by_sequence
  FROM delayed d
)
SELECT *, CASE
    WHEN (txn_date IS NOT NULL AND txn_date NOT IN (SELECT day FROM work_calendar))
      OR (post_date IS NOT NULL AND post_date NOT IN (SELECT day FROM work_calendar)) THEN 'outside'
    WHEN post_date < txn_date THEN 'reversed' ELSE 'other' END AS reason
FROM both_ WHERE by_calendar IS DISTINCT FROM by_sequence
"""

CALENDAR_DAY_GAPS = "WITH " + _CURRENT + r"""
SELECT datediff('day', txn_date, post_date)::INTEGER AS gap, count(*) AS txns, sum(txn_amt)::DECIMAL(20,2) AS amount
FROM cur WHERE txn_date IS NOT NULL AND post_date IS NOT NULL GROUP BY 1
"""

POSTING_LAG_BY_WEEKDAY = "WITH RECURSIVE " + _DELAYED + r"""
SELECT isodow(txn_date)::INTEGER AS weekday, count(*) AS txns, avg(delay)::DOUBLE AS avg_delay,
       count(*) FILTER (post_date = txn_date) AS same_day
FROM delayed WHERE delay IS NOT NULL GROUP BY 1
"""

DELAY_DISTRIBUTION = "WITH RECURSIVE " + _DELAYED + r"""
SELECT date_trunc('month', txn_date)::DATE AS txn_month, delay, count(*) AS txns,
       sum(txn_amt)::DECIMAL(20,2) AS amount
FROM delayed WHERE txn_date IS NOT NULL GROUP BY 1, 2
"""

_GOLD_SOURCE = r"""
SELECT txn_id, txn_date, post_date, delay, txn_amt, desc_cleaned AS txn_desc, cust_key FROM delayed
"""

SYNC_GOLD_TRANSACTIONS = "WITH RECURSIVE " + _DELAYED + _GOLD_SOURCE

REPRODUCE_MERGE_FAULT = "WITH RECURSIVE " + _DELAYED + r"""
SELECT d.txn_id, d.txn_date,
       CASE WHEN d.txn_id IN (SELECT txn_id FROM ledger_snapshot) THEN d.txn_date ELSE d.post_date END AS post_date,
       d.delay, d.txn_amt, d.desc_cleaned AS txn_desc, d.cust_key
FROM delayed d
"""

MERGE_CHANGE_COUNTS = "WITH RECURSIVE " + _DELAYED + r""",
j AS (
  SELECT CASE
    WHEN g.txn_id IS NULL THEN 'insert'
    WHEN d.txn_id IS NULL THEN 'delete'
    WHEN g.txn_date IS NOT DISTINCT FROM d.txn_date AND g.post_date IS NOT DISTINCT FROM d.post_date
     AND g.delay IS NOT DISTINCT FROM d.delay AND g.txn_amt IS NOT DISTINCT FROM d.txn_amt
     AND g.txn_desc IS NOT DISTINCT FROM d.desc_cleaned AND g.cust_key IS NOT DISTINCT FROM d.cust_key
    THEN 'unchanged' ELSE 'update' END AS action
  FROM delayed d FULL OUTER JOIN ledger_snapshot g ON g.txn_id = d.txn_id
),
actions(action) AS (VALUES ('insert'), ('update'), ('unchanged'), ('delete'))
SELECT a.action, (SELECT count(*) FROM j WHERE j.action = a.action) AS txns FROM actions a
"""

SNAPSHOT_DRIFT = "WITH RECURSIVE " + _DELAYED + r""",
j AS (SELECT g.*, d.txn_date AS d_txn_date, d.post_date AS d_post_date, d.delay AS d_delay,
             d.txn_amt AS d_txn_amt, d.desc_cleaned AS d_desc, d.cust_key AS d_cust_key
      FROM ledger_snapshot g JOIN delayed d USING (txn_id))
SELECT 'txn_date' AS column_name, count(*) AS compared, count(*) FILTER (txn_date IS DISTINCT FROM d_txn_date) AS differing FROM j
UNION ALL SELECT 'post_date', count(*), count(*) FILTER (post_date IS DISTINCT FROM d_post_date) FROM j
UNION ALL SELECT 'delay', count(*), count(*) FILTER (delay IS DISTINCT FROM d_delay) FROM j
UNION ALL SELECT 'txn_amt', count(*), count(*) FILTER (txn_amt IS DISTINCT FROM d_txn_amt) FROM j
UNION ALL SELECT 'txn_desc', count(*), count(*) FILTER (txn_desc IS DISTINCT FROM d_desc) FROM j
UNION ALL SELECT 'cust_key', count(*), count(*) FILTER (cust_key IS DISTINCT FROM d_cust_key) FROM j
"""

TRANSACTIONS_IN_PERIOD = "WITH " + _CURRENT + r"""
SELECT * FROM cur WHERE txn_date BETWEEN DATE '2024-05-27' AND DATE '2024-08-25'
"""

REFUND_SUMMARY = "WITH " + _CURRENT + r"""
SELECT cust_key, date_trunc('month', txn_date)::DATE AS txn_month, count(*) AS refunds,
       sum(txn_amt)::DECIMAL(20,2) AS refund_amt
FROM cur WHERE cust_key IS NOT NULL AND txn_date IS NOT NULL AND txn_amt < 0 GROUP BY 1, 2
"""

DAILY_TOTALS = "WITH " + _CURRENT + r"""
SELECT txn_date, count(*) AS txns, count(DISTINCT cust_key) AS customers,
  coalesce(sum(txn_amt) FILTER (txn_amt > 0), 0)::DECIMAL(20,2) AS spend,
  coalesce(sum(txn_amt) FILTER (txn_amt < 0), 0)::DECIMAL(20,2) AS refunds,
  count(*) FILTER (txn_amt IS NULL) AS null_amounts
FROM cur WHERE txn_date IS NOT NULL GROUP BY txn_date
"""

CUSTOMER_ROW_SHARE = "WITH " + _CURRENT + r""",
per AS (SELECT cust_key, count(*) AS rows FROM cur GROUP BY cust_key)
SELECT rank::INTEGER AS rank, cust_key, rows, share FROM (
  SELECT row_number() OVER (ORDER BY rows DESC, cust_key ASC NULLS FIRST) AS rank, cust_key, rows,
         rows / (SELECT count(*) FROM cur)::DOUBLE AS share
  FROM per) WHERE rank <= 20
"""

CUSTOMER_ACTIVITY_SPAN = "WITH " + _CURRENT + r"""
SELECT cust_key, min(txn_date) AS first_txn, max(txn_date) AS last_txn, count(*) AS txns,
       count(DISTINCT txn_date) AS active_days, sum(txn_amt)::DECIMAL(20,2) AS spend
FROM cur WHERE cust_key IS NOT NULL GROUP BY cust_key
"""

CUSTOMER_YOY_SPEND = "WITH " + _CURRENT + r"""
SELECT cust_key,
  coalesce(sum(txn_amt) FILTER (year(txn_date) = 2023), 0)::DECIMAL(20,2) AS spend_2023,
  coalesce(sum(txn_amt) FILTER (year(txn_date) = 2024), 0)::DECIMAL(20,2) AS spend_2024,
  (coalesce(sum(txn_amt) FILTER (year(txn_date) = 2024), 0)
   - coalesce(sum(txn_amt) FILTER (year(txn_date) = 2023), 0))::DECIMAL(21,2) AS change
FROM cur WHERE cust_key IS NOT NULL AND year(txn_date) IN (2023, 2024) GROUP BY cust_key
"""

WEEKLY_CUSTOMER_SPEND = "WITH " + _CURRENT + "," + _CALENDAR + r"""
SELECT c.cust_key, k.wk_seq::SMALLINT AS wk_seq, w.week_end, count(*) AS txns,
       count(DISTINCT c.txn_date)::INTEGER AS active_days, sum(c.txn_amt)::DECIMAL(20,2) AS spend
FROM cur c JOIN cal k ON k.day = c.txn_date JOIN weeks w ON w.wk_seq = k.wk_seq
WHERE c.cust_key IS NOT NULL GROUP BY c.cust_key, k.wk_seq, w.week_end
"""

PERIODIC_PANEL = "WITH " + _CURRENT + "," + _CALENDAR + "," + _bounds("2024-08-22") + _PANEL_BODY

PERIOD_PANEL_SINGLE_HORIZON = "WITH " + _CURRENT + "," + _CALENDAR + "," + _bounds("2024-08-22", "(13)") + _PANEL_BODY

ACTIVE_CUSTOMERS = "WITH " + _CURRENT + "," + _CALENDAR + "," + _bounds("2024-08-22") + r""",
panel AS (""" + _PANEL_BODY + r""")
SELECT cust_key, N FROM panel
"""

DORMANT_CUSTOMERS = "WITH " + _CURRENT + "," + _CALENDAR + "," + _bounds("2024-08-22", "(52)") + r"""
SELECT c.cust_key, count(*) AS prior_txns, sum(c.txn_amt)::DECIMAL(20,2) AS prior_spend,
  (SELECT max(x.txn_date) FROM cur x WHERE x.cust_key = c.cust_key AND x.txn_date <= b.ce) AS last_txn
FROM bounds b JOIN cur c ON c.txn_date BETWEEN b.ps AND b.pe AND c.cust_key IS NOT NULL
WHERE NOT EXISTS (SELECT 1 FROM cur y WHERE y.cust_key = c.cust_key AND y.txn_date BETWEEN b.cs AND b.ce)
GROUP BY c.cust_key, b.ce
"""

_BACKFILL_BOUNDS = r""",
ends AS (
  SELECT a.as_of, w.week_end
  FROM (SELECT DISTINCT as_of FROM report_dates) a JOIN cal c ON c.day = a.as_of JOIN weeks w USING (wk_seq)
),
horizons(N) AS (VALUES (4), (9), (13), (26), (52)),
bounds AS (
  SELECT e.as_of, h.N, (e.week_end - (7 * h.N - 1))::DATE AS cs, e.week_end AS ce,
         ((e.week_end - (7 * h.N - 1)) - INTERVAL 1 YEAR)::DATE AS ps, (e.week_end - INTERVAL 1 YEAR)::DATE AS pe
  FROM ends e, horizons h
),
daily AS (SELECT cust_key, txn_date, count(*) AS n, sum(txn_amt) AS amt
          FROM cur WHERE cust_key IS NOT NULL AND txn_date IS NOT NULL GROUP BY 1, 2),
panel AS (
  SELECT b.as_of, d.cust_key, b.N::SMALLINT AS N, b.ce AS last_day_of_curr_wk,
         sum(d.amt)::DECIMAL(20,2) AS total_spent_amt, count(*)::INTEGER AS total_active_days,
         sum(d.n)::INTEGER AS total_txn_cnt
  FROM bounds b JOIN daily d ON d.txn_date BETWEEN b.cs AND b.ce
  WHERE EXISTS (SELECT 1 FROM daily p WHERE p.cust_key = d.cust_key AND p.txn_date BETWEEN b.ps AND b.pe)
  GROUP BY b.as_of, d.cust_key, b.N, b.ce
)"""

PANEL_BACKFILL = "WITH " + _CURRENT + "," + _CALENDAR + _BACKFILL_BOUNDS + "\nSELECT * FROM panel"

ACTIVE_CUSTOMER_COUNTS = "WITH " + _CURRENT + "," + _CALENDAR + _BACKFILL_BOUNDS + r"""
SELECT b.as_of, b.N::SMALLINT AS N, count(p.cust_key) AS customers, sum(p.total_spent_amt)::DECIMAL(20,2) AS spend
FROM bounds b LEFT JOIN panel p ON p.as_of = b.as_of AND p.N = b.N
GROUP BY b.as_of, b.N
"""

PANEL_REPORT_ORDERED = "WITH " + _CURRENT + "," + _CALENDAR + "," + _bounds("2024-08-22") + r""",
panel AS (""" + _PANEL_BODY + r""")
SELECT (row_number() OVER (ORDER BY N, cust_key))::INTEGER AS row_no, * FROM panel
"""

STREAM_LATE_ROW_ALERTS = "WITH " + _ACCEPTED + r"""
SELECT txn_id, txn_date, landed_at, datediff('day', txn_date, (landed_at AT TIME ZONE 'UTC')::DATE)::INTEGER AS lag_days,
       src_file
FROM acc WHERE txn_date IS NOT NULL AND datediff('day', txn_date, (landed_at AT TIME ZONE 'UTC')::DATE) > 30
"""

STREAM_UPSERT_GOLD = "WITH RECURSIVE " + _DELAYED + r""",
src AS (""" + _GOLD_SOURCE + r""")
SELECT * FROM src
UNION ALL
SELECT txn_id, txn_date, post_date, delay, txn_amt, txn_desc, cust_key FROM ledger_snapshot
WHERE txn_id NOT IN (SELECT txn_id FROM src)
"""

PANEL_WEEK_OVER_WEEK = "WITH " + _CURRENT + "," + _CALENDAR + r""",
weekly AS (SELECT DISTINCT as_of FROM report_dates WHERE run_kind = 'weekly'),
pairs AS (SELECT as_of FROM weekly WHERE (as_of - 7) IN (SELECT as_of FROM weekly)),
wanted AS (SELECT as_of FROM pairs UNION SELECT (as_of - 7)::DATE FROM pairs),
ends AS (SELECT a.as_of, w.week_end FROM wanted a JOIN cal c ON c.day = a.as_of JOIN weeks w USING (wk_seq)),
bounds AS (
  SELECT as_of, (week_end - 27)::DATE AS cs, week_end AS ce,
         ((week_end - 27) - INTERVAL 1 YEAR)::DATE AS ps, (week_end - INTERVAL 1 YEAR)::DATE AS pe
  FROM ends
),
active AS (
  SELECT DISTINCT b.as_of, c.cust_key
  FROM bounds b JOIN cur c ON c.txn_date BETWEEN b.cs AND b.ce AND c.cust_key IS NOT NULL
  WHERE EXISTS (SELECT 1 FROM cur p WHERE p.cust_key = c.cust_key AND p.txn_date BETWEEN b.ps AND b.pe)
),
later AS (SELECT as_of, cust_key FROM active WHERE as_of IN (SELECT as_of FROM pairs)),
earlier AS (SELECT (as_of + 7)::DATE AS as_of, cust_key FROM active WHERE (as_of + 7) IN (SELECT as_of FROM pairs))
SELECT as_of, cust_key, 'entered' AS change FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT as_of, cust_key, 'left' AS change FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
"""

# Merchant key: edge whitespace (Unicode White_Space and U+001C..U+001F) removed,
# 'ß' spelled 'SS' before upper-casing (full case mapping), empty -> NULL.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]"
_MERCHANT = (
    "nullif(upper(replace(regexp_replace(desc_cleaned, '^" + _WS + "+|" + _WS + "+$', '', 'g'), 'ß', 'SS')), '')"
)

MERCHANT_MONTHLY_SPEND = "WITH RECURSIVE " + _SILVER + r""",
m AS (SELECT *, """ + _MERCHANT + r""" AS merchant FROM silver WHERE txn_date IS NOT NULL)
SELECT merchant, date_trunc('month', txn_date)::DATE AS txn_month, count(*) AS txns,
       count(DISTINCT cust_key) AS customers, sum(txn_amt)::DECIMAL(20,2) AS spend
FROM m WHERE merchant IS NOT NULL GROUP BY 1, 2
"""

TOP_MERCHANTS_BY_SPEND = "WITH RECURSIVE " + _SILVER + r""",
m AS (SELECT *, """ + _MERCHANT + r""" AS merchant FROM silver WHERE year(txn_date) = 2024),
per AS (SELECT merchant, sum(txn_amt)::DECIMAL(20,2) AS spend, count(*) AS txns
        FROM m WHERE merchant IS NOT NULL GROUP BY merchant HAVING sum(txn_amt) IS NOT NULL)
SELECT rank::INTEGER AS rank, merchant, spend, txns
FROM (SELECT row_number() OVER (ORDER BY spend DESC, merchant) AS rank, * FROM per) WHERE rank <= 20
"""

APPROX_TOP_MERCHANTS = "WITH RECURSIVE " + _SILVER + r""",
m AS (SELECT """ + _MERCHANT + r""" AS merchant FROM silver WHERE year(txn_date) = 2024),
k AS (SELECT merchant FROM m WHERE merchant IS NOT NULL)
SELECT merchant, count(*) AS txns_est FROM k GROUP BY merchant
HAVING count(*) >= 0.01 * (SELECT count(*) FROM k)
"""

DELAY_BY_MERCHANT = "WITH RECURSIVE " + _DELAYED + r""",
m AS (SELECT *, """ + _MERCHANT + r""" AS merchant FROM delayed WHERE delay IS NOT NULL)
SELECT merchant, count(*) AS txns, avg(delay)::DOUBLE AS avg_delay, max(delay)::INTEGER AS max_delay,
       count(*) FILTER (delay < 0) AS reversed
FROM m WHERE merchant IS NOT NULL GROUP BY merchant HAVING count(*) >= 100
"""

_VERSION = "{'txn_date': txn_date, 'post_date': post_date, 'txn_amt': txn_amt, 'txn_desc': txn_desc, 'cust_key': cust_key}"

CORRECTION_HISTORY = r"""
WITH g AS (
  SELECT txn_id, min(landed_at) AS first_landed, max(landed_at) AS latest_landed,
         arg_min(""" + _VERSION + r""", landed_at) AS a, arg_max(""" + _VERSION + r""", landed_at) AS b
  FROM card_txns GROUP BY txn_id
),
c AS (
  SELECT txn_id, first_landed, latest_landed, list_filter([
    CASE WHEN a.txn_date IS DISTINCT FROM b.txn_date THEN 'txn_date' END,
    CASE WHEN a.post_date IS DISTINCT FROM b.post_date THEN 'post_date' END,
    CASE WHEN a.txn_amt IS DISTINCT FROM b.txn_amt THEN 'txn_amt' END,
    CASE WHEN a.txn_desc IS DISTINCT FROM b.txn_desc THEN 'txn_desc' END,
    CASE WHEN a.cust_key IS DISTINCT FROM b.cust_key THEN 'cust_key' END], lambda x: x IS NOT NULL) AS changed
  FROM g
)
SELECT * FROM c WHERE len(changed) > 0
"""


def _infer_one(col: str) -> str:
    date_ok = (f"regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
               f"AND try_strptime({col}, '%Y-%m-%d') IS NOT NULL")
    dec_ok = f"regexp_full_match({col}, '-?[0-9]+([.][0-9]+)?')"
    return (
        f"SELECT '{col}' AS column_name, count({col}) AS non_null, "
        f"count(*) FILTER ({date_ok}) AS date_ok, count(*) FILTER ({dec_ok}) AS decimal_ok, "
        f"max(length({col}))::INTEGER AS max_chars, "
        f"CASE WHEN count({col}) > 0 AND count(*) FILTER ({date_ok}) = count({col}) THEN 'date' "
        f"WHEN count({col}) > 0 AND count(*) FILTER ({dec_ok}) = count({col}) THEN 'decimal' "
        f"ELSE 'string' END AS suggested FROM card_txns"
    )


INFER_RAW_TYPES = "\nUNION ALL\n".join(
    _infer_one(c) for c in ["txn_id", "txn_date", "post_date", "txn_amt", "txn_desc", "cust_key"]
)

REBUILD_WORK_CALENDAR = r"""
SELECT day, CASE WHEN isodow(day) IN (6, 7) OR coalesce(is_nonworking = 'Y', false) THEN 'Y' ELSE 'N' END
       AS is_nonworking
FROM work_calendar
"""

FEED_CSV_ROUND_TRIP = "SELECT * FROM card_txns"


# Dated amounts of known customers at named merchants.
_PAYMENTS = _SILVER + r""",
pay AS (
  SELECT * FROM (SELECT *, """ + _MERCHANT + r""" AS merchant FROM silver)
  WHERE merchant IS NOT NULL AND cust_key IS NOT NULL AND txn_date IS NOT NULL AND txn_amt IS NOT NULL
)"""

MATCH_REFUNDS = "WITH RECURSIVE " + _PAYMENTS + r""",
ranked AS (
  SELECT r.txn_id AS refund_id, r.cust_key, r.merchant, r.txn_date AS refund_date, r.txn_amt AS refund_amt,
    p.txn_id AS purchase_id, p.txn_date AS purchase_date, p.txn_amt AS purchase_amt,
    datediff('day', p.txn_date, r.txn_date)::INTEGER AS days_between,
    row_number() OVER (PARTITION BY r.txn_id ORDER BY p.txn_date DESC NULLS LAST, p.txn_amt, p.txn_id) AS k
  FROM pay r LEFT JOIN pay p ON p.cust_key = r.cust_key AND p.merchant = r.merchant AND p.txn_amt > 0
    AND p.txn_amt >= -r.txn_amt AND p.txn_date <= r.txn_date
  WHERE r.txn_amt < 0
)
SELECT * EXCLUDE (k) FROM ranked WHERE k = 1
"""

RECURRING_PAYMENTS = "WITH RECURSIVE " + _PAYMENTS + r""",
months AS (SELECT DISTINCT cust_key, merchant, date_trunc('month', txn_date)::DATE AS m FROM pay WHERE txn_amt > 0),
firsts AS (
  SELECT * FROM months a WHERE NOT EXISTS (
    SELECT 1 FROM months b WHERE b.cust_key = a.cust_key AND b.merchant = a.merchant AND b.m + INTERVAL 1 MONTH = a.m)
),
lasts AS (
  SELECT * FROM months a WHERE NOT EXISTS (
    SELECT 1 FROM months b WHERE b.cust_key = a.cust_key AND b.merchant = a.merchant AND b.m - INTERVAL 1 MONTH = a.m)
),
runs AS (
  SELECT f.cust_key, f.merchant, f.m AS first_month, min(l.m) AS last_month
  FROM firsts f JOIN lasts l ON l.cust_key = f.cust_key AND l.merchant = f.merchant AND l.m >= f.m GROUP BY ALL
)
SELECT r.*, (datediff('month', first_month, last_month) + 1)::INTEGER AS months, count(*) AS payments,
  min(p.txn_amt) AS min_amt, max(p.txn_amt) AS max_amt, sum(p.txn_amt)::DECIMAL(20,2) AS spend
FROM runs r JOIN pay p ON p.cust_key = r.cust_key AND p.merchant = r.merchant AND p.txn_amt > 0
  AND date_trunc('month', p.txn_date) BETWEEN first_month AND last_month
GROUP BY r.cust_key, r.merchant, first_month, last_month HAVING datediff('month', first_month, last_month) >= 2
"""

MONTH_END_RESTATEMENTS = "WITH " + _ACCEPTED + r""",
landed AS (SELECT *, last_day((landed_at AT TIME ZONE 'UTC')::DATE) AS landed_on FROM acc),
ends AS (SELECT DISTINCT landed_on AS known_on FROM landed),
known AS (
  SELECT e.known_on, strftime(l.txn_date, '%Y-%m') AS txn_month, l.txn_amt,
    row_number() OVER (PARTITION BY e.known_on, l.txn_id ORDER BY l.landed_at DESC) AS k
  FROM ends e JOIN landed l ON l.landed_on <= e.known_on
),
figures AS (
  SELECT m.txn_month, e.known_on, count(k.known_on) AS txns, coalesce(sum(k.txn_amt), 0)::DECIMAL(20,2) AS spend
  FROM (SELECT DISTINCT txn_month FROM known WHERE txn_month IS NOT NULL) m CROSS JOIN ends e
  LEFT JOIN known k ON k.k = 1 AND k.txn_month = m.txn_month AND k.known_on = e.known_on
  GROUP BY m.txn_month, e.known_on
),
changes AS (
  SELECT *, txns - lag(txns, 1, 0) OVER w AS txns_change,
    (spend - lag(spend, 1, 0::DECIMAL(20,2)) OVER w)::DECIMAL(20,2) AS spend_change
  FROM figures WINDOW w AS (PARTITION BY txn_month ORDER BY known_on)
)
SELECT * FROM changes WHERE txns_change <> 0 OR spend_change <> 0
"""

CUSTOMER_SPEND_BY_CHANNEL = "WITH " + _CURRENT + r"""
SELECT c.cust_key, coalesce(k.category, 'unknown') AS category, count(*) AS txns, sum(c.txn_amt)::DECIMAL(20,2) AS spend
FROM cur c LEFT JOIN txn_merchants m ON m.txn_id = c.txn_id LEFT JOIN merchant_categories k ON k.category_code = m.category_code
WHERE c.cust_key IS NOT NULL GROUP BY 1, 2
"""

MERCHANT_DIRECTORY = "WITH RECURSIVE " + _SILVER + r""",
t AS (
  SELECT m.merchant_id, s.*, """ + _MERCHANT + r""" AS spelling
  FROM silver s JOIN txn_merchants m ON m.txn_id = s.txn_id WHERE m.merchant_id IS NOT NULL
),
named AS (
  SELECT merchant_id, spelling, row_number() OVER (PARTITION BY merchant_id ORDER BY count(*) DESC, spelling) AS k
  FROM t WHERE spelling IS NOT NULL GROUP BY merchant_id, spelling
)
SELECT t.merchant_id, min(n.spelling) AS name, count(DISTINCT t.spelling) AS spellings, count(*) AS txns,
  count(DISTINCT cust_key) AS customers, sum(txn_amt)::DECIMAL(20,2) AS spend
FROM t LEFT JOIN named n ON n.merchant_id = t.merchant_id AND n.k = 1 GROUP BY t.merchant_id
"""

PANEL_HISTORY_DIFF = "WITH " + _CURRENT + "," + _CALENDAR + _BACKFILL_BOUNDS + r""",
old_panel AS (
  SELECT b.as_of, c.cust_key, b.N, sum(c.txn_amt)::DECIMAL(20,2) AS spent,
    count(DISTINCT c.txn_date)::INTEGER AS days, count(*)::INTEGER AS cnt
  FROM bounds b JOIN ledger_snapshot c ON c.txn_date BETWEEN b.cs AND b.ce AND c.cust_key IS NOT NULL
  WHERE EXISTS (SELECT 1 FROM ledger_snapshot p WHERE p.cust_key = c.cust_key AND p.txn_date BETWEEN b.ps AND b.pe)
  GROUP BY b.as_of, c.cust_key, b.N
)
SELECT coalesce(o.as_of, n.as_of) AS as_of, coalesce(o.N, n.N)::SMALLINT AS N, coalesce(o.cust_key, n.cust_key) AS cust_key,
  CASE WHEN o.cust_key IS NULL THEN 'added' WHEN n.cust_key IS NULL THEN 'removed' ELSE 'changed' END AS change,
  o.spent AS old_spent_amt, n.total_spent_amt AS new_spent_amt, o.days AS old_active_days,
  n.total_active_days AS new_active_days, o.cnt AS old_txn_cnt, n.total_txn_cnt AS new_txn_cnt
FROM old_panel o FULL JOIN panel n ON o.as_of = n.as_of AND o.N = n.N AND o.cust_key = n.cust_key
WHERE o.spent IS DISTINCT FROM n.total_spent_amt OR o.days IS DISTINCT FROM n.total_active_days
  OR o.cnt IS DISTINCT FROM n.total_txn_cnt
"""


# Query name -> reference SQL. Queries whose result is the same table share SQL.
BY_QUERY = {
    "current_transactions": CURRENT_TRANSACTIONS,
    "ingest_transactions": INGEST_TRANSACTIONS,
    "stream_ingest_transactions": INGEST_TRANSACTIONS,
    "quarantine_report": QUARANTINE_REPORT,
    "raw_row_count": RAW_ROW_COUNT,
    "validation_summary": VALIDATION_SUMMARY,
    "duplicate_txn_report": DUPLICATE_TXN_REPORT,
    "file_arrival_profile": FILE_ARRIVAL_PROFILE,
    "late_arrival_report": LATE_ARRIVAL_REPORT,
    "max_field_lengths": MAX_FIELD_LENGTHS,
    "load_clean_rules": LOAD_CLEAN_RULES,
    "load_work_calendar": LOAD_WORK_CALENDAR,
    "build_calendar_index": BUILD_CALENDAR_INDEX,
    "week_end_days": WEEK_END_DAYS,
    "resolve_week_end": RESOLVE_WEEK_END,
    "period_bounds": PERIOD_BOUNDS,
    "clean_descriptions": CLEAN_DESCRIPTIONS,
    "clean_descriptions_by_passes": CLEAN_DESCRIPTIONS_BY_PASSES,
    "clean_method_disagreements": CLEAN_METHOD_DISAGREEMENTS,
    "next_matching_rule": NEXT_MATCHING_RULE,
    "apply_one_rule": APPLY_ONE_RULE,
    "rule_hit_counts": RULE_HIT_COUNTS,
    "removed_fragments": REMOVED_FRAGMENTS,
    "residual_rule_matches": RESIDUAL_RULE_MATCHES,
    "delay_by_sequence": DELAY_BY_SEQUENCE,
    "delay_by_calendar": DELAY_BY_CALENDAR,
    "nonworking_days_between": NONWORKING_DAYS_BETWEEN,
    "flag_nonworking_dates": FLAG_NONWORKING_DATES,
    "out_of_calendar_transactions": OUT_OF_CALENDAR_TRANSACTIONS,
    "delay_method_disagreements": DELAY_METHOD_DISAGREEMENTS,
    "calendar_day_gaps": CALENDAR_DAY_GAPS,
    "posting_lag_by_weekday": POSTING_LAG_BY_WEEKDAY,
    "delay_distribution": DELAY_DISTRIBUTION,
    "sync_gold_transactions": SYNC_GOLD_TRANSACTIONS,
    "run_reporting_job": SYNC_GOLD_TRANSACTIONS,
    "rerun_after_stop": SYNC_GOLD_TRANSACTIONS,
    "reproduce_merge_fault": REPRODUCE_MERGE_FAULT,
    "merge_change_counts": MERGE_CHANGE_COUNTS,
    "snapshot_drift": SNAPSHOT_DRIFT,
    "transactions_in_period": TRANSACTIONS_IN_PERIOD,
    "refund_summary": REFUND_SUMMARY,
    "daily_totals": DAILY_TOTALS,
    "stream_daily_totals": DAILY_TOTALS,
    "customer_row_share": CUSTOMER_ROW_SHARE,
    "customer_activity_span": CUSTOMER_ACTIVITY_SPAN,
    "customer_yoy_spend": CUSTOMER_YOY_SPEND,
    "weekly_customer_spend": WEEKLY_CUSTOMER_SPEND,
    "periodic_panel": PERIODIC_PANEL,
    "period_panel_single_horizon": PERIOD_PANEL_SINGLE_HORIZON,
    "active_customers": ACTIVE_CUSTOMERS,
    "dormant_customers": DORMANT_CUSTOMERS,
    "panel_backfill": PANEL_BACKFILL,
    "active_customer_counts": ACTIVE_CUSTOMER_COUNTS,
    "panel_report_ordered": PANEL_REPORT_ORDERED,
    "stream_late_row_alerts": STREAM_LATE_ROW_ALERTS,
    "stream_upsert_gold": STREAM_UPSERT_GOLD,
    "restart_stream_upsert": STREAM_UPSERT_GOLD,
    "panel_week_over_week": PANEL_WEEK_OVER_WEEK,
    "merchant_monthly_spend": MERCHANT_MONTHLY_SPEND,
    "top_merchants_by_spend": TOP_MERCHANTS_BY_SPEND,
    "approx_top_merchants": APPROX_TOP_MERCHANTS,
    "delay_by_merchant": DELAY_BY_MERCHANT,
    "correction_history": CORRECTION_HISTORY,
    "infer_raw_types": INFER_RAW_TYPES,
    "rebuild_work_calendar": REBUILD_WORK_CALENDAR,
    "feed_csv_round_trip": FEED_CSV_ROUND_TRIP,
    "match_refunds": MATCH_REFUNDS,
    "recurring_payments": RECURRING_PAYMENTS,
    "month_end_restatements": MONTH_END_RESTATEMENTS,
    "customer_spend_by_channel": CUSTOMER_SPEND_BY_CHANNEL,
    "merchant_directory": MERCHANT_DIRECTORY,
    "panel_history_diff": PANEL_HISTORY_DIFF,
}
