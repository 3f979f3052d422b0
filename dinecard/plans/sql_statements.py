"""Independent DuckDB statements of what the ledger jobs return, used to test them.

Each constant is one SQL statement over views named ``card_ledger`` and
``card_accounts``; it restates a job's rules in plain SQL, by a different route
(timestamps through a text cast, first places through an ordered aggregate), so
that a Spark job and its statement agree only when both follow the rules.
"""

from __future__ import annotations

# Excluded place substrings (building, swimming, printing, retail shop, card fee)
# and the two purchase events (card-holder purchase, offline-code purchase).
_EXCLUDED = "contains(location, '楼') OR contains(location, '游泳') OR contains(location, '打印') OR contains(location, '天猫') OR contains(location, '学生卡成本')"
_SPENDING = "event IN ('持卡人消费', '离线码在线消费')"

_SHAPE = r"\s*[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?\s*"


def _parse_ts(col: str) -> str:
    d = f"regexp_extract_all({col} || ' 0 0 0', '[0-9]+')"
    return f"""(CASE WHEN regexp_full_match({col}, '{_SHAPE}')
      AND CAST({d}[4] AS INT) <= 23 AND CAST({d}[5] AS INT) <= 59 AND CAST({d}[6] AS INT) <= 59
    THEN try_cast({d}[1] || '-' || lpad({d}[2], 2, '0') || '-' || lpad({d}[3], 2, '0') || ' '
                  || lpad({d}[4], 2, '0') || ':' || lpad({d}[5], 2, '0') || ':' || lpad({d}[6], 2, '0') AS TIMESTAMP)
    END)"""


_PARSE_AMOUNT = r"(CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]{1,2})?') THEN CAST(trim(amount) AS DECIMAL(18,2)) END)"

# The cleaning chain: transactions, clean rows, the 2025 rows, purchases,
# meal swipes, meals and visits.
BASE = f"""
WITH tx AS (
  SELECT account_id, serial_no, txn_time, event, location, amount, balance, terminal_no,
         first(row_id ORDER BY loaded_at, row_id) AS txn_id, count(*) AS copies_landed
  FROM card_ledger
  GROUP BY account_id, serial_no, txn_time, event, location, amount, balance, terminal_no
),
judged AS (
  SELECT *, {_parse_ts('txn_time')} AS ts, coalesce({_EXCLUDED}, false) AS excluded,
         {_PARSE_AMOUNT} AS amt
  FROM tx
),
clean AS (
  SELECT account_id, txn_id, ts AS txn_time, event, location, amt AS amount
  FROM judged WHERE ts IS NOT NULL AND NOT excluded
),
yr AS (
  SELECT * FROM clean WHERE txn_time >= TIMESTAMP '2025-01-01 00:00:00' AND txn_time < TIMESTAMP '2026-01-01 00:00:00'
),
spend AS (SELECT * FROM yr WHERE {_SPENDING}),
binned AS (
  SELECT *, CAST(txn_time AS DATE) AS meal_date,
         hour(txn_time) * 60 + minute(txn_time) AS mod
  FROM spend
),
swipes AS (
  SELECT account_id, txn_id, txn_time, meal_date, location, amount,
         CASE WHEN mod >= 390 AND mod < 600 THEN 'breakfast'
              WHEN mod >= 600 AND mod < 900 THEN 'lunch'
              WHEN mod >= 900 AND mod < 1170 THEN 'dinner'
              WHEN mod >= 1170 AND mod < 1350 THEN 'night_snack' END AS meal,
         CASE WHEN mod >= 390 AND mod < 600 THEN 1
              WHEN mod >= 600 AND mod < 900 THEN 2
              WHEN mod >= 900 AND mod < 1170 THEN 3
              WHEN mod >= 1170 AND mod < 1350 THEN 4 END AS meal_order
  FROM binned WHERE mod >= 390 AND mod < 1350
),
meals AS (
  SELECT account_id, meal_date, meal, meal_order,
         min(txn_time) AS first_time, max(txn_time) AS last_time,
         first(location ORDER BY txn_time, txn_id) FILTER (WHERE location IS NOT NULL) AS first_location,
         coalesce(sum(amount), 0) AS total_amount, count(*) AS swipe_count
  FROM swipes GROUP BY account_id, meal_date, meal, meal_order
),
summary AS (
  SELECT account_id, meal_date, meal, first_time, coalesce(first_location, 'unknown') AS location,
         total_amount,
         (hour(first_time) * 3600 + minute(first_time) * 60 + second(first_time)) / 60.0 AS clock_minutes
  FROM meals
),
periods AS (
  SELECT * FROM (VALUES ('breakfast', 1), ('lunch', 2), ('dinner', 3), ('night_snack', 4)) p(meal, meal_order)
),
meal_accounts AS (SELECT DISTINCT account_id FROM swipes),
visits AS (
  SELECT account_id, meal_date, meal, location, count(*) AS swipes, coalesce(sum(amount), 0) AS total_amount
  FROM swipes WHERE location IS NOT NULL GROUP BY ALL
),
loc_totals AS (
  SELECT account_id, location, coalesce(sum(amount), 0) AS total_amount
  FROM spend WHERE location IS NOT NULL GROUP BY ALL
),
mix_cells AS (
  SELECT account_id, meal, location, count(*) AS n, sum(count(*)) OVER (PARTITION BY account_id, meal) AS p
  FROM visits GROUP BY account_id, meal, location
),
mix AS (
  SELECT account_id, meal, CASE WHEN p >= 3 AND n < 3 THEN 'other' ELSE location END AS location,
         (p >= 3 AND n < 3) AS is_other, sum(n) AS visit_count
  FROM mix_cells GROUP BY ALL
),
mix_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, meal ORDER BY is_other, visit_count DESC, location) AS rank
  FROM mix
),
profile AS (
  SELECT a.account_id, p.meal, p.meal_order,
         count(m.meal) AS meal_count,
         coalesce(sum(m.total_amount), 0) AS total_amount,
         min(hour(m.first_time) * 3600 + minute(m.first_time) * 60 + second(m.first_time)) / 60.0 AS first_minute,
         max(hour(m.last_time) * 3600 + minute(m.last_time) * 60 + second(m.last_time)) / 60.0 AS last_minute,
         sum(hour(m.first_time) * 3600 + minute(m.first_time) * 60 + second(m.first_time)) / count(m.meal) / 60.0 AS avg_first_minute
  FROM meal_accounts a CROSS JOIN periods p
  LEFT JOIN meals m ON m.account_id = a.account_id AND m.meal = p.meal
  GROUP BY a.account_id, p.meal, p.meal_order
),
span AS (
  SELECT account_id, min(meal_date) AS first_date, max(meal_date) AS last_date,
         CAST(datediff('day', min(meal_date), max(meal_date)) + 1 AS INT) AS span_days
  FROM swipes GROUP BY account_id
)
"""


def _label(col: str) -> str:
    m = f"CAST(greatest(round_even({col}, 0), 0) AS BIGINT)"
    return f"CASE WHEN {col} IS NOT NULL THEN lpad(CAST({m} // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST({m} % 60 AS VARCHAR), 2, '0') END"


def _record(order_by: str, where: str = "TRUE") -> str:
    return f"""SELECT account_id, meal_date, meal, first_time, location, CAST(total_amount AS DECIMAL(28,2)) AS total_amount
FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY {order_by}) AS rn FROM summary WHERE {where}) WHERE rn = 1"""


# The four yearly meal records, each the first meal of an account's summaries in one order.
_FIRST_MEAL = _record("first_time")
_EARLIEST_BREAKFAST = _record("clock_minutes, meal_date", "meal = 'breakfast'")
_LATEST_NIGHT_SNACK = _record("clock_minutes DESC, meal_date DESC", "meal = 'night_snack'")
_PRICIEST_MEAL = _record("total_amount DESC, first_time")
_RECORDS = {
    "first_meal": _FIRST_MEAL,
    "earliest_breakfast": _EARLIEST_BREAKFAST,
    "latest_night_snack": _LATEST_NIGHT_SNACK,
    "priciest_meal": _PRICIEST_MEAL,
}

# One statement per job, named for the job's result.

FIRST_MEAL_SQL = BASE + _FIRST_MEAL

EARLIEST_BREAKFAST_SQL = BASE + _EARLIEST_BREAKFAST

LATEST_NIGHT_SNACK_SQL = BASE + _LATEST_NIGHT_SNACK

PRICIEST_MEAL_SQL = BASE + _PRICIEST_MEAL

CLEAN_LEDGER_SQL = BASE + "SELECT account_id, txn_id, txn_time, event, location, amount FROM clean"

EXCLUDE_LOCATIONS_SQL = f"SELECT row_id, location FROM card_ledger WHERE NOT coalesce({_EXCLUDED}, false)"

PARSE_TIMESTAMPS_SQL = f"SELECT row_id, ts AS txn_time FROM (SELECT row_id, {_parse_ts('txn_time')} AS ts FROM card_ledger) WHERE ts IS NOT NULL"

FILTER_YEAR_SQL = BASE + "SELECT account_id, txn_id, txn_time, event FROM yr"

FILTER_SPENDING_SQL = BASE + "SELECT account_id, txn_id, txn_time, location, amount FROM spend"

ASSIGN_MEAL_PERIOD_SQL = (
    BASE
    + "SELECT account_id, txn_id, txn_time, meal_date, meal, CAST(meal_order AS INT) AS meal_order, location, amount FROM swipes"
)

CALENDAR_COLUMNS_SQL = (
    BASE
    + "SELECT txn_id, CAST(txn_time AS DATE) AS txn_date, CAST(year(txn_time) AS INT) AS year, CAST(month(txn_time) AS INT) AS month, strftime(txn_time, '%Y-%m') AS year_month FROM yr"
)

CLOCK_COLUMNS_SQL = (
    BASE
    + "SELECT txn_id, CAST(hour(txn_time) * 60 + minute(txn_time) AS INT) AS minute_of_day, (hour(txn_time) * 3600 + minute(txn_time) * 60 + second(txn_time)) / 60.0 AS clock_minutes FROM yr"
)

CLOCK_LABELS_SQL = (
    BASE
    + "SELECT txn_id, clock_minutes, "
    + _label("clock_minutes")
    + " AS label FROM (SELECT txn_id, (hour(txn_time) * 3600 + minute(txn_time) * 60 + second(txn_time)) / 60.0 AS clock_minutes FROM swipes)"
)

CLEANING_AUDIT_SQL = (
    BASE
    + """SELECT account_id, CAST(sum(copies_landed) AS BIGINT) AS raw_rows,
       CAST(sum(copies_landed) - count(*) AS BIGINT) AS copies,
       CAST(count(*) FILTER (WHERE ts IS NULL) AS BIGINT) AS bad_time,
       CAST(count(*) FILTER (WHERE ts IS NOT NULL AND excluded) AS BIGINT) AS excluded,
       CAST(count(*) FILTER (WHERE ts IS NOT NULL AND NOT excluded) AS BIGINT) AS kept
FROM judged GROUP BY account_id"""
)

LOCATION_TOTALS_SQL = (
    BASE
    + """SELECT account_id, location, CAST(total_amount AS DECIMAL(28,2)) AS total_amount,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY total_amount DESC, location) AS INT) AS rank
FROM loc_totals"""
)

SHARE_OF_TOTAL_SQL = (
    BASE
    + """SELECT account_id, location, CAST(total_amount AS DECIMAL(28,2)) AS total_amount,
       CASE WHEN t > 0 THEN CAST(total_amount AS DOUBLE) / CAST(t AS DOUBLE) * 100 END AS share_pct
FROM (SELECT *, sum(total_amount) OVER (PARTITION BY account_id) AS t FROM loc_totals)"""
)

LOCATION_SHARES_SQL = (
    BASE
    + """, flagged AS (
  SELECT *, (t > 0 AND total_amount * 100 < 3 * t) AS is_other
  FROM (SELECT *, sum(total_amount) OVER (PARTITION BY account_id) AS t FROM loc_totals)
), merged AS (
  SELECT account_id, CASE WHEN is_other THEN 'other' ELSE location END AS location, is_other,
         sum(total_amount) AS total_amount, max(t) AS t
  FROM flagged GROUP BY ALL
)
SELECT account_id, location, is_other, CAST(total_amount AS DECIMAL(28,2)) AS total_amount,
       CASE WHEN t > 0 THEN CAST(total_amount AS DOUBLE) / CAST(t AS DOUBLE) * 100 END AS share_pct,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY is_other, total_amount DESC, location) AS INT) AS rank
FROM merged"""
)

YEARLY_TOTAL_SQL = (
    BASE
    + f"""SELECT account_id, 2025 AS year,
       CAST(coalesce(sum(amount) FILTER (WHERE {_SPENDING}), 0) AS DECIMAL(28,2)) AS total_amount
FROM yr GROUP BY account_id"""
)

MONTHLY_TOTALS_SQL = (
    BASE
    + f"""SELECT a.account_id, CAST(m.month AS INT) AS month,
       CAST(coalesce(sum(y.amount) FILTER (WHERE {_SPENDING.replace('event', 'y.event')}), 0) AS DECIMAL(28,2)) AS total_amount
FROM (SELECT DISTINCT account_id FROM yr) a CROSS JOIN range(1, 13) m(month)
LEFT JOIN yr y ON y.account_id = a.account_id AND month(y.txn_time) = m.month
GROUP BY a.account_id, m.month"""
)

DAILY_TOTALS_SQL = (
    BASE
    + """SELECT account_id, CAST(txn_time AS DATE) AS txn_date, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount
FROM spend GROUP BY ALL"""
)

MONTHLY_DAILY_AVG_SQL = (
    BASE
    + """SELECT account_id, strftime(txn_date, '%Y-%m') AS year_month, CAST(count(*) AS BIGINT) AS active_days,
       CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_daily_amount
FROM (SELECT account_id, CAST(txn_time AS DATE) AS txn_date, coalesce(sum(amount), 0) AS total_amount FROM spend GROUP BY ALL)
GROUP BY ALL"""
)

YEARLY_TOTALS_BY_YEAR_SQL = (
    BASE
    + f"""SELECT account_id, CAST(year(txn_time) AS INT) AS year,
       CAST(coalesce(sum(amount) FILTER (WHERE {_SPENDING}), 0) AS DECIMAL(28,2)) AS total_amount
FROM clean GROUP BY ALL"""
)

TOP_SPENDERS_SQL = (
    BASE
    + f"""SELECT account_id, total_amount, CAST(rank AS INT) AS rank FROM (
  SELECT account_id, total_amount, row_number() OVER (ORDER BY total_amount DESC, account_id) AS rank FROM (
    SELECT account_id, CAST(coalesce(sum(amount) FILTER (WHERE {_SPENDING}), 0) AS DECIMAL(28,2)) AS total_amount
    FROM yr GROUP BY account_id)) WHERE rank <= 100"""
)

DISTINCT_MEALS_SQL = BASE + "SELECT DISTINCT account_id, meal_date, meal FROM swipes"

DISTINCT_VISITS_SQL = BASE + "SELECT DISTINCT account_id, meal_date, meal, location FROM swipes"

MEAL_FIRST_SWIPE_SQL = BASE + "SELECT account_id, meal_date, meal, first_time, first_location FROM meals"

MEAL_AMOUNTS_SQL = (
    BASE
    + "SELECT account_id, meal_date, meal, CAST(total_amount AS DECIMAL(28,2)) AS total_amount FROM meals"
)

MEAL_TIME_BOUNDS_SQL = BASE + "SELECT account_id, meal_date, meal, first_time, last_time FROM meals"

MEAL_SUMMARY_SQL = (
    BASE
    + """SELECT account_id, meal_date, meal, first_time, location AS first_location,
       CAST(total_amount AS DECIMAL(28,2)) AS total_amount, clock_minutes FROM summary"""
)

MEAL_TOTALS_SQL = (
    BASE
    + "SELECT account_id, meal, CAST(meal_order AS INT) AS meal_order, CAST(total_amount AS DECIMAL(28,2)) AS total_amount FROM profile"
)

MEAL_COUNTS_SQL = (
    BASE
    + "SELECT account_id, meal, CAST(meal_order AS INT) AS meal_order, CAST(meal_count AS BIGINT) AS meal_count FROM profile"
)

MEAL_AVG_SQL = (
    BASE
    + """SELECT account_id, meal, CAST(meal_order AS INT) AS meal_order,
       CASE WHEN meal_count > 0 THEN CAST(total_amount AS DOUBLE) / meal_count ELSE 0.0 END AS avg_amount FROM profile"""
)

MEAL_TIME_PROFILE_SQL = (
    BASE
    + f"""SELECT account_id, meal, CAST(meal_order AS INT) AS meal_order,
       CAST(first_minute AS DOUBLE) AS first_minute, CAST(last_minute AS DOUBLE) AS last_minute,
       CAST(avg_first_minute AS DOUBLE) AS avg_first_minute,
       {_label('first_minute')} AS first_label, {_label('last_minute')} AS last_label,
       {_label('avg_first_minute')} AS avg_first_label
FROM profile"""
)

OBSERVATION_SPAN_SQL = BASE + "SELECT account_id, first_date, last_date, span_days FROM span"

MEAL_ATTENDANCE_SQL = (
    BASE
    + """SELECT p.account_id, p.meal, CAST(p.meal_order AS INT) AS meal_order, CAST(p.meal_count AS BIGINT) AS meal_count,
       s.span_days, CAST(p.meal_count AS DOUBLE) / s.span_days * 100 AS attendance_pct
FROM profile p JOIN span s USING (account_id)"""
)

YEARLY_EXTREMES_SQL = (
    BASE
    + ", "
    + ", ".join(f"r_{name} AS ({sql})" for name, sql in _RECORDS.items())
    + """, items AS (
  SELECT * FROM (VALUES (1, 'first_meal'), (2, 'earliest_breakfast'), (3, 'latest_night_snack'), (4, 'priciest_meal')) i(item_order, item)
), recs AS (
  SELECT 'first_meal' AS item, * FROM r_first_meal
  UNION ALL SELECT 'earliest_breakfast', * FROM r_earliest_breakfast
  UNION ALL SELECT 'latest_night_snack', * FROM r_latest_night_snack
  UNION ALL SELECT 'priciest_meal', * FROM r_priciest_meal
)
SELECT a.account_id, CAST(i.item_order AS INT) AS item_order, i.item,
       coalesce(r.location, 'no record') AS location,
       coalesce(CAST(r.total_amount AS VARCHAR), 'no record') AS amount,
       coalesce(strftime(r.first_time, '%Y-%m-%d %H:%M:%S'), 'no record') AS time
FROM meal_accounts a CROSS JOIN items i
LEFT JOIN recs r ON r.account_id = a.account_id AND r.item = i.item"""
)

LOCATION_AVG_PER_MEAL_SQL = (
    BASE
    + """SELECT account_id, location, visit_count, CAST(total_amount AS DECIMAL(28,2)) AS total_amount, avg_amount,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY avg_amount DESC, location) AS INT) AS rank
FROM (SELECT account_id, location, CAST(count(*) AS BIGINT) AS visit_count, sum(total_amount) AS total_amount,
             CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_amount
      FROM visits GROUP BY ALL)"""
)

MEAL_LOCATION_MATRIX_SQL = (
    BASE
    + """SELECT account_id, location,
       CAST(count(*) FILTER (WHERE meal = 'breakfast') AS BIGINT) AS breakfast,
       CAST(count(*) FILTER (WHERE meal = 'lunch') AS BIGINT) AS lunch,
       CAST(count(*) FILTER (WHERE meal = 'dinner') AS BIGINT) AS dinner,
       CAST(count(*) FILTER (WHERE meal = 'night_snack') AS BIGINT) AS night_snack
FROM visits GROUP BY ALL"""
)

LOCATION_VISIT_RANKING_SQL = (
    BASE
    + """SELECT account_id, location, visit_count,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY visit_count DESC, location) AS INT) AS rank
FROM (SELECT account_id, location, CAST(count(*) AS BIGINT) AS visit_count FROM visits GROUP BY account_id, location)"""
)

MEAL_LOCATION_MIX_SQL = (
    BASE
    + "SELECT account_id, meal, location, is_other, CAST(visit_count AS BIGINT) AS visit_count FROM mix"
)

RANK_OTHER_LAST_SQL = (
    BASE
    + "SELECT account_id, meal, location, is_other, CAST(visit_count AS BIGINT) AS visit_count, CAST(rank AS INT) AS rank FROM mix_ranked"
)

CUMULATIVE_VISITS_SQL = (
    BASE
    + """SELECT account_id, meal, location, is_other, CAST(rank AS INT) AS rank,
       CAST(coalesce(sum(visit_count) OVER (PARTITION BY account_id, meal ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS visits_before,
       CAST(sum(visit_count) OVER (PARTITION BY account_id, meal ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS visits_through
FROM mix_ranked"""
)

SPENDING_BY_HOLDER_TYPE_SQL = (
    BASE
    + """SELECT c.holder_type, CAST(count(*) AS BIGINT) AS accounts,
       CAST(sum(s.spent) AS DECIMAL(38,2)) AS total_amount,
       CAST(sum(s.spent) AS DOUBLE) / count(*) AS avg_per_account
FROM (SELECT account_id, coalesce(sum(amount), 0) AS spent FROM spend GROUP BY account_id) s
LEFT JOIN card_accounts c USING (account_id)
GROUP BY c.holder_type"""
)

UNMATCHED_ACCOUNTS_SQL = (
    """SELECT account_id, CAST(count(*) AS BIGINT) AS ledger_rows FROM card_ledger
WHERE account_id NOT IN (SELECT account_id FROM card_accounts) GROUP BY account_id"""
)

LOCATION_SPENDING_ALL_SQL = (
    BASE
    + """SELECT location, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total_amount,
       CAST(count(*) AS BIGINT) AS spending_rows, CAST(count(DISTINCT account_id) AS BIGINT) AS accounts,
       CAST(row_number() OVER (ORDER BY coalesce(sum(amount), 0) DESC, location) AS INT) AS rank
FROM spend WHERE location IS NOT NULL GROUP BY location"""
)

LOCATION_MEAL_LOAD_SQL = (
    BASE
    + """SELECT location, meal, CAST(month(meal_date) AS INT) AS month,
       CAST(sum(swipes) AS BIGINT) AS swipes, CAST(count(*) AS BIGINT) AS visits,
       CAST(count(DISTINCT account_id) AS BIGINT) AS accounts, CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_amount
FROM visits GROUP BY ALL"""
)

MEAL_ATTENDANCE_BY_CAMPUS_SQL = (
    BASE
    + """SELECT c.campus, p.meal, CAST(count(*) AS BIGINT) AS accounts, CAST(sum(p.meal_count) AS BIGINT) AS meals,
       avg(CAST(p.meal_count AS DOUBLE) / s.span_days * 100) AS avg_attendance_pct
FROM profile p JOIN span s USING (account_id)
LEFT JOIN card_accounts c USING (account_id)
GROUP BY c.campus, p.meal"""
)

# Statements by job name.
QUERIES = {
    "clean_ledger": CLEAN_LEDGER_SQL,
    "exclude_locations": EXCLUDE_LOCATIONS_SQL,
    "parse_timestamps": PARSE_TIMESTAMPS_SQL,
    "filter_year": FILTER_YEAR_SQL,
    "filter_spending": FILTER_SPENDING_SQL,
    "assign_meal_period": ASSIGN_MEAL_PERIOD_SQL,
    "calendar_columns": CALENDAR_COLUMNS_SQL,
    "clock_columns": CLOCK_COLUMNS_SQL,
    "clock_labels": CLOCK_LABELS_SQL,
    "cleaning_audit": CLEANING_AUDIT_SQL,
    "location_totals": LOCATION_TOTALS_SQL,
    "share_of_total": SHARE_OF_TOTAL_SQL,
    "location_shares": LOCATION_SHARES_SQL,
    "yearly_total": YEARLY_TOTAL_SQL,
    "monthly_totals": MONTHLY_TOTALS_SQL,
    "daily_totals": DAILY_TOTALS_SQL,
    "monthly_daily_avg": MONTHLY_DAILY_AVG_SQL,
    "yearly_totals_by_year": YEARLY_TOTALS_BY_YEAR_SQL,
    "top_spenders": TOP_SPENDERS_SQL,
    "distinct_meals": DISTINCT_MEALS_SQL,
    "distinct_visits": DISTINCT_VISITS_SQL,
    "meal_first_swipe": MEAL_FIRST_SWIPE_SQL,
    "meal_amounts": MEAL_AMOUNTS_SQL,
    "meal_time_bounds": MEAL_TIME_BOUNDS_SQL,
    "meal_summary": MEAL_SUMMARY_SQL,
    "meal_totals": MEAL_TOTALS_SQL,
    "meal_counts": MEAL_COUNTS_SQL,
    "meal_avg": MEAL_AVG_SQL,
    "meal_time_profile": MEAL_TIME_PROFILE_SQL,
    "observation_span": OBSERVATION_SPAN_SQL,
    "meal_attendance": MEAL_ATTENDANCE_SQL,
    "first_meal": FIRST_MEAL_SQL,
    "earliest_breakfast": EARLIEST_BREAKFAST_SQL,
    "latest_night_snack": LATEST_NIGHT_SNACK_SQL,
    "priciest_meal": PRICIEST_MEAL_SQL,
    "yearly_extremes": YEARLY_EXTREMES_SQL,
    "location_avg_per_meal": LOCATION_AVG_PER_MEAL_SQL,
    "meal_location_matrix": MEAL_LOCATION_MATRIX_SQL,
    "location_visit_ranking": LOCATION_VISIT_RANKING_SQL,
    "meal_location_mix": MEAL_LOCATION_MIX_SQL,
    "rank_other_last": RANK_OTHER_LAST_SQL,
    "cumulative_visits": CUMULATIVE_VISITS_SQL,
    "spending_by_holder_type": SPENDING_BY_HOLDER_TYPE_SQL,
    "unmatched_accounts": UNMATCHED_ACCOUNTS_SQL,
    "location_spending_all": LOCATION_SPENDING_ALL_SQL,
    "location_meal_load": LOCATION_MEAL_LOAD_SQL,
    "meal_attendance_by_campus": MEAL_ATTENDANCE_BY_CAMPUS_SQL,
}
