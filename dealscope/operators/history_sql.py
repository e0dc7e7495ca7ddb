"""DuckDB statements for the history queries, one per query, named for what it computes."""

from dealscope.operators.cleaning import BUSINESS_COLUMNS
from dealscope.operators.deals_sql import BOOKING_DATE_SQL, with_pipeline

_WON = "Deal_Stage = 'Closed Won' AND Customer_Name <> 'Unknown'"
_CHANGES = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in BUSINESS_COLUMNS if c != "Deal_ID")
_HISTORY = f"""
SELECT Deal_ID, row_number() OVER w AS version, file_id, row_seq, uploaded_at AS valid_from, lead(uploaded_at) OVER w AS valid_to,
       CASE WHEN row_number() OVER w = 1 THEN [] ELSE list_filter([{_CHANGES}], lambda c: c IS NOT NULL) END AS changed_columns,
       Deal_Stage, Deal_Value_USD, Churn_Risk
FROM cleaned WHERE Deal_ID <> 'Unknown' WINDOW w AS (PARTITION BY Deal_ID ORDER BY uploaded_at, file_id)"""

DEAL_HISTORY_SQL = with_pipeline(_HISTORY)

DEAL_STAGES_BY_MONTH_SQL = with_pipeline(f""", history AS ({_HISTORY}),
months AS (SELECT unnest(generate_series(date_trunc('month', (SELECT min(valid_from) FROM history)),
                                         date_trunc('month', (SELECT max(valid_from) FROM history)), INTERVAL 1 MONTH)) AS month),
stood AS (
  SELECT m.month, h.Deal_ID, coalesce(h.Deal_Stage, 'Unknown') AS stage, h.Deal_Value_USD AS value
  FROM (SELECT month FROM months UNION SELECT min(month) - INTERVAL 1 MONTH FROM months) m
  JOIN history h ON h.valid_from < m.month + INTERVAL 1 MONTH AND (h.valid_to IS NULL OR h.valid_to >= m.month + INTERVAL 1 MONTH)
),
both_ends AS (
  SELECT coalesce(n.month, b.month + INTERVAL 1 MONTH) AS month, coalesce(n.stage, b.stage) AS stage, n.Deal_ID AS now, b.Deal_ID AS before, n.value
  FROM stood n FULL JOIN stood b ON n.Deal_ID = b.Deal_ID AND n.stage = b.stage AND n.month = b.month + INTERVAL 1 MONTH
)
SELECT CAST(month AS DATE), stage, count(now), CAST(coalesce(sum(value), 0) AS DECIMAL(28,2)), count(now) - count(CASE WHEN now = before THEN 1 END),
       count(before) - count(CASE WHEN now = before THEN 1 END)
FROM both_ends WHERE month IN (SELECT month FROM months) GROUP BY ALL""".replace("\nSELECT Deal_ID, row", "SELECT Deal_ID, row")).replace(")\n, history", "),\nhistory")

REVENUE_RETENTION_SQL = with_pipeline(f"""
, bought AS (SELECT Customer_Name AS c, Fiscal_Year AS y, coalesce(sum(Deal_Value_USD), 0) AS r FROM deals WHERE {_WON} AND Fiscal_Year <> 0 GROUP BY ALL),
years AS (SELECT y, count(*) AS customers, sum(r) AS revenue FROM bought GROUP BY y)
SELECT y, customers, (SELECT count(*) FROM bought n JOIN bought p ON n.c = p.c AND p.y = n.y - 1 WHERE n.y = t.y),
       (SELECT count(*) FROM (SELECT min(y) AS first FROM bought GROUP BY c) WHERE first = t.y),
       (SELECT count(*) FROM bought p WHERE p.y = t.y - 1 AND p.c NOT IN (SELECT c FROM bought n WHERE n.y = t.y)),
       revenue, coalesce((SELECT revenue FROM years p WHERE p.y = t.y - 1), 0),
       coalesce((SELECT sum(n.r) FROM bought n JOIN bought p ON n.c = p.c AND p.y = n.y - 1 WHERE n.y = t.y), 0),
       (SELECT CAST(sum(n.r) AS DOUBLE) FROM bought n JOIN bought p ON n.c = p.c AND p.y = n.y - 1 WHERE n.y = t.y)
         / (SELECT CAST(revenue AS DOUBLE) FROM years p WHERE p.y = t.y - 1 AND revenue > 0) * 100
FROM years t""").replace(")\n\n, bought", "),\nbought")

UNIFY_CUSTOMER_NAMES_SQL = with_pipeline("""
SELECT n, first_value(n) OVER (PARTITION BY k ORDER BY d DESC, n), d, r, sum(d) OVER (PARTITION BY k), sum(r) OVER (PARTITION BY k)
FROM (SELECT Customer_Name AS n, count(*) AS d, coalesce(sum(Deal_Value_USD), 0) AS r,
             lower(regexp_replace(regexp_replace(Customer_Name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS k
      FROM deals WHERE Customer_Name IS NOT NULL GROUP BY Customer_Name)""")

RENEWAL_OUTCOMES_SQL = with_pipeline(f"""
, won AS (
  SELECT *, CAST(Booking_Date AS DATE) AS booked, CAST({BOOKING_DATE_SQL.replace("Booking_Date", "Renewal_Date")} AS DATE) AS due
  FROM deals WHERE {_WON} AND Product <> 'Unknown' AND Booking_Date IS NOT NULL
),
settled AS (
  SELECT d.*, (SELECT arg_min(r.row_seq, (r.booked, r.row_seq)) FROM won r WHERE r.Customer_Name = d.Customer_Name AND r.Product = d.Product
               AND r.booked > d.booked AND abs(datediff('day', d.due, r.booked)) <= 90) AS renewed_by
  FROM won d WHERE d.due IS NOT NULL
)
SELECT row_seq, Customer_Name, Product, Churn_Risk, Deal_Value_USD, due,
       CASE WHEN renewed_by IS NOT NULL THEN 'renewed' WHEN due + 90 < (SELECT max(booked) FROM won) THEN 'lapsed' ELSE 'open' END, renewed_by
FROM settled""").replace(")\n\n, won", "),\nwon")
