"""DuckDB statements for the churn risk lists and playbook, one per query, named for what it computes."""

from dealscope.operators.deals_sql import FLAGGED_WON_FROM_SQL, with_pipeline, with_steps

URGENT_ACCOUNTS_SQL = with_pipeline(f"""
SELECT CAST(row_number() OVER (ORDER BY Deal_Value_USD DESC NULLS LAST, row_seq) AS BIGINT) AS position,
       row_seq, Customer_Name, Product, Region, Deal_Value_USD, Usage_Hours_Per_Month, Renewal_Date
{FLAGGED_WON_FROM_SQL} ORDER BY position LIMIT 10""")

HIGH_RISK_ACCOUNTS_SQL = with_pipeline(f"""
SELECT CAST(row_number() OVER (ORDER BY Deal_Value_USD DESC NULLS LAST, row_seq) AS BIGINT) AS position,
       row_seq, Customer_Name, Product, Region, Deal_Value_USD, License_Type, Churn_Risk, Seats
{FLAGGED_WON_FROM_SQL}""")

RISK_OVERVIEW_SQL = with_pipeline("""
SELECT p.Churn_Risk, p.label, CAST(coalesce(c.deals, 0) AS BIGINT) AS deals,
       CAST(coalesce(c.revenue, 0) AS DECIMAL(28,2)) AS revenue, p.timeline, p.action
FROM (VALUES ('High', 'High Risk', 'Will likely leave within 90 days', 'Call immediately, assign senior account manager'),
             ('Medium', 'Medium Risk', 'Showing early warning signs', 'Schedule check-in within 2 weeks'),
             ('Low', 'Low Risk', 'Stable accounts', 'Continue regular communication'))
     AS p(Churn_Risk, label, timeline, action)
LEFT JOIN (SELECT Churn_Risk, count(*) AS deals, sum(Deal_Value_USD) AS revenue FROM deals
           WHERE Deal_Stage = 'Closed Won' GROUP BY Churn_Risk) c ON c.Churn_Risk = p.Churn_Risk""")

_CATEGORIES = ("Product", "License_Type", "Region", "Customer_Segment", "Industry")
_INDEX_STEPS = ",\n".join(
    f"idx_{c} AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS DOUBLE) AS i "
    f"FROM (SELECT DISTINCT coalesce({c}, 'None') AS v FROM won))" for c in _CATEGORIES)

CHURN_TRAINING_SET_SQL = with_steps(
    "won AS (SELECT * FROM deals WHERE Deal_Stage = 'Closed Won'),\n" + _INDEX_STEPS,
    "SELECT w.row_seq, " + ", ".join(f"idx_{c}.i AS {c}" for c in _CATEGORIES) + """,
       CAST(coalesce(w.Deal_Value_USD, 0) AS DOUBLE) AS Deal_Value_USD, CAST(coalesce(w.Seats, 0) AS DOUBLE) AS Seats,
       CAST(coalesce(w.Usage_Hours_Per_Month, 0) AS DOUBLE) AS Usage_Hours_Per_Month,
       CAST(CASE WHEN w.Churn_Risk = 'High' THEN 1 ELSE 0 END AS DOUBLE) AS label
FROM won w """ + " ".join(f"JOIN idx_{c} ON idx_{c}.v = coalesce(w.{c}, 'None')" for c in _CATEGORIES))
