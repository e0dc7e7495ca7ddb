"""DuckDB statements for customer features and the rule-cluster segment reports, one per query, named for what it computes."""

from dealscope.operators.deals_sql import CUSTOMER_FEATURES_SELECT_SQL, RULE_CLUSTER_SQL, SEGMENT_STEPS_SQL, with_pipeline, with_steps

CUSTOMER_FEATURES_SQL = with_pipeline(CUSTOMER_FEATURES_SELECT_SQL)

CLUSTER_PROFILE_SQL = with_pipeline(f"""
SELECT _cluster, round_even(CAST(sum(CAST(CAST(coalesce(Total_Revenue, 0) AS DOUBLE) AS DECIMAL(38,10))) AS DOUBLE) / count(CAST(coalesce(Total_Revenue, 0) AS DOUBLE)), 1) AS Total_Revenue,
       round_even(CAST(sum(CAST(CAST(coalesce(Total_Seats, 0) AS DOUBLE) AS DECIMAL(38,10))) AS DOUBLE) / count(CAST(coalesce(Total_Seats, 0) AS DOUBLE)), 1) AS Total_Seats,
       round_even(CAST(sum(CAST(coalesce(Avg_Usage_Hours, 0) AS DECIMAL(38,10))) AS DOUBLE) / count(coalesce(Avg_Usage_Hours, 0)), 1) AS Avg_Usage_Hours,
       round_even(CAST(sum(CAST(CAST(coalesce(Deal_Count, 0) AS DOUBLE) AS DECIMAL(38,10))) AS DOUBLE) / count(CAST(coalesce(Deal_Count, 0) AS DOUBLE)), 1) AS Deal_Count,
       CAST(count(*) AS BIGINT) AS Customer_Count
FROM (SELECT *, {RULE_CLUSTER_SQL} AS _cluster FROM ({CUSTOMER_FEATURES_SELECT_SQL})) GROUP BY _cluster""")

STANDARDIZE_CUSTOMERS_SQL = with_steps(f"customers AS ({CUSTOMER_FEATURES_SELECT_SQL})", """
SELECT Customer_Name,
       CASE WHEN stddev_pop(CAST(coalesce(Total_Revenue, 0) AS DOUBLE)) OVER () > 0
            THEN (CAST(coalesce(Total_Revenue, 0) AS DOUBLE) - avg(CAST(coalesce(Total_Revenue, 0) AS DOUBLE)) OVER ())
                 / stddev_pop(CAST(coalesce(Total_Revenue, 0) AS DOUBLE)) OVER () ELSE 0 END AS z_revenue,
       CASE WHEN stddev_pop(CAST(Total_Seats AS DOUBLE)) OVER () > 0
            THEN (Total_Seats - avg(CAST(Total_Seats AS DOUBLE)) OVER ()) / stddev_pop(CAST(Total_Seats AS DOUBLE)) OVER ()
            ELSE 0 END AS z_seats,
       CASE WHEN stddev_pop(coalesce(Avg_Usage_Hours, 0)) OVER () > 0
            THEN (coalesce(Avg_Usage_Hours, 0) - avg(coalesce(Avg_Usage_Hours, 0)) OVER ())
                 / stddev_pop(coalesce(Avg_Usage_Hours, 0)) OVER () ELSE 0 END AS z_usage,
       CASE WHEN stddev_pop(CAST(Deal_Count AS DOUBLE)) OVER () > 0
            THEN (Deal_Count - avg(CAST(Deal_Count AS DOUBLE)) OVER ()) / stddev_pop(CAST(Deal_Count AS DOUBLE)) OVER ()
            ELSE 0 END AS z_deals
FROM customers""")

NAME_SEGMENTS_SQL = with_steps(SEGMENT_STEPS_SQL, "SELECT _cluster, Segment FROM names")

SEGMENT_REVENUE_SQL = with_steps(SEGMENT_STEPS_SQL, """
SELECT Segment, CAST(sum(Total_Revenue) AS DECIMAL(28,2)) AS Total_Revenue, CAST(count(*) AS BIGINT) AS Customer_Count
FROM segmented GROUP BY Segment""")

SEGMENT_SUMMARY_SQL = with_steps(SEGMENT_STEPS_SQL, """
SELECT s.Segment, round_even(CAST(sum(CAST(CAST(coalesce(Total_Revenue, 0) AS DOUBLE) AS DECIMAL(38,10))) AS DOUBLE) / count(CAST(coalesce(Total_Revenue, 0) AS DOUBLE)), 1) AS Total_Revenue,
       round_even(CAST(sum(CAST(CAST(coalesce(Total_Seats, 0) AS DOUBLE) AS DECIMAL(38,10))) AS DOUBLE) / count(CAST(coalesce(Total_Seats, 0) AS DOUBLE)), 1) AS Total_Seats,
       round_even(CAST(sum(CAST(coalesce(Avg_Usage_Hours, 0) AS DECIMAL(38,10))) AS DOUBLE) / count(coalesce(Avg_Usage_Hours, 0)), 1) AS Avg_Usage_Hours,
       round_even(CAST(sum(CAST(CAST(coalesce(Deal_Count, 0) AS DOUBLE) AS DECIMAL(38,10))) AS DOUBLE) / count(CAST(coalesce(Deal_Count, 0) AS DOUBLE)), 1) AS Deal_Count,
       CAST(count(*) AS BIGINT) AS Customer_Count, CAST(p.position AS BIGINT) AS position, p.Description, p.Action
FROM segmented s JOIN (VALUES
  ('Champions', 1, 'High value, high engagement — protect and reward',
   'Offer loyalty programs, executive briefings, and early access to new features.'),
  ('Growth Accounts', 2, 'Growing usage — invest and upsell',
   'Assign dedicated CSMs, schedule QBRs, and present upsell opportunities.'),
  ('At Risk', 3, 'High spend but low usage — intervene now',
   'Trigger immediate outreach, run health checks, and offer re-onboarding.'),
  ('Small Accounts', 4, 'Low engagement — maintain with minimal effort',
   'Automate touchpoints, provide self-serve resources, monitor for churn signals.'))
  AS p(Segment, position, Description, Action) ON p.Segment = s.Segment
GROUP BY s.Segment, p.position, p.Description, p.Action""")

CUSTOMER_SEGMENTS_SQL = with_steps(SEGMENT_STEPS_SQL, """
SELECT CAST(row_number() OVER (ORDER BY Total_Revenue DESC NULLS LAST, Customer_Name) AS BIGINT) AS position,
       Customer_Name, Segment, Total_Revenue, Deal_Count, Total_Seats, Avg_Usage_Hours FROM segmented""")

SEGMENT_POINTS_SQL = with_steps(SEGMENT_STEPS_SQL, """
SELECT Customer_Name, Segment, Total_Revenue, Avg_Usage_Hours AS usage, Total_Seats FROM segmented
WHERE Segment IN ('Champions', 'At Risk')""")

SEGMENT_CHURN_EXPOSURE_SQL = with_steps(SEGMENT_STEPS_SQL, """
SELECT Segment, CAST(count(*) AS BIGINT) AS customers, CAST(coalesce(sum(f), 0) AS BIGINT) AS flagged_deals,
       CAST(coalesce(sum(r), 0) AS DECIMAL(28,2)) AS revenue_at_risk,
       CASE WHEN sum(w) = 0 OR sum(w) IS NULL THEN NULL
            ELSE CAST(coalesce(sum(r), 0) AS DOUBLE) / CAST(sum(w) AS DOUBLE) END AS share_at_risk
FROM segmented s LEFT JOIN (
  SELECT Customer_Name,
         count(*) FILTER (WHERE Deal_Stage = 'Closed Won' AND Churn_Risk = 'High') AS f,
         sum(Deal_Value_USD) FILTER (WHERE Deal_Stage = 'Closed Won' AND Churn_Risk = 'High') AS r,
         sum(Deal_Value_USD) FILTER (WHERE Deal_Stage = 'Closed Won') AS w
  FROM deals WHERE Customer_Name IS NOT NULL GROUP BY Customer_Name) x ON x.Customer_Name = s.Customer_Name
GROUP BY Segment""")
