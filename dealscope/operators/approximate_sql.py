"""DuckDB statements for the heaviest customers, one per query, named for what it computes."""

from dealscope.operators.deals_sql import with_pipeline

APPROX_TOP_CUSTOMERS_SQL = with_pipeline("""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, Customer_Name) AS BIGINT) AS position,
       Customer_Name, CAST(revenue AS DOUBLE) AS revenue_est
FROM (SELECT Customer_Name, sum(Deal_Value_USD) AS revenue FROM deals
      WHERE Customer_Name IS NOT NULL GROUP BY Customer_Name)
ORDER BY position LIMIT 20""")
