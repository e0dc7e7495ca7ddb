"""DuckDB statements for the business question queries, one per query, named for what it computes."""

from dealscope.operators.deals_sql import with_pipeline

TOP_CUSTOMERS_SQL = with_pipeline("""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, Customer_Name) AS BIGINT) AS position,
       Customer_Name, revenue
FROM (SELECT Customer_Name, CAST(sum(Deal_Value_USD) AS DECIMAL(28,2)) AS revenue FROM deals
      WHERE Customer_Name IS NOT NULL GROUP BY Customer_Name)
ORDER BY position LIMIT 5""")

TOP_N_BY_SQL = with_pipeline("""
SELECT Region, Product, value, CAST(row_number() OVER (ORDER BY value DESC NULLS LAST, Region, Product) AS BIGINT) AS position
FROM (SELECT Region, Product, round_even(CAST(sum(Deal_Value_USD) AS DOUBLE), 2) AS value FROM deals
      WHERE Region IS NOT NULL AND Product IS NOT NULL GROUP BY Region, Product)
ORDER BY position LIMIT 10""")

COMPARE_PRODUCTS_SQL = with_pipeline("""
SELECT Region,
       CAST(sum(CASE WHEN Product = 'Forgeline CAD' THEN Deal_Value_USD END) AS DECIMAL(28,2)) AS revenue_a,
       CAST(sum(CASE WHEN Product = 'Meshwright Sim' THEN Deal_Value_USD END) AS DECIMAL(28,2)) AS revenue_b
FROM deals WHERE Region IS NOT NULL AND Product IN ('Forgeline CAD', 'Meshwright Sim') GROUP BY Region""")

LICENSE_TREND_SQL = with_pipeline("""
SELECT Fiscal_Year, Quarter,
       CAST(sum(CASE WHEN License_Type = 'Subscription' THEN Deal_Value_USD END) AS DECIMAL(28,2)) AS subscription_revenue,
       CAST(sum(CASE WHEN License_Type = 'Perpetual' THEN Deal_Value_USD END) AS DECIMAL(28,2)) AS perpetual_revenue
FROM deals WHERE Fiscal_Year IS NOT NULL AND Quarter IS NOT NULL
  AND License_Type IN ('Subscription', 'Perpetual') GROUP BY Fiscal_Year, Quarter""")

UNDERPERFORMING_REGIONS_SQL = with_pipeline("""
SELECT Region, revenue, mean_revenue, mean_revenue - CAST(revenue AS DOUBLE) AS gap,
       CAST(row_number() OVER (ORDER BY mean_revenue - CAST(revenue AS DOUBLE) DESC, Region) AS BIGINT) AS position
FROM (SELECT Region, revenue, CAST(sum(revenue) OVER () AS DOUBLE) / count(*) OVER () AS mean_revenue
      FROM (SELECT Region, CAST(coalesce(sum(Deal_Value_USD), 0) AS DECIMAL(28,2)) AS revenue FROM deals
            WHERE Region IS NOT NULL GROUP BY Region))
WHERE CAST(revenue AS DOUBLE) < mean_revenue""")

TOP_CUSTOMER_LICENSES_SQL = with_pipeline("""
SELECT License_Type, CAST(count(*) AS BIGINT) AS deals, CAST(coalesce(sum(Seats), 0) AS BIGINT) AS seats,
       CAST(sum(Deal_Value_USD) AS DECIMAL(28,2)) AS revenue
FROM deals WHERE License_Type IS NOT NULL AND Customer_Name IN (
  SELECT Customer_Name FROM deals WHERE Customer_Name IS NOT NULL GROUP BY Customer_Name
  ORDER BY sum(Deal_Value_USD) DESC NULLS LAST, Customer_Name LIMIT 10)
GROUP BY License_Type""")

PRODUCT_CHURN_CUSTOMERS_SQL = with_pipeline("""
SELECT Customer_Name, high_risk_deals, revenue,
       CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, Customer_Name) AS BIGINT) AS position
FROM (SELECT Customer_Name, CAST(count(*) AS BIGINT) AS high_risk_deals,
             CAST(sum(Deal_Value_USD) AS DECIMAL(28,2)) AS revenue
      FROM deals WHERE Product = 'Forgeline CAD' AND Churn_Risk = 'High' AND Customer_Name IS NOT NULL
      GROUP BY Customer_Name)""")

LOW_USAGE_WATCHLIST_SQL = with_pipeline("""
SELECT CAST(row_number() OVER (ORDER BY Deal_Value_USD DESC NULLS LAST, row_seq) AS BIGINT) AS position,
       row_seq, Customer_Name, Product, Deal_Value_USD, Usage_Hours_Per_Month, Churn_Risk
FROM deals WHERE Deal_Stage = 'Closed Won' AND Usage_Hours_Per_Month < 100
ORDER BY position LIMIT 10""")
