"""DuckDB statements for the sales dashboard figures, one per query, named for what it computes."""

from dealscope.operators.deals_sql import FILTER_OPTIONS_SELECT_SQL, breakdown_sql, revenue_by_sql, with_pipeline, with_steps

FILTER_DEALS_SQL = with_pipeline("""
SELECT * FROM deals WHERE Fiscal_Year IN (2023, 2024) AND Region IN ('EMEA', 'APAC')""")

SALES_KPIS_SQL = with_pipeline("""
SELECT CAST(coalesce(sum(Deal_Value_USD), 0) AS DECIMAL(28,2)) AS total_revenue,
       CAST(count(*) AS BIGINT) AS deals, CAST(coalesce(sum(Seats), 0) AS BIGINT) AS total_seats,
       CAST(count(*) FILTER (WHERE Churn_Risk = 'High') AS BIGINT) AS high_risk_deals FROM deals""")

REVENUE_BY_PRODUCT_SQL = revenue_by_sql("Product", "revenue DESC, Product")

REVENUE_BY_QUARTER_SQL = revenue_by_sql("Quarter", "Quarter")

REVENUE_BY_REGION_SQL = revenue_by_sql("Region", "revenue DESC, Region")

REVENUE_BY_INDUSTRY_SQL = revenue_by_sql("Industry", "revenue DESC, Industry")

LICENSE_DISTRIBUTION_SQL = with_pipeline("""
SELECT License_Type, deals, CAST(deals AS DOUBLE) / sum(deals) OVER () AS share,
       CAST(row_number() OVER (ORDER BY deals DESC, License_Type) AS BIGINT) AS position
FROM (SELECT License_Type, CAST(count(*) AS BIGINT) AS deals FROM deals
      WHERE License_Type IS NOT NULL GROUP BY License_Type)""")

REVENUE_BY_CUSTOMER_SEGMENT_SQL = with_pipeline("""
SELECT Customer_Segment, CAST(coalesce(sum(Deal_Value_USD), 0) AS DECIMAL(28,2)) AS Total_Revenue,
       CAST(count(Deal_Value_USD) AS BIGINT) AS Customer_Count,
       CAST(row_number() OVER (ORDER BY coalesce(sum(Deal_Value_USD), 0) DESC, Customer_Segment) AS BIGINT) AS position
FROM deals WHERE Customer_Segment IS NOT NULL GROUP BY Customer_Segment""")

FILTER_OPTIONS_SQL = with_pipeline(FILTER_OPTIONS_SELECT_SQL)

SALES_DASHBOARD_SQL = with_steps(
        "filtered AS (SELECT * FROM deals WHERE Fiscal_Year IN (2023, 2024) AND Region IN ('EMEA', 'APAC'))",
        " UNION ALL ".join([
            breakdown_sql("product", "Product", "coalesce(sum(Deal_Value_USD), 0) DESC, Product"),
            breakdown_sql("quarter", "Quarter", "Quarter"),
            breakdown_sql("region", "Region", "coalesce(sum(Deal_Value_USD), 0) DESC, Region"),
            breakdown_sql("industry", "Industry", "coalesce(sum(Deal_Value_USD), 0) DESC, Industry"),
            breakdown_sql("license", "License_Type", "count(*) DESC, License_Type")]))

SALES_DASHBOARD_KPIS_SQL = with_pipeline("""
SELECT CAST(coalesce(sum(Deal_Value_USD), 0) AS DECIMAL(28,2)) AS total_revenue,
       CAST(count(*) AS BIGINT) AS deals, CAST(coalesce(sum(Seats), 0) AS BIGINT) AS total_seats,
       CAST(count(*) FILTER (WHERE Churn_Risk = 'High') AS BIGINT) AS high_risk_deals
FROM deals WHERE Fiscal_Year IN (2023, 2024) AND Region IN ('EMEA', 'APAC')""")

CROSS_SELL_OFFERS_SQL = with_pipeline("""
, owned AS (SELECT DISTINCT Customer_Name AS c, Product AS p FROM deals WHERE Deal_Stage = 'Closed Won' AND Customer_Name <> 'Unknown' AND Product <> 'Unknown'),
shares AS (SELECT a.p, b.p AS q, count(*) / (SELECT count(*) FROM owned o WHERE o.p = a.p) AS share FROM owned a JOIN owned b ON a.c = b.c AND a.p <> b.p GROUP BY a.p, b.p),
offers AS (
  SELECT o.c, s.q, max(s.share) AS share, arg_min(o.p, (-s.share, o.p)) AS because_of
  FROM owned o JOIN shares s ON o.p = s.p WHERE NOT EXISTS (SELECT 1 FROM owned h WHERE h.c = o.c AND h.p = s.q) GROUP BY o.c, s.q
)
SELECT c, q, row_number() OVER (PARTITION BY c ORDER BY share DESC, q), because_of, share FROM offers""").replace(")\n\n, owned", "),\nowned")
