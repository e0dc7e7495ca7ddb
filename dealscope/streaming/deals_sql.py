"""DuckDB statements for what the ingest stream ends with, named for what it computes.

After all landed rows are consumed, the stream's tables equal the batch
results over the merged deals.
"""

from dealscope.operators.cleaning_sql import MERGE_DEALS_SQL
from dealscope.operators.deals_sql import with_pipeline
from dealscope.operators.marketing_sql import MARKETING_FUNNEL_SQL
from dealscope.operators.segments_sql import CUSTOMER_FEATURES_SQL

STREAM_INGEST_DEALS_SQL = MERGE_DEALS_SQL
STREAM_REVENUE_BY_MONTH_SQL = with_pipeline("""
SELECT CAST(date_trunc('month', Booking_Date) AS DATE) AS month,
       CAST(sum(Deal_Value_USD) AS DECIMAL(28,2)) AS revenue, CAST(count(*) AS BIGINT) AS deals
FROM deals WHERE Booking_Date IS NOT NULL GROUP BY 1""")
STREAM_CUSTOMER_FEATURES_SQL = CUSTOMER_FEATURES_SQL
STREAM_MARKETING_FUNNEL_SQL = MARKETING_FUNNEL_SQL
