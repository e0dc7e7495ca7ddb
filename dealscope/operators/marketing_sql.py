"""DuckDB statements for the marketing figures, one per query, named for what it computes."""

from dealscope.operators.deals_sql import KPI_LABELS, roi_by_sql, select_of, with_pipeline, with_steps

MARKETING_KPIS_SQL = with_pipeline("""
SELECT leads, conversions, cost, won_revenue,
       CASE WHEN leads > 0 THEN CAST(cost AS DOUBLE) / leads ELSE 0 END AS cost_per_lead,
       CASE WHEN cost > 0 THEN CAST(won_revenue - cost AS DOUBLE) * 100 / CAST(cost AS DOUBLE) ELSE 0 END AS roi_pct
FROM (SELECT CAST(coalesce(sum(Leads_Generated), 0) AS BIGINT) AS leads,
             CAST(count(*) FILTER (WHERE Deal_Status = 'Closed Won') AS BIGINT) AS conversions,
             CAST(coalesce(sum(Campaign_Cost), 0) AS DECIMAL(28,2)) AS cost,
             CAST(coalesce(sum(Deal_Value_USD) FILTER (WHERE Deal_Status = 'Closed Won'), 0) AS DECIMAL(28,2)) AS won_revenue
      FROM deals)""")

MARKETING_FUNNEL_SQL = with_pipeline("""
SELECT CAST(position AS BIGINT) AS position, Stage, CAST(Count AS BIGINT) AS Count,
       CASE WHEN first_value(Count) OVER (ORDER BY position) = 0 THEN NULL
            ELSE CAST(Count AS DOUBLE) / first_value(Count) OVER (ORDER BY position) * 100 END AS Pct_Initial
FROM (SELECT 1 AS position, 'Impressions' AS Stage, coalesce(sum(Impressions), 0) AS Count FROM deals
      UNION ALL SELECT 2, 'Clicks', coalesce(sum(Clicks), 0) FROM deals
      UNION ALL SELECT 3, 'Leads', coalesce(sum(Leads_Generated), 0) FROM deals
      UNION ALL SELECT 4, 'Conversions', count(*) FILTER (WHERE Deal_Status = 'Closed Won') FROM deals)""")

CHANNEL_PERFORMANCE_SQL = with_pipeline("""
SELECT Marketing_Channel, Leads, Cost,
       CASE WHEN Leads = 0 THEN NULL ELSE round_even(CAST(Cost AS DOUBLE) / Leads, 0) END AS Cost_Per_Lead,
       CAST(row_number() OVER (ORDER BY Leads DESC, Marketing_Channel) AS BIGINT) AS position
FROM (SELECT Marketing_Channel, CAST(coalesce(sum(Leads_Generated), 0) AS BIGINT) AS Leads,
             CAST(coalesce(sum(Campaign_Cost), 0) AS DECIMAL(28,2)) AS Cost
      FROM deals WHERE Marketing_Channel IS NOT NULL GROUP BY Marketing_Channel)""")

CAMPAIGN_ROI_SQL = roi_by_sql("Campaign_Source", "ASC")

CHANNEL_ROI_SQL = roi_by_sql("Marketing_Channel", "DESC")

WEB_TRAFFIC_TREND_SQL = with_pipeline("""
SELECT CAST(date_trunc('month', Booking_Date) AS DATE) AS Month,
       CAST(coalesce(sum(Web_Visits), 0) AS BIGINT) AS Web_Visits
FROM deals WHERE Booking_Date IS NOT NULL GROUP BY 1""")

EMAIL_ENGAGEMENT_SQL = with_pipeline("""
SELECT *, CAST(row_number() OVER (ORDER BY Avg_Open_Rate DESC NULLS LAST, Campaign_Source) AS BIGINT) AS position
FROM (SELECT Campaign_Source, round_even(CAST(sum(CAST(Email_Open_Rate AS DECIMAL(38,10))) AS DOUBLE) / count(Email_Open_Rate), 2) AS Avg_Open_Rate,
             round_even(CAST(sum(CAST(Email_Click_Rate AS DECIMAL(38,10))) AS DOUBLE) / count(Email_Click_Rate), 2) AS Avg_Click_Rate,
             CAST(coalesce(sum(Leads_Generated), 0) AS BIGINT) AS Total_Leads
      FROM deals WHERE Campaign_Source IS NOT NULL GROUP BY Campaign_Source)""")

MARKETING_REPORT_SQL = with_steps(
        f"""kpi AS ({select_of(MARKETING_KPIS_SQL)}),
funnel AS ({select_of(MARKETING_FUNNEL_SQL)}),
channels AS ({select_of(CHANNEL_PERFORMANCE_SQL)}),
campaigns AS ({select_of(CAMPAIGN_ROI_SQL)}),
web AS ({select_of(WEB_TRAFFIC_TREND_SQL)}),
email AS ({select_of(EMAIL_ENGAGEMENT_SQL)})""",
        " UNION ALL ".join([f"SELECT 'kpi' AS section, '{k}' AS label, CAST({k} AS DOUBLE) AS value FROM kpi"
                            for k in KPI_LABELS] + [
            "SELECT 'funnel', Stage, CAST(Count AS DOUBLE) FROM funnel",
            "SELECT 'channel_cost_per_lead', Marketing_Channel, Cost_Per_Lead FROM channels",
            "SELECT 'campaign_roi', Campaign_Source, ROI_Pct FROM campaigns",
            "SELECT 'web_visits', strftime(Month, '%Y-%m'), CAST(Web_Visits AS DOUBLE) FROM web",
            "SELECT 'email_open_rate', Campaign_Source, Avg_Open_Rate FROM email"]))
