"""The cleaning and merging of deals restated as DuckDB SQL, shared by the query statements.

The ``*_sql`` modules beside each area's operators hold one DuckDB statement
per query, named for what it computes, over the landing tables registered as
views (upload_files, upload_sheets, deal_rows, chat_turns). The tests run them
in DuckDB and compare the rows with the Spark jobs. Cleaning and merging are
restated once here, as the ``deals`` common table expression, independently
of the Spark code.
"""

from __future__ import annotations

from dealscope.operators.cleaning import DEAL_COLUMNS
from dealscope.operators.uploads import MONEY_ALIASES
from dealscope.functions.text import MISSING_TOKENS


def quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


_TOKENS = quoted(MISSING_TOKENS)
MONEY_ALIASES_SQL = quoted(MONEY_ALIASES)


def missing_as_null_sql(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


_STRIP = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
_MONEY_TEXT = _STRIP.format(x=f"regexp_replace({missing_as_null_sql('Deal_Value_USD')}, '[$,]', '', 'g')")
MONEY_SQL = (f"CASE WHEN regexp_full_match({_MONEY_TEXT}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
          f"THEN TRY_CAST(round(TRY_CAST({_MONEY_TEXT} AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END")
_DATE_TEXT = _STRIP.format(x=missing_as_null_sql("Booking_Date"))
BOOKING_DATE_SQL = (f"CASE WHEN regexp_full_match({_DATE_TEXT}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
         f"THEN try_strptime({_DATE_TEXT}, '%Y-%m-%d') "
         f"WHEN regexp_full_match({_DATE_TEXT}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-5][0-9]') "
         f"THEN try_strptime(replace({_DATE_TEXT}, 'T', ' '), '%Y-%m-%d %H:%M:%S') "
         f"WHEN regexp_full_match({_DATE_TEXT}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
         f"THEN try_strptime({_DATE_TEXT}, '%m/%d/%Y') END")


def _clean_expr(name: str, dtype: str) -> str:
    has = f"f.has_{name}"
    if name == "Deal_Value_USD":
        value = f"coalesce({MONEY_SQL}, 0)"
    elif name == "Booking_Date":
        value = BOOKING_DATE_SQL
    elif name == "Campaign_Cost":
        value = "coalesce(CASE WHEN isnan(Campaign_Cost) THEN NULL ELSE CAST(Campaign_Cost AS DECIMAL(18,2)) END, 0)"
    elif dtype == "string":
        value = f"coalesce({missing_as_null_sql(name)}, 'Unknown')"
    elif dtype == "double":
        value = f"coalesce(CASE WHEN isnan({name}) THEN NULL ELSE {name} END, 0)"
    else:
        value = f"coalesce({name}, 0)"
    sql_type = {"string": "VARCHAR", "bigint": "BIGINT", "double": "DOUBLE", "decimal(18,2)": "DECIMAL(18,2)",
                "timestamp_ntz": "TIMESTAMP"}[dtype]
    return f"CAST(CASE WHEN {has} THEN {value} END AS {sql_type}) AS {name}"


def _missing_expr(name: str, dtype: str) -> str:
    has = f"f.has_{name}"
    if name == "Deal_Value_USD":
        missing = f"({MONEY_SQL}) IS NULL"
    elif name == "Booking_Date":
        missing = f"({BOOKING_DATE_SQL}) IS NULL"
    elif name == "Campaign_Cost" or dtype == "double":
        missing = f"({name} IS NULL OR isnan({name}))"
    elif dtype == "string":
        missing = f"({missing_as_null_sql(name)}) IS NULL"
    else:
        missing = f"{name} IS NULL"
    return f"CASE WHEN {has} AND {missing} THEN 1 ELSE 0 END"


_HAS = ",\n    ".join(f"bool_or(column_name = '{n}') AS has_{n}" for n, _ in DEAL_COLUMNS)
_CLEAN = ",\n    ".join(_clean_expr(n, t) for n, t in DEAL_COLUMNS)
_BLANKS = " + ".join(_missing_expr(n, t) for n, t in DEAL_COLUMNS)

# Shared steps: accepted files, header cells, per-file columns, landed rows,
# the first row per Deal_ID per file, cleaned rows and the merged deals.
PIPELINE_CTE = f"""
accepted AS (
  SELECT file_id, file_name, uploaded_at FROM upload_files
  WHERE strpos(file_name, '.') > 0
    AND lower(regexp_extract(file_name, '\\.([^.]*)$', 1)) IN ('csv', 'xlsx', 'xls')
),
cells AS (
  SELECT sheet_id, file_id, sheet_index, pos - 1 AS position, raw_header,
         CASE WHEN lower(regexp_replace(raw_header, '^\\s+|\\s+$', '', 'g')) IN ({MONEY_ALIASES_SQL})
              THEN 'Deal_Value_USD' ELSE raw_header END AS column_name
  FROM (SELECT sheet_id, file_id, sheet_index, unnest(header) AS raw_header,
               generate_subscripts(header, 1) AS pos FROM upload_sheets)
),
file_cols AS (
  SELECT a.file_id, a.uploaded_at,
    {_HAS}
  FROM accepted a LEFT JOIN cells c ON c.file_id = a.file_id
  GROUP BY a.file_id, a.uploaded_at
),
landed AS (
  SELECT DISTINCT ON (r.row_seq) r.*, s.file_id,
         CASE WHEN r.Deal_ID IN ({_TOKENS}) THEN NULL ELSE r.Deal_ID END AS dkey
  FROM deal_rows r JOIN upload_sheets s ON r.sheet_id = s.sheet_id
  JOIN accepted a ON a.file_id = s.file_id
),
firsts AS (
  SELECT l.file_id, l.dkey, min(l.row_seq) AS kept_row_seq
  FROM landed l JOIN file_cols f ON f.file_id = l.file_id
  WHERE f.has_Deal_ID GROUP BY l.file_id, l.dkey
),
dedup AS (
  SELECT l.file_id, l.row_seq, l.Deal_ID,
         CASE WHEN f.has_Deal_ID THEN fr.kept_row_seq ELSE l.row_seq END AS kept_row_seq
  FROM landed l JOIN file_cols f ON f.file_id = l.file_id
  LEFT JOIN firsts fr ON fr.file_id = l.file_id AND fr.dkey IS NOT DISTINCT FROM l.dkey
),
cleaned AS (
  SELECT l.file_id, l.row_seq,
    {_CLEAN},
    {_BLANKS} AS blanks,
    f.uploaded_at
  FROM landed l JOIN file_cols f ON f.file_id = l.file_id
  JOIN (SELECT row_seq AS d_row_seq, kept_row_seq FROM dedup) d ON d.d_row_seq = l.row_seq
  WHERE d.kept_row_seq = l.row_seq
),
ranked AS (
  SELECT c.*, row_number() OVER (PARTITION BY Deal_ID ORDER BY uploaded_at DESC, file_id DESC) AS rn
  FROM cleaned c WHERE Deal_ID IS NOT NULL AND Deal_ID <> 'Unknown'
),
deals AS (
  SELECT * EXCLUDE (rn, blanks, uploaded_at) FROM ranked WHERE rn = 1
  UNION ALL
  SELECT * EXCLUDE (blanks, uploaded_at) FROM cleaned WHERE Deal_ID IS NULL OR Deal_ID = 'Unknown'
)
"""


def with_pipeline(select: str) -> str:
    """A statement over the shared pipeline steps."""
    return f"WITH {PIPELINE_CTE.strip()}\n{select}"


def revenue_by_sql(dimension: str, order: str) -> str:
    return with_pipeline(f"""
SELECT {dimension}, CAST(coalesce(sum(Deal_Value_USD), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS deals,
       CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS position
FROM deals WHERE {dimension} IS NOT NULL GROUP BY {dimension}""")


def roi_by_sql(dimension: str, direction: str) -> str:
    return with_pipeline(f"""
SELECT *, CAST(row_number() OVER (ORDER BY ROI_Pct {direction} NULLS LAST, {dimension}) AS BIGINT) AS position
FROM (SELECT {dimension}, Revenue, Cost,
             CASE WHEN Cost = 0 THEN NULL
                  ELSE round_even(CAST((Revenue - Cost) * 100 AS DOUBLE) / CAST(Cost AS DOUBLE), 1) END AS ROI_Pct
      FROM (SELECT {dimension},
                   CAST(coalesce(sum(CASE WHEN Deal_Status = 'Closed Won' THEN Deal_Value_USD END), 0) AS DECIMAL(28,2)) AS Revenue,
                   CAST(coalesce(sum(Campaign_Cost), 0) AS DECIMAL(28,2)) AS Cost
            FROM deals WHERE {dimension} IS NOT NULL GROUP BY {dimension}))""")


FLAGGED_WON_FROM_SQL = "FROM deals WHERE Deal_Stage = 'Closed Won' AND Churn_Risk = 'High'"
CUSTOMER_FEATURES_SELECT_SQL = """
SELECT Customer_Name, CAST(sum(Deal_Value_USD) AS DECIMAL(28,2)) AS Total_Revenue,
       CAST(count(Deal_ID) AS BIGINT) AS Deal_Count,
       CAST(coalesce(sum(Seats), 0) AS BIGINT) AS Total_Seats,
       CAST(sum(CAST(Usage_Hours_Per_Month AS DECIMAL(38,10))) AS DOUBLE) / count(Usage_Hours_Per_Month)
         AS Avg_Usage_Hours
FROM deals WHERE Customer_Name IS NOT NULL GROUP BY Customer_Name"""
RULE_CLUSTER_SQL = ("CAST(2 * CAST(Total_Revenue >= 500000 AS INT) + CAST(coalesce(Avg_Usage_Hours, 0) >= 150 AS INT) AS INT)")

def with_steps(extra: str, select: str) -> str:
    """A statement over the shared pipeline steps plus further named steps."""
    return f"WITH {PIPELINE_CTE.strip()},\n{extra.strip()}\n{select}"


_USAGE_RANK = ("(rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0)")
# Customers with the rule cluster, the four-row profile, and the names given
# to the clusters in turn (small, champion, at risk, growth).
SEGMENT_STEPS_SQL = f"""
customers AS ({CUSTOMER_FEATURES_SELECT_SQL}),
clustered AS (SELECT *, {RULE_CLUSTER_SQL} AS _cluster FROM customers),
profile AS (
  SELECT _cluster, round_even(CAST(sum(CAST(CAST(coalesce(Total_Revenue, 0) AS DOUBLE) AS DECIMAL(38,10))) AS DOUBLE) / count(CAST(coalesce(Total_Revenue, 0) AS DOUBLE)), 1) AS Total_Revenue,
         round_even(CAST(sum(CAST(coalesce(Avg_Usage_Hours, 0) AS DECIMAL(38,10))) AS DOUBLE) / count(coalesce(Avg_Usage_Hours, 0)), 1) AS Avg_Usage_Hours
  FROM clustered GROUP BY _cluster),
small AS (SELECT _cluster FROM profile ORDER BY Total_Revenue, _cluster LIMIT 1),
rest AS (SELECT * FROM profile WHERE _cluster NOT IN (SELECT _cluster FROM small)),
scored AS (SELECT *, {_USAGE_RANK.format(c='Total_Revenue')} + {_USAGE_RANK.format(c='Avg_Usage_Hours')} AS score
           FROM rest),
champ AS (SELECT _cluster FROM scored ORDER BY score DESC, _cluster LIMIT 1),
last_two AS (SELECT * FROM rest WHERE _cluster NOT IN (SELECT _cluster FROM champ)),
risk AS (SELECT _cluster FROM last_two ORDER BY Avg_Usage_Hours, _cluster LIMIT 1),
names AS (
  SELECT _cluster, CASE WHEN _cluster IN (SELECT _cluster FROM small) THEN 'Small Accounts'
                        WHEN _cluster IN (SELECT _cluster FROM champ) THEN 'Champions'
                        WHEN _cluster IN (SELECT _cluster FROM risk) THEN 'At Risk'
                        ELSE 'Growth Accounts' END AS Segment
  FROM profile),
segmented AS (SELECT c.*, n.Segment FROM clustered c JOIN names n ON n._cluster = c._cluster)
"""

FILTER_OPTIONS_SELECT_SQL = """
SELECT dimension, value,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY num NULLS LAST, value) AS BIGINT) AS position
FROM (SELECT DISTINCT 'Fiscal_Year' AS dimension, CAST(Fiscal_Year AS VARCHAR) AS value, Fiscal_Year AS num
      FROM deals WHERE Fiscal_Year IS NOT NULL
      UNION SELECT DISTINCT 'Region', Region, NULL FROM deals WHERE Region IS NOT NULL
      UNION SELECT DISTINCT 'Product', Product, NULL FROM deals WHERE Product IS NOT NULL
      UNION SELECT DISTINCT 'License_Type', License_Type, NULL FROM deals WHERE License_Type IS NOT NULL
      UNION SELECT DISTINCT 'Campaign_Source', Campaign_Source, NULL FROM deals WHERE Campaign_Source IS NOT NULL
      UNION SELECT DISTINCT 'Marketing_Channel', Marketing_Channel, NULL FROM deals WHERE Marketing_Channel IS NOT NULL)"""


def breakdown_sql(name: str, dimension: str, order: str) -> str:
    return f"""
SELECT '{name}' AS breakdown, {dimension} AS label, CAST(coalesce(sum(Deal_Value_USD), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS deals, CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS position
FROM filtered WHERE {dimension} IS NOT NULL GROUP BY {dimension}"""


def select_of(statement: str) -> str:
    """The SELECT of a pipeline statement, without the shared steps."""
    prefix = f"WITH {PIPELINE_CTE.strip()}\n"
    return statement[len(prefix):]


KPI_LABELS = ("leads", "conversions", "cost", "won_revenue", "cost_per_lead", "roi_pct")
