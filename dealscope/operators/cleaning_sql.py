"""DuckDB statements for upload validation, header standardization, cleaning, dedup and the merged deals, one per query, named for what it computes."""

from dealscope.operators.cleaning import DEAL_COLUMNS
from dealscope.operators.deals_sql import MONEY_ALIASES_SQL, BOOKING_DATE_SQL, MONEY_SQL, missing_as_null_sql, with_pipeline

VALIDATE_UPLOAD_FILES_SQL = """
SELECT file_id, file_name, reader, reader IS NOT NULL AS accepted,
       CASE WHEN reader IS NULL THEN 'Unsupported file type: ' || file_name END AS error
FROM (SELECT file_id, file_name,
             CASE lower(CASE WHEN strpos(file_name, '.') > 0 THEN regexp_extract(file_name, '\\.([^.]*)$', 1) END)
                  WHEN 'csv' THEN 'csv' WHEN 'xlsx' THEN 'workbook' WHEN 'xls' THEN 'workbook' END AS reader
      FROM upload_files)"""

STANDARDIZE_HEADERS_SQL = f"""
SELECT sheet_id, CAST(pos - 1 AS BIGINT) AS position, raw_header,
       CASE WHEN lower(regexp_replace(raw_header, '^\\s+|\\s+$', '', 'g')) IN ({MONEY_ALIASES_SQL})
            THEN 'Deal_Value_USD' ELSE raw_header END AS column_name
FROM (SELECT sheet_id, unnest(header) AS raw_header, generate_subscripts(header, 1) AS pos FROM upload_sheets)"""

PARSE_MONEY_SQL = f"""
SELECT row_seq, Deal_Value_USD AS raw, {MONEY_SQL} AS value
FROM (SELECT DISTINCT ON (row_seq) row_seq, Deal_Value_USD FROM deal_rows)"""

PARSE_BOOKING_DATE_SQL = f"""
SELECT row_seq, Booking_Date AS raw, {BOOKING_DATE_SQL} AS booking_ts
FROM (SELECT DISTINCT ON (row_seq) row_seq, Booking_Date FROM deal_rows)"""

CLEAN_UPLOADS_SQL = with_pipeline("SELECT * EXCLUDE (blanks, uploaded_at) FROM cleaned")

MERGE_DEALS_SQL = with_pipeline("SELECT * FROM deals")

DEDUP_DEALS_SQL = with_pipeline("""
SELECT file_id, row_seq, Deal_ID, kept_row_seq = row_seq AS kept, kept_row_seq FROM dedup""")

CLEANING_SUMMARY_SQL = with_pipeline("""
SELECT a.file_id,
       CAST((SELECT count(*) FROM upload_sheets s WHERE s.file_id = a.file_id) AS BIGINT) AS sheet_count,
       coalesce((SELECT list(sheet_name ORDER BY sheet_index) FROM upload_sheets s WHERE s.file_id = a.file_id),
                []::VARCHAR[]) AS sheet_names,
       CAST((SELECT count(*) FROM landed l WHERE l.file_id = a.file_id) AS BIGINT) AS total_rows_before,
       CAST((SELECT count(*) FROM cleaned c WHERE c.file_id = a.file_id) AS BIGINT) AS total_rows_after,
       CAST((SELECT count(*) FROM landed l WHERE l.file_id = a.file_id)
            - (SELECT count(*) FROM cleaned c WHERE c.file_id = a.file_id) AS BIGINT) AS duplicates_removed,
       CAST(coalesce((SELECT sum(blanks) FROM cleaned c WHERE c.file_id = a.file_id), 0) AS BIGINT) AS blanks_fixed,
       CAST(len(coalesce(n.names, []::VARCHAR[])) AS BIGINT) AS columns_detected,
       coalesce(n.names, []::VARCHAR[]) AS column_names
FROM accepted a
LEFT JOIN (SELECT file_id, list(column_name ORDER BY si, p) AS names
           FROM (SELECT file_id, column_name, min(sheet_index) AS si,
                        arg_min(position, (sheet_index, position)) AS p
                 FROM cells GROUP BY file_id, column_name) GROUP BY file_id) n ON n.file_id = a.file_id""")

PARSE_FAILURES_SQL = with_pipeline(f"""
SELECT l.file_id, l.row_seq, 'Deal_Value_USD' AS "column", l.Deal_Value_USD AS raw
FROM landed l JOIN dedup d ON d.row_seq = l.row_seq AND d.kept_row_seq = l.row_seq
WHERE {missing_as_null_sql('l.Deal_Value_USD')} IS NOT NULL AND ({MONEY_SQL.replace('Deal_Value_USD', 'l.Deal_Value_USD')}) IS NULL
UNION ALL
SELECT l.file_id, l.row_seq, 'Booking_Date', l.Booking_Date
FROM landed l JOIN dedup d ON d.row_seq = l.row_seq AND d.kept_row_seq = l.row_seq
WHERE {missing_as_null_sql('l.Booking_Date')} IS NOT NULL AND ({BOOKING_DATE_SQL.replace('Booking_Date', 'l.Booking_Date')}) IS NULL""")

PREVIEW_ROWS_SQL = with_pipeline("""
SELECT CAST(row_number() OVER (ORDER BY row_seq) AS BIGINT) AS position, *
FROM (SELECT * FROM deals ORDER BY row_seq LIMIT 20)""")

DROPPED_DUPLICATES_SQL = with_pipeline(f"""
SELECT d.file_id, d.row_seq, d.Deal_ID, d.kept_row_seq,
       ({' AND '.join(f'l.{c} IS NOT DISTINCT FROM k.{c}' for c, _ in DEAL_COLUMNS)}) AS same_values
FROM dedup d JOIN landed l ON l.row_seq = d.row_seq JOIN landed k ON k.row_seq = d.kept_row_seq
WHERE d.kept_row_seq <> d.row_seq""")

REJECTED_UPLOAD_ROWS_SQL = f"""
SELECT DISTINCT r.row_seq, f.file_id, f.file_name, 'Unsupported file type: ' || f.file_name AS error,
       r.sheet_id, r.row_num, {', '.join(f'r.{c}' for c, _ in DEAL_COLUMNS)}
FROM deal_rows r JOIN upload_sheets s ON s.sheet_id = r.sheet_id JOIN upload_files f ON f.file_id = s.file_id
WHERE lower(regexp_extract(f.file_name, '[.]([^.]*)$', 1)) NOT IN ('csv', 'xlsx', 'xls')"""
