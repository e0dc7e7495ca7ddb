"""DuckDB statements for keyword flags and chat reply splits, one per query, named for what it computes."""

ROUTE_SEGMENT_QUESTIONS_SQL = """
SELECT turn_id, contains(lower(text), 'segment') AS is_segment FROM chat_turns WHERE kind = 'question'"""

EVALUATOR_VERDICTS_SQL = """
SELECT turn_id, session_id, coalesce(contains(lower(text), 'sufficient'), true) AS sufficient
FROM chat_turns WHERE kind = 'verdict'"""

SPLIT_CHAT_REPLIES_SQL = """
SELECT turn_id,
       regexp_replace(regexp_replace(CASE WHEN strpos(text, '<<<CODE>>>') > 0
                                          THEN substr(text, 1, strpos(text, '<<<CODE>>>') - 1) ELSE text END,
                                     '<explanation>|</explanation>', '', 'g'), '^\\s+|\\s+$', '', 'g') AS explanation,
       regexp_replace(CASE WHEN strpos(text, '<<<CODE>>>') > 0 THEN substr(text, strpos(text, '<<<CODE>>>') + 10)
                           WHEN text IS NOT NULL THEN '' END, '^\\s+|\\s+$', '', 'g') AS code
FROM chat_turns WHERE kind = 'chat'"""
