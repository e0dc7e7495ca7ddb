"""Every query with a SQL statement returns the same rows as DuckDB over the same tables.

Statements are the ``<QUERY>_SQL`` constants of the ``*_sql`` modules; the
query is the plan function of the same name.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from dealscope.operators import (approximate_sql, churn_sql, cleaning_sql, history_sql, marketing_sql, questions_sql,
                                 replies_sql, sales_sql, segments_sql)
from dealscope.plans import (agent, approximate, churn, ingest, marketing, sales, segments,
                             streaming)
from dealscope.streaming import deals_sql
from tests.helpers import same_rows

SQL_MODULES = (approximate_sql, churn_sql, cleaning_sql, history_sql, marketing_sql, questions_sql, replies_sql,
               sales_sql, segments_sql, deals_sql)
PLAN_MODULES = (agent, approximate, churn, ingest, marketing, sales, segments, streaming)

JOBS = {}
STATEMENTS = {}
for plan_module in PLAN_MODULES:
    for sql_module in SQL_MODULES:
        for constant in dir(sql_module):
            name = constant[:-4].lower()
            if constant.endswith("_SQL") and callable(getattr(plan_module, name, None)):
                JOBS[name] = getattr(plan_module, name)
                STATEMENTS[name] = getattr(sql_module, constant)

LANDING_TABLES = ("upload_files", "upload_sheets", "deal_rows", "chat_turns")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landing(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for table in LANDING_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql(spark, landing, name):
    folder, con = landing
    expected = con.execute(STATEMENTS[name]).fetchall()
    actual = JOBS[name](spark, folder).collect()
    assert same_rows(actual, expected)
