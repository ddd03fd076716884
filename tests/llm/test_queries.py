"""Corpus queries over whole tables, compared with SQL or plain restatements of their rules."""

from __future__ import annotations

import duckdb
import pytest

from stockrecon.llm import queries


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_logged_conversations_match_sql(spark, data_root, folder):
    tables_dir = data_root / folder
    if not tables_dir.exists():
        tables_dir = data_root.parent / folder
    con = duckdb.connect()
    con.execute(f"CREATE VIEW conversation_log AS SELECT * FROM '{tables_dir}/conversation_log.parquet'")
    expected = con.sql(queries.LOGGED_CONVERSATION_TEXTS_SQL)
    found = queries.logged_conversation_texts(spark, str(tables_dir))
    assert found.columns == expected.columns
    rows = sorted(map(tuple, found.collect()))
    assert rows and rows == sorted(expected.fetchall())
