"""Test queries against their SQL definitions and on empty tables, and check their physical plans."""

import re

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tunetally.definitions import build_sql_definition
from tunetally.llm import queries

QUERIES_WITH_SQL = [
    "benchmark_contamination",
    "url_verdicts",
    "near_duplicates",
    "repeated_passages",
]
QUERIES_WITHOUT_SQL = [
    "bpe_round_trip",
    "page_texts",
    "personal_data_spans",
    "quality_scores",
    "toxicity_scores",
]
JVM_ONLY_QUERIES = ["benchmark_contamination", "url_verdicts", "personal_data_spans"]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, small_dir, name):
    result_df = getattr(queries, name)(spark, small_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{small_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(build_sql_definition(name))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


@pytest.mark.parametrize("name", ["bpe_round_trip", "page_texts", "toxicity_scores"])
def test_query_tolerates_invalid_utf8(spark, tmp_path, name):
    # The text deliberately contains an invalid UTF-8 byte.
    columns = (
        "1L doc_id, 1L page_id, 1 toxic, '' url, string(x'61ff62') text, text html"
    )
    for table in ("documents", "pages", "labels"):
        spark.sql(f"SELECT {columns}").write.parquet(f"{tmp_path}/{table}.parquet")
    assert len(getattr(queries, name)(spark, str(tmp_path)).collect()) == 1


@pytest.mark.parametrize("name", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_query_returns_no_rows_for_empty_tables(spark, small_dir, tmp_path, name):
    for table in ("documents", "pages", "benchmark", "labels"):
        schema = pq.read_schema(f"{small_dir}/{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    result_df = getattr(queries, name)(spark, str(tmp_path))
    plan = result_df._jdf.queryExecution().sparkPlan().toString()
    assert not re.search("Cartesian|NestedLoop", plan)
    assert name not in JVM_ONLY_QUERIES or not re.search("Python|Arrow|Pandas", plan)
    assert result_df.collect() == []
