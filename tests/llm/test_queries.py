"""Check the built-in corpus queries against reference SQL or other independent expected results."""

import hashlib
import struct

import duckdb
import pytest
from tokenizers import Tokenizer

from dimlake.llm import queries
from tests.llm.test_secrets import REFERENCE_RULES, find_known_secrets
from tests.support.results import (
    assert_rows,
    get_executed_plan,
    in_order,
    collect_sorted_rows,
    get_reference_sql,
)

WITH_SQL = [
    queries.archived_pages,
    queries.license_labels,
    queries.repeated_passages,
    queries.near_duplicate_groups,
    queries.quality_verdicts,
]
QUERIES_JOINING_FINDINGS = [
    queries.license_labels,
    queries.boilerplate_lines,
    queries.benchmark_contamination,
]


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def data(datasets, tmp_path_factory):
    """Write the generated tables with some null texts and duplicate pages; register DuckDB views."""
    data_dir = tmp_path_factory.mktemp("corpus")
    connection = duckdb.connect()
    replace_clauses = {
        "documents": "REPLACE (if(doc_id % 50 = 7, NULL, text) AS text)",
        "pages": "REPLACE ([html, html, html, NULL, 'é'][page_id % 5 + 1] AS html)",
        "labels": "",
        "benchmark": "",
    }
    for name, clause in replace_clauses.items():
        table = connection.sql(
            f"SELECT * {clause} FROM '{datasets['medium']}/{name}.parquet'"
        )
        table.write_parquet(f"{data_dir}/{name}.parquet")
        table.create_view(name)
    return str(data_dir), connection


@pytest.fixture(scope="module")
def texts(data):
    return data[1].sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()


@pytest.mark.parametrize("query", WITH_SQL, ids=lambda query: query.__name__)
def test_leading_columns_match_reference_sql(spark, data, query):
    data_dir, connection = data
    expected = connection.sql(get_reference_sql(query))
    result = query(spark, data_dir).toArrow().select(range(len(expected.columns)))
    result = connection.from_arrow(result)
    assert (result.columns, result.types) == (expected.columns, expected.types)
    assert in_order(result.fetchall()) == in_order(expected.fetchall())


@pytest.mark.parametrize(
    "query", QUERIES_JOINING_FINDINGS, ids=lambda query: query.__name__
)
def test_results_are_unchanged_with_broadcast_joins_disabled(
    spark, data, settings, query
):
    expected = collect_sorted_rows(query(spark, data[0]))
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffle_join_df = query(spark, data[0])
    assert_rows(shuffle_join_df, expected)
    assert "Broadcast" not in get_executed_plan(shuffle_join_df)


def test_token_digests_match_reference_tokenizer(spark, data, texts, tokenizer_dir):
    reference = Tokenizer.from_file(f"{tokenizer_dir}/{queries.TOKENIZER}")
    expected = []
    for doc_id, text in texts:
        ids = reference.encode(text, add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False).encode()
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append((doc_id, len(ids), sha256(packed), sha256(decoded)))
    assert_rows(queries.token_digests(spark, data[0]), expected)


def test_secret_digests_match_python_reference(spark, data, texts):
    rows_by_id = {
        row.doc_id: row for row in queries.secret_spans(spark, data[0]).collect()
    }
    assert len(rows_by_id) == len(texts)
    for doc_id, text in texts:
        spans = [
            ":".join(map(str, secret)) for secret in find_known_secrets(text, group=0)
        ]
        counts = [
            sum(span.startswith(kind) for span in spans) for kind, *_ in REFERENCE_RULES
        ]
        assert rows_by_id[doc_id][1:5] == (*counts, sha256(",".join(spans).encode()))
        assert set(spans) <= set(rows_by_id[doc_id].spans.split(","))


def test_assignment_span_starts_at_key_name(spark, documents, folder):
    # These credentials are fake test data.
    expected = {
        '😀 Password = "hunter2hunter2"': "assign:2:28",
        f"token={'0a' * 16}": "assign:0:38,hex:6:38",
        "AKIA00000000TOKEN=AKIA000000000000": "access:0:17,assign:12:34,access:18:34",
        "password = 1234567": "",
    }
    documents(expected).write.parquet(f"{folder}/documents.parquet")
    rows = sorted(queries.secret_spans(spark, folder).collect())
    for row, spans in zip(rows, expected.values(), strict=True):
        assert row.base_sha256 == sha256(spans.encode())
        assert (
            ",".join(s for s in row.spans.split(",") if not s.startswith("random"))
            == spans
        )


def test_boilerplate_removal_retains_most_of_corpus(spark, data, texts):
    rows = queries.boilerplate_lines(spark, data[0]).collect()
    assert all(
        row.n_lines - row.n_dropped == row.text.count("\n") + 1
        for row in rows
        if row.text
    )
    retained_fraction = sum(len(row.text or "") for row in rows) / sum(
        len(text) for _, text in texts
    )
    assert len(rows) == len(texts) and 0.95 < retained_fraction < 1


def test_contamination_matches_reference_substring_join(spark, data):
    data_dir, connection = data
    reference_sql = """
        SELECT doc_id, count(item_id) > 0, count(item_id)
        FROM documents d LEFT JOIN benchmark b ON contains(upper(d.text), upper(b.text))
        GROUP BY doc_id"""
    result = queries.benchmark_contamination(spark, data_dir)
    assert_rows(
        result.drop("min_distance", "matches"), connection.sql(reference_sql).fetchall()
    )
