import json
from pathlib import Path

import pytest

from dimlake.cli import main
from dimlake.sources.tables import table_path
from dimlake.workspace import make_unique_name


@pytest.fixture
def run(spark, folder):
    """Provide a function that runs a CLI command and returns its output records."""

    def run_command(*args):
        output_dir = Path(folder, make_unique_name("output"))
        assert main([*args, "--output", str(output_dir), "--format", "json"]) == 0
        lines = [
            line
            for file in sorted(output_dir.glob("part-*"))
            for line in file.read_text().splitlines()
        ]
        return [json.loads(line) for line in lines]

    return run_command


def test_query_prints_results(spark, datasets, capsys):
    assert main(["query", "segment_migration", "--data", datasets["odd"]]) == 0
    assert "all_changes" in capsys.readouterr().out


def test_reconcile_accepts_custom_year_and_segment(run, datasets):
    (row,) = run(
        "reconcile",
        "--data",
        datasets["odd"],
        "--year",
        "1996",
        "--segment",
        "automobile",
    )
    assert (row["region"], row["n1_oltp"], row["verdict"]) == (
        "AMERICA",
        95,
        "all_equal",
    )


def test_stored_and_derived_star_schemas_return_same_results(run, datasets, folder):
    data_args = ("--data", datasets["odd"])
    star_paths = [f"{folder}/today", f"{folder}/history"]
    run(
        "load-star",
        *data_args,
        "--folder",
        star_paths[0],
        "--namespace",
        make_unique_name("star"),
    )
    run(
        "load-star",
        *data_args,
        "--folder",
        star_paths[1],
        "--namespace",
        make_unique_name("star"),
        "--history",
    )
    assert (
        run("reconcile", *data_args, "--stars", *star_paths)
        == run("reconcile", *data_args)
        != []
    )
    stored_audits = {
        row.pop("model"): row
        for row in run("check-grain", *data_args, "--stars", *star_paths)
    }
    derived_audits = {
        row.pop("model"): row for row in run("query", "fact_grain_check", *data_args)
    }
    assert [stored_audits[path] for path in star_paths] == [
        derived_audits["type1"],
        derived_audits["type2"],
    ]
    for view in ("executive_dashboard", "dim_customer_status", "fact_customer_monthly"):
        statement = f"SELECT * FROM {view} ORDER BY ALL"
        stored_rows = run(
            "sql", "--data", datasets["empty"], "--star", star_paths[0], statement
        )
        assert stored_rows == run("sql", *data_args, statement) != []


def test_load_mirror_ingests_staged_text_files(run, datasets, folder):
    run("stage-raw", "--data", datasets["odd"], "--folder", folder)
    totals = run(
        "load-mirror", "--landing", f"{folder}/raw", "--folder", f"{folder}/mirror"
    )
    assert {row["dataset"]: row["rows_loaded"] for row in totals}["lineitem"] == 5


def test_versioned_table_lifecycle(run, datasets, folder):
    table_args = ("--table", f"{folder}/sales")
    run("load-sales", *table_args, "--data", datasets["odd"])
    run(
        "merge-nights",
        *table_args,
        "--changes",
        table_path(datasets["odd"], "web_sales_changes"),
    )
    run("compact", *table_args, "--partitions", "2000")
    assert run("expire", *table_args, "--keep-last", "2")
    assert [
        (row["operation"], row["is_readable"]) for row in run("history", *table_args)
    ] == [
        ("append", False),
        ("overwrite", False),
        ("overwrite", False),
        ("overwrite", True),
        ("replace", True),
    ]


def test_diff_shows_merge_and_restore_reverts_it(run, datasets, folder):
    table_args = ("--table", f"{folder}/sales")
    (load_result,) = run("load-sales", *table_args, "--data", datasets["odd"])
    run(
        "stream-sale-changes",
        *table_args,
        "--data",
        datasets["odd"],
        "--folder",
        f"{folder}/inbox",
    )
    key_args = ("--key", "ws_order_number", "ws_item_sk")
    assert run("diff", *table_args, *key_args, "--since", "1")

    run("restore", *table_args, "--version", "1")
    run("repartition", *table_args, "--column", "ws_sales_time", "--unit", "month")
    assert run("diff", *table_args, *key_args, "--since", "1") == []
    assert len(run("read", *table_args, "--version", "1")) == load_result["total_rows"]
    assert (
        sum(file["row_count"] for file in run("files", *table_args))
        == load_result["total_rows"]
    )


def test_sql_can_query_models_and_versioned_tables(run, datasets, folder):
    data_args = ("--data", datasets["odd"])
    run(
        "stream-segment-changes",
        *data_args,
        "--table",
        f"{folder}/dim",
        "--folder",
        f"{folder}/inbox",
    )
    count_sql = "SELECT count(*) n FROM streamed UNION ALL SELECT count(*) FROM dim_customer_history"
    stream_result, batch_result = run(
        "sql", count_sql, *data_args, "--versioned", "streamed", f"{folder}/dim"
    )
    assert stream_result == batch_result != {"n": 0}


def test_stored_star_supports_recluster_analyze_and_rollback(run, datasets, folder):
    star_args = ("--folder", folder, "--namespace", make_unique_name("star"))
    counts = run("load-star", *star_args, "--data", datasets["odd"])
    run(
        "recluster",
        "fact_sales",
        *star_args,
        "--distribute-by",
        "date_sk",
        "--sort-by",
        "date_sk",
    )
    statistics = run("analyze", "fact_sales", *star_args)
    run("roll-back", "fact_sales", *star_args)
    assert {
        "table_name": "fact_sales",
        "row_count": statistics[0]["row_count"],
    } in counts


def test_update_star_refreshes_all_aggregates(run, datasets, folder):
    for cutoff in ("1998-01-01", "2010-01-01"):
        status = run(
            "update-star",
            "--data",
            datasets["odd"],
            "--folder",
            folder,
            "--cutoff",
            cutoff,
        )
    assert [(row["reflected_version"], row["is_stale"]) for row in status] == [
        (2, False)
    ] * 2


def test_stream_files_ingests_landing_files(run, datasets, folder):
    run("stage-raw", "--data", datasets["odd"], "--folder", folder)
    counts = run(
        "stream-files",
        "lineitem",
        "--landing",
        f"{folder}/raw",
        "--folder",
        f"{folder}/t",
    )
    assert {row["table_name"]: row["row_count"] for row in counts} == {
        "rows": 5,
        "quarantine": 1,
    }


def test_expected_error_prints_message_and_returns_nonzero_exit_code(
    spark, folder, capsys
):
    assert main(["history", "--table", folder]) == 1
    assert "no versioned table" in capsys.readouterr().err
