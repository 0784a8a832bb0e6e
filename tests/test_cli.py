"""End-to-end CLI tests, from argument parsing to output files."""

import json

import pytest

from claimloom import cli
from tests.odd_tables import write_tables
from tests.rows import (
    make_page,
    make_raw_record,
    make_revision,
    run,
    make_staged_record,
)

SLICE_ARGS = ["--slice", "gnrc_name=Drugx"]


@pytest.fixture
def data(tmp_path):
    tables = {
        "source_records": [make_raw_record(), make_raw_record(npi="bad")],
        "staged_records": [make_staged_record(year=2020)],
        "record_revisions": [make_revision(1, hour=0)],
        "extract_runs": [run(1, field="Gnrc_Name"), run(2, year=2022)],
        "candidate_slices": [
            {"slice_id": 7, "filter_field": "gnrc_name", "filter_value": "Drugx"}
        ],
    }
    return ["--data", str(write_tables(tmp_path / "data", tables))]


@pytest.fixture
def api(monkeypatch):
    # Mock a dataset release with mixed-case field names.
    records = [
        {
            "Gnrc_Name": "Drugx",
            "Prscrbr_State_Abrvtn": "MD",
            "Prscrbr_Type": "Eye",
            "Tot_Drug_Cst": "9",
        }
    ] * 3
    records = [
        record | {"Tot_Clms": claims}
        for record, claims in zip(records, ["12", "12.0", ""])
    ]
    monkeypatch.setattr(
        cli,
        "HttpEndpoint",
        lambda url: lambda request: json.dumps(
            records[request.offset :][: request.size]
        ),
    )
    return ["--url", "https://api.invalid", "--year", "2021", "--concurrency", "2"]


@pytest.mark.parametrize(
    ("command", "written", "rows"),
    [
        (
            ["end-to-end", "--table", "from_cli", *SLICE_ARGS],
            "published/drugx/v00000001",
            2,
        ),
        (["fan-out"], "slices/slice_id=7", 2),
        (["load-years"], "table", 3),
        (["screen"], "screened/verdict=held", 1),
        (["merge"], "merged/*/part=*", 2),
        (["repair", "--drug", "DRUGX"], "repaired", 1),
        (["refresh"], "charts", 3),
        (["stream", "revision-monitor"], "revision-monitor/weekly/changes", 7),
    ],
)
def test_jobs_write_to_output_directory(spark, data, tmp_path, command, written, rows):
    assert cli.main([*command, *data, "--output", str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out" / written)).count() == rows


def test_individual_commands_load_api_data_into_warehouse(spark, data, api, tmp_path):
    output_args = ["--output", str(tmp_path / "out")]
    field_args = [
        "--fields",
        "Gnrc_Name",
        "Prscrbr_State_Abrvtn",
        "Prscrbr_Type",
        "Tot_Clms",
        "Tot_Drug_Cst",
    ]
    clean_path = str(tmp_path / "out" / "clean" / "drugx_clean.parquet")
    load_args = [
        "load",
        "--clean",
        clean_path,
        *output_args,
        "--table",
        "stepwise",
        "--expected-rows",
        "2",
    ]

    assert cli.main(load_args) == 1
    assert cli.main(["resume", *data, *output_args]) == 0
    assert (
        cli.main(["fetch", *data, *api, "--runs", str(tmp_path / "out" / "unfinished")])
        == 0
    )
    assert (
        cli.main(
            ["extract", *data, *output_args, "--slice", "Gnrc_Name=Drugx", *field_args]
        )
        == 0
    )
    assert cli.main(load_args) == 0
    assert spark.table("stepwise").count() == 2


def test_pull_loads_api_data_into_warehouse(spark, api, tmp_path):
    assert (
        cli.main(
            [
                "pull",
                *api,
                "--slice",
                "Gnrc_Name=Drugx",
                "--output",
                str(tmp_path),
                "--table",
                "pulled",
            ]
        )
        == 0
    )
    assert sorted(row.is_suppressed for row in spark.table("pulled").collect()) == [
        False,
        True,
    ]


def test_loads_and_reports_on_pages_with_mixed_case_and_extra_fields(
    spark, tmp_path, capsys
):
    records = [
        {"Brnd_Name": " alpha", "Tot_Clms": "20", "Tot_Drug_Cst": "1.5", "Note": note}
        for note in "ab"
    ]
    tables = {
        "extract_runs": [run(1, page_size=5)],
        "api_pages": [make_page(1, 1, 0, records)],
    }
    path_args = [
        "--data",
        str(write_tables(tmp_path / "data", tables)),
        "--output",
        str(tmp_path),
    ]
    assert cli.main(["load-pages", *path_args, "--table", "mixed"]) == 0
    assert "note" in spark.table("mixed").columns

    published_args = [
        "--table",
        "mixed_again",
        "--published",
        str(tmp_path / "pooled" / "clean"),
    ]
    for table_args in (["--table", "mixed"], published_args):
        assert cli.main(["analyse", *table_args, "--report", "brand_breakdown"]) == 0
        assert "|ALPHA|2|40|3.00|" in capsys.readouterr().out.replace(" ", "")


def test_lists_and_runs_plans(spark, data, tmp_path, capsys):
    assert cli.main(["plans"]) == 0
    assert "brand_breakdown" in capsys.readouterr().out
    assert (
        cli.main(["run", "brand_breakdown", *data, "--save", str(tmp_path / "saved")])
        == 0
    )
    assert "ALPHA" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "saved")).count() == 1
    assert cli.main(["explore", *data, "--candidates", "prscrbr_npi=bad"]) == 0
    assert "bad" in capsys.readouterr().out
    assert (
        cli.main(["sql", "SELECT sum(tot_clms) * 101 FROM staged_records", *data]) == 0
    )
    assert "2020" in capsys.readouterr().out


def test_explores_api_without_persisting_data(spark, api, capsys):
    assert cli.main(["explore-api", *api[:2], "--candidates", "Gnrc_Name=Drugx"]) == 0
    assert "Drugx|3|" in capsys.readouterr().out.replace(" ", "")
