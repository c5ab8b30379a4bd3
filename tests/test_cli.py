import pyarrow.parquet as pq
import pytest

from grainhouse import cli
from grainhouse.jobs import JOBS
from tests.builders import SINGLE_ROW_EXTRACTS, write_extracts
from tests.comparing import collect_values


@pytest.fixture
def source(spark, tmp_path, monkeypatch) -> str:
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return write_extracts(tmp_path / "in", **SINGLE_ROW_EXTRACTS)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


def test_save_as_writes_result_to_parquet(source, tmp_path):
    output_path = str(tmp_path / "report")
    assert (
        cli.main(
            [
                "future_dated_transactions",
                source,
                "--as-of",
                "2024-01-01",
                "--save-as",
                output_path,
            ]
        )
        == 0
    )
    assert pq.read_table(output_path)["future_dated_rows"].to_pylist() == [1]


def test_settings_fields_are_exposed_as_cli_options(source, store, capsys):
    options = [
        "--output-dir",
        store.root,
        "--models",
        "dim_company",
        "--unknown-key",
        "-7",
        "--no-check",
    ]
    assert cli.main(["warehouse_build", source, *options]) == 0
    assert collect_values(store.read("marts/dim_company"), "company_key") == [-7, 1, 2]
    assert "dim_company" in capsys.readouterr().out


def test_empty_cut_offs_option_runs_single_load(source, store):
    options = ["inventory_incremental_load", source, "--output-dir"]
    assert cli.main([*options, f"{store.root}/one", "--cut-offs"]) == 0
    assert cli.main([*options, f"{store.root}/two", "--cut-offs", "2024-01-01"]) == 0
    load_numbers = [
        collect_values(store.read(f"{name}/meta/inventory_loads"), "load_no")
        for name in ("one", "two")
    ]
    assert load_numbers == [[1], [2]]


def test_failed_data_check_prints_error_and_exits_nonzero(source, capsys):
    assert cli.main(["source_freshness", source, "--strict"]) == 1
    assert (
        "source_freshness stopped: 4 feeds are more than 2 days behind"
        in capsys.readouterr().err
    )
