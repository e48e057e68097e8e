"""Tests for the command-line interface."""

import json

import pytest

from climatally.cli import BATCH_JOBS, STREAM_JOBS, main
from tests.building import make_entry, write_table
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("job", [*BATCH_JOBS, *STREAM_JOBS])
def test_help_prints_job_docstring_summary(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([job, "--help"])
    assert exc_info.value.code == 0
    assert (BATCH_JOBS | STREAM_JOBS)[job].__doc__.splitlines()[
        0
    ] in capsys.readouterr().out


def test_job_runs_on_csv_ledger_with_custom_policy(spark, tmp_path, out):
    header = "Year,Type of Flow,Type of agreement,Adaptation marker,Mitigation marker"
    (tmp_path / "ledger.csv").write_text(
        f"{header},Sector,Disbursed (mill NOK)\n2020,ODA,Standard,1,0,Energy,10\n"
    )
    (tmp_path / "policy.json").write_text(json.dumps({"secondary_weight": 0.5}))
    main(
        [
            "sector_marker_overlap",
            f"--source={tmp_path}",
            f"--csv=aid_ledger={tmp_path}/ledger.csv",
            f"--policy={tmp_path}/policy.json",
            f"--save={out}",
        ]
    )
    assert_same_rows(
        spark.read.parquet(out), [("Energy", 2020, 1, 0, 5.0, 0.0, 5.0, 0.0)]
    )


@pytest.mark.usefixtures("spark")
def test_streaming_job_processes_available_files_and_prints_result(
    tmp_path, out, capsys
):
    write_table(
        tmp_path / "inbox" / "first.parquet", "aid_ledger", [make_entry(7.5, (2, 0))]
    )
    main(["stream_climate_totals", f"--inbox={tmp_path}/inbox", f"--out-dir={out}"])
    assert "|2020|Adaptation" in capsys.readouterr().out


@pytest.mark.parametrize("option", ["--csv=unknown=x.csv", "--policy=absent.json"])
def test_rejects_invalid_options_before_spark_starts(option, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["weighted_ledger", "--source=data", option])
    assert exc_info.value.code == 2
    assert option.partition("=")[0] in capsys.readouterr().err
