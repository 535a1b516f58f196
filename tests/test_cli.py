import json
import re
from pathlib import Path

import pytest

from hemoline.catalog import discover_queries
from hemoline.cli import main
from hemoline.sources.store import Table
from hemoline.sources.tables import CHECK_SETTING
from tests.awkward import HEADER, feature_collection, feature, square
from tests.support import day, make_df, append_rows, collect_sorted_rows


@pytest.fixture(autouse=True)
def leave_the_shared_session_as_it_was(spark):
    yield
    spark.conf.unset(CHECK_SETTING)


def test_every_query_is_listed_with_a_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()


def test_documented_queries_match_catalog():
    page = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| \[`(\w+)`\]", page, re.MULTILINE)) == sorted(
        discover_queries()
    )


def test_run_prints_and_writes_result(spark, small_data, tmp_path, capsys):
    main(["run", "retention_mix", "--data", small_data, "--output", str(tmp_path)])
    assert "Repeater" in capsys.readouterr().out
    assert Table(spark, f"{tmp_path}/retention_mix").read().count() == 6


def test_rejected_delivery_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="input refused: no CSV delivery"):
        main(["daily", "--input", str(tmp_path), "--output", f"{tmp_path}/out"])


def test_run_rejects_table_with_missing_column(spark, tmp_path):
    make_df(spark, "donor_id string, visit_date date", []).write.parquet(
        f"{tmp_path}/visits.parquet"
    )
    with pytest.raises(SystemExit, match="lacks required columns: birth_date"):
        main(["run", "retention_mix", "--data", str(tmp_path)])


def test_daily_job_with_geojson_boundaries_and_custom_layout(spark, tmp_path):
    states = [
        feature("Polygon", [square(n, 0)], name=name) for n, name in enumerate("ABC")
    ]
    layout = {
        "left_out": [1],
        "renamed": {"0": "North"},
        "panels": {"inset": ["North"]},
    }
    (tmp_path / "state_shapes.geojson").write_text(feature_collection(*states))
    (tmp_path / "layout.json").write_text(json.dumps(layout))
    (tmp_path / "facility_daily.csv").write_text(f"{HEADER}\n2024-01-01,H,4,1,1,1,1\n")
    append_rows(tmp_path, "facility_state", [("H", "North")])
    append_rows(tmp_path, "visits", [("D", day("2024-01-01"), 1990)])

    path_args = ["--input", str(tmp_path), "--output", f"{tmp_path}/out"]
    main(
        [
            "daily",
            *path_args,
            "--layout",
            f"{tmp_path}/layout.json",
            "--window-days",
            "7",
        ]
    )
    report = spark.read.parquet(f"{tmp_path}/out/reports/regional_totals")
    assert report.first().window_start == day("2023-12-25")
    actual = collect_sorted_rows(report, "state", "panel", "pct")
    assert actual == [("C", "main", None), ("North", "inset", 100)]
