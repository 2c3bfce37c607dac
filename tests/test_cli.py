import pytest

from hailyard.cli import main
from hailyard.queries.index import QUERIES
from tests.compare import collect_by_key, values
from tests.tables import change, customer, driver, sent_trip, trip, vehicle


@pytest.fixture
def hailyard(spark, tmp_path_factory):
    """Return a function that runs a CLI command and reads its output as a DataFrame."""

    def run(*args):
        output_path = str(tmp_path_factory.mktemp("output") / "result")
        main([*map(str, args), "--output", output_path])
        return spark.read.parquet(output_path)

    return run


@pytest.fixture
def tables(given):
    return given(
        drivers=[driver(1, email="unknown")],
        vehicles=[vehicle(1, 1)],
        customers=[customer(1)],
        trips=[trip(20)],
        trip_intake=[sent_trip(1)],
        trip_changes=[change(1, trip(20, final_fare=20), old=trip(20))],
    )


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES) and all(
        line.endswith(".") for line in lines
    )


def test_query_prints_result(tables, capsys):
    main(["query", "peak_hours", tables.path])
    assert "hour_rank" in capsys.readouterr().out


def test_warehouse_commands_end_to_end(hailyard, tables, tmp_path):
    warehouse, dumps, extracts = (
        str(tmp_path / name) for name in ("warehouse", "dumps", "extracts")
    )
    main(["dump", warehouse, dumps, "--start-from", tables.path])
    assert (
        collect_by_key(
            hailyard("load", warehouse, dumps, "--label", "load"),
            "table_name",
            "loaded_rows",
        )["trips"]
        == 1
    )
    assert values(hailyard("check", warehouse), "table_name", "rule") == [
        ("drivers", "email")
    ]

    summary_df = hailyard("apply-feeds", warehouse, tables.path, "--label", "night")
    outcomes = collect_by_key(
        summary_df.filter("step != 'final'"), "outcome", "row_count"
    )
    assert outcomes == {"applied": 1, "audited": 1, "accepted": 1}
    hailyard(
        "adjust-fares",
        warehouse,
        "--label",
        "fuel",
        "--factor",
        "1.5",
        "--where",
        "trip_id = 21",
    )
    main(["compact", warehouse, "fare_audit", "--label", "tidy"])
    assert sorted(
        values(hailyard("show", warehouse, "fare_audit"), "new_final_fare")
    ) == [("15.00",), ("20.00",)]
    assert values(
        hailyard("sql", warehouse, "SELECT total_revenue FROM daily_revenue")
    ) == [("35.00",)]

    hailyard("export", warehouse, extracts, "--label", "morning")
    assert (
        collect_by_key(
            hailyard("analyse", warehouse, extracts, "--label", "morning"),
            "metric",
            "value",
        )["mean_kmh"]
        == 30
    )
    cleanup_summary = collect_by_key(
        hailyard("clean", warehouse, "--label", "spring"),
        "table_name",
        "reason",
        "rows",
    )
    assert cleanup_summary == {
        "drivers": ("email", 1),
        "vehicles": ("parent", 1),
        "trips": ("parent", 2),
    }


def test_aborted_fare_adjustment_exits_with_error(hailyard, tables, tmp_path):
    with pytest.raises(SystemExit, match="trip 20"):
        hailyard(
            "adjust-fares",
            tmp_path,
            "--start-from",
            tables.path,
            "--label=x",
            "--factor=1e6",
            "--where=true",
        )


def test_rebuild(hailyard, tables, tmp_path):
    outputs_df = hailyard(
        "rebuild",
        tmp_path,
        tables.path,
        "--first-day",
        "2026-02-01",
        "--last-day",
        "2026-02-28",
    )
    assert (
        collect_by_key(outputs_df, "output", "control_total")["top_drivers"] == "11.00"
    )


def test_stream_processes_available_data_and_stops(hailyard, tables, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    source_dir = str(tmp_path / "inbox")
    tables["trip_changes"].write.parquet(source_dir)
    main(["stream", warehouse, "audit_fare_stream", source_dir])
    assert values(
        hailyard("show", warehouse, "audit_fare_stream"), "change_id", "new_final_fare"
    ) == [(1, "20.00")]
