"""Tests for the on-disk format of dumps, extracts and monthly partitions. Names and malformed files are synthetic."""

import csv
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hailyard.cli import main
from hailyard.jobs import archive
from hailyard.jobs.extracts import analyse_extracts, export_extracts, read_extracts
from hailyard.operators.churn import churn_risk_observed, driver_monthly_trips
from hailyard.operators.customers import customer_spend, spend_quartiles
from hailyard.operators.demand import demand_features_observed, hourly_demand
from hailyard.operators.drivers import driver_leaderboard
from hailyard.operators.revenue import revenue_report
from hailyard.operators.speeds import flag_speeds, trip_speeds
from hailyard.sources import layout
from hailyard.sources.dumps import read_table, write_dump
from hailyard.sources.extracts import EXTRACTS, read_extract, write_extract
from hailyard.sources.namespace import Namespace, publish_tables
from hailyard.sources.schemas import TABLES
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    get_formatted_plan,
    values,
)
from tests.tables import customer, driver, trip

VEHICLE_HEADER = "id_vehiculo,placa,marca,modelo,anio,tipo,id_conductor"
SPEND_HEADER = '"id_cliente","nombre_cliente","total_gastado"\r\n'


def read_csv_text(folder):
    return "".join(
        file.read_bytes().decode() for file in sorted(Path(folder).glob("*.csv"))
    )


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
@pytest.mark.parametrize("name", TABLES)
def test_dump_round_trip_preserves_rows(spark, odd, tmp_path, name, file_format):
    write_dump(odd[name], name, str(tmp_path / name), file_format)
    translations = {
        "drivers": {"activo": "active"},
        "trips": {"completado": "completed"},
    }
    expected_df = (
        odd[name].replace(translations[name], subset="status")
        if name in translations
        else odd[name]
    )
    assert_same_rows(
        read_table(spark, name, str(tmp_path / name), file_format), expected_df
    )


def test_dump_uses_spanish_headers_and_statuses(given, tmp_path):
    write_dump(
        given(drivers=[driver(1, phone="")])["drivers"],
        "drivers",
        str(tmp_path / "dump"),
    )
    assert read_csv_text(tmp_path / "dump").splitlines() == [
        "id_conductor,nombre,apellido,email,telefono,fecha_contratacion,licencia,estado",
        '1,Ana,d1,d1@mail.example,"",2025-01-01,L-1,activo',
    ]


@pytest.mark.parametrize("line_end", ["\r\n", None])
def test_reads_external_dump_with_crlf_and_custom_null_value(spark, tmp_path, line_end):
    (tmp_path / "dump.csv").write_bytes(
        f'{VEHICLE_HEADER}\r\n"1","P1","Any","One",NULL,"van","7"\r\n'.encode()
    )
    vehicles_df = read_table(
        spark, "vehicles", str(tmp_path), line_end=line_end, null_text="NULL"
    )
    assert values(vehicles_df) == [(1, "P1", "Any", "One", None, "van", 7)]


@pytest.mark.parametrize(
    "header, year", [(VEHICLE_HEADER, "new"), ("a,b,c,d,e,f,g", "2020")]
)
def test_reading_malformed_dump_raises(spark, tmp_path, header, year):
    (tmp_path / "dump.csv").write_text(f"{header}\n1,P1,Any,One,{year},van,7\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_table(spark, "vehicles", str(tmp_path)).collect()


def test_extract_quotes_every_field_and_ends_lines_with_crlf(given, tmp_path):
    tables = given(
        customers=[customer(1, first_name='Zoë "Z"', last_name="Paz")],
        trips=[trip(1, final_fare=None)],
    )
    write_extract(customer_spend(tables), "gasto_cliente", str(tmp_path / "extract"))
    assert (
        read_csv_text(tmp_path / "extract")
        == SPEND_HEADER + '"1","Zoë ""Z"" Paz",""\r\n'
    )


def test_numeric_extract_uses_same_csv_format(given, tmp_path):
    write_extract(
        trip_speeds(given(trips=[trip(1, distance_km=None)])["trips"]),
        "velocidad_viajes",
        f"{tmp_path}/x",
    )
    assert (
        read_csv_text(tmp_path / "x")
        == '"id_viaje","distancia_km","duracion_min","velocidad_kmh"\r\n"1","","60",""\r\n'
    )


def test_empty_extract_includes_header(given, tmp_path):
    write_extract(customer_spend(given()), "gasto_cliente", str(tmp_path / "extract"))
    assert read_csv_text(tmp_path / "extract") == SPEND_HEADER


def test_extract_part_files_round_trip_through_stdlib_csv_reader(odd, tmp_path):
    spend_df = customer_spend(odd)
    write_extract(spend_df.repartition(3), "gasto_cliente", str(tmp_path / "extract"))
    names = {}
    for file in (tmp_path / "extract").glob("*.csv"):
        with file.open(encoding="utf-8", newline="") as csv_file:
            names |= {
                int(row["id_cliente"]): row["nombre_cliente"]
                for row in csv.DictReader(csv_file)
            }
    assert names == dict(values(spend_df, "customer_id", "customer_name"))


def test_analyses_manually_exported_single_file_extracts(
    spark, warehouse_over, tmp_path
):
    for name, columns in EXTRACTS.items():
        rows = '"8","41"\r\n"3","2"\r\n' if name == "viajes_por_hora" else ""
        header = ",".join(f'"{column_name}"' for _, column_name, _ in columns)
        (tmp_path / f"{name}.csv").write_bytes(f"{header}\r\n{rows}".encode())
    assert values(
        read_extract(spark, "viajes_por_hora", str(tmp_path / "viajes_por_hora.csv"))
    ) == [(8, 41), (3, 2)]
    metrics = collect_by_key(
        analyse_extracts(warehouse_over().run("monday"), str(tmp_path)),
        "metric",
        "value",
    )
    assert (
        metrics["busiest_hour"],
        metrics["top_ten_hour_trips"],
        metrics["mean_kmh"],
    ) == (8, 43, None)


@pytest.mark.parametrize(
    "analysis, extract, live",
    [
        (churn_risk_observed, "viajes_conductor_mes", driver_monthly_trips),
        (spend_quartiles, "gasto_cliente", customer_spend),
        (flag_speeds, "velocidad_viajes", lambda tables: trip_speeds(tables["trips"])),
        (demand_features_observed, "demanda_horaria", hourly_demand),
    ],
)
def test_analysis_of_extract_matches_reference_sql(
    spark, odd, tmp_path, analysis, extract, live
):
    write_extract(live(odd), extract, str(tmp_path / extract))
    assert_matches_sql(
        analysis(read_extract(spark, extract, str(tmp_path / extract))),
        analysis.__name__,
        odd.path,
    )


def test_new_export_replaces_previous_export(spark, given, warehouse_over):
    warehouse = warehouse_over()
    for label, trip_count in (("monday", 3), ("tuesday", 1)):
        export_extracts(
            given(trips=[trip(key) for key in range(trip_count)]), warehouse.run(label)
        )
        assert values(
            read_extracts(spark, warehouse.folder.path)["viajes_por_hora"]
        ) == [(12, trip_count)]


def test_monthly_partitions_are_sorted_by_vehicle_and_pruned_by_date_range(
    odd, warehouse_over
):
    warehouse = warehouse_over()
    for label in ("monday", "monday", "tuesday"):
        archive.write_trips(warehouse.run(label), odd["trips"])
    assert_same_rows(
        archive.read_trips(warehouse).drop(layout.START_MONTH), odd["trips"]
    )

    for file in Path(warehouse.writes(archive.TRIPS_BY_MONTH)[-1].path).glob(
        "*/*.parquet"
    ):
        sort_keys = [
            (row["vehicle_id"], row["start_ts"])
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys) and {
            f"start_month={start:%Y-%m}" for _, start in sort_keys
        } == {file.parent.name}
        if file.parent.name != "start_month=2026-02":
            file.write_bytes(b"opening this file would fail")

    february = date(2026, 2, 1), date(2026, 2, 28)
    assert_same_rows(
        revenue_report(archive.read_trips(warehouse), *february),
        revenue_report(odd["trips"], *february),
    )


def test_published_trips_and_ratings_join_without_a_shuffle(
    spark, odd, no_broadcast, tmp_path
):
    main(
        [
            "publish",
            str(tmp_path),
            "rides",
            str(tmp_path / "rides"),
            "--buckets",
            "4",
            "--start-from",
            odd.path,
        ]
    )
    unbucketed_df = driver_leaderboard(odd)
    bucketed_df = driver_leaderboard(Namespace(spark, "rides"))
    assert "hashpartitioning(trip_id" in get_formatted_plan(
        unbucketed_df
    ) and "hashpartitioning(trip_id" not in get_formatted_plan(bucketed_df)
    assert_same_rows(bucketed_df, unbucketed_df)


def test_republishing_updates_table_and_preserves_existing_files(given, tmp_path):
    (tmp_path / "trips").mkdir()
    (tmp_path / "trips" / "notes.txt").write_text("keep")
    for key in (1, 2):
        published = publish_tables(
            given(trips=[trip(key)]), "occupied", str(tmp_path), buckets=2
        )
        assert values(published["trips"], "trip_id") == [(key,)]
    assert (tmp_path / "trips" / "notes.txt").read_text() == "keep"
    assert len(list(tmp_path.glob("*/trips/_SUCCESS"))) == 2


def test_publish_refuses_to_replace_managed_table(spark, odd, tmp_path):
    spark.sql(f"CREATE NAMESPACE theirs LOCATION '{tmp_path}'")
    spark.range(3).write.saveAsTable("theirs.trips")
    with pytest.raises(ValueError, match="theirs.trips"):
        publish_tables(odd, "theirs", str(tmp_path), buckets=2)
    assert spark.table("theirs.trips").count() == 3


@pytest.mark.parametrize(
    "status, is_split",
    [('said "so", twice', True), ("two\nlines", False), ("a\rb", False)],
)
def test_large_dump_is_splittable_unless_it_has_multiline_values(
    spark, given, configure, tmp_path, status, is_split
):
    trips_df = given(
        trips=[
            *(trip(key) for key in range(400)),
            trip(400, status=status),
            trip(401, status=""),
        ]
    )["trips"]
    write_dump(trips_df, "trips", str(tmp_path / "dump"))
    configure("spark.sql.files.maxPartitionBytes", "8000")
    (file,) = tmp_path.glob("dump/*.csv")
    loaded_df = read_table(spark, "trips", str(file))
    assert (
        loaded_df.selectExpr("spark_partition_id()").distinct().count() > 4
    ) == is_split
    assert_same_rows(loaded_df, trips_df)
