"""Builders for small test tables. All names, emails and invalid values are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hailyard.sources.schemas import SCHEMAS, TRIP_DETAILS

NOON = datetime(2026, 2, 2, 12)


def _coerce_value(value, kind):
    if value is None:
        return None
    if pa.types.is_struct(kind):
        return {
            field.name: _coerce_value(value.get(field.name), field.type)
            for field in kind
        }
    if pa.types.is_decimal(kind):
        return Decimal(str(value))
    if pa.types.is_timestamp(kind) and isinstance(value, str):
        return datetime.fromisoformat(value)
    return value


def arrow_table(name, rows):
    """Build an Arrow table from dicts, coercing numbers to decimals and ISO strings to timestamps.

    Missing columns are null.
    """
    schema = to_arrow_schema(SCHEMAS[name])
    return pa.Table.from_pylist(
        [_coerce_value(row, pa.struct(schema)) for row in rows], schema
    )


def write_tables(folder, **tables):
    """Write every table to `folder` as Parquet and return the path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def driver(driver_id, **values):
    defaults = {"hire_date": date(2025, 1, 1), "license": "L-1", "status": "active"}
    return {"driver_id": driver_id, **_contact(f"d{driver_id}"), **defaults, **values}


def customer(customer_id, **values):
    return {
        "customer_id": customer_id,
        **_contact(f"c{customer_id}"),
        "signup_date": date(2025, 1, 1),
        **values,
    }


def _contact(tag):
    return {
        "first_name": "Ana",
        "last_name": tag,
        "email": f"{tag}@mail.example",
        "phone": "555-0100",
    }


def vehicle(vehicle_id, driver_id, **values):
    defaults = {
        "plate": f"P{vehicle_id}"[:10],
        "make": "Any",
        "model": "One",
        "model_year": 2020,
        "vehicle_type": "sedan",
    }
    return {"vehicle_id": vehicle_id, "driver_id": driver_id, **defaults, **values}


def trip(trip_id, start_ts=NOON, seconds=3600, **values):
    """Build a trip row. Defaults to a completed one-hour trip, so speed in km/h equals distance in km."""
    start = datetime.fromisoformat(start_ts) if isinstance(start_ts, str) else start_ts
    return {
        "trip_id": trip_id,
        "customer_id": 1,
        "vehicle_id": 1,
        "start_ts": start,
        "end_ts": None if seconds is None else start + timedelta(seconds=seconds),
        "origin_lat": "19.43",
        "origin_lon": "-99.13",
        "dest_lat": "19.45",
        "dest_lon": "-99.15",
        "distance_km": 30,
        "base_fare": 5,
        "final_fare": 10,
        "status": "completed",
        **values,
    }


def rating(rating_id, trip_id, score, **values):
    defaults = {"customer_id": 1, "driver_id": 1, "rated_ts": NOON}
    return {
        "rating_id": rating_id,
        "trip_id": trip_id,
        "score": score,
        **defaults,
        **values,
    }


def sent_trip(intake_id, source=None, **values):
    source = source or trip(0)
    string_fields = {
        field.name: None if source[field.name] is None else str(source[field.name])
        for field in TRIP_DETAILS
    }
    return {
        **source,
        **string_fields,
        "intake_id": intake_id,
        "batch_id": intake_id,
        "received_ts": NOON,
        **values,
    }


def sent_person(intake_id, kind="driver", **values):
    defaults = {
        "joined_on": "2026-05-01",
        "license": "L-1",
        "status": "DEFAULT",
        "received_ts": NOON,
    }
    return {
        "intake_id": intake_id,
        "kind": kind,
        **_contact(f"n{intake_id}"),
        **defaults,
        **values,
    }


def sent_vehicle(intake_id, **values):
    defaults = {"plate": f"N{intake_id}", "model_year": "2020", "received_ts": NOON}
    return {**vehicle(0, 1), "intake_id": intake_id, **defaults, **values}


def sent_score(intake_id, trip_id, score, **values):
    return {
        "intake_id": intake_id,
        "trip_id": trip_id,
        "score": score,
        "received_ts": NOON,
        **values,
    }


def change(change_id, new, old=None, **values):
    return {**new, "change_id": change_id, "old_row": old, "new_row": new, **values}


def request(request_id, kind, **keys):
    return {"request_id": request_id, "kind": kind, "requested_ts": NOON, **keys}
