"""Schemas and constraints for the six core tables, and schemas for the six feeds that modify them.

These definitions drive readers, data quality checks, inserts, deletes and key updates.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from hailyard.functions.money import AMOUNT_TYPE

ID = LongType()
TEXT = StringType()
DATE = DateType()
YEAR = ShortType()
TIMESTAMP_NTZ = TimestampNTZType()
TIMESTAMP_LTZ = TimestampType()
DEGREES = DecimalType(10, 7)

# Sentinel for fields that default to the insert timestamp.
NOW = object()

DRIVER_STATUSES = ("active", "inactive")
TRIP_STATUSES = ("completed", "cancelled", "in_progress")
VEHICLE_TYPES = ("sedan", "suv", "hatchback", "moto", "van")
SYSTEM_USER = "SISTEMA"

# Maps each status to its Spanish value in dumps of the operational database.
DUMP_STATUSES = {
    "active": "activo",
    "inactive": "inactivo",
    "completed": "completado",
    "cancelled": "cancelado",
    "in_progress": "en_curso",
}


@dataclass(frozen=True)
class Field:
    """A column definition, including its Spanish name in database dumps and its constraints."""

    name: str
    dump_name: str
    type: DataType
    required: bool = True
    default: object = None
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    unique: bool = False
    parent: str | None = None
    deleted_with_parent: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key; foreign keys are named after the key they reference."""

    name: str
    fields: tuple[Field, ...]

    def __getitem__(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def values(self) -> tuple[Field, ...]:
        """All fields except the primary key."""
        return self.fields[1:]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return _struct(**{field.name: field.type for field in self.fields})


def _struct(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_CONTACT_FIELDS = (
    Field("first_name", "nombre", TEXT, max_length=50),
    Field("last_name", "apellido", TEXT, max_length=50),
    Field("email", "email", TEXT, max_length=100, unique=True),
    Field("phone", "telefono", TEXT, max_length=20),
)

DRIVERS = Table(
    "drivers",
    (
        Field("driver_id", "id_conductor", ID),
        *_CONTACT_FIELDS,
        Field("hire_date", "fecha_contratacion", DATE),
        Field("license", "licencia", TEXT, max_length=30),
        Field("status", "estado", TEXT, default="active", allowed=DRIVER_STATUSES),
    ),
)

VEHICLES = Table(
    "vehicles",
    (
        Field("vehicle_id", "id_vehiculo", ID),
        Field("plate", "placa", TEXT, max_length=10, unique=True),
        Field("make", "marca", TEXT, max_length=30),
        Field("model", "modelo", TEXT, max_length=30),
        Field("model_year", "anio", YEAR),
        Field("vehicle_type", "tipo", TEXT, allowed=VEHICLE_TYPES),
        Field("driver_id", "id_conductor", ID, parent="drivers"),
    ),
)

CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", "id_cliente", ID),
        *_CONTACT_FIELDS,
        Field("signup_date", "fecha_registro", DATE),
    ),
)

TRIPS = Table(
    "trips",
    (
        Field("trip_id", "id_viaje", ID),
        Field("customer_id", "id_cliente", ID, parent="customers"),
        Field("vehicle_id", "id_vehiculo", ID, parent="vehicles"),
        Field("start_ts", "fecha_hora_inicio", TIMESTAMP_NTZ),
        Field("end_ts", "fecha_hora_fin", TIMESTAMP_NTZ, required=False),
        Field("origin_lat", "origen_lat", DEGREES),
        Field("origin_lon", "origen_lon", DEGREES),
        Field("dest_lat", "destino_lat", DEGREES),
        Field("dest_lon", "destino_lon", DEGREES),
        Field("distance_km", "distancia_km", AMOUNT_TYPE, required=False, default=0),
        Field("base_fare", "tarifa_base", AMOUNT_TYPE),
        Field("final_fare", "tarifa_final", AMOUNT_TYPE, required=False),
        Field("status", "estado", TEXT, default="in_progress", allowed=TRIP_STATUSES),
    ),
)

RATINGS = Table(
    "ratings",
    (
        Field("rating_id", "id_calificacion", ID),
        Field(
            "trip_id",
            "id_viaje",
            ID,
            unique=True,
            parent="trips",
            deleted_with_parent=True,
        ),
        Field("customer_id", "id_cliente", ID, parent="customers"),
        Field("driver_id", "id_conductor", ID, parent="drivers"),
        Field("score", "puntuacion", ByteType()),
        Field("comment", "comentario", TEXT, required=False),
        Field("rated_ts", "fecha_calificacion", TIMESTAMP_NTZ, default=NOW),
    ),
)

# The audit trail has no foreign key: its rows survive trip deletion and keep the trip id as of the change.
FARE_AUDIT = Table(
    "fare_audit",
    (
        Field("audit_id", "id_auditoria", ID),
        Field("trip_id", "id_viaje", ID),
        Field("old_base_fare", "tarifa_base_anterior", AMOUNT_TYPE, required=False),
        Field("new_base_fare", "tarifa_base_nueva", AMOUNT_TYPE, required=False),
        Field("old_final_fare", "tarifa_final_anterior", AMOUNT_TYPE, required=False),
        Field("new_final_fare", "tarifa_final_nueva", AMOUNT_TYPE, required=False),
        Field("changed_ts", "fecha_cambio", TIMESTAMP_LTZ, required=False, default=NOW),
        Field(
            "changed_by",
            "usuario",
            TEXT,
            required=False,
            default=SYSTEM_USER,
            max_length=50,
        ),
    ),
)

# In dependency order: parent tables precede their child tables.
TABLES = {
    table.name: table
    for table in (DRIVERS, VEHICLES, CUSTOMERS, TRIPS, RATINGS, FARE_AUDIT)
}

# Trip fields that a change can set besides the customer and vehicle: start_ts through status.
TRIP_DETAILS = TRIPS.fields[3:]
_TRIP_IMAGE = _struct(**{field.name: field.type for field in TRIP_DETAILS})

# Feeds have at-least-once, unordered delivery. The first column is the sequence number, and rows with the same
# sequence number are duplicates.
FEEDS = {
    "trip_intake": _struct(
        intake_id=ID,
        batch_id=ID,
        customer_id=ID,
        vehicle_id=ID,
        **{field.name: TEXT for field in TRIP_DETAILS},
        received_ts=TIMESTAMP_NTZ,
    ),
    "rating_intake": _struct(
        intake_id=ID,
        trip_id=ID,
        score=IntegerType(),
        comment=TEXT,
        received_ts=TIMESTAMP_NTZ,
    ),
    "person_intake": _struct(
        intake_id=ID,
        kind=TEXT,
        **{field.name: TEXT for field in _CONTACT_FIELDS},
        joined_on=TEXT,
        license=TEXT,
        status=TEXT,
        received_ts=TIMESTAMP_NTZ,
    ),
    "vehicle_intake": _struct(
        intake_id=ID,
        plate=TEXT,
        make=TEXT,
        model=TEXT,
        model_year=TEXT,
        vehicle_type=TEXT,
        driver_id=ID,
        received_ts=TIMESTAMP_NTZ,
    ),
    "trip_changes": _struct(
        change_id=ID,
        trip_id=ID,
        customer_id=ID,
        vehicle_id=ID,
        old_row=_TRIP_IMAGE,
        new_row=_TRIP_IMAGE,
        changed_ts=TIMESTAMP_LTZ,
        changed_by=TEXT,
    ),
    "key_requests": _struct(
        request_id=ID,
        kind=TEXT,
        driver_id=ID,
        vehicle_id=ID,
        customer_id=ID,
        trip_id=ID,
        new_driver_id=ID,
        new_vehicle_id=ID,
        new_customer_id=ID,
        new_trip_id=ID,
        requested_ts=TIMESTAMP_NTZ,
    ),
}

SCHEMAS = {**{name: table.schema for name, table in TABLES.items()}, **FEEDS}


def get_child_tables(parent: Table) -> list[Table]:
    """Return the tables with a foreign key to `parent`."""
    return [
        table
        for table in TABLES.values()
        if any(field.parent == parent.name for field in table.fields)
    ]
