"""Edge-case tables that satisfy only the basic constraints (unique keys, required columns).

The data is skewed: one customer, vehicle, trip, batch, email and start time each account for about a third of their
table. It includes negative IDs, IDs wider than 32 bits, timestamps with fractional seconds or in a daylight-saving gap,
and orphaned foreign keys. All text is synthetic, including the deliberately corrupted values.
"""

from datetime import UTC, datetime, timedelta
from decimal import Decimal
from random import Random

from tests import tables as rows

TEXTS = [
    "",
    " ",
    " a ",
    "a,b",
    'say "hi"',
    '"',
    "x\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "NULL",
    "\\N",
    "é🚕",
    "#1",
]
EMAILS = [
    "a@bc.de",
    "A@BC.DE ",
    " a@bc.de",
    "á@bc.de",
    "á@bc.de",
    "a b@@c.de",
    "a@b.de",
    "@bc.de",
    "a@bc.d",
    "",
]
EMAILS += [
    "\n@\n\n.\n\n",
    "a@🚕.de",
    "a@🚕🚕.de",
    "x" * 95 + "@bc.de",
    "🚕" * 94 + "@bc.de",
    "DEFAULT",
    None,
]
PLATES = [
    "p1",
    "P1 ",
    " P1",
    "Ñ-1",
    "n-1",
    "",
    "  ",
    "12345678901",
    "🚕" * 10,
    "DEFAULT",
    "default",
    None,
]
NUMBERS = [
    "12.345",
    "-0.005",
    "999999.994",
    "999999.995",
    "999.99999995",
    "0" * 50 + "7",
    "0.004" + "9" * 50,
    "9" * 50,
]
NUMBERS += [
    "1.2e1",
    "1,5",
    "+1",
    ".5",
    "5.",
    " 1",
    "1\n",
    "１２",
    "",
    "NaN",
    "DEFAULT",
    "default",
    None,
]
TIMESTAMP_STRINGS = [
    "2026-03-08 02:30:00",
    "2024-02-29 23:59:59",
    "2026-02-29 10:00:00",
    "2026-05-01 24:00:00",
    "2026-05-01",
]
TIMESTAMP_STRINGS += [
    "2026-05-01 10:00:60",
    "2026-05-01T10:00:00",
    "2026-5-1 10:00:00",
    "2026-05-01 10:00:00\n",
    "",
    "DEFAULT",
]
TIMESTAMP_STRINGS += [
    "0000-01-01 00:00:00",
    "0001-01-01 00:00:00",
    "1582-10-10 00:00:00",
    "9999-12-31 23:59:59",
    None,
]
DATES = [
    "2024-02-29",
    "2026-02-29",
    "2026-5-1",
    "2026-05-01 ",
    "0001-01-01",
    "1582-10-10",
    "",
    "DEFAULT",
    None,
]
YEARS = [
    "0000",
    "1900",
    "1901",
    "2155",
    "2156",
    "0",
    "02020",
    "-000",
    "2020\n",
    "２０２０",
    "DEFAULT",
    None,
]
STATUSES = [
    "cancelled",
    "cancelled",
    "in_progress",
    "Completed",
    "completed ",
    "completado",
    "activo",
    "",
    "a\nb",
]
BOUNDARY_TIMESTAMPS = [
    "2025-12-31 23:59:59",
    "2026-01-01",
    "2026-02-28 23:59:59.999999",
    "2026-03-01",
    "2026-03-08 01:59:30",
]
BOUNDARY_TIMESTAMPS += [
    "2026-03-08 02:30:00",
    "2026-03-08 03:00:00",
    "2026-03-15 23:59:59",
]

DRIVER_IDS = [-5, 0, *range(1, 14), 2**40]
VEHICLE_IDS = [-3, *range(1, 22), 2**41]
CUSTOMER_IDS = [-7, 0, *range(1, 70), 2**42]
TRIP_IDS = [-40, -1, 0, *range(1, 900), 20 * 2**40]


class _EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = Random(seed)
        self.pick = self.random.choice

    def mostly(self, default, edge_cases, probability=0.12):
        return self.pick(edge_cases) if self.random.random() < probability else default

    def key(self, ids):
        return self.mostly(self.mostly(self.pick(ids), [1], 0.35), [9001, 9002], 0.05)

    def amount(self, upper_bound):
        return Decimal(self.random.randrange(upper_bound * 100)) / 100

    def moment(self):
        random_ts = datetime(2025, 11, 20) + timedelta(
            seconds=self.random.randrange(150 * 86400)
        )
        return self.mostly(
            self.mostly(
                random_ts, [datetime.fromisoformat(ts) for ts in BOUNDARY_TIMESTAMPS]
            ),
            [rows.NOON],
            0.3,
        )

    def trip(self, trip_id):
        seconds = self.mostly(
            self.random.randrange(200, 5000),
            [None, 0, -90.5, 0.5, 59.9, 60, 119, 3600, 300000],
            0.3,
        )
        coordinates = {
            f"{endpoint}_{axis}": value
            for endpoint in ("origin", "dest")
            for axis, value in zip(
                ("lat", "lon"),
                self.mostly(self.place(), [(0, 0), (0, "0.01"), ("-0.0000001", 0)]),
            )
        }
        return rows.trip(
            trip_id,
            self.moment(),
            600 if trip_id % 20 == 0 else seconds,
            customer_id=self.key(CUSTOMER_IDS),
            vehicle_id=self.key(VEHICLE_IDS[:-3]),
            distance_km=self.mostly(self.amount(30), [None, 0, -3, "1.01", 90]),
            base_fare=self.mostly(5, [6, 0]),
            final_fare=self.mostly(
                self.pick([10, "10.15", self.amount(60)]),
                [None, 0, "-10.15", "0.04", 900000],
                0.2,
            ),
            status=self.mostly("completed", STATUSES, 0.25),
            **coordinates,
        )

    def place(self):
        return [Decimal(self.random.randrange(-60, 60)) / 1000 for _ in range(2)]

    def contact(self):
        return {
            "first_name": self.mostly("Ana", TEXTS, 0.6),
            "last_name": self.mostly("Paz", TEXTS, 0.6),
        }

    def signature(self):
        changed_ts = self.mostly(self.moment().replace(tzinfo=UTC), [None])
        return {
            "changed_ts": changed_ts,
            "changed_by": self.pick(["SISTEMA", "desk", "Desk", "desk ", "", None]),
        }

    def sent_trip(self, intake_id):
        row = rows.sent_trip(
            intake_id,
            self.trip(1),
            batch_id=self.key(range(2, 200)),
            received_ts=self.moment(),
        )
        edge_cases = {
            "customer_id": [None],
            "vehicle_id": [None],
            "start_ts": TIMESTAMP_STRINGS,
            "end_ts": TIMESTAMP_STRINGS,
        }
        edge_cases |= {
            column: NUMBERS
            for column in (
                "origin_lat",
                "dest_lon",
                "distance_km",
                "base_fare",
                "final_fare",
            )
        }
        return self.spoiled(row, {**edge_cases, "status": ["DEFAULT", None]}, 0.08)

    def sent_person(self, intake_id):
        edge_cases = {
            "kind": ["Driver", "DEFAULT", ""],
            "first_name": [*TEXTS, "🚕" * 50, "x" * 51, "DEFAULT", None],
            "phone": ["", "5" * 21, None],
            "joined_on": DATES,
            "license": ["L" * 31, "DEFAULT", None],
            "status": ["active", "inactive", "Active", None],
        }
        row = rows.sent_person(intake_id, self.pick(["driver", "customer"]))
        email = self.mostly(
            self.mostly(row["email"], [*EMAILS, "D1@mail.example"], 0.5),
            ["none@none.example"],
            0.3,
        )
        return self.spoiled({**row, "email": email}, edge_cases, 0.1)

    def sent_vehicle(self, intake_id):
        edge_cases = {
            "make": ["", "m" * 31, "DEFAULT", None],
            "model_year": YEARS,
            "vehicle_type": ["van", "Van", "DEFAULT", None],
            "driver_id": [9001, 2**40, None],
        }
        return self.spoiled(
            rows.sent_vehicle(
                intake_id, plate=self.mostly(f"N{intake_id}", PLATES, 0.4)
            ),
            edge_cases,
            0.15,
        )

    def spoiled(self, row, edge_cases, probability):
        return {
            **row,
            **{
                column: self.mostly(row[column], values, probability)
                for column, values in edge_cases.items()
            },
        }

    def change(self, change_id):
        trip_id = self.key([*TRIP_IDS[::5], 5001, 5002, 5003])
        null_cases = {
            column: [None] for column in ("start_ts", "dest_lat", "base_fare", "status")
        }
        old, new = (
            self.spoiled(self.trip(trip_id), null_cases, 0.03) for _ in range(2)
        )
        return rows.change(change_id, new, self.mostly(old, [None]), **self.signature())

    def request(self, request_id):
        entity, ids = self.pick(
            [
                ("driver", DRIVER_IDS),
                ("vehicle", VEHICLE_IDS),
                *[("customer", CUSTOMER_IDS), ("trip", TRIP_IDS)] * 4,
            ]
        )
        new_id = self.mostly(7000 + self.random.randrange(400), [None, 2, 9001])
        keys = {
            f"{entity}_id": self.mostly(self.pick(ids), [9002, None]),
            f"new_{entity}_id": new_id,
        }
        return rows.request(
            request_id,
            self.mostly(self.pick(["delete", "rekey"]), ["Delete", "merge"]),
            **keys,
        )

    def delivered(self, feed):
        duplicates = [
            *self.random.sample(feed, len(feed) // 10),
            *[feed[0]] * (len(feed) // 2),
        ]
        return self.random.sample(feed + duplicates, len(feed) + len(duplicates))


def _rekey_requests():
    long_chain = [
        (1, 8000),
        *((8000 + step, 8001 + step) for step in range(20)),
        (2, 8005),
        (1, 8900),
    ]
    cycle = [
        (3, 8100),
        (8100, 8101),
        (8101, 8102),
        (8102, 8100),
        (4, 5),
        (5, 4),
        (6, 6),
    ]
    trip_rekeys = [
        {"trip_id": old_id, "new_trip_id": new_id}
        for old_id, new_id in long_chain + cycle
    ]
    hot_keys = {
        "customer_id": 1,
        "new_customer_id": 2**50,
        "vehicle_id": 1,
        "new_vehicle_id": -99,
    }
    return [
        rows.request(request_id, "rekey", **keys)
        for request_id, keys in enumerate([*trip_rekeys, hot_keys, hot_keys], -100)
    ]


def generate_edge_case_tables(seed=0):
    gen = _EdgeCaseGenerator(seed)
    fares = [None, 5, 10, "10.15"]
    non_null_emails = [email for email in EMAILS if email is not None]
    return {
        "drivers": [
            rows.driver(
                key,
                **gen.contact(),
                status=gen.mostly("active", ["inactive", "Active", "activo"], 0.3),
            )
            for key in DRIVER_IDS
        ],
        "vehicles": [
            rows.vehicle(
                key,
                gen.key(DRIVER_IDS),
                vehicle_type=gen.pick(["sedan", "Sedan", "van"]),
            )
            for key in VEHICLE_IDS
        ],
        "customers": [
            rows.customer(
                key,
                **gen.contact(),
                email=gen.mostly(f"c{key}@mail.example", non_null_emails, 0.3),
            )
            for key in CUSTOMER_IDS
        ],
        "trips": [gen.trip(key) for key in TRIP_IDS],
        "ratings": [
            rows.rating(
                key,
                gen.key(TRIP_IDS),
                gen.mostly(gen.pick(range(1, 6)), [0, 6, -128, 127]),
                customer_id=gen.key(CUSTOMER_IDS),
                driver_id=gen.key(DRIVER_IDS[:-4]),
                comment=gen.pick([*TEXTS, None, "a\x00b", "long " * 2000]),
                rated_ts=gen.moment(),
            )
            for key in range(600)
        ],
        "fare_audit": [
            {
                "audit_id": key,
                "trip_id": gen.key(TRIP_IDS[:90]),
                **{
                    f"{version}_{fare_type}_fare": gen.pick(fares)
                    for version in ("old", "new")
                    for fare_type in ("base", "final")
                },
                **gen.signature(),
            }
            for key in gen.random.sample(range(5000), 500)
        ],
        "trip_intake": gen.delivered([gen.sent_trip(key) for key in range(900)]),
        "person_intake": gen.delivered([gen.sent_person(key) for key in range(700)]),
        "vehicle_intake": gen.delivered([gen.sent_vehicle(key) for key in range(400)]),
        "rating_intake": gen.delivered(
            [
                rows.sent_score(
                    key,
                    gen.mostly(gen.key(TRIP_IDS), [None]),
                    gen.mostly(gen.pick(range(1, 6)), [None, 0, 6, 300]),
                    comment=gen.pick([*TEXTS, "DEFAULT", None]),
                )
                for key in range(900)
            ]
        ),
        "trip_changes": gen.delivered([gen.change(key) for key in range(600)]),
        "key_requests": [*_rekey_requests(), *(gen.request(key) for key in range(300))],
    }
