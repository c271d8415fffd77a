"""Small input tables with a high density of edge cases.

All data is synthetic, including the deliberately corrupted text and records. Values are drawn from
short lists so that ties, collisions and boundary cases are common.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from hashlib import md5

from tripmart.sources.schemas import SOURCE_SCHEMAS

NAN = float("nan")

EDGE_CASE_STRINGS = [
    *[
        None,
        "",
        " ",
        "NA",
        " NA",
        "null",
        "None",
        "#N/A",
        "\\N",
        "#first",
        "plain",
        "Plain ",
    ],
    *[
        "a,b",
        'say "hi"',
        '"',
        '""',
        '"quoted"',
        "back\\slash",
        "ends\\",
        '\\"',
        "tab\t",
    ],
    *["two\nlines", "crlf\r\nline", "lone\rreturn", "\n", "café", "café", "Жук", "🛫"],
]
LOCATIONS = [
    None,
    "",
    "Aville",
    "aville",
    " AVILLE ",
    "Btown",
    "Жук",
    "ЖУК",
    "NA",
    "two\nlines",
]
SCORES = [None, NAN, 0.0, 7.5, 7.5, 8.0, 1e-7, 1.5e10, float("inf")]
EDGE_CASE_DATES = [
    *[
        None,
        "",
        "NA",
        "2023-02-29",
        "2024-13-01",
        "2024-1-5",
        "20240105",
        "2024",
        "0000-01-01",
    ],
    *[
        " 2024-01-05",
        "2024-01-05 ",
        "2024-01-05\n",
        "2024-01-05T10:00",
        "05/01/2024",
        "２０２４-01-05",
    ],
    *[
        "1900-01-01",
        "2009-12-31",
        "2010-01-01",
        "2024-02-29",
        "2025-01-11",
        "2025-01-12",
    ],
    *[
        "2025-01-18",
        "2025-01-19",
        "2099-12-31",
        "9999-12-31",
        "0001-01-01",
        "1582-10-10",
    ],
]
EDGE_CASE_PRICES = [None, None, 0, -1, -250, 65_535, 65_536, 2_000_000_000]
TRAVEL_CLASSES = [
    *["Economy"] * 6,
    " economy",
    "ECONOMY ",
    "Business",
    "First' OR '1'='1",
    "",
    None,
]
DURATIONS = [
    *[
        "2h 05m",
        "0h 35m",
        "9999h 9999m",
        "125 min",
        "0 min",
        "12345 min",
        "2H 05M",
        "2h  5m",
    ],
    *["2h 05m\n", "２h 05m", "tbd", "", None],
]
AIRCRAFT_IDS = ["9004", "09004", "9E2", "NA", "null", "", "QX1", "qx1"]

EXTRACT_DATES = [
    date(2021, 12, 31),
    date(2022, 6, 30),
    date(2023, 6, 30),
    date(2025, 1, 10),
]
RUN_DATES = [date(2025, 1, 9), date(2025, 1, 10), date(2025, 1, 11)]

# The night daylight saving time starts in New York, which must not affect wall-clock timestamps.
FEED_START = datetime(2025, 3, 8, 23, 0)
DELAYS = [
    timedelta(0),
    timedelta(hours=1),
    timedelta(hours=1, microseconds=1),
    timedelta(days=2),
]

MALFORMED_FIELDS = [
    *[
        '"open',
        'in"side',
        '"a"b',
        ' "a"',
        "twelve",
        "1.5",
        "1.00",
        "+1",
        " 1",
        "1\n",
        "１",
        "1e3",
    ],
    *[
        "9223372036854775808",
        "-9223372036854775808.0",
        "007",
        "-0",
        "true",
        '"NA"',
        '"12"',
        "a,b",
    ],
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table. Rows that share a key are always exact duplicates."""
    generator = _RowGenerator(seed)
    flights = {
        (row["trip_id"], row["flight_number"], row["seat_number"]): row
        for row in (generator.flight() for _ in range(900))
    }
    return {
        "aircrafts": [
            generator.row("aircrafts", aircraft_id=code) for code in AIRCRAFT_IDS
        ],
        "airlines": [
            generator.row("airlines", airline_id=airline_id) for airline_id in range(4)
        ],
        "airports": [generator.airport(airport_id) for airport_id in range(7)],
        "customers": [generator.customer(customer_id) for customer_id in range(-2, 40)],
        "hotel": [generator.hotel(hotel_id) for hotel_id in range(30)],
        "flight_bookings": generator.with_copies(flights.values()),
        "hotel_bookings": generator.with_copies(
            generator.stay(trip_id) for trip_id in range(100, 400)
        ),
        "customer_extracts": generator.extracts(generator.customer, range(5, 45)),
        "hotel_extracts": generator.extracts(generator.hotel, range(3, 33)),
        "flight_changes": generator.with_copies(
            generator.change(n, flights) for n in range(300)
        ),
        "raw_records": generator.records(),
        "customer_history": [
            generator.version(n, generator.customer, "customer_id") for n in range(120)
        ],
        "hotel_history": [
            generator.version(n, generator.hotel, "hotel_id") for n in range(120)
        ],
        "fare_quotes": generator.with_copies(map(generator.quote, range(200))),
    }


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.known: dict[tuple, dict] = {}

    def mostly(self, default, edge_cases: list):
        return default if self.random.random() < 0.8 else self.pick(edge_cases)

    def with_copies(self, rows) -> list[dict]:
        duplicated = [row for row in rows for _ in range(self.mostly(1, [1, 2, 3]))]
        return self.random.sample(duplicated, len(duplicated))

    def row(self, table: str, **values) -> dict:
        return {
            name: self.pick(EDGE_CASE_STRINGS) for name in SOURCE_SCHEMAS[table].names
        } | values

    def day(self, trip_id: int, offset_days: int) -> str | None:
        valid_date = date(2022, 1, 1) + timedelta(days=trip_id % 56 * 20 + offset_days)
        return self.mostly(valid_date.isoformat(), EDGE_CASE_DATES)

    def traveller(self, trip_id: int) -> int | None:
        return self.mostly(7 if trip_id % 3 == 0 else trip_id % 47, [None, 0, 99])

    def airport(self, airport_id: int) -> dict:
        location = {
            "city": LOCATIONS[airport_id],
            "latitude": self.pick(SCORES),
            "longitude": 10.0 * airport_id,
        }
        return self.row("airports", airport_id=airport_id, **location)

    def customer(self, customer_id: int) -> dict:
        new_row = self.row(
            "customers",
            customer_id=customer_id,
            customer_first_name=self.mostly(
                self.pick(["Ann", " ann", "Жук", "ЖУК"]), EDGE_CASE_STRINGS
            ),
            customer_family_name=self.mostly("Lee", EDGE_CASE_STRINGS),
            customer_birth_date=self.mostly(
                f"19{self.pick(range(80, 90))}-01-01", EDGE_CASE_DATES
            ),
            customer_country=self.pick(LOCATIONS),
            customer_phone_number=self.mostly(2**62 + self.pick(range(40)), [None]),
        )
        return self.known.setdefault(("customers", customer_id), new_row)

    def hotel(self, hotel_id: int) -> dict:
        new_row = self.row(
            "hotel",
            hotel_id=hotel_id,
            city=self.pick(LOCATIONS),
            country=self.pick(LOCATIONS[:3]),
            hotel_score=self.pick(SCORES),
        )
        return self.known.setdefault(("hotel", hotel_id), new_row)

    def flight(self) -> dict:
        trip_id = self.pick(range(300))
        return {
            "trip_id": trip_id,
            "customer_id": self.traveller(trip_id),
            "flight_number": self.mostly(
                self.pick(["AB1", "ab1", "ЖУ2"]), ["", "NA", "🛫", "Ａ"]
            ),
            "airline_id": self.mostly(self.pick(range(3)), [None, 77]),
            "aircraft_id": self.mostly(self.pick(AIRCRAFT_IDS), [None, "unknown"]),
            "airport_src": self.mostly(self.pick(range(3)), [None, 4, 5, 88]),
            "airport_dst": self.mostly(self.pick(range(1, 4)), [None, 4, 5, 88]),
            "departure_time": self.pick([None, "", "9:00", "10:11:12", "10:11:12"]),
            "departure_date": self.day(trip_id, self.pick(range(3))),
            "flight_duration": self.pick(DURATIONS),
            "travel_class": self.pick(TRAVEL_CLASSES),
            "seat_number": self.pick(["1A", "1a", "10A", "2B"]),
            "price": self.mostly(self.pick(range(95, 106)), EDGE_CASE_PRICES),
        }

    def stay(self, trip_id: int) -> dict:
        return {
            "trip_id": trip_id,
            "customer_id": self.traveller(trip_id),
            "hotel_id": self.mostly(self.pick(range(20)), [None, 0, 99]),
            "check_in_date": self.day(trip_id, self.pick(range(5))),
            "check_out_date": self.day(trip_id, self.pick(range(3, 8))),
            "price": self.mostly(self.pick([100, 200, 333]), EDGE_CASE_PRICES),
            "breakfast_included": self.pick([True, False, None]),
        }

    def extracts(self, make_row, ids: range) -> list[dict]:
        rows = []
        for entity_id in ids:
            for extract_date in self.random.sample(
                EXTRACT_DATES, self.pick([1, 3, 4, 4])
            ):
                row, other_row = make_row(entity_id), make_row(self.pick(ids))
                changed_columns = self.random.sample(
                    list(row)[1:], self.pick([0, 0, 1, 2])
                )
                rows.append(row | {name: other_row[name] for name in changed_columns})
                rows[-1]["extract_date"] = extract_date
        return self.with_copies(rows)

    def version(self, version_id: int, make_row, key_column: str) -> dict:
        natural_key = self.pick(range(15))
        timestamps = [FEED_START + delay for delay in DELAYS]
        attributes = dict(make_row(natural_key + self.pick([0, 1])))
        surrogate_key = md5(str(natural_key).encode()).hexdigest()
        del attributes[key_column]
        return attributes | {
            "version_id": version_id,
            f"sk_{key_column}": self.mostly(
                surrogate_key, [None, surrogate_key.upper()]
            ),
            f"nk_{key_column}": natural_key,
            "dbt_valid_from": self.mostly(self.pick(timestamps), [None]),
            "dbt_valid_to": self.pick([None, None, *timestamps]),
        }

    def quote(self, quote_id: int) -> dict:
        flight = self.flight()
        shared_columns = [
            "airport_src",
            "airport_dst",
            "travel_class",
            "departure_date",
        ]
        return {name: flight[name] for name in shared_columns} | {
            "quote_id": quote_id,
            "list_price": self.mostly(100, EDGE_CASE_PRICES),
            "quoted_price": flight["price"],
            "booked": self.pick([True, False, None]),
        }

    def change(self, change_id: int, flights: dict) -> dict:
        offset = timedelta(
            minutes=15 * self.pick(range(40)), microseconds=self.mostly(0, [1])
        )
        key = dict(
            zip(
                ["trip_id", "flight_number", "seat_number"],
                self.pick(list(flights)[:60]),
            )
        )
        return {
            **self.flight(),
            **self.mostly(key, [{}]),
            "change_id": change_id,
            "change_kind": self.pick(
                ["insert", "update", "update", "delete", "DELETE"]
            ),
            "changed_at": FEED_START + offset,
            "received_at": FEED_START + offset + self.pick(DELAYS),
        }

    def field(self, value) -> str:
        if value is None:
            return self.pick(["", "NA", "null", '""'])
        if isinstance(value, int) and not isinstance(value, bool):
            return self.mostly(str(value), [f"{value}.0"])
        text = str(value)
        needs_quotes = any(character in text for character in ',"\r\n')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def record(self, row: dict) -> str:
        fields = [self.field(value) for value in row.values()]
        if self.random.random() < 0.4:
            fields[self.pick(range(len(fields)))] = self.pick(
                [*MALFORMED_FIELDS, "", ""]
            )
        text = ",".join(fields)
        return self.mostly(
            text, [text, text, text[: len(text) // 2], "", ",".join(row)]
        )

    def records(self) -> list[dict]:
        row_factories = {
            "customers.csv": self.customer,
            "hotel.csv": self.hotel,
            "flight_bookings.csv": lambda _: self.flight(),
            "hotel_bookings.csv": self.stay,
            "Hotel.csv": self.hotel,
        }
        raw_records = [
            (run_date, file_name, self.record(make_row(entity_id)))
            for file_name, make_row in row_factories.items()
            for run_date, num_rows in zip(
                RUN_DATES, self.random.sample([0, 2, 80, 80], 3)
            )
            for entity_id in range(num_rows)
        ]
        return [
            {
                "record_id": record_id,
                "run_date": run_date,
                "file_name": file_name,
                "record_text": text,
            }
            for record_id, (run_date, file_name, text) in enumerate(
                self.with_copies(raw_records)
            )
        ]
