"""Schemas, primary keys and foreign keys of the booking system's tables.

Dates and times arrive as strings and are not parsed until a fact table is built.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
NUMBER = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SOURCE_SCHEMAS = {
    "aircrafts": _build_schema(
        aircraft_name=TEXT, aircraft_iata=TEXT, aircraft_icao=TEXT, aircraft_id=TEXT
    ),
    "airlines": _build_schema(
        airline_id=INTEGER,
        airline_name=TEXT,
        country=TEXT,
        airline_iata=TEXT,
        airline_icao=TEXT,
        alias=TEXT,
    ),
    "airports": _build_schema(
        airport_id=INTEGER,
        airport_name=TEXT,
        city=TEXT,
        latitude=NUMBER,
        longitude=NUMBER,
    ),
    "customers": _build_schema(
        customer_id=INTEGER,
        customer_first_name=TEXT,
        customer_family_name=TEXT,
        customer_gender=TEXT,
        customer_birth_date=TEXT,
        customer_country=TEXT,
        customer_phone_number=INTEGER,
    ),
    "hotel": _build_schema(
        hotel_id=INTEGER,
        hotel_name=TEXT,
        hotel_address=TEXT,
        city=TEXT,
        country=TEXT,
        hotel_score=NUMBER,
    ),
    "flight_bookings": _build_schema(
        trip_id=INTEGER,
        customer_id=INTEGER,
        flight_number=TEXT,
        airline_id=INTEGER,
        aircraft_id=TEXT,
        airport_src=INTEGER,
        airport_dst=INTEGER,
        departure_time=TEXT,
        departure_date=TEXT,
        flight_duration=TEXT,
        travel_class=TEXT,
        seat_number=TEXT,
        price=INTEGER,
    ),
    "hotel_bookings": _build_schema(
        trip_id=INTEGER,
        customer_id=INTEGER,
        hotel_id=INTEGER,
        check_in_date=TEXT,
        check_out_date=TEXT,
        price=INTEGER,
        breakfast_included=BOOLEAN,
    ),
}

_CHANGE_METADATA_SCHEMA = _build_schema(
    change_id=INTEGER,
    change_kind=TEXT,
    changed_at=TIMESTAMP_NTZ,
    received_at=TIMESTAMP_NTZ,
)

# Additional inputs: historical extracts, CDC events, raw CSV records and pricing experiment quotes.
FEED_SCHEMAS = {
    "customer_extracts": StructType(
        [*SOURCE_SCHEMAS["customers"], *_build_schema(extract_date=DATE)]
    ),
    "hotel_extracts": StructType(
        [*SOURCE_SCHEMAS["hotel"], *_build_schema(extract_date=DATE)]
    ),
    "flight_changes": StructType(
        [*_CHANGE_METADATA_SCHEMA, *SOURCE_SCHEMAS["flight_bookings"]]
    ),
    "raw_records": _build_schema(
        record_id=INTEGER, run_date=DATE, file_name=TEXT, record_text=TEXT
    ),
    "fare_quotes": _build_schema(
        quote_id=INTEGER,
        airport_src=INTEGER,
        airport_dst=INTEGER,
        travel_class=TEXT,
        departure_date=TEXT,
        list_price=INTEGER,
        quoted_price=INTEGER,
        booked=BOOLEAN,
    ),
}


def _build_history_schema(table_name: str) -> StructType:
    id_column, *attributes = SOURCE_SCHEMAS[table_name]
    key_types = {
        "version_id": INTEGER,
        f"sk_{id_column.name}": TEXT,
        f"nk_{id_column.name}": INTEGER,
    }
    validity_fields = _build_schema(
        dbt_valid_from=TIMESTAMP_NTZ, dbt_valid_to=TIMESTAMP_NTZ
    )
    return StructType([*_build_schema(**key_types), *attributes, *validity_fields])


# SCD Type 2 histories migrated from another warehouse, with versions numbered in write order.
HISTORY_SCHEMAS = {
    "customer_history": _build_history_schema("customers"),
    "hotel_history": _build_history_schema("hotel"),
}

SCHEMAS = {**SOURCE_SCHEMAS, **FEED_SCHEMAS, **HISTORY_SCHEMAS}

# Reference tables that branches share with the head office and therefore don't deliver.
SHARED_TABLES = ("aircrafts", "airlines", "airports")

FLIGHT_COLUMNS = SOURCE_SCHEMAS["flight_bookings"].names
FLIGHT_KEY = ["trip_id", "flight_number", "seat_number"]
ROUTE_COLUMNS = ["airport_src", "airport_dst"]

# Valid travel classes, in lowercase.
TRAVEL_CLASSES = ("economy", "premium economy", "business", "first")

PRIMARY_KEYS = {
    "aircrafts": ["aircraft_id"],
    "airlines": ["airline_id"],
    "airports": ["airport_id"],
    "customers": ["customer_id"],
    "hotel": ["hotel_id"],
    "flight_bookings": FLIGHT_KEY,
    "hotel_bookings": ["trip_id"],
}

# Maps each booking table's foreign key columns to the tables they reference.
FOREIGN_KEYS = {
    "flight_bookings": {
        "customer_id": "customers",
        "airline_id": "airlines",
        "aircraft_id": "aircrafts",
        "airport_src": "airports",
        "airport_dst": "airports",
    },
    "hotel_bookings": {"customer_id": "customers", "hotel_id": "hotel"},
}
