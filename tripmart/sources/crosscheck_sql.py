"""Reference DuckDB SQL that the tests use to cross-check CSV reads and writes."""

from __future__ import annotations

from tripmart.functions.crosscheck_sql import union_all
from tripmart.sources.csv_records import LANDED_FILES
from tripmart.sources.csv_values import NULL_MARKS
from tripmart.sources.schemas import BOOLEAN, INTEGER, NUMBER, SOURCE_SCHEMAS, TEXT

CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
DOUBLE_PATTERN = r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

CONVERSIONS = {
    TEXT: "?text",
    INTEGER: r"TRY_CAST(regexp_extract(?text, '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT)",
    NUMBER: f"TRY_CAST(regexp_extract(?text, '^{DOUBLE_PATTERN}$') AS DOUBLE)",
    BOOLEAN: "CASE ?text WHEN 'True' THEN true WHEN 'False' THEN false END",
}


def unless_null_mark(text: str) -> str:
    """Build a SQL expression that converts null markers in ``text`` to NULL."""
    return f"(CASE WHEN {text} NOT IN {NULL_MARKS} THEN {text} END)"


def csv_round_trip_sql(table: str) -> str:
    """Build SQL for a source table's expected contents after a CSV round trip."""
    converters = {
        TEXT: unless_null_mark,
        NUMBER: "CASE WHEN NOT isnan({0}) THEN {0} END".format,
    }
    columns = ", ".join(
        f"{converters.get(column.dataType, str)(column.name)} AS {column.name}"
        for column in SOURCE_SCHEMAS[table]
    )
    return f"(SELECT {columns} FROM {table})"


def parsed_records_sql(table: str) -> str:
    """Build SQL to parse a table's landed records into ``fields``, typed columns and ``status``."""
    schema = SOURCE_SCHEMAS[table]
    raw_fields = {
        column: f"fields[{position}]" for position, column in enumerate(schema, start=1)
    }
    typed_columns = ", ".join(
        f"{CONVERSIONS[column.dataType].replace('?text', text)} AS {column.name}"
        for column, text in raw_fields.items()
    )
    has_cast_failure = " OR ".join(
        f"({text} IS NOT NULL AND {column.name} IS NULL)"
        for column, text in raw_fields.items()
    )
    unquoted = """(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END)"""
    extracted_fields = (
        f"regexp_extract_all(record_text || ',', '({CSV_FIELD_PATTERN}),', 1)"
    )
    return f"""(
        SELECT *,
               CASE WHEN record_text = '{",".join(schema.names)}' THEN 'header'
                    WHEN NOT regexp_full_match(record_text || ',', '(({CSV_FIELD_PATTERN}),){{{len(schema)}}}')
                        THEN 'bad_shape'
                    WHEN {has_cast_failure} THEN 'bad_value'
                    ELSE 'sound' END AS status
        FROM (
            SELECT *, {typed_columns}
            FROM (
                SELECT *, [{unless_null_mark(unquoted)} FOR f IN {extracted_fields}] AS fields
                FROM raw_records WHERE file_name = '{table}.csv'
            )
        )
    )"""


def valid_records_sql(table: str) -> str:
    """Build SQL selecting ``record_id``, ``run_date`` and the typed columns of valid records."""
    columns = ", ".join(SOURCE_SCHEMAS[table].names)
    return f"""(
        SELECT record_id, run_date, {columns} FROM {parsed_records_sql(table)} WHERE status = 'sound'
    )"""


CSV_READ_HOTELS_SQL = f"SELECT * FROM {valid_records_sql('hotel')}"

CSV_ROUND_TRIP_CUSTOMERS_SQL = f"SELECT * FROM {csv_round_trip_sql('customers')}"

_STATUSES = union_all(
    f"SELECT record_id, status FROM {parsed_records_sql(table)}"
    for table in LANDED_FILES.values()
)

CSV_ROW_COUNTS_SQL = f"""
SELECT run_date, file_name, count(*) AS records,
       sum((status = 'header')::INT)::BIGINT AS headers,
       sum((status = 'bad_shape')::INT)::BIGINT AS bad_shape,
       sum((status = 'bad_value')::INT)::BIGINT AS bad_value,
       sum((status = 'sound')::INT)::BIGINT AS data_rows
FROM raw_records LEFT JOIN ({_STATUSES}) USING (record_id)
GROUP BY run_date, file_name
"""
