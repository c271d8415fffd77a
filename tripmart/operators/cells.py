"""Unpivot tables to one row per cell, so all columns can be profiled in one scan and one shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, length, when

from tripmart.functions.measures import total
from tripmart.functions.text import quoted
from tripmart.operators.frames import literal_frame, union_all

# A cell's value is stored in one of these two columns. Both are null if the value is null.
VALUE_COLUMNS = ["number", "text"]

_NUMBER_CASTS = {
    "bigint": "{}",
    "int": "{}",
    "boolean": "CAST({} AS INT)",
    "date": "unix_date({})",
}
# Adding zero normalizes -0.0 to 0.0, so the two stay equal when cast to strings.
_TEXT_CASTS = {"double": "{} + 0D"}


def cells(df: DataFrame, column_ids: Mapping[str, int]) -> DataFrame:
    """Unpivot the given columns into rows of ``column_id`` and value.

    Two cells of a column have the same ``number`` and ``text`` if and only if their values are equal.
    """
    dtypes = dict(df.dtypes)

    def build_cell_sql(name: str, column_id: int) -> str:
        number_sql, text_sql = "NULL", "NULL"
        if dtypes[name] in _NUMBER_CASTS:
            number_sql = _NUMBER_CASTS[dtypes[name]].format(quoted(name))
        else:
            text_sql = _TEXT_CASTS.get(dtypes[name], "{}").format(quoted(name))
        return f"{column_id}, CAST({number_sql} AS BIGINT), CAST({text_sql} AS STRING)"

    stack_args = ", ".join(
        build_cell_sql(name, column_id) for name, column_id in column_ids.items()
    )
    return df.selectExpr(
        f"stack({len(column_ids)}, {stack_args}) AS (column_id, number, text)"
    )


class ColumnIndex:
    """Assigns ids to the columns of several tables, so their cells can share one DataFrame."""

    def __init__(self, columns: Sequence[tuple[str, str]]):
        self.ids = {
            column: column_id for column_id, column in enumerate(dict.fromkeys(columns))
        }

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> ColumnIndex:
        """Build an index of all columns in the given tables."""
        return cls(
            [(table, name) for table, df in tables.items() for name in df.columns]
        )

    def cells(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Unpivot the indexed columns, scanning each table once."""
        ids_by_table: dict[str, dict[str, int]] = {}
        for (table, name), column_id in self.ids.items():
            ids_by_table.setdefault(table, {})[name] = column_id
        return union_all(
            cells(tables[table], ids) for table, ids in ids_by_table.items()
        )

    def label(self, metrics: DataFrame) -> DataFrame:
        """Replace ``column_id`` in the metrics with the table and column names.

        Every indexed column gets a row; its metrics are null if its table is empty.
        """
        names_df = literal_frame(
            metrics.sparkSession,
            [(column_id, *column) for column, column_id in self.ids.items()],
            "column_id int, table_name string, column_name string",
        )
        return names_df.join(broadcast(metrics), "column_id", "left").drop("column_id")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and distinct counts for each column of each table.

    ``top_value_rows`` is the row count of the most frequent value, which indicates skew.
    ``max_length`` is the maximum length of a string column, in code points.
    """
    column_index = ColumnIndex.of(tables)
    string_column_ids = [
        column_index.ids[table, name]
        for table, df in tables.items()
        for name, data_type in df.dtypes
        if data_type == "string"
    ]
    is_null = col("number").isNull() & col("text").isNull()
    count_exprs = {
        "row_count": F.sum("count"),
        "null_values": total(when(is_null, col("count"))),
        "distinct_values": count_if(~is_null),
        "top_value_rows": F.max(when(~is_null, col("count"))),
    }
    metrics = (
        column_index.cells(tables)
        .groupBy("column_id", *VALUE_COLUMNS)
        .count()
        .groupBy("column_id")
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.max(when(col("column_id").isin(string_column_ids), length("text"))).alias(
                "max_length"
            ),
        )
    )
    return column_index.label(metrics).fillna(0, list(count_exprs))
