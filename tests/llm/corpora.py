"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df, get_sample_dir

Document = tuple[int | None, str | None]

SYLLABLES = "ka lo mi ra te su ne vo pa di é ön ñu zi ber tan".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block home bucket slot row copy digest fingerprint component_id size shard weight node piece "
    "start length ids offset sequence_id verdict kept spans matches n_words removed count key good"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words. The output is deterministic for a given seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=num_words)
    return "".join(generate_word() + separator for separator in separators).rstrip()


def generate_edge_case_documents() -> list[Document]:
    """Generate edge-case documents in shuffled order.

    Covers nulls, blanks, duplicates, overlaps, repetitive text, duplicate ids and very long texts.
    """
    passage = generate_text(1, 70)
    boilerplate = (
        "Every page of this site ends with one and the same dull line of text."
    )
    rows = [
        (-5, generate_text(2, 90)),
        (0, None),
        (1, ""),
        (2, " \t\r\n\v\f "),
        (3, "one"),
        (4, "Two  WORDS"),
        (5, f"{generate_text(3, 40)} {passage} {generate_text(4, 40)}"),
        (6, f"{passage}\n{generate_text(5, 30)}\n{passage}"),
        (7, passage.replace(" ", " \t")),
        (8, passage.upper()),
        (9, "a" * 1000),
        (10, "again and " * 200),
        (11, "\0" * 250 + "😀 中文 " * 60 + "\0" * 120),
        (12, generate_text(6, 60)),
        (12, generate_text(6, 60)),
        (13, generate_text(7, 50)),
        (13, generate_text(8, 50)),
        (14, generate_text(9, 60_000) + " " + generate_text(2, 90)),
        (15, "x7" * 40_000),
        (16, "same line\n \nother line\nsame line\n \nsame line\r\nsame line"),
        (None, generate_text(10, 50)),
        (2**40, generate_text(2, 90)),
    ]
    rows += [
        (
            100 + n,
            f"{generate_text(100 + n, n)} {boilerplate} {generate_text(200 + n % 3, 12)}",
        )
        for n in range(40)
    ]
    rows += [(200 + n, generate_text(11, 45)) for n in range(30)]
    rows += [(300 + n, passage[: 95 + n] + f"#{n}") for n in range(10)]
    rows += [(400 + n, " ".join(passage.split()[n : 18 + 2 * n])) for n in range(5)]
    random.Random(0).shuffle(rows)
    return rows


def in_order(rows: list[Document]) -> list[tuple[int, str]]:
    """Drop rows with a null id, replace null texts with empty strings, and sort by id and text."""
    valid_rows = [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]
    return sorted(valid_rows, key=lambda row: (row[0], row[1].encode()))


def documents(spark: SparkSession, rows: list[Document]) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with internal names."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES} | {
        "a.b": lit(None).cast("int")
    }
    return (
        create_df(spark, "doc_id long, text string", rows)
        .repartition(3)
        .withColumns(extra_columns)
    )


def read_sample_rows(
    table_name: str, *columns: str, size: str = "sf0.001"
) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    table = pq.read_table(
        f"{get_sample_dir(size)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))
