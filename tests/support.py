"""Builders for raw lines and tables, and helpers for comparing results."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from footfall.functions.clock import MONTHS
from footfall.plans.definitions import with_ctes
from footfall.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
}


def log_line(
    address="10.0.0.1",
    time=datetime(2024, 3, 8, 12),
    request="/",
    status=200,
    size=100,
    referer="-",
    agent="UA",
    method="GET",
):
    if isinstance(time, datetime):
        time = (
            f"{time:%d}/{MONTHS[time.month - 1]}/{time.year:04d}:{time:%H:%M:%S} +0800"
        )
    return (
        f'{address} - - [{time}] "{method} {request} HTTP/1.1" {status} {size} '
        f'"{referer}" "{agent}"'
    )


def make_position_line(imsi, loc, time, imei="d1", status=0):
    return f"{imsi}\t{imei}\t{status}\t{loc}\t{time}"


def make_network_line(imsi, loc, time, imei="d1", url="a.example"):
    return f"{imsi}\t{imei}\t{loc}\t{time}\t{url}"


def make_arrow_table(data, schema):
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    columns = {
        name: pa.array([row[index] for row in data], ARROW_TYPES[data_type])
        for index, (name, data_type) in enumerate(fields)
    }
    return pa.table(columns)


def make_df(spark, data, schema):
    """Create a DataFrame from tuples. `schema` is a flat DDL string or a raw table name."""
    return spark.createDataFrame(make_arrow_table(list(data), schema))


def make_lines_df(spark, lines):
    return make_df(spark, enumerate(lines), "line_id bigint, line string")


def write_parquet(path, data, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(list(data), schema), path)
    return str(path)


def write_lines(path, lines, encoding="utf-8"):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text("".join(f"{line}\n" for line in lines), encoding=encoding)
    return str(path)


def read_output_lines(output_dir):
    """Read the lines of a directory's part files, in file name order."""
    text = "".join(
        part.read_text("utf-8") for part in sorted(Path(output_dir).glob("part-*"))
    )
    return text.split("\n")[:-1]


def connect_database(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def select(connection, cte_names, statement):
    """Run a DuckDB statement with the named shared CTEs and return its rows."""
    return connection.sql(with_ctes(f"-- uses: {cte_names}\n{statement}")).fetchall()


def to_multiset(rows):
    """Return rows as a multiset, with doubles rounded to ten significant digits."""
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def collect_sorted_rows(df):
    """Collect the rows of a DataFrame as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def sum_row_metrics(task_end_events):
    """Sum the input, shuffle write and output row counts across task-end events."""
    metrics = [
        ("Input Metrics", "Records Read"),
        ("Shuffle Write Metrics", "Shuffle Records Written"),
        ("Output Metrics", "Records Written"),
    ]
    return [
        sum(event["Task Metrics"][group][name] for event in task_end_events)
        for group, name in metrics
    ]


def sum_byte_metrics(task_end_events):
    """Sum the shuffle write and output byte counts across task-end events."""
    metrics = [
        ("Shuffle Write Metrics", "Shuffle Bytes Written"),
        ("Output Metrics", "Bytes Written"),
    ]
    return [
        sum(event["Task Metrics"][group][name] for event in task_end_events)
        for group, name in metrics
    ]


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]
