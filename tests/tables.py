"""Helpers for writing and reading source tables in tests."""

from __future__ import annotations

import random
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.sources.schemas import SCHEMAS

NAN = float("nan")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Synthetic category values that tend to break column names, SQL strings and CSV files.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "nan",
    "NA",
    "XNA",
    "Active ",
    "active",
    "it's `odd`",
    'say "a,b"',
    "back\\slash ${x} {x}",
    "two\nlines",
    "a.b",
    "\U0001f600",
    "～",
    "x" * 210,
    "x" * 211,
]

# Synthetic raw CSV lines, most of them deliberately malformed.
EDGE_CASE_LINES = [
    None,
    "",
    " ",
    '7,"F","a ""b"", c",1,2,3,4,5,.5,True',
    '"8.0",,"",+1., 2e3 ,-.5E-1, NA ,1d,Infinity,False ',
    '9,F,"two\nlines",1,2,3,4,5,6,7',
    "10,F,x,1,2,3,4,5,6,7\n",
    '11,F,a"b,1,2,3,4,5,6,7',
    '12,F,"open,1,2,3,4,5,6,7',
    '13,F,"a"b,1,2,3,4,5,6,7',
    "14,F,x,1,2,3,4,5,6",
    "15,F,x,1,2,3,4,5,6,7,8",
    " 16,F,x,1,2,3,4,5,6,7",
    "17.00,F,x,1,2,3,4,5,6,7",
    "1234567890123456789,F,x,1,2,3,4,5,6,7",
    "١٨,F,x,١,2,3,4,5,6,7",
    "19,null,N/A,١,0x1,1_0,e5,.,\t1,true",
    ",,,,,,,,,",
]


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the table's declared schema, with nulls for missing columns."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in SCHEMAS[table].items()
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_sources(output_dir: Path, **tables: list[dict]) -> str:
    """Write every source table and return the directory path. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(output_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(output_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_pandas(data_dir: str, table: str) -> pd.DataFrame:
    """Read a Parquet table into pandas, which does not distinguish null from NaN."""
    return pd.read_parquet(f"{data_dir}/{table}.parquet")


def write_dirty_copy(source_dir: str, output_dir: Path) -> str:
    """Copy the source tables, injecting nulls, edge cases and duplicates where their keys allow."""
    rng = random.Random(7)
    edge_cases_by_type = {
        "bigint": [None, 1],
        "int": [None, 0, -1, 1, 365243],
        "double": [None, NAN, 0.0, -0.0, -1.0, 365243.0],
        "string": [None, None, None, *EDGE_CASE_TEXTS],
        "timestamp_ntz": [None],
    }
    tables = {table: read_rows(source_dir, table) for table in SCHEMAS}
    for table, rows in tables.items():
        key, *non_key_columns = SCHEMAS[table]
        for column in non_key_columns:
            if column in ("target", "file_name", "line"):
                continue
            values = edge_cases_by_type[SCHEMAS[table][column]]
            values = (
                values if column == "organization_type" else rng.choices(values, k=4)
            )
            for row in rng.sample(
                rows, max(len(rows) // 12, min(len(values), len(rows) // 2))
            ):
                row[column] = rng.choice(values)
        if len({row[key] for row in rows}) < len(rows):
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
    tables["application_test"][0]["sk_id_curr"] = tables["application_train"][0][
        "sk_id_curr"
    ]
    tables["application_test"].append({"sk_id_curr": 2})
    tables["application_train"].append({"sk_id_curr": 3, "target": 2})
    sent_at = next(
        row["sent_at"] for row in tables["application_lines"] if row["sent_at"]
    )
    tables["application_lines"] += [
        {
            "line_id": 10_000 + n,
            "file_name": f"odd_{n % 9}.csv",
            "sent_at": sent_at,
            "line": line,
        }
        for n, line in enumerate(EDGE_CASE_LINES * 2)
    ]
    return write_sources(output_dir, **tables)
