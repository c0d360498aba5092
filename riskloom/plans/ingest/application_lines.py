"""Parse, validate and upsert applications that branches deliver as raw CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    col,
    count,
    count_if,
    desc,
    lit,
    pmod,
    posexplode_outer,
    row_number,
    struct,
    when,
    xxhash64,
)

from riskloom.functions.csv_fields import (
    field_type_flag,
    missing_to_null,
    parse_identifier,
    parse_number,
    split_record,
    infer_type_from_flags,
)
from riskloom.functions.scalar import nan_to_null
from riskloom.sources.schemas import APPLICANT_ID
from riskloom.sources.stored_table import VersionedTable
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import materialize, resolve_output_folder, write_tables

# The fields of a CSV line, in order, and the prefix that identifies a header line.
TEXT_FIELDS = ("code_gender", "organization_type")
NUMERIC_FIELDS = (
    "cnt_children",
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "days_employed",
    "ext_source_2",
    "flag_document_3",
)
LINE_FIELDS = (APPLICANT_ID, *TEXT_FIELDS, *NUMERIC_FIELDS)
HEADER_PREFIX = "SK_ID_CURR"

OUTCOME_OK = "ok"


def split_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and empty lines, and add ``fields``, which is null for a malformed line."""
    line = col("line")
    records = lines.where((line != "") & ~line.startswith(HEADER_PREFIX))
    return records.withColumn("fields", split_record(line, len(LINE_FIELDS)))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``outcome`` and, if it is ``ok``, its typed fields. Supports streaming.

    The other outcomes are ``malformed`` and ``bad_id``. An unparseable number does not reject
    the line: it is coerced to null and counted in ``n_coerced``.
    """
    fields = col("fields")
    keyed_df = split_lines(lines).withColumn(APPLICANT_ID, parse_identifier(fields[0]))
    is_ok = col(APPLICANT_ID).isNotNull()
    raw_fields_df = keyed_df.select(
        *lines.columns,
        when(is_ok, OUTCOME_OK)
        .when(fields.isNull(), "malformed")
        .otherwise("bad_id")
        .alias("outcome"),
        APPLICANT_ID,
        *(
            when(is_ok, missing_to_null(fields[LINE_FIELDS.index(name)])).alias(name)
            for name in (*TEXT_FIELDS, *NUMERIC_FIELDS)
        ),
    )
    n_non_null = sum(col(name).isNotNull().cast("int") for name in NUMERIC_FIELDS)
    numeric_exprs = {name: parse_number(col(name)) for name in NUMERIC_FIELDS}
    typed_df = raw_fields_df.withColumns(numeric_exprs | {"n_given": n_non_null})
    n_coerced = when(is_ok, col("n_given") - n_non_null)
    return typed_df.withColumn("n_coerced", n_coerced).drop("n_given")


def application_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw CSV lines into a typed table and quarantine the invalid lines.

    Returns the outcome and fields of every line.
    """
    parsed_df = materialize(
        parse_lines(read_table(spark, data_dir, "application_lines"))
    )
    is_ok = col("outcome") == OUTCOME_OK
    outputs = {
        "applications": parsed_df.where(is_ok).drop("line", "outcome"),
        "quarantine": parsed_df.where(~is_ok).select(
            "line_id", "file_name", "line", "outcome"
        ),
    }
    write_tables(
        outputs, resolve_output_folder(spark, "application_csv_ingest", output_dir)
    )
    return parsed_df.select("line_id", "outcome", *LINE_FIELDS, "n_coerced")


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each input file's column types from all of its well-formed lines.

    Shows which files would load with an unexpected schema in a tool that uses schema inference.
    """
    lines = split_lines(read_table(spark, data_dir, "application_lines"))
    exploded_df = lines.select(
        "file_name", posexplode_outer("fields").alias("index", "field")
    )
    field = missing_to_null(col("field"))
    return (
        exploded_df.where("index IS NOT NULL")
        .groupBy("file_name", (col("index") + 1).alias("position"))
        .agg(
            count("*").alias("n_lines"),
            count_if(field.isNull()).alias("n_missing"),
            infer_type_from_flags(bit_or(field_type_flag(field))).alias("data_type"),
        )
    )


def initialize_applicant_table(table: VersionedTable, applications: DataFrame) -> None:
    """Write the applications to score, keeping only the fields that a CSV line can update."""
    table.replace(
        applications.select(
            APPLICANT_ID,
            *TEXT_FIELDS,
            *(nan_to_null(name).alias(name) for name in NUMERIC_FIELDS),
            lit(None).cast("bigint").alias("line_id"),
            lit("kept").alias("origin"),
            lit(None).cast("timestamp_ntz").alias("sent_at"),
        )
    )


def upsert_application_lines(
    table: VersionedTable, lines: DataFrame, batch_id: str
) -> None:
    """Upsert a batch of lines into the applicant table.

    Keeps the line with the latest ``sent_at`` per applicant, breaking ties by highest ``line_id``.
    Both are stored with the row, so late-arriving and duplicate lines cannot overwrite a newer
    record and batches can be applied in any order.
    """
    valid_df = parse_lines(lines).where(col("outcome") == OUTCOME_OK)
    # Spark keeps one line per applicant on the map side, so bulk duplicates are not shuffled.
    latest_first = Window.partitionBy(APPLICANT_ID).orderBy(
        desc("sent_at"), desc("line_id")
    )
    latest_df = valid_df.withColumn("age", row_number().over(latest_first)).where(
        "age = 1"
    )
    version = struct("sent_at", "line_id")
    existing_df = table.read().select(
        APPLICANT_ID, "origin", version.alias("stored_version")
    )
    new_or_updated_df = latest_df.join(existing_df, APPLICANT_ID, "left").where(
        col("origin").isNull() | (version > col("stored_version"))
    )
    origin = when(col("origin").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    changes_df = new_or_updated_df.select(
        *LINE_FIELDS, "line_id", origin.alias("origin"), "sent_at"
    )
    table.upsert(changes_df, [APPLICANT_ID], batch_id)


def application_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Upsert new and updated applications into the table of applicants to score.

    The input files are merged in ``n_batches`` commits, so an interrupted run loses at most one
    batch of work. ``origin`` indicates whether a row was kept, updated or inserted.
    """
    folder = resolve_output_folder(spark, "application_upsert", output_dir)
    table = VersionedTable(spark, f"{folder}/applicants")
    if not table.exists():
        initialize_applicant_table(
            table, read_table(spark, data_dir, "application_test")
        )
    lines = read_table(spark, data_dir, "application_lines")
    file_bucket = pmod(xxhash64("file_name"), lit(n_batches))
    # Derive the batch ID from its content, so a rerun skips the batch only if it is unchanged.
    row_hash = xxhash64("line_id", "sent_at", "line")
    batch_stats_df = lines.groupBy(file_bucket).agg(count("*"), bit_xor(row_hash))
    for bucket, n_lines, checksum in sorted(batch_stats_df.collect()):
        batch_id = f"{n_lines} lines, checksum {checksum}"
        upsert_application_lines(table, lines.where(file_bucket == bucket), batch_id)
    return table.read().drop("sent_at")
