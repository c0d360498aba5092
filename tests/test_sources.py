from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from riskloom.jobs import JOBS
from riskloom.operators.columns import MissingColumnsError
from riskloom.operators.reshape import create_local_frame
from riskloom.sources import files, stored_table
from riskloom.sources.csv_files import (
    read_csv_with_schema,
    read_csv_infer_schema,
    write_csv,
)
from riskloom.sources.stored_table import VersionedTable
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import resolve_output_folder, shared_folder, write_table
from tests.compare import collect_rows
from tests.tables import write_sources

SCHEMA = {"id": "bigint", "text": "string", "amount": "double"}


def write_csv_file(tmp_path, content, name="table.csv"):
    (tmp_path / name).write_bytes(content.encode("utf-8"))
    return str(tmp_path / name)


@pytest.mark.parametrize("with_breaks", [[], ["a\nb", "a\r\nb", "\n"], ["a\rb"]])
def test_csv_round_trip_is_lossless(spark, tmp_path, with_breaks):
    # Synthetic edge cases that incorrect writer or reader options would alter.
    texts = [" a ", " ", 'q"q', '"', '""', "a,b", *with_breaks, "\\", '\\"', "#x"]
    texts += ["\tx\t", " NA", "None", "渔\U0001f600", "é", "﻿x", "x" * 30_000, None]
    amounts = [0.1 + 0.2, -1e-300, 1.7976931348623157e308, float("inf"), None]
    rows = [
        (2**62 + n, text, amounts[n % len(amounts)]) for n, text in enumerate(texts)
    ]
    path = str(tmp_path / "out")
    write_csv(
        create_local_frame(spark, rows, "id long, text string, amount double"), path
    )
    assert collect_rows(read_csv_with_schema(spark, path, SCHEMA), "id") == rows


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_missing_value_tokens_become_null_in_every_column(spark, tmp_path, line_end):
    lines = ["ID,TEXT,AMOUNT", "1.0,NA,nan", 'NULL,"",N/A', "3,na,", ""]
    df = read_csv_with_schema(
        spark, write_csv_file(tmp_path, line_end.join(lines)), SCHEMA
    )
    assert collect_rows(df) == [(1, None, None), (None, None, None), (3, "na", None)]


def test_large_csv_without_multiline_values_is_splittable(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    path = write_csv_file(tmp_path, "id,text,amount\n" + '1,"a ""b"", c",2\n' * 300)
    df = read_csv_with_schema(spark, path, SCHEMA)
    assert df.rdd.getNumPartitions() > 3
    assert collect_rows(df) == [(1, 'a "b", c', 2)] * 300


def test_multiline_file_leaves_other_files_splittable(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    write_csv_file(tmp_path, "id,text,amount\n" + "1,some text,2\n" * 400)
    write_csv_file(tmp_path, 'id,text,amount\n2,"a\nb",3\n', "odd name %20.csv")
    df = read_csv_with_schema(spark, str(tmp_path), SCHEMA)
    assert df.rdd.getNumPartitions() > 4
    assert collect_rows(df, "id") == [(1, "some text", 2)] * 400 + [(2, "a\nb", 3)]
    multiline_df = read_csv_with_schema(spark, str(tmp_path), SCHEMA, multi_line=True)
    assert collect_rows(multiline_df, "id") == collect_rows(df, "id")


# Synthetic files, each with a single schema violation.
@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("id,amount,text\n1,2,3\n", "header"),
        ("id,text\n1,a\n", "header"),
        ("id,text,amount\n1,a\n", "MALFORMED"),
        ("id,text,amount\n1.5,a,1\n", "no bigint: 1.5"),
        ("id,text,amount\n1,a,much\n", "no double: much"),
    ],
)
def test_csv_read_fails_on_schema_violation(spark, tmp_path, content, complaint):
    with pytest.raises(Exception, match=complaint):
        read_csv_with_schema(spark, write_csv_file(tmp_path, content), SCHEMA).collect()


def test_infers_types_of_undeclared_columns(spark, tmp_path):
    path = write_csv_file(tmp_path, "A,B,C,D,E\n1,1,True,1,1\n2,NA,False,x,2\n")
    df = read_csv_infer_schema(spark, path, {"e": "string"})
    assert (
        df.schema.simpleString()
        == "struct<a:bigint,b:double,c:boolean,d:string,e:string>"
    )
    assert collect_rows(df) == [(1, 1.0, True, "1", "1"), (2, None, False, "x", "2")]


def test_csv_table_lookup_is_case_insensitive(spark, tmp_path):
    write_csv_file(tmp_path, "SK_ID_PREV,SK_DPD\n5,1\n", "POS_CASH_balance.csv")
    df = read_table(spark, str(tmp_path), "pos_cash_balance")
    assert df.dtypes == [("sk_id_prev", "bigint"), ("sk_dpd", "int")]
    with pytest.raises(FileNotFoundError, match="bureau"):
        read_table(spark, str(tmp_path), "bureau")


@pytest.mark.parametrize("table", ["application_train", "application_test"])
def test_only_undeclared_columns_may_be_missing_from_one_split(spark, tmp_path, table):
    rows = [{"sk_id_curr": 1}]
    folder = write_sources(tmp_path, application_train=rows, application_test=rows)
    path = tmp_path / f"{table}.parquet"
    pq.write_table(pq.read_table(path).append_column("extra", [[7]]), path)
    result = JOBS["application_light"](spark, folder).select("split", "extra")
    split = table.removeprefix("application_")
    assert dict(result.collect()) == {"train": None, "test": None} | {split: 7}

    pq.write_table(pq.read_table(path).drop_columns("flag_document_3"), path)
    with pytest.raises(MissingColumnsError, match=f"{table} lacks .* flag_document_3"):
        JOBS["feature_table_full"](spark, folder)


def test_writes_fail_if_path_exists(spark, tmp_path):
    files.write_json(spark, f"{tmp_path}/a.json", {"name": "é"})
    with pytest.raises(FileExistsError):
        files.write_json(spark, f"{tmp_path}/a.json", {})
    assert files.read_json(spark, f"{tmp_path}/a.json") == {"name": "é"}
    with pytest.raises(PySparkException, match="already exists"):
        write_table(spark.range(1), str(tmp_path))


def test_each_run_gets_unique_output_folder_under_shared_folder(spark):
    first = resolve_output_folder(spark, "job")
    second = resolve_output_folder(spark, "job")
    assert first != second
    assert first.startswith(shared_folder(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def make_key_value_frame(spark, *rows):
    return create_local_frame(spark, rows, "key int, value string")


def test_key_lookup_prunes_unrelated_buckets(spark, tmp_path, small_buckets):
    table = VersionedTable(spark, tmp_path, bucket_key="key")
    table.replace(
        make_key_value_frame(spark, *((key, f"old {key}") for key in range(5000)))
    )
    table.upsert(make_key_value_frame(spark, (0, "new"), (7, "new")), ["key"], "change")
    assert len(list(tmp_path.glob("data/*"))) == 2
    # Corrupt every bucket without a lookup key so that the read fails unless it is pruned.
    paths = list(tmp_path.glob("data/*/bucket_=*/*.parquet"))
    other_paths = [
        path
        for path in paths
        if not {0, 4999} & set(pq.read_table(path)["key"].to_pylist())
    ]
    assert len(other_paths) >= 14
    for path in other_paths:
        path.write_text("corrupted")
    keys_df = create_local_frame(spark, [[0], [4999]], "key bigint")
    result = VersionedTable(spark, tmp_path).read(keys_df)
    assert collect_rows(result, "key") == [(0, "new"), (4999, "old 4999")]


def test_upsert_replaces_by_key_and_skips_replayed_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_PENDING_CHANGES", 2)
    table = VersionedTable(spark, tmp_path)
    table.replace(make_key_value_frame(spark, (0, "old"), (9, "kept")))
    first_version = table.read()
    expected = {9: "kept"}
    for batch_id in range(1, 5):
        changes = {0: f"v{batch_id}", batch_id: None}
        table.upsert(
            make_key_value_frame(spark, *changes.items()), ["key"], f"batch {batch_id}"
        )
        table.upsert(make_key_value_frame(spark, (0, "stale")), ["key"], "batch 1")
        expected |= changes
        assert collect_rows(table.read(), "key") == sorted(expected.items())
    assert collect_rows(first_version, "key") == [(0, "old"), (9, "kept")]


@pytest.mark.parametrize("is_keyed", [True, False])
def test_small_batches_are_compacted_without_rewriting_base_file(
    spark, tmp_path, monkeypatch, is_keyed
):
    monkeypatch.setattr(stored_table, "MAX_PENDING_CHANGES", 2)
    table = VersionedTable(spark, tmp_path)
    table.replace(
        spark.range(0, 5000, 1, 1).selectExpr("INT(id) AS key", "uuid() AS value")
    )
    (base_file,) = table.read().inputFiles()
    for batch_id in [0, 1, 2, 2, 3, 0, 4]:
        batch_df = make_key_value_frame(spark, (batch_id % 2, f"batch {batch_id}"))
        if is_keyed:
            table.upsert(batch_df, ["key"], batch_id)
        else:
            table.append(batch_df, batch_id)
    result = VersionedTable(spark, tmp_path).read()
    assert base_file in result.inputFiles()
    assert len({path.rpartition("/")[0] for path in result.inputFiles()}) <= 3
    assert result.count() == (5000 if is_keyed else 5005)
    values = [
        row.value
        for row in result.where("value LIKE 'batch %'").orderBy("value").collect()
    ]
    assert values == [
        f"batch {batch_id}" for batch_id in range(3 if is_keyed else 0, 5)
    ]


def test_reader_sees_commits_from_another_writer(spark, tmp_path):
    reader = VersionedTable(spark, tmp_path)
    writer = VersionedTable(spark, tmp_path)
    for batch_id in range(2):
        writer.upsert(
            make_key_value_frame(spark, (1, str(batch_id))), ["key"], batch_id
        )
        assert collect_rows(reader.read()) == [(1, str(batch_id))]
    with pytest.raises(ValueError, match="keyed by key"):
        writer.append(make_key_value_frame(spark, (1, "again")), 2)


def test_wide_table_write_preserves_data_and_resets_codegen_mode(spark, tmp_path):
    wide_df = spark.range(3).selectExpr(
        *(f"nullif(id + {n}, 7) AS c{n}" for n in range(250))
    )
    assert collect_rows(write_table(wide_df, f"{tmp_path}/wide"), "c0") == collect_rows(
        wide_df, "c0"
    )
    assert spark.sparkContext.getLocalProperty("spark.sql.codegen.factoryMode") is None


def test_failed_append_keeps_previous_version_and_can_be_retried(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.append(make_key_value_frame(spark, (1, "a")), "first")
    failing_df = spark.range(4).selectExpr(
        "INT(id) AS key", "IF(id < 3, 'x', raise_error('stopped')) AS value"
    )
    with pytest.raises(Exception, match="stopped"):
        table.append(failing_df, "second")
    assert collect_rows(table.read()) == [(1, "a")]
    table.append(make_key_value_frame(spark, (2, "b")), "second")
    assert collect_rows(table.read(), "key") == [(1, "a"), (2, "b")]


def test_append_rejects_schema_mismatch(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(make_key_value_frame(spark, (1, "a")))
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.range(1), "other")
