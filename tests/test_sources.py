from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tabflow.session import get_shared_dir
from tabflow.sources import csv_files
from tabflow.sources.csv_files import read_csv, write_csv
from tabflow.sources.workspace import Execution
from tests.support import collect_sorted_rows

# Synthetic strings that exercise quoting, escaping and encoding in file formats.
EDGE_CASE_STRINGS = [
    " padded ",
    'a "quote"',
    "a,b",
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "#x",
    "ñ😀",
    "\t",
]


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_new_workspace_is_created_under_checkpoint_dir(spark, workspace):
    assert spark.conf.get("spark.checkpoint.dir") in workspace.root.path


def test_reload_and_truncate_preserve_declared_schema(workspace, table):
    target_table = workspace.table("t").create_if_absent(
        "id bigint, amount decimal(10,4)"
    )
    assert target_table.read().count() == 0
    target_table.reload(
        table("amount double, extra int, id int", [(1.5, 0, 7)])
    ).create_if_absent("other int")
    assert target_table.read().dtypes == [("id", "bigint"), ("amount", "decimal(10,4)")]
    assert collect_sorted_rows(target_table.read()) == [(7, 1.5)]
    assert (target_table.truncate().read().count(), target_table.read().columns) == (
        0,
        ["id", "amount"],
    )


def test_table_can_be_overwritten_from_itself(workspace, table):
    target_table = workspace.table("t").replace(table("x int", [1, 2]))
    target_table.replace(target_table.read().selectExpr("x * 10 as y"))
    assert (target_table.read().columns, collect_sorted_rows(target_table.read())) == (
        ["y"],
        [(10,), (20,)],
    )


def test_append_skips_repeated_idempotency_key(workspace, table):
    target_table = workspace.table("t")
    for value, idempotency_key in [(1, "a"), (2, "a"), (3, "b"), (4, None), (4, None)]:
        target_table.append(table("x int", [value]), once_as=idempotency_key)
    assert collect_sorted_rows(target_table.read()) == [(1,), (3,), (4,), (4,)]


@pytest.mark.parametrize("write", ["append", "reload"])
def test_failed_write_leaves_table_unchanged(spark, workspace, table, write):
    target_table = workspace.table("t").replace(table("id bigint", [1]))
    failing_df = spark.range(0, 8, 1, 4).filter(assert_true(col("id") < 7).isNull())
    with pytest.raises(PySparkException):
        getattr(target_table, write)(failing_df)
    assert collect_sorted_rows(target_table.read()) == [(1,)]


@pytest.mark.parametrize(
    "cells",
    [
        EDGE_CASE_STRINGS,
        [cell for cell in EDGE_CASE_STRINGS if len(cell.splitlines()) == 1],
    ],
)
def test_csv_round_trip_is_lossless(spark, workspace, table, cells):
    df = table("id int, cell string", enumerate([*cells, "", None, "None"]))
    export_dir = workspace.export("cells").replace(df)
    assert collect_sorted_rows(
        read_csv(spark, export_dir, df.schema, missing=())
    ) == collect_sorted_rows(df)


def test_csv_file_is_split_into_partitions_unless_multiline(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    for name, cell, allowed_partition_counts in [
        ("plain", "a, b", range(5, 99)),
        ("broken", "a\nb", [1]),
    ]:
        (tmp_path / name).write_text(
            "id,cell\n" + "".join(f'{n},"{cell}"\n' for n in range(1000))
        )
        loaded_df = read_csv(spark, str(tmp_path / name))
        assert (
            loaded_df.rdd.getNumPartitions() in allowed_partition_counts
            and collect_sorted_rows(loaded_df) == [(n, cell) for n in range(1000)]
        )


def test_csv_schema_inference_is_lossless(spark, workspace, table):
    df = table(
        "Small string, big string, real string, zeros string, code string, blank string",
        [
            ("1", "5000000000", "1.5", "007", "250.80", "NA"),
            ("None", "-1", "2", "8", "?", None),
        ],
    )
    write_csv(df, workspace.path("typed"))
    loaded_df = read_csv(spark, workspace.path("typed"), keep_text=["code"])
    assert loaded_df.dtypes == [
        ("small", "int"),
        ("big", "bigint"),
        ("real", "double"),
    ] + [(name, "string") for name in ("zeros", "code", "blank")]
    assert collect_sorted_rows(loaded_df) == [
        (None, -1, 2.0, "8", "?", None),
        (1, 5000000000, 1.5, "007", "250.80", None),
    ]


def test_csv_schema_inference_scans_all_rows_but_skips_known_string_columns(
    spark, workspace, table, monkeypatch
):
    last_row_cases = {
        "word": ("1", "string"),
        "code": ("1", "string"),
        "small": ("-2147483648", "int"),
        "big": ("2147483648", "bigint"),
        "real": ("+1", "double"),
        "zeros": ("-01", "string"),
        "late": ("0", "int"),
    }
    rows = [("one", "1", "1", "1", "1", "1", "NA")] * 3000 + [
        tuple(cell for cell, _ in last_row_cases.values())
    ]
    write_csv(
        table(", ".join(f"{name} string" for name in last_row_cases), rows).coalesce(1),
        workspace.path("late"),
    )
    scans = []
    original_narrowest_types = csv_files._narrowest_types

    def spy_narrowest_types(df, columns, missing):
        scans.append((df.count(), columns))
        return original_narrowest_types(df, columns, missing)

    monkeypatch.setattr(csv_files, "_narrowest_types", spy_narrowest_types)
    loaded_df = read_csv(spark, workspace.path("late"), keep_text=["code"])
    assert loaded_df.dtypes == [
        (name, data_type) for name, (_, data_type) in last_row_cases.items()
    ]
    assert [columns for count, columns in scans if count == len(rows)] == [
        list(last_row_cases)[2:]
    ]


def test_step_is_retried_on_failure_and_skipped_after_success(workspace):
    attempts = []

    def flaky_step():
        attempts.append(1)
        if len(attempts) == 1:
            raise OSError("storage is away")
        return {"rows": 3}

    assert Execution(workspace, "nightly").once("load", flaky_step) == {"rows": 3}
    assert Execution(workspace, "nightly").once("load", flaky_step) == {"rows": 3}
    assert (len(attempts), Execution(workspace, "other").result("load")) == (2, None)
