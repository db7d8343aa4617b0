"""Test reading runs from Parquet, CSV, the Spark catalog and databases."""

import sqlite3
from contextlib import closing

import pytest
from pyspark.sql import functions as F

from standledger import (
    FlatRun,
    InputError,
    StarRun,
    StoreError,
    TableStore,
    open_source,
)
from standledger.sources import files
from standledger.sources.csv_folders import write_csv
from standledger.sources.database import Database, embedded_database
from standledger.sources.sqlite_file import SqliteFile
from tests import sample
from tests.compare import assert_same_rows, collect_rows

# Synthetic edge-case strings for round-trip tests.
EDGE_CASE_STRINGS = [
    "007",
    " outer spaces ",
    " ",
    'a "quote", and a comma',
    '"',
    "back\\slash\\",
    '\\"',
    "line\nbreak",
    "carriage\rreturn",
    "both\r\nkinds",
    "#hash",
    "null",
    "Brûlage 🌲",
    "long" * 3000,
    None,
]
AGES_HEADER = "year,species,unfccc_land_class,age_range,area\n"


@pytest.fixture
def database(spark):
    with embedded_database(spark) as url:
        yield url


def make_csv_run(spark, folder, *contents):
    (folder / "raw_ages").mkdir()
    for index, text in enumerate(contents):
        (folder / "raw_ages" / f"unit-{index}.csv").write_bytes(text.encode())
    return FlatRun(open_source(spark, f"csv:{folder}"))


def test_names_are_case_insensitive_and_narrow_types_are_widened(spark, tmp_path):
    raw_df = sample.frame(
        spark, "LocationDimId int, PoolId short, PoolValue float", [(1, 2, 0.5)]
    )
    raw_df.write.parquet(str(tmp_path / "Pools"))
    pools_df = StarRun(open_source(spark, str(tmp_path)))["pools"]
    assert pools_df.dtypes == [
        ("locationdimid", "bigint"),
        ("poolid", "bigint"),
        ("poolvalue", "double"),
    ]


def test_classifiers_are_discovered_in_column_order(spark):
    df = sample.frame(
        spark, "Zone int, ID bigint, JobId bigint, Owner string", [(7, 1, 1, "x")]
    )
    run = sample.star_run(spark, classifiersetdimension=df)
    assert run.classifiers == ["Zone", "Owner"]
    assert run["classifiersetdimension"].first().Zone == "7"


def test_flat_classifiers_are_distinguished_from_core_columns_by_case(spark):
    ages_df = sample.flat_tables(spark)["raw_ages"]
    uppercase_df = ages_df.toDF(*map(str.upper, ages_df.columns))
    assert sample.flat_run(spark, raw_ages=uppercase_df).classifiers == ["SPECIES"]
    with pytest.raises(InputError, match=r"rename the classifier\(s\) Area"):
        sample.flat_run(
            spark, raw_ages=ages_df.selectExpr("*", "'north' AS Area")
        ).check()


def test_schema_validation_errors_identify_table_and_column(spark):
    with pytest.raises(InputError, match=r"lacks the table\(s\) pools"):
        sample.star_run(spark, pools=None).check()
    fluxes_df = sample.star_tables(spark)["fluxes"]
    with pytest.raises(InputError, match=r"fluxes lacks the column\(s\) fluxvalue"):
        sample.star_run(spark, fluxes=fluxes_df.drop("fluxvalue")).check()
    with pytest.raises(
        InputError, match="fluxes.fluxvalue is string, but must be double"
    ):
        sample.star_run(
            spark, fluxes=fluxes_df.withColumn("fluxvalue", F.lit("1"))
        ).check()
    pools_df = sample.flat_tables(spark)["raw_pools"]
    with pytest.raises(InputError, match=r"raw_pools lacks the column\(s\) species"):
        sample.flat_run(spark, raw_pools=pools_df.drop("species")).check()


def test_stacked_tables_have_only_their_own_columns(spark, small_project):
    source = open_source(spark, small_project)
    classifiers = ["forest_unit", "eco_zone", "species"]
    assert FlatRun(source).classifiers == StarRun(source).classifiers == classifiers
    assert source.read("raw_errors").columns == [
        "year",
        *classifiers,
        "module",
        "error",
        "area",
    ]
    assert source.read("pooldimension").columns == ["id", "poolname"]


def test_csv_round_trip_preserves_values_and_reads_empty_strings_as_null(
    spark, tmp_path
):
    rows = [(2001, text, "FL", "", 0.1 + 0.2) for text in EDGE_CASE_STRINGS] * 2 + [
        (None,) * 5
    ]
    write_csv(
        sample.table(spark, "raw_ages", rows).repartition(3), str(tmp_path / "raw_ages")
    )
    actual = collect_rows(FlatRun(open_source(spark, f"csv:{tmp_path}"))["raw_ages"])
    expected = [tuple(None if value == "" else value for value in row) for row in rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_csv_reader_handles_bom_and_crlf(spark, tmp_path):
    text = "\ufeff" + (AGES_HEADER + "2001,007,FL,0-19,1.5\n").replace("\n", "\r\n")
    assert_same_rows(
        make_csv_run(spark, tmp_path, text)["raw_ages"],
        [(2001, "007", "FL", "0-19", 1.5)],
    )


def test_mismatched_csv_headers_are_rejected(spark, tmp_path):
    swapped = "year,unfccc_land_class,species,age_range,area\n2001,FL,Pine,0-19,1\n"
    with pytest.raises(InputError, match="header"):
        make_csv_run(
            spark, tmp_path, AGES_HEADER + "2001,Pine,FL,0-19,1\n", swapped
        ).check()


def test_csv_cast_failures_are_reported(spark, tmp_path):
    text = (
        AGES_HEADER
        + "soon,Pine,FL,0-19,1\n2001,Pine,FL,0-19,big\n2001,Pine,FL,0-19,bigger\n"
    )
    with pytest.raises(
        InputError, match="2 in area, such as 'big' in unit-0.csv; 1 in year"
    ):
        make_csv_run(spark, tmp_path, text).check()


def test_database_round_trip_preserves_values_and_reads_each_row_once(spark, database):
    ids = [None, -(2**63), 2**63 - 1, -5, 0]
    rows = [
        (ids[n % 5], text, 0.1 + 0.2) for n, text in enumerate([*EDGE_CASE_STRINGS, ""])
    ] * 2
    input_df = sample.frame(spark, "id bigint, `Odd name` string, year double", rows)
    Database(spark, database, "Results").replace({"facts": input_df})
    result_df = open_source(spark, database, "RESULTS").read("facts")
    assert result_df.dtypes == input_df.dtypes
    assert sorted(collect_rows(result_df), key=repr) == sorted(rows, key=repr)


def test_sqlite_read_partitioned_by_rowid_returns_all_rows(spark, tmp_path):
    ids = [-(2**63), *range(len(EDGE_CASE_STRINGS) - 2), 2**63 - 1]
    rows = [(key, text, 0.1 + 0.2, 2) for key, text in zip(ids, EDGE_CASE_STRINGS)]
    with closing(sqlite3.connect(tmp_path / "run 1.db")) as connection, connection:
        connection.execute(
            "CREATE TABLE Facts (id INTEGER PRIMARY KEY, [a b] VARCHAR, x FLOAT, y)"
        )
        connection.execute("CREATE TABLE Empty (id UNSIGNED BIG INT)")
        connection.executemany("INSERT INTO Facts VALUES (?, ?, ?, ?)", rows)
    df = SqliteFile(spark, f"{tmp_path}/run 1.db", rows_per_range=4).read("facts")
    assert df.dtypes == [
        ("id", "bigint"),
        ("a b", "string"),
        ("x", "double"),
        ("y", "bigint"),
    ]
    assert sorted(collect_rows(df)) == rows
    assert open_source(spark, f"sqlite:{tmp_path}/run 1.db").read("empty").isEmpty()


def test_sqlite_rows_are_not_scanned_on_driver(spark, tmp_path, monkeypatch):
    rows = [(n, n) for n in range(5000)] + [(5000, 0.5)]
    steps = []
    connect = sqlite3.connect
    with closing(connect(tmp_path / "run.db")) as connection, connection:
        connection.execute("CREATE TABLE facts (id INTEGER, untyped)")
        connection.executemany("INSERT INTO facts VALUES (?, ?)", rows)

    def connect_with_step_counter(*args, **kwargs):
        connection = connect(*args, **kwargs)
        connection.set_progress_handler(lambda: steps.append(1), 1)
        return connection

    monkeypatch.setattr(sqlite3, "connect", connect_with_step_counter)
    df = SqliteFile(spark, f"{tmp_path}/run.db", rows_per_range=2000).read("facts")
    assert sorted(collect_rows(df)) == rows
    assert len(steps) < 1000


def test_failed_replace_leaves_database_unchanged_and_can_be_retried(spark, database):
    Database(spark, database).replace({"v_a": spark.range(2), "notes": spark.range(1)})
    failing_df = spark.range(9, numPartitions=3).selectExpr(
        "if(id = 8, raise_error('stop'), id) id"
    )
    with pytest.raises(Exception, match="stop"):
        Database(spark, database).replace({"v_a": failing_df})
    assert Database(spark, database).read("v_a").count() == 2

    db = Database(spark, database).replace({"v_a": spark.range(9)})
    assert {name: db.read(name).count() for name in db.names()} == {
        "v_a": 9,
        "notes": 1,
    }


def test_table_is_rewritten_when_task_retry_duplicates_rows(spark, database):
    class RetryingDb(Database):
        def _write(self, df, table, mode):
            for _ in range(2 if mode == "append" else 1):
                super()._write(df, table, mode)

    assert (
        RetryingDb(spark, database).replace({"v_a": spark.range(5)}).read("v_a").count()
        == 5
    )


def test_store_replace_is_atomic(spark, target):
    failing_df = spark.range(1).selectExpr("bigint(raise_error('stop')) AS id")
    with pytest.raises(Exception, match="stop"):
        TableStore(spark, target).replace({"a": spark.range(1), "b": failing_df})
    with pytest.raises(StoreError, match="no job has completed"):
        open_source(spark, target)

    TableStore(spark, target).replace({"a": spark.range(2), "b": spark.range(2)})
    with pytest.raises(Exception, match="stop"):
        TableStore(spark, target).replace({"a": spark.range(3), "b": failing_df})
    assert open_source(spark, target).read("a").count() == 2

    store = TableStore(spark, target).replace({"a": spark.range(0)})
    assert store.names() == ["a"] and store.read("a").dtypes == [("id", "bigint")]
    assert len(store.unused_folders()) == 3


def test_conflicting_concurrent_commit_is_rejected(spark, target):
    first = TableStore(spark, target)
    second = TableStore(spark, target)
    first.replace({"a": spark.range(1)})
    with pytest.raises(StoreError, match="another job"):
        second.replace({"a": spark.range(2)})


def test_registered_tables_reflect_latest_store_version(spark, target):
    for count in (2, 3):
        TableStore(spark, target).replace({"v_a": spark.range(count)}).register(
            "listed"
        )
        assert open_source(spark, "catalog:listed").read("v_a").count() == count


def test_store_drops_stale_catalog_entries_and_preserves_tables_it_does_not_own(
    spark, target
):
    TableStore(spark, target).replace(
        dict.fromkeys(["v_a", "v_b"], spark.range(1))
    ).register("kept")
    spark.sql("CREATE VIEW kept.v_c AS SELECT 7 AS id")
    TableStore(spark, target).replace({"v_a": spark.range(2)})
    catalog = open_source(spark, "catalog:kept")
    assert {name: catalog.read(name).count() for name in catalog.names()} == {
        "v_a": 2,
        "v_c": 1,
    }
    with pytest.raises(StoreError, match="tables of its own named v_c"):
        TableStore(spark, f"{target}-2").replace({"v_c": spark.range(0)}).register(
            "kept"
        )


def test_database_read_splits_clustered_ids_into_balanced_range_partitions(
    spark, database
):
    ids_df = spark.range(4000).selectExpr("nullif(id + shiftleft(id % 2, 40), 6) AS id")
    Database(spark, database).replace({"facts": ids_df})
    result_df = Database(spark, database, connections=5).read("facts")
    partitions = collect_rows(
        result_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.min("id"), F.max("id")
        )
    )
    assert len(partitions) == 5 and all(
        750 < count < 850 for _, count, _, _ in partitions
    )
    bounds = [bound for partition in sorted(partitions) for bound in partition[2:]]
    assert bounds == sorted(bounds)
    assert (
        len(open_source(spark, database, connections=3).read("facts").inputFiles()) == 3
    )


def test_broadcast_hint_requires_known_size_within_threshold(
    spark, target, monkeypatch
):
    spark.range(10).write.parquet(target)
    parquet_df = spark.read.parquet(target)
    in_memory_df = spark.range(10)
    assert files.broadcast_if_small(parquet_df) is not parquet_df
    assert files.broadcast_if_small(in_memory_df) is in_memory_df
    monkeypatch.setattr(files, "BROADCAST_BYTES", 10)
    assert files.broadcast_if_small(parquet_df) is parquet_df


def test_scratch_tables_are_written_to_checkpoint_dir_and_cleaned_up(spark):
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with files.scratch_folder(spark, "test") as scratch:
        file = files.ClusterPath(
            spark, scratch.keep("a", spark.range(1)).inputFiles()[0]
        )
        assert file.qualified().startswith(files.ClusterPath(spark, root).qualified())
        assert file.exists()
    assert not file.exists()


def test_large_partition_is_split_into_multiple_csv_files(spark, tmp_path):
    write_csv(spark.range(450_000, numPartitions=1), f"{tmp_path}/numbers")
    line_counts = [
        file.read_text().count("\n") for file in (tmp_path / "numbers").glob("*.csv")
    ]
    assert sorted(line_counts) == [50_001, 200_001, 200_001]
    result_df = open_source(spark, f"csv:{tmp_path}").read("numbers")
    assert_same_rows(
        result_df.selectExpr("count(*)", "count(DISTINCT id)"), [(450_000, 450_000)]
    )
