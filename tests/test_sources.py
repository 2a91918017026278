"""Tests for warehouse tables, the shared directory, views, delimited files, bucketing and clustering."""

from itertools import pairwise
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cuadra.operators import layout
from cuadra.schema.fields import fixed_text, integer, text
from cuadra.schema.rules import ForeignKey, InRange, OneOf, PrimaryKey, Required
from cuadra.schema.tables import IdentityColumn, SchemaError, TableSpec
from cuadra.sources import views
from cuadra.sources.catalog import define_view, drop_view
from cuadra.sources.delimited import (
    CORRUPT_RECORD_COLUMN,
    pad_part_numbers,
    read_delimited,
    write_delimited,
)
from cuadra.sources.folders import get_shared_dir
from cuadra.sources.literals import create_literal_df
from cuadra.sources.warehouse import Warehouse
from tests.hostile import ADDRESSES
from tests.support import (
    to_multiset,
    list_table_files,
    create_df,
    uri_to_path,
    get_executed_plan,
    collect_rows,
    settings,
)

NOTES = TableSpec("notes", [integer("n"), text("note")])


def notes(spark, *rows):
    return create_df(spark, "n bigint, note string", rows)


def test_table_spec_persists_across_sessions(spark, warehouse):
    rules = [
        PrimaryKey("key", ("n", "code")),
        Required("required", "code"),
        OneOf("listed", "code", ["a", "b"]),
        InRange("positive", "n", above=0),
        ForeignKey("parent", "n", "notes", "n"),
    ]
    spec = TableSpec(
        "coded",
        [integer("n", 3), fixed_text("code", 1)],
        rules,
        IdentityColumn("n", 9, 3, always=True),
    )
    warehouse.create(spec)
    assert Warehouse(spark.newSession(), warehouse.root).spec("coded") == spec


def test_append_matches_columns_by_name_and_is_idempotent_for_named_loads(
    spark, warehouse
):
    warehouse.create(NOTES)
    assert warehouse.read("notes").collect() == []
    for _ in range(2):
        warehouse.append(
            "notes", create_df(spark, "note string, n int", [("a", 1)]), "first"
        )
        warehouse.append("notes", create_df(spark, "n bigint", [(2,)]))
    assert to_multiset(warehouse.read("notes")) == to_multiset(
        [(1, "a"), (2, None), (2, None)]
    )
    assert collect_rows(warehouse.read("notes", "first")) == [(1, "a")]
    with pytest.raises(SchemaError, match="no column colour"):
        warehouse.append("notes", create_df(spark, "colour string", [("red",)]))


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.create(NOTES, notes(spark, (1, "a")))
    failing_df = spark.range(8).select(
        F.when(F.col("id") < 7, F.col("id"))
        .otherwise(F.raise_error("bad row"))
        .alias("n")
    )
    for write in (warehouse.append, warehouse.refresh, warehouse.replace):
        with pytest.raises(Exception, match="bad row"):
            write("notes", failing_df)
    assert collect_rows(warehouse.read("notes")) == [(1, "a")]


def test_refresh_preserves_schema_and_replace_overwrites_it(spark, warehouse):
    warehouse.create(NOTES, notes(spark, (1, "a")))
    original_files = list_table_files(warehouse, "notes")
    warehouse.refresh(
        "notes", warehouse.read("notes").select((F.col("n") + 1).alias("n"))
    )
    assert collect_rows(warehouse.read("notes")) == [(2, None)]
    warehouse.replace("notes", warehouse.read("notes").select("n"))
    assert collect_rows(warehouse.read("notes")) == [(2,)]
    assert len(warehouse.superseded_folders("notes")) == 2
    assert all(uri_to_path(file).exists() for file in original_files)


def test_dropping_parent_removes_foreign_keys_and_keeps_child_rows(spark, warehouse):
    warehouse.create(NOTES)
    warehouse.create(
        TableSpec("child", NOTES.fields, [ForeignKey("up", "n", "notes", "n")]),
        notes(spark, (1, "a")),
    )
    warehouse.drop("notes", "never_created")
    assert warehouse.tables() == ["child"]
    assert warehouse.spec("child").rules == ()
    assert warehouse.read("child").count() == 1


def test_only_listed_partitions_are_replaced(spark, warehouse):
    warehouse.create(
        TableSpec("notes", NOTES.fields, partition_by="n"),
        notes(spark, (-1, "a"), (2, "b"), (3, "c")),
    )
    untouched_files = set(warehouse.read("notes", partitions=[-1]).inputFiles())
    for note in ("new", "offered again"):
        warehouse.replace_partitions(
            "notes", notes(spark, (2, note), (4, note)), [2, 3, 4], "load"
        )
    assert to_multiset(warehouse.read("notes")) == to_multiset(
        [(-1, "a"), (2, "new"), (4, "new")]
    )
    assert untouched_files < list_table_files(warehouse, "notes")
    assert len(warehouse.superseded_folders("notes")) == 2
    with pytest.raises(SchemaError, match="unlisted partitions -1"):
        warehouse.replace_partitions("notes", notes(spark, (-1, "x")), [2])


@pytest.mark.parametrize("name", ["", "../up", "a/b", "_hidden", "a b"])
def test_unsafe_table_names_are_rejected(spark, warehouse, name):
    with pytest.raises(SchemaError):
        warehouse.replace(name, notes(spark))


def test_shared_dir_must_be_configured_on_a_cluster():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_temporary_warehouse_is_located_in_shared_dir(spark):
    assert uri_to_path(Warehouse(spark).root).parent == uri_to_path(
        get_shared_dir(spark)
    )


def test_view_over_alias_reflects_writes_across_sessions_and_is_not_materialized(
    spark, warehouse
):
    warehouse.create(NOTES)
    alias = views.create_table_alias(warehouse, "jottings", "notes")
    other_session = spark.newSession()
    view = define_view(
        spark, warehouse.database(), "total", f"SELECT sum(n) AS n FROM {alias}"
    )
    assert collect_rows(other_session.table(view)) == [(None,)]
    writes = [
        (warehouse.append, "notes"),
        (warehouse.append, "notes"),
        (warehouse.refresh, "notes"),
    ]
    for n, ((write, table), expected_total) in enumerate(
        zip([*writes, (warehouse.rewrite, NOTES)], (1, 3, 3, 4)), start=1
    ):
        write(table, notes(spark, (n, "a")))
        assert (
            collect_rows(spark.table(view))
            == collect_rows(other_session.table(view))
            == [(expected_total,)]
        )
        assert set(other_session.table(view).inputFiles()) == list_table_files(
            warehouse, "notes"
        )
    for name in (view, alias):
        drop_view(spark, name)
        assert not spark.catalog.tableExists(name)
    assert spark.table(warehouse.register("notes")).count() == 1


def test_append_and_refresh_enforce_declared_types_and_constraints(spark, warehouse):
    warehouse.create(
        TableSpec("notes", [integer("n"), text("note", 3)], [PrimaryKey("key", "n")])
    )
    warehouse.append("notes", create_df(spark, "n double, note string", [(1.9, "a")]))
    with pytest.raises(SchemaError, match="break rule key"):
        warehouse.append("notes", notes(spark, (2, "b")))
    for write in (warehouse.append, warehouse.refresh):
        with pytest.raises(SchemaError, match="break rule key"):
            write("notes", notes(spark, (3, "b"), (3, "c")))
        with pytest.raises(Exception, match="long doesn't fit column note"):
            write("notes", notes(spark, (4, "long")))
    assert collect_rows(warehouse.read("notes")) == [(2, "a")]


def test_record_uses_latest_revision_after_older_revisions_expire(warehouse):
    warehouse.files.write_json(
        warehouse.path("owner", "_subject", "00000007.json"), {"n": 7}
    )
    record = warehouse.record("owner", "subject")
    assert record.read() == {"n": 7}
    record.write({"n": 8})
    assert record.read() == {"n": 8}


def test_padded_part_files_sort_in_order_beyond_five_digits(warehouse, tmp_path):
    part_numbers = [0, 20_000, 99_999, 100_000, 1_000_000]
    for part_number in part_numbers:
        (tmp_path / f"part-{part_number:05d}-write-c000.csv").write_text(
            str(part_number)
        )
    pad_part_numbers(warehouse.files, str(tmp_path))
    assert [
        int(path.read_text()) for path in sorted(tmp_path.glob("*.csv"))
    ] == part_numbers


def test_literal_df_applies_schema_with_or_without_rows(spark):
    assert create_literal_df(spark, [], "n int, note string").dtypes == [
        ("n", "int"),
        ("note", "string"),
    ]
    assert collect_rows(
        create_literal_df(spark, [(1, None), (None, "a")], ["n", "note"])
    ) == [(1, None), (None, "a")]


def test_delimited_round_trip_preserves_special_characters(spark, tmp_path):
    rows = [
        (str(n), address)
        for n, address in enumerate([*ADDRESSES, "\x00", "\ufeffa", "\n", "\r"])
        if address
    ]
    write_delimited(
        create_df(spark, "n string, note string", rows), str(tmp_path / "text")
    )
    assert to_multiset(
        read_delimited(spark, str(tmp_path / "text"), ["n", "note"]).drop(
            CORRUPT_RECORD_COLUMN
        )
    ) == to_multiset(rows)


def test_bucketed_tables_join_without_shuffle_and_isolate_skewed_keys(spark, warehouse):
    children_df = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 500).alias("key"), "id"
    )
    parents_df = spark.range(500).toDF("key")
    bucketed_children = layout.store_bucketed(
        warehouse, "children", children_df, "key", 4
    )
    bucketed_parents = layout.store_bucketed(
        warehouse, "parents", parents_df, "key", 4, unique=True
    )
    non_skewed_df, skewed_df = bucketed_children.parts()
    assert (
        to_multiset(bucketed_children.read())
        == to_multiset(non_skewed_df) + to_multiset(skewed_df)
        == to_multiset(children_df)
    )
    assert collect_rows(skewed_df.select("key").distinct()) == [(7,)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for child_df in (
            bucketed_children.read(),
            non_skewed_df.groupBy("key").count(),
        ):
            assert "Exchange" not in get_executed_plan(
                child_df.join(bucketed_parents.read(), "key")
            )


def test_bucketed_table_survives_failed_overwrite_and_dropped_catalog_entry(
    spark, warehouse
):
    bucketed_table = layout.store_bucketed(
        warehouse, "numbers", spark.range(100), "id", 4, unique=True
    )
    failing_df = spark.range(8).select(
        F.when(F.col("id") < 7, F.col("id")).otherwise(F.raise_error("bad")).alias("id")
    )
    with pytest.raises(Exception, match="bad"):
        layout.store_bucketed(warehouse, "numbers", failing_df, "id", 4, unique=True)
    spark.sql(f"DROP TABLE {bucketed_table.name}")
    counts_df = (
        layout.open_bucketed_table(warehouse, "numbers").read().groupBy("id").count()
    )
    assert len(counts_df.collect()) == 100 and "Exchange" not in get_executed_plan(
        counts_df
    )


def test_clustered_file_ranges_overlap_only_at_boundaries(spark, warehouse):
    value_col = (
        F.when(F.col("id") % 3 == 0, 50)
        .when(F.col("id") % 50 != 1, F.col("id") % 100)
        .alias("v")
    )
    df = spark.range(3000, numPartitions=20).select(value_col)
    layout.store_clustered(warehouse, "clustered", df, "v", 8)
    assert to_multiset(warehouse.read("clustered")) == to_multiset(df)
    row_groups = [
        pq.read_metadata(uri_to_path(file)).row_group(0)
        for file in list_table_files(warehouse, "clustered")
    ]
    ranges = sorted(
        (row_group.column(0).statistics.min, row_group.column(0).statistics.max)
        for row_group in row_groups
    )
    assert all(lower[1] <= upper[0] for lower, upper in pairwise(ranges))
    assert max(row_group.num_rows for row_group in row_groups) < 700
