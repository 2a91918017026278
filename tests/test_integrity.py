"""Test constraint validation on load, surrogate keys, literal inserts and schema evolution of populated tables."""

from datetime import date
from decimal import Decimal

import pytest

from cuadra.operators import evolution
from cuadra.operators.inserts import insert_values
from cuadra.operators.keys import KeySequence
from cuadra.operators.loading import (
    SUPPLIED_KEY,
    load_batch,
    quarantine_table_name,
    reprocess_quarantine,
)
from cuadra.operators.validation import Batch, find_rejected_rows
from cuadra.plans import workshop
from cuadra.schema.fields import amount, date_field, fixed_text, integer, text
from cuadra.schema.rules import ForeignKey, InRange, OneOf, PrimaryKey, Required, Unique
from cuadra.schema.tables import IdentityColumn, SchemaError, TableSpec
from cuadra.sources.warehouse import Warehouse
from tests.support import (
    to_multiset,
    list_table_files,
    create_df,
    collect_rows,
    settings,
    count_shuffled_rows,
)


def load(warehouse, table, schema, rows, load_name="load"):
    """Load rows whose first column is the line number, and return the violations for each rejected line."""
    batch_df = create_df(warehouse.spark, schema, rows)
    load_batch(warehouse, table, Batch(batch_df, batch_df.columns[0]), load_name)
    return {
        row[0]: row.broken
        for row in warehouse.read(quarantine_table_name(table), load_name).collect()
    }


def test_values_are_cast_to_schema_and_invalid_rows_are_quarantined_unchanged(
    warehouse,
):
    fields = [
        fixed_text("code", 3),
        integer("n", 2),
        amount("price", 4),
        date_field("sold"),
        text("note"),
    ]
    warehouse.create(TableSpec("t", fields))
    rows = [
        (1, "a", 98.5, "1.005", "3-5-2021", "x"),
        (2, "abcd", 99.5, "100", "30-02-2021", ""),
    ]
    rejected = load(
        warehouse,
        "t",
        "line int, code string, n double, price string, sold string, extra string",
        rows,
    )
    assert collect_rows(warehouse.read("t")) == [
        ("a  ", 99, Decimal("1.01"), date(2021, 5, 3), None)
    ]
    assert rejected == {2: ["code", "n", "price", "sold"]}
    assert (
        collect_rows(warehouse.read(quarantine_table_name("t")).drop("broken"))
        == rows[1:]
    )


def test_null_passes_every_rule_except_primary_key(warehouse):
    warehouse.create(TableSpec("parent", [integer("a"), text("b")]))
    rules = [
        PrimaryKey("key", "k"),
        Unique("unique", "b"),
        OneOf("listed", "b", ["x"]),
        InRange("range", "a", at_least=1),
        ForeignKey("parent", ("a", "b"), "parent", ("a", "b")),
    ]
    warehouse.create(TableSpec("t", [integer("k"), integer("a"), text("b")], rules))
    rows = [(1, 1, None, None), (2, 2, 5, ""), (3, None, None, None), (4, 4, 0, "y")]
    assert load(warehouse, "t", "line int, k bigint, a bigint, b string", rows) == {
        3: ["key"],
        4: ["listed", "range", "parent"],
    }


def test_unique_rule_keeps_existing_rows_and_ignores_rejected_rows(warehouse):
    warehouse.create(
        TableSpec(
            "t",
            [integer("k"), integer("v")],
            [Unique("unique", "k"), Required("required", "v")],
        )
    )
    schema = "line int, k bigint, v bigint"
    assert load(warehouse, "t", schema, [(5, 1, None), (7, 1, 0), (6, 1, 1)], "a") == {
        5: ["required"],
        7: ["unique"],
    }
    assert load(warehouse, "t", schema, [(1, 1, 2), (2, 2, 2)], "b") == {1: ["unique"]}
    assert to_multiset(warehouse.read("t")) == to_multiset([(1, 1), (2, 2)])


def test_row_rejected_by_one_unique_rule_causes_no_conflict_under_another(warehouse):
    warehouse.create(
        TableSpec(
            "t",
            [integer("k"), text("mail")],
            [PrimaryKey("key", "k"), Unique("mail", "mail")],
        )
    )
    schema = "line int, k bigint, mail string"
    rows = [
        (1, 1, "a"),
        (2, 2, "a"),
        (3, 2, "b"),
        (4, 3, "b"),
        (5, 3, None),
        (6, 3, "c"),
        (7, 4, None),
    ]
    assert load(warehouse, "t", schema, rows, "a") == {
        2: ["mail"],
        4: ["mail"],
        6: ["key"],
    }
    assert load(
        warehouse, "t", schema, [(1, 5, "a"), (2, 5, "c"), (3, 1, "d")], "b"
    ) == {1: ["mail"], 3: ["key"]}


def test_batches_with_different_schemas_share_quarantine_and_can_be_reprocessed(
    warehouse,
):
    warehouse.create(
        TableSpec(
            "t", [integer("v"), date_field("sold")], [InRange("range", "v", at_most=5)]
        )
    )
    assert load(
        warehouse, "t", "line int, v bigint, sold date", [(1, 9, date(2021, 5, 3))], "a"
    ) == {1: ["range"]}
    assert load(
        warehouse, "t", "line int, v string, sold string", [(2, "n/a", None)], "b"
    ) == {2: ["v"]}
    evolution.drop_rule(warehouse, "t", "range")
    reprocess_quarantine(warehouse, "t", "line", "recheck")
    assert collect_rows(warehouse.read("t")) == [(9, date(2021, 5, 3))]
    assert collect_rows(warehouse.read(quarantine_table_name("t")).select("v")) == [
        ("n/a",)
    ]


def test_small_batch_shuffle_size_is_independent_of_target_and_parent_size(spark):
    spec = TableSpec(
        "t",
        [integer("k")],
        [PrimaryKey("key", "k"), ForeignKey("up", "k", "parent", "k")],
    )
    batch = Batch(spark.range(20).selectExpr("id AS line", "id * 3 - 10 AS k"), "line")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        existing_dfs = (
            spark.range(size, numPartitions=1).toDF("k") for size in (1_000, 1_000_000)
        )
        shuffled_small, shuffled_large = (
            count_shuffled_rows(find_rejected_rows(spec, batch, 20, df, {"parent": df}))
            for df in existing_dfs
        )
    assert 0 < shuffled_small == shuffled_large < 200


def test_self_referencing_foreign_key_matches_existing_row_whose_duplicate_is_rejected(
    warehouse,
):
    rules = [PrimaryKey("key", "k"), ForeignKey("boss", "boss", "t", "k")]
    warehouse.create(TableSpec("t", [integer("k"), integer("boss")], rules))
    assert load(warehouse, "t", "k bigint, boss bigint", [(1, None)], "a") == {}
    rejected = load(
        warehouse,
        "t",
        "k bigint, boss bigint",
        [(1, None), (2, 1), (3, 9), (4, 3), (5, 6), (6, 5)],
        "b",
    )
    assert rejected == {1: ["key"], 3: ["boss"], 4: ["boss:rejected"]}


def test_reprocessing_releases_rows_after_rule_drop_but_still_rejects_supplied_keys(
    warehouse,
):
    rules = [InRange("range", "v", at_most=5), Required("required", "v")]
    warehouse.create(
        TableSpec(
            "t", [integer("k"), integer("v")], rules, IdentityColumn("k", always=True)
        )
    )
    load(
        warehouse,
        "t",
        "line int, k bigint, v bigint",
        [(1, None, 9), (2, 77, 9), (3, None, None), (4, None, 1)],
    )
    evolution.drop_rule(warehouse, "t", "range")
    reprocess_quarantine(warehouse, "t", "line", "recheck")
    assert sorted(collect_rows(warehouse.read("t"))) == [(1, 9), (3, 1)]
    quarantine_df = warehouse.read(quarantine_table_name("t")).select("line", "broken")
    assert dict(collect_rows(quarantine_df)) == {2: [SUPPLIED_KEY], 3: ["required"]}
    assert warehouse.tables() == ["t", "t_quarantine"]


def test_identity_sequence_ignores_supplied_keys_and_resets_when_table_is_recreated(
    warehouse,
):
    spec = TableSpec(
        "t", [integer("line"), integer("k")], identity=IdentityColumn("k", 460, 7)
    )
    warehouse.create(spec)
    load(
        warehouse, "t", "line bigint, k string", [(2, None), (1, ""), (3, "9000")], "a"
    )
    load(warehouse, "t", "line bigint", [(4,)], "b")
    assert sorted(collect_rows(warehouse.read("t"))) == [
        (1, 460),
        (2, 467),
        (3, 9000),
        (4, 474),
    ]
    warehouse.drop("t", quarantine_table_name("t"))
    warehouse.create(spec)
    load(warehouse, "t", "line bigint", [(5,)], "a")
    assert collect_rows(warehouse.read("t")) == [(5, 460)]


def test_sequence_persists_across_sessions_and_reuses_keys_on_retry(spark, warehouse):
    def assign_keys(sequence, count, load_name):
        return [
            row.k
            for row in sequence.assign(
                spark.range(count), "k", ["id"], load_name
            ).collect()
        ]

    assert assign_keys(KeySequence(warehouse, "s").create(400, 2), 2, "a") == [400, 402]
    reopened = KeySequence(Warehouse(spark.newSession(), warehouse.root), "s").create(
        400, 2
    )
    assert [
        assign_keys(reopened, 0, "none"),
        assign_keys(reopened, 1, "b"),
        assign_keys(reopened, 2, "a"),
    ] == [[], [404], [400, 402]]
    with pytest.raises(SchemaError, match="took 2 keys"):
        assign_keys(reopened, 3, "a")
    reopened.drop()
    assert assign_keys(reopened.create(400, 2), 1, "b") == [400]


def test_insert_values_generates_keys_and_enforces_rules(warehouse):
    workshop.create_workshop(warehouse)
    insert_values(warehouse, "pais", [("Uno",), ("Dos",), ("Tres",)], ["nom_pais"])
    insert_values(
        warehouse, "ciudad", [("Norte", 9), ("Sur", 15)], ["nom_ciudad", "cod_pais"]
    )
    assert sorted(collect_rows(warehouse.read("pais"))) == [
        (9, "Uno"),
        (12, "Dos"),
        (15, "Tres"),
    ]
    assert sorted(collect_rows(warehouse.read("ciudad"))) == [
        (165, "Norte", 9),
        (170, "Sur", 15),
    ]
    files_before = list_table_files(warehouse, "ciudad")
    invalid_inserts = {
        "row 2 for table ciudad breaks country": (
            [(1, "Este", 9), (2, "Oeste", 10)],
            None,
        ),
        "breaks key": ([(165, "Otra", 9)], None),
        "needs 3 values": ([(3, "Corta")], None),
        "no column alcalde": ([("Nadie",)], ["alcalde"]),
    }
    for message, (rows, columns) in invalid_inserts.items():
        with pytest.raises(SchemaError, match=message):
            insert_values(warehouse, "ciudad", rows, columns)
    assert list_table_files(warehouse, "ciudad") == files_before


def test_counter_continues_from_max_value_without_rewriting_files(spark, warehouse):
    warehouse.replace("t", create_df(spark, "k bigint, since date", [(41, None)]))
    files_before = list_table_files(warehouse, "t")
    insert_values(warehouse, "t", [("05-03-2025",), (None,)], ["since"], counter="k")
    assert sorted(collect_rows(warehouse.read("t"))) == [
        (41, None),
        (42, date(2025, 3, 5)),
        (43, None),
    ]
    assert files_before < list_table_files(warehouse, "t")


def test_add_column(spark, warehouse):
    warehouse.create(TableSpec("t", [integer("k")]))
    evolution.add_column(warehouse, "t", text("a"), required=True)
    warehouse.append("t", create_df(spark, "k bigint, a string", [(1, "x")]))
    files_before = list_table_files(warehouse, "t")
    evolution.add_column(warehouse, "t", date_field("b"))
    assert list_table_files(warehouse, "t") == files_before
    with pytest.raises(SchemaError, match="already has a column a"):
        evolution.add_column(warehouse, "t", text("A"))
    with pytest.raises(SchemaError, match="needs a fill value"):
        evolution.add_column(warehouse, "t", integer("c"), required=True)
    with pytest.raises(SchemaError, match="doesn't fit"):
        evolution.add_column(
            warehouse, "t", integer("c", digits=1), required=True, fill=10
        )
    evolution.add_column(warehouse, "t", integer("c"), required=True, fill=0)
    assert collect_rows(warehouse.read("t")) == [(1, "x", None, 0)]
    assert load(warehouse, "t", "k bigint, a string", [(2, "y")]) == {2: ["c_required"]}


def test_load_remains_idempotent_after_table_rewrite(warehouse):
    warehouse.create(TableSpec("t", [integer("k"), integer("v")]))
    load(warehouse, "t", "k bigint", [(1,)], "a")
    evolution.drop_columns(warehouse, "t", ["v"])
    evolution.add_column(warehouse, "t", integer("w"), fill=5)
    load(warehouse, "t", "k bigint", [(1,)], "a")
    assert collect_rows(warehouse.read("t")) == [(1, 5)]


def test_dropping_column_removes_its_rules_and_values(spark, warehouse):
    spec = TableSpec(
        "t", [integer("k"), integer("v")], [InRange("range", "v", at_most=5)]
    )
    warehouse.create(spec, create_df(spark, "k bigint, v bigint", [(1, 2)]))
    warehouse.create(
        TableSpec("child", [integer("k")], [ForeignKey("up", "k", "t", "k")])
    )
    with pytest.raises(SchemaError, match="foreign key up"):
        evolution.drop_columns(warehouse, "t", ["k"])
    evolution.drop_columns(warehouse, "t", ["v"])
    evolution.add_column(warehouse, "t", integer("v"))
    assert (warehouse.spec("t").rules, collect_rows(warehouse.read("t"))) == (
        (),
        [(1, None)],
    )


def test_added_rule_is_enforced_on_later_loads_until_dropped(spark, warehouse):
    schema = "k bigint, v bigint"
    warehouse.replace(
        "t", create_df(spark, schema, [(1, 5), (2, 5), (3, None), (4, 6)])
    )
    assert evolution.add_rule(warehouse, "t", PrimaryKey("key", "v")) == 3
    assert to_multiset(
        warehouse.read(evolution.violations_table_name("t", "key"))
    ) == to_multiset([(1, 5), (2, 5), (3, None)])
    assert evolution.add_rule(warehouse, "t", InRange("positive", "v", above=0)) == 0
    assert load(warehouse, "t", schema, [(5, 5), (6, 0)], "a") == {6: ["positive"]}
    assert [
        evolution.drop_rule(warehouse, "t", name) for name in ("positive", "key")
    ] == [True, False]
    assert load(warehouse, "t", schema, [(7, 0)], "b") == {}
