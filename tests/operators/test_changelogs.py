"""Compare aggregation-based changelog compaction with sequential replay."""

import random

from pyspark.sql.functions import lit

from millrace.operators.cells import cell_versions, get_current_rows, rows_as_of
from millrace.operators.changelog import RowChangelog
from millrace.sources.tables import ANIMAL_CELLS
from tests.support.rows import at, collect_multiset, make_df, collect_tuples

CHANGELOG = RowChangelog("id", ("a", "b"))
STATEMENT_SCHEMA = (
    "written_at timestamp, write_id bigint, id int, op string, named_columns array<string>, "
    "a string, b string"
)
COLUMN_FAMILIES = ["name", "size"]


def random_statements(count):
    rng = random.Random(0)
    return [
        (
            at(rng.randrange(20)),
            write_id,
            rng.randrange(120),
            rng.choice(["insert", "insert", "delete"]),
            rng.choice([None, [], ["a"], ["b"], ["b", "a"], ["a", "a"]]),
            rng.choice([None, "", f"a{write_id}"]),
            rng.choice([None, f"b{write_id}"]),
        )
        for write_id in range(count)
    ]


def apply_in_order(initial_rows, statements):
    table = {key: {"a": a, "b": b} for key, a, b in initial_rows}
    for _, _, key, op, named_columns, a, b in sorted(
        statements, key=lambda statement: statement[:2]
    ):
        if op == "insert":
            row = table.setdefault(key, {"a": None, "b": None})
            row.update({name: {"a": a, "b": b}[name] for name in named_columns or []})
        elif not named_columns:
            table.pop(key, None)
        elif key in table:
            table[key].update(dict.fromkeys(named_columns))
    return [(key, row["a"], row["b"]) for key, row in table.items()]


def test_merges_out_of_order_and_duplicate_statements_across_batches(spark):
    initial_rows = [(key, "old", None) for key in range(0, 140, 2)]
    statements = random_statements(500)
    states_df = CHANGELOG.states_of_rows(
        make_df(spark, "id int, a string, b string", initial_rows)
    )
    for batch in (statements[300:], statements[:100], statements[50:350]):
        batch_states_df = CHANGELOG.states_of_statements(
            make_df(spark, STATEMENT_SCHEMA, batch)
        )
        states_df = (
            states_df.union(batch_states_df).groupBy("id").agg(*CHANGELOG.merge_rule())
        )
    actual = collect_multiset(CHANGELOG.rows_of_states(states_df), "id", "a", "b")
    assert actual == collect_multiset(apply_in_order(initial_rows, statements))


def test_rejection_reason_is_first_failed_validation(spark):
    cases = [
        (None, "upsert", ["id"], "null_key"),
        (1, None, ["id"], "unknown_op"),
        (1, "INSERT", [], "unknown_op"),
        (1, "delete", [None, "colour", "id"], "key_column"),
        (1, "insert", ["a", None], "unknown_column"),
        (1, "insert", ["A"], "unknown_column"),
        (1, "delete", None, None),
    ]
    rows = [
        (at(0), write_id, *case[:3], None, None) for write_id, case in enumerate(cases)
    ]
    actual = collect_tuples(
        make_df(spark, STATEMENT_SCHEMA, rows).select("write_id", CHANGELOG.rejection())
    )
    assert sorted(actual) == [
        (write_id, case[3]) for write_id, case in enumerate(cases)
    ]


def random_mutations(count):
    rng = random.Random(0)
    return [
        (
            mutation_id,
            rng.choice(["hot", "042", "42", str(rng.randrange(60))]),
            rng.choice(["put", "put", "put", "delete", "PUT"]),
            rng.choice([*COLUMN_FAMILIES, *COLUMN_FAMILIES, None, "colour"]),
            rng.choice([None, "", f"v{mutation_id}", f"w{mutation_id}"]),
            at(rng.randrange(40)),
        )
        for mutation_id in range(count)
    ]


def mutate_in_order(mutations):
    cells = {}
    for _, key, op, family, value, _ in sorted(
        mutations, key=lambda entry: (entry[5], entry[0])
    ):
        if op == "put" and family in COLUMN_FAMILIES and value is not None:
            cells[key, family] = value
        elif op == "delete":
            for deleted_family in COLUMN_FAMILIES if family is None else [family]:
                cells.pop((key, deleted_family), None)
    return {
        (key, *(cells.get((key, family)) for family in COLUMN_FAMILIES))
        for key, _ in cells
    }


def test_compacts_cell_mutations_into_current_rows(spark):
    mutations = random_mutations(600)
    current_df = get_current_rows(
        make_df(spark, ANIMAL_CELLS.schema, mutations * 2), COLUMN_FAMILIES
    )
    assert collect_multiset(current_df) == collect_multiset(mutate_in_order(mutations))


def test_cell_versions_support_point_in_time_reads(spark):
    mutations = random_mutations(600)
    versions_df = cell_versions(
        make_df(spark, ANIMAL_CELLS.schema, mutations * 2), COLUMN_FAMILIES
    )
    for as_of in (at(-1), at(17), at(40)):
        expected = mutate_in_order([entry for entry in mutations if entry[5] <= as_of])
        assert collect_multiset(
            rows_as_of(versions_df, lit(as_of), COLUMN_FAMILIES)
        ) == collect_multiset(expected)
