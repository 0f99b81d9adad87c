"""Helpers for building test data folders from handwritten rows or generated data plus edge cases."""

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow
from pyarrow import parquet

from millrace.jobs.invoices.records import HEADER
from millrace.sources import tables
from millrace.sources.tables import Table
from tests.support.rows import DAY, make_arrow_table, at, record

ALL_TABLES = [table for table in vars(tables).values() if isinstance(table, Table)]

# All data below is synthetic, and much of it is deliberately malformed.
_TIPS = [
    None,
    b"",
    b"[1]",
    b'{"user_id": "10", "text": "cut',
    b'{"user_id": "\xff"}',
    {},
    {"user_id": "", "business_id": "", "text": "", "date": ""},
    {
        "user_id": 10,
        "business_id": "b",
        "date": "2024-02-29",
        "compliment_count": 2147483647,
    },
    {
        "user_id": "10",
        "business_id": "B",
        "date": "2030-01-01",
        "compliment_count": 2147483647,
    },
    {
        "user_id": "010",
        "business_id": "10",
        "date": "2023-02-29",
        "compliment_count": -1,
    },
    {
        "user_id": " 10",
        "business_id": "😀",
        "date": "2018-09-09",
        "compliment_count": "1",
    },
    {
        "user_id": "#1",
        "text": ' a,"b"\\\r\nc ',
        "date": "2018-09-08",
        "compliment_count": 1.0,
    },
    {"User_id": "10", "text": "long " * 20_000, "nested": {"user_id": "10"}},
]
_CSV_LINES = [
    HEADER,
    "",
    "  ",
    HEADER,
    ",,,,,,,",
    "too,few",
    '#1,A,"eleven 😀, ""x""",-3,2024-02-29 10:00:00,2.5,,Wales,extra',
    "2,A,back\\,999999999,2024-02-30,99999999.99, 7 ,wales",
    '"2","A","ten 😀😀😀😀😀😀","1","3/1/2024 9:05","1","",""',
]
_ARCHIVED_ROW = ("1", "A", None, "1", "2024-01-01 24:00:00", "1.999", None, "")
_WHOLE_ROW_COLUMNS = ["animal_size", "animal_name"]

EDGE_CASE_ROWS_BY_TABLE = {
    tables.TIP_LOG: [
        *(
            record(2**40 + 31 * index, tip, received=120 * index, partition=99)
            for index, tip in enumerate(_TIPS * 2)
        ),
        record(63, {"user_id": "pausing"}, received=-600, sent=-3 * DAY, partition=98),
        record(64, {"user_id": "pausing"}, received=0, sent=-0.000001, partition=98),
        record(66, {"user_id": "pausing"}, received=600.000001, partition=98, key=b""),
    ],
    tables.TIP_LOG_COMMITS: [
        ("audit", 98, 2**50, at(0)),
        ("audit", 98, 64, at(1)),
        ("audit", 98, 65, at(1)),
        ("audit", 99, -1, at(0)),
        ("Audit", 99, 2**50, at(0)),
        ("", 12345, 0, at(0)),
    ],
    tables.USERS: [(-5, "10", None, None), (2**62, "10.0", "", at(0))],
    tables.RATE_TICKS: [(-10, at(0)), (-3, at(0)), (-2, at(0))],
    tables.ORDER_FEED: [
        (None, "created", None, at(0)),
        ("", "created", None, at(0)),
        ("odd", "approved", "never", at(599.999999)),
        ("odd", "approved", "never", at(600)),
        ("odd", "approved", "never", at(600)),
        ("odd", None, None, at(DAY)),
        ("ODD", "Shipped", None, at(0)),
        ("ODD", "lost", None, at(0)),
    ],
    tables.ORDER_ITEM_LOG: [
        record(
            0, {"order_id": "odd", "order_item_id": 1, "product_id": "p"}, partition=99
        ),
        record(
            1, {"order_id": "odd", "order_item_id": "1"}, received=1200, partition=99
        ),
        record(2, {"order_item_id": "1"}, partition=99),
        record(3, b'{"order_id": "odd"', partition=99),
    ],
    tables.ORDER_ITEMS: [
        ("odd", "1", "p", None, None, None, None),
        ("odd", "1", "p", None, None, None, None),
        (
            "odd",
            None,
            None,
            None,
            None,
            Decimal("9999999999.99"),
            Decimal("9999999999.99"),
        ),
        (None, "1", "p", "s", None, Decimal(1), None),
    ],
    tables.INVOICE_CSV: [
        (file_name, line_number, line, at(0))
        for file_name in ("_a/b=50% +é?.csv", "")
        for line_number, line in enumerate(_CSV_LINES, 1)
    ],
    tables.INVOICE_ARCHIVE: [
        (*_ARCHIVED_ROW, "20231201000000"),
        (*_ARCHIVED_ROW, "20240229000000"),
        (*_ARCHIVED_ROW, "20240229000000"),
        (*[None] * 8, "20240229000000"),
    ],
    tables.ANIMALS: [(-1, "", None), (-2, None, None), (-3, "Elk", "Big")],
    tables.ANIMAL_WRITES: [
        (-1, -1, "insert", ["animal_name"], None, "ignored", at(0), at(0)),
        (-2, -3, "delete", None, None, None, at(0), at(-3 * DAY)),
        (-3, -3, "insert", _WHOLE_ROW_COLUMNS, "Late", None, at(0), at(DAY)),
        (-4, -4, "insert", [], "ignored", None, at(0), at(0)),
        (-5, -5, "delete", _WHOLE_ROW_COLUMNS, None, None, at(0), at(0)),
        (-6, -6, "insert", [None], None, None, at(0), at(0)),
    ],
    tables.ANIMAL_CELLS: [
        (-3, "", "put", "name", "", at(0)),
        (-2, "", "delete", None, "ignored", at(0)),
        (-1, "", "put", "size", "", at(0)),
    ],
}


def write_data_folder(
    folder: Path,
    rows_by_table: Mapping[Table, Iterable[Sequence]],
    base: Path | None = None,
) -> str:
    """Write every table to ``folder``, appending the given rows to those from ``base``, if set."""
    for table in ALL_TABLES:
        arrow_table = make_arrow_table(table.schema, rows_by_table.get(table, []))
        if base:
            base_table = parquet.read_table(
                table.path(str(base)), columns=arrow_table.column_names
            )
            arrow_table = pyarrow.concat_tables(
                [base_table.cast(arrow_table.schema), arrow_table]
            )
        parquet.write_table(arrow_table, table.path(str(folder)))
    return str(folder)
