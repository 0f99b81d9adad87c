import csv
import io

from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from millrace.functions.payloads import (
    parse_csv_message,
    to_csv_message,
    fingerprint,
    to_json_message,
    select_json,
)
from millrace.plans.pushdown import plan_text
from tests.support.rows import make_df, collect_tuples

SCHEMA = StructType().add("name", "string").add("n", "integer")

# Synthetic test payloads, mapped to their expected (name, n) values.
VALID_PAYLOADS = {
    b'{"name": "a", "n": 1}': ("a", 1),
    b' \n{"n": -2, "other": {"name": "x"}, "name": " b "}\t': (" b ", -2),
    b"{}": (None, None),
    b'{"Name": "a", "N": 1}': (None, None),
    b'{"name": 3884632855}': ("3884632855", None),
    b'{"name": "", "n": null}': ("", None),
    b'{"name": "\\u00e9\\n\\ud83d\\ude00"}': ("é\n😀", None),
    b'{"n": "3", "name": "a"}': ("a", None),
    b'{"n": 3.0, "name": "a"}': ("a", None),
    b'{"n": true, "name": "a"}': ("a", None),
    b'{"n": {"name": "x"}, "name": "a"}': ("a", None),
    b'{"n": 2147483647}': (None, 2147483647),
    b'{"n": 2147483648, "name": "a"}': ("a", None),
}
# Synthetic test payloads that are deliberately malformed.
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"7",
    b'""',
    b"plain text",
    b'[{"name": "a"}]',
    b'{"name": "a", "n": 1',
    b'{"name": "a", "n": "cut',
    b'{"name": "a"} trailing',
    b'{"name": "a"}}',
    b'{"name": "a"},"other":{}',
    b'{"name": "a"},"end":{}}',
    b"{'name': 'a'}",
    b'{"name": "a", "n": NaN}',
    b'{"name": "\xff\xfe"}',
]
EDGE_CASE_TEXTS = [
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "\r",
    "back\\",
    " pad ",
    "#1",
    '"',
]


def parse_payloads(spark, payloads):
    df = make_df(spark, "payload binary", [[payload] for payload in payloads])
    parsed_df = select_json(
        df, "payload", SCHEMA, "payload", "well_formed", "name", "n"
    )
    return {payload: tuple(fields) for payload, *fields in collect_tuples(parsed_df)}


def test_type_mismatch_nulls_only_the_affected_field(spark):
    assert parse_payloads(spark, VALID_PAYLOADS) == {
        raw: (True, *fields) for raw, fields in VALID_PAYLOADS.items()
    }


def test_malformed_or_non_object_json_yields_null_fields(spark):
    assert parse_payloads(spark, MALFORMED_PAYLOADS) == dict.fromkeys(
        MALFORMED_PAYLOADS, (False, None, None)
    )


def test_payload_is_parsed_once_for_multiple_field_references(spark):
    df = spark.range(1).select(col("id").cast("string").alias("payload"))
    filtered_df = select_json(df, "payload", SCHEMA, "name", "n").filter(
        "n > 0 AND name != ''"
    )
    assert plan_text(filtered_df, "simple").count("from_json(") == 1


def test_csv_messages_round_trip_in_spark_and_python(spark):
    df = make_df(
        spark, "text string, n int", [(text, None) for text in EDGE_CASE_TEXTS]
    )
    message_col = to_csv_message("text", "n")
    decoded_col = parse_csv_message(message_col, "text string, n int")["text"]
    for text, encoded, decoded in collect_tuples(
        df.select("text", message_col, decoded_col)
    ):
        assert decoded == text
        assert list(csv.reader(io.StringIO(encoded, newline=""))) == [[text, ""]]


def test_json_messages_preserve_field_order_and_omit_nulls(spark):
    df = make_df(spark, "b string, a int, c string", [("", 1, None)])
    assert collect_tuples(df.select(to_json_message("*"))) == [('{"b":"","a":1}',)]


def test_fingerprint_avoids_concatenation_collisions(spark):
    pairs = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("ab", "c"), ("a", "bc")]
    df = make_df(spark, "x string, y string", pairs * 2)
    assert df.select(fingerprint("x", "y")).distinct().count() == len(pairs)
