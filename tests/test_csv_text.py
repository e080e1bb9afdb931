from functools import partial
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, transform

from rollbook.functions import csv_text
from tests.support import plain_csv

RECORD = "record"


def evaluate(spark, records, *expressions):
    df = spark.createDataFrame([(record,) for record in records], f"{RECORD} string")
    return df.select(
        RECORD, *(expression(col(RECORD)) for expression in expressions)
    ).collect()


def test_parsing_matches_reference_parser_for_all_short_records(spark):
    records = [
        "".join(chars)
        for length in range(7)
        for chars in product('é,"\n\r', repeat=length)
    ]
    null_tokens = {"éé", "é,é", 'é"', "\n"}
    rows = evaluate(
        spark,
        records,
        csv_text.field_count,
        csv_text.fields,
        partial(csv_text.checked_fields, width=lit(3)),
        partial(csv_text.tidy_fields, blanked=null_tokens),
        partial(csv_text.tidy_record, blanked=null_tokens),
        partial(csv_text.may_have_value, values=null_tokens),
    )
    for (
        record,
        count,
        fields,
        validated_fields,
        normalized_fields,
        normalized_record,
        may_have_value,
    ) in rows:
        values = plain_csv.split(record)
        assert validated_fields == (
            values if values and len(values) <= 3 else None
        ), record
        if values is None:
            assert count == -1, record
        else:
            assert (count, fields) == (len(values), values), record
            assert normalized_fields == [
                "" if value in null_tokens else plain_csv.written([value])
                for value in values
            ], record
            assert normalized_record == ",".join(normalized_fields), record
            assert may_have_value or null_tokens.isdisjoint(values), record


def test_padding_and_positional_lookup_for_all_short_records(spark):
    records = [
        "".join(chars)
        for length in range(7)
        for chars in product('é,"\n', repeat=length)
    ]
    width = 7
    pad_record = partial(csv_text.tidy_record, blanked={"éé"}, width=lit(width))

    def get_fields_by_position(record):
        ordinals = lit([*range(1, width + 1), None])
        return transform(
            ordinals,
            lambda ordinal: csv_text.field_at(pad_record(record), ordinal, lit(width)),
        )

    for record, text, fields in evaluate(
        spark, filter(plain_csv.split, records), pad_record, get_fields_by_position
    ):
        values = ["" if value == "éé" else value for value in plain_csv.split(record)]
        values += [""] * (width - len(values))
        assert (text, fields) == (plain_csv.written(values), [*values, None]), record


@pytest.mark.parametrize(
    "blanked", [set(), {"^", "a.b", "[x]", "\\", "&&", "-1 #", "😀"}]
)
def test_null_tokens_are_matched_literally(spark, blanked):
    values = ["^", "a.b", "a-b", "[x]", "x", "\\", "&&", "&", "-1 #", "😀", "😀😀"]
    ((_, normalized_record),) = evaluate(
        spark, [",".join(values)], partial(csv_text.tidy_record, blanked=blanked)
    )
    assert normalized_record == ",".join(
        "" if value in blanked else value for value in values
    )


def test_large_records_do_not_cause_stack_overflow(spark):
    values = ['"' * 200_000, "a,\n" * 200_000, "b" * 500_000, *["c,d"] * 50_000]
    ((_, count, fields),) = evaluate(
        spark, [plain_csv.written(values)], csv_text.field_count, csv_text.fields
    )
    assert (count, fields) == (len(values), values)


def test_records_round_trip_unchanged(spark):
    values = ["", " lead", "trail ", "a,b", '"', "\\", "\r\n", "02134", "😀", "$1"]
    record = plain_csv.written(values)
    ((_, round_tripped),) = evaluate(
        spark, [record], lambda text: csv_text.to_csv_record(csv_text.fields(text))
    )
    assert round_tripped == record


@pytest.mark.parametrize(
    ("record", "names"),
    [
        ("a,A, a", ["a", "A", " a"]),
        ('\ufeff"a,b",NA', ["a,b", "NA"]),
        ("\ufeff\ufeffa", ["\ufeffa"]),
        ("a,", ["a", ""]),
        ('""', [""]),
        ('a,"a"', None),
        (",", None),
        ('"a', None),
        ("  ", None),
        ("\ufeff", None),
        (None, None),
    ],
)
def test_header_names(spark, record, names):
    assert evaluate(spark, [record], csv_text.header_names)[0][1] == names


def test_record_is_blank_only_if_empty_or_all_spaces(spark):
    assert dict(evaluate(spark, ["", "  ", "\t", '""', ","], csv_text.is_blank)) == {
        "": True,
        "  ": True,
        "\t": False,
        '""': False,
        ",": False,
    }
