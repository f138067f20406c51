"""Edge-case tests for the column expressions."""

import sys
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from millwright.functions import amounts, codes, files, money, rules, text
from tests.support import by_hand
from tests.support.tables import arrow_table
from tests.support.workbooks import build_zip

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def apply_column_function(spark, func, values, data_type="string"):
    """Apply a single-column function to each value and return the results in input order."""
    table = arrow_table(
        ({"at": i, "value": value} for i, value in enumerate(values)),
        f"at int, value {data_type}",
    )
    results = dict(
        spark.createDataFrame(table).select("at", func(col("value"))).collect()
    )
    return [results[i] for i in range(len(values))]


def assert_maps(spark, func, cases, data_type="string"):
    assert (
        dict(
            zip(
                cases,
                apply_column_function(spark, func, list(cases), data_type),
                strict=True,
            )
        )
        == cases
    )


def test_trim_strips_all_unicode_whitespace_and_preserves_other_characters(spark):
    spaces = "".join(
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
    )
    cases = {
        f"{spaces}a  b{spaces}": "a  b",
        spaces: None,
        None: None,
        "\u200b": "\u200b",
    }
    assert_maps(spark, text.trim_to_null, cases)
    assert_maps(spark, text.folded, {f"{spaces}A{spaces}B": "a b", None: "", "0": "0"})


def test_case_folding_normalizes_case_and_preserves_accents(spark):
    words = [
        "PÃO",
        "pao",
        "PA\u0303O",
        "Straße",
        "STRAẞE",
        "ΟΔΟΣ",
        "οδος",
        "ﬁo",
        "10µm",
        "Nº",
    ]
    assert apply_column_function(spark, text.folded, words) == [
        word.casefold() for word in words
    ]
    assert apply_column_function(
        spark, lambda word: text.folded(text.folded(word)), words
    ) == [word.casefold() for word in words]


def test_lenient_amount_parsing(spark):
    valid = {
        "12,5": "12.5",
        "\xa0+.5\n": "0.5",
        "1e3": "1000",
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
    }
    valid |= {
        "1e-999999999": "0",
        "0e99": "0",
        "999999999999.999999": "999999999999.999999",
    }
    invalid = [
        "1.234,56",
        "R$ 5",
        "NaN",
        "Infinity",
        "1e12",
        "1e999999999",
        "1 000",
        "0x10",
        "1f",
        "٣",
        ".",
        "",
        None,
    ]
    assert_maps(
        spark,
        amounts.amount,
        {cell: Decimal(value) for cell, value in valid.items()}
        | dict.fromkeys(invalid),
    )


def test_strict_decimal_parsing_returns_null_instead_of_rounding(spark):
    valid = {
        "1.500": "1.5",
        "100": "100",
        "0.00": "0",
        "1005e-2": "10.05",
        " -7 ": "-7",
        "9" * 16: "9" * 16,
    }
    invalid = [
        "1.005",
        "1,5",
        "NaN",
        "0.001",
        "9.999",
        "1e-400",
        "1." + "0" * 60 + "1",
        "1" + "0" * 16,
        None,
    ]
    cases = {cell: Decimal(value) for cell, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_maps(spark, lambda cell: amounts.to_exact_decimal(cell, 2), cases)


@few_examples
@given(st.lists(st.text("0159.,+-e \xa0", max_size=6), min_size=100, max_size=100))
def test_amount_parsing_matches_reference_implementation(spark, cells):
    assert apply_column_function(spark, amounts.amount, cells) == [
        by_hand.parse_amount(cell) for cell in cells
    ]


def test_half_a_cent_is_within_tolerance(spark):
    cases = {"0.12": False, "0.13": False, "0.14": True, "0.11": True, None: None}
    assert_maps(
        spark,
        lambda total: amounts.exceeds_tolerance(lit(Decimal("0.125")), total),
        cases,
        "decimal(18,2)",
    )


def _compute_ratios(spark, pairs):
    rows = [
        {"total_value": value, "whole": divisor, "order_count": int(divisor)}
        for value, divisor in pairs
    ]
    table = arrow_table(
        rows, "total_value decimal(18,2), whole decimal(18,2), order_count bigint"
    )
    percentage = money.percent(col("total_value"), col("whole"))
    return spark.createDataFrame(table).select(percentage, money.mean_value()).collect()


def test_percentages_and_means_avoid_double_rounding(spark):
    pairs = [
        ("10004999.99", 100000000),
        ("449367.51", 337),
        (241, 337),
        (9, 13),
        ("-0.01", 200),
        ("0.03", 2),
        (5, 0),
    ]
    percentages, means = zip(*_compute_ratios(spark, pairs), strict=True)
    assert list(map(str, percentages)) == [
        "10.00",
        "133343.47",
        "71.51",
        "69.23",
        "-0.01",
        "1.50",
        "None",
    ]
    assert list(map(str, means)) == [
        "0.10",
        "1333.43",
        "0.72",
        "0.69",
        "0.00",
        "0.02",
        "None",
    ]


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(-(10**14), 10**14), st.integers(10**8, 10**12)),
        min_size=50,
        max_size=50,
    )
)
def test_percentages_and_means_match_exact_arithmetic(spark, pairs):
    def round_ratio(ratio: Fraction) -> Decimal:
        return (Decimal(int(ratio * 1000)) / 1000).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )

    expected = [
        (round_ratio(Fraction(cents, den)), round_ratio(Fraction(cents, den * 100)))
        for cents, den in pairs
    ]
    assert (
        _compute_ratios(spark, [(Decimal(cents) / 100, den) for cents, den in pairs])
        == expected
    )


def test_none_of_is_false_only_when_a_condition_is_true(spark):
    cases = list(product([True, False, None], repeat=3))
    columns = [
        rules.none_of(lit(flag).cast("boolean") for flag in flags) for flags in cases
    ]
    assert list(spark.range(1).select(*columns).first()) == [
        True not in flags for flags in cases
    ]


def test_order_code_extraction_and_validation(spark):
    extract_cases = {
        "nº osm.mq/eq-007f2 e OSM.MQ/EQ-8F2": "OSM.MQ/EQ-007F2",
        "OSMxMQ/EQ-1F2": None,
        "OSM.MQ/EQ-F2": None,
    }
    assert_maps(spark, codes.order_code, extract_cases | {None: None})
    match_cases = {
        "osm.mq/eq-1f2": True,
        "OSM.MQ/EQ-1F2\n": False,
        " OSM.MQ/EQ-1F2": False,
        "OSM.MQ/EQ-٣F2": False,
    }
    assert_maps(spark, codes.is_order_code, match_cases | {None: False})


def test_codes_in_file_names(spark):
    lenient = {
        "OSMMQEQ-007 F2 (2).xlsx": "OSMMQEQ7F2",
        "osmmqeq7f02.xlsm": "OSMMQEQ7F2",
        "OSMMQEQ_00F0": "OSMMQEQ0F0",
    }
    assert_maps(spark, codes.file_code, lenient | {"pedido 7.xlsx": None})
    strict = {
        "OSMMQEQ007F2.xlsx": True,
        "osmmqeq7f2 (2).xlsx": False,
        "OSMMQEQ-8 F2.xlsx": False,
    }
    assert_maps(
        spark, lambda name: codes.has_code_mismatch(name, lit("OSM.MQ/EQ-7F2")), strict
    )


def test_month_name_and_number_conversion(spark):
    assert_maps(
        spark,
        codes.month_name,
        {1: "JANEIRO", 12: "DEZEMBRO", 0: None, 13: None, -128: None},
        "tinyint",
    )
    assert_maps(
        spark,
        codes.month_number,
        {"MARÇO": 3, "MARCO": None, "MAIO,JUNHO": None, "": None, None: None},
    )


def test_is_zip_detects_end_of_central_directory_record(spark):
    archive = build_zip({"a.txt": "x"})
    with_max_comment = archive[:-2] + (65535).to_bytes(2, "little") + b"c" * 65535
    cases = {
        archive: True,
        build_zip({}): True,
        with_max_comment: True,
        with_max_comment + b"cc": False,
    }
    assert_maps(
        spark,
        files.is_zip,
        cases | {archive[:-1]: False, b"PK": False, b"": False, None: False},
        "binary",
    )
