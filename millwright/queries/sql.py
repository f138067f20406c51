"""DuckDB SQL fragments shared by the queries.

They are intentionally independent of the Spark expressions, so that each implementation can catch bugs in the other.
"""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

ORDER_CODE_PATTERN = r"'(?i)OSM\.MQ/EQ-[0-9]+F2'"
MONTHS = (
    "['JANEIRO', 'FEVEREIRO', 'MARÇO', 'ABRIL', 'MAIO', 'JUNHO', 'JULHO', 'AGOSTO', 'SETEMBRO', 'OUTUBRO', "
    "'NOVEMBRO', 'DEZEMBRO']"
)
SECTORS = "('empanados', 'pão de queijo', 'geral')"
FILE_NAME = "string_split(file_path, '/')[-1]"
TOTALS = "count(*) AS order_count, coalesce(sum(total_value), 0)::DECIMAL(18, 2) AS total_value"
MAINTENANCE_ORDERS = (
    "(SELECT * FROM work_orders WHERE order_type = 'MANUTENÇÃO' AND order_year = 2022)"
)
IS_MIRRORED = f"""
regexp_matches(file_path, '^(datalake|quality)/') AND NOT starts_with({FILE_NAME}, '~$')
AND NOT regexp_matches(file_path, '(?i)/((bi_)?analise_)?manutencao_2022(/|$)')
"""
EVIDENCE_RECORDS = """(
    SELECT * FROM (SELECT *, CASE WHEN json_valid(body_json) THEN body_json END AS body FROM run_evidence)
    WHERE json_type(body) = 'OBJECT'
)"""


def trim_whitespace(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def trim_to_null(text: str) -> str:
    """Return SQL that trims whitespace and converts empty strings to null."""
    return f"nullif({trim_whitespace(text)}, '')"


def normalize_text(text: str) -> str:
    """Return SQL that trims, collapses whitespace and lowercases, treating null as an empty string."""
    return f"lower(regexp_replace(coalesce({trim_whitespace(text)}, ''), '{_WHITESPACE_PATTERN}+', ' ', 'g'))"


def extract_order_code(text: str) -> str:
    """Return SQL that extracts and uppercases the first order code in a string."""
    return f"upper(nullif(regexp_extract({text}, {ORDER_CODE_PATTERN}), ''))"


def number(text: str, decimal_type: str) -> str:
    """Return SQL that casts a string in plain or scientific notation to a decimal, or null if invalid."""
    return f"(CASE WHEN regexp_full_match({text}, '{_NUMBER_PATTERN}') THEN TRY_CAST({text} AS {decimal_type}) END)"


def parse_amount(text: str) -> str:
    """Return SQL that parses a numeric cell leniently, accepting surrounding whitespace and a decimal comma."""
    return number(f"replace({trim_whitespace(text)}, ',', '.')", "DECIMAL(18, 6)")


def parse_strict_decimal(text: str, scale: int) -> str:
    """Return SQL that parses a trimmed numeric cell, yielding null if it would need rounding to fit `scale`."""
    parsed = number(text, f"DECIMAL(18, {scale})")
    return f"(CASE WHEN {parsed} = {number(text, 'DECIMAL(38, 20)')} THEN {parsed} END)"


def safe_divide(
    dividend: str, divisor: str, decimal_type: str = "DECIMAL(18, 2)"
) -> str:
    """Return SQL for a quotient, or null if the divisor is zero.

    Uses integer arithmetic to round half away from zero to two decimal places.
    """
    numerator = f"(({dividend}) * 100::HUGEINT)::HUGEINT"
    denominator = f"nullif((({divisor}) * 100::HUGEINT)::HUGEINT, 0)"
    hundredths = f"sign({numerator}) * sign({denominator}) * ((abs({numerator}) * 200 + abs({denominator})) // (2 * abs({denominator})))"
    return f"(({hundredths})::DECIMAL(30, 0) * 0.01)::{decimal_type}"


def percent(part: str, total: str, decimal_type: str = "DECIMAL(9, 2)") -> str:
    """Return SQL for `part` as a percentage of `total`, rounded to two decimal places."""
    return safe_divide(f"({part}) * 100::HUGEINT", total, decimal_type)


def conditional_totals(prefix: str, condition: str) -> str:
    """Return SQL for the `<prefix>_count` and `<prefix>_value` aggregates of orders matching `condition`."""
    value = f"coalesce(sum(total_value) FILTER ({condition}), 0)::DECIMAL(18, 2)"
    return f"count(*) FILTER ({condition}) AS {prefix}_count, {value} AS {prefix}_value"


def top_ranked_tag(kind: str) -> str:
    """Return a subquery that selects each order's top-ranked `tag` of the given kind."""
    return f"""(
        SELECT order_id, first(tag_value ORDER BY tag_rank, tag_value) AS tag
        FROM order_tags WHERE tag_kind = '{kind}' GROUP BY order_id
    )"""


def non_blank_rows(sheet: str) -> str:
    """Return a subquery that filters out a sheet's blank rows."""
    return f"(SELECT * FROM {sheet} WHERE {trim_whitespace('concat(*COLUMNS(* EXCLUDE row_no))')} <> '')"


def json_integer_field(body: str, path: str) -> str:
    """Return SQL that extracts a JSON field as a BIGINT, or null if it is not an integer."""
    text = f"({body} ->> '$.{path}')"
    value = number(text, "DECIMAL(38, 19)")
    return f"(CASE WHEN {value} = floor({value}) THEN TRY_CAST({value} AS BIGINT) END)"


def is_json_field_empty(body: str, name: str) -> str:
    """Return a SQL predicate that is true when a JSON field is missing, null or empty."""
    return f"(coalesce({body} ->> '{name}', '') IN ('', '[]', '{{}}'))"


MEAN = safe_divide("sum(total_value)", "count(*)")
_SORTED_VALUES = "list(total_value ORDER BY total_value)"
MEDIAN = safe_divide(
    f"{_SORTED_VALUES}[(count(*) + 1) // 2]::DECIMAL(30, 2) + {_SORTED_VALUES}[count(*) // 2 + 1]",
    "2",
)
TAGGED_ORDERS = f"""(
    SELECT m.*, coalesce(c.tag, 'SEM_VINCULO_DOCUMENTADO') AS documented_case,
        coalesce(n.tag, 'NAO_AVALIADA') AS nature
    FROM {MAINTENANCE_ORDERS} m
    LEFT JOIN {top_ranked_tag("case")} c USING (order_id)
    LEFT JOIN {top_ranked_tag("nature")} n USING (order_id)
)"""
LANDING_FILES = rf"""(
    SELECT file_path, modified_at, string_split(file_path, '/')[3] AS folder,
        CASE WHEN starts_with({FILE_NAME}, '~$') THEN 'temporary'
            WHEN regexp_matches(hex(file_bytes), '^(..)*504B0506.{{36}}') THEN 'valid'
            ELSE 'invalid' END AS status,
        CASE WHEN regexp_matches(folder, '^(0[1-9]|1[012])') THEN folder[:2]::INT END AS order_month,
        regexp_extract({FILE_NAME}, '(?i)OSMMQEQ\s*[-_. ]?\s*(\d+)\s*F\s*(\d+)', ['a', 'b']) AS found,
        'OSMMQEQ' || TRY_CAST(found['a'] AS HUGEINT) || 'F' || TRY_CAST(found['b'] AS HUGEINT) AS file_code
    FROM lake_files
    WHERE starts_with(file_path, 'datalake/00_landing/') AND len(string_split(file_path, '/')) > 3
        AND lower(right(file_path, 5)) IN ('.xlsx', '.xlsm')
)"""
