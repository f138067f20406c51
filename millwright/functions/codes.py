"""Parse order codes from cells and file names, and convert month names, numbers and keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    find_in_set,
    get,
    lit,
    nullifzero,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    upper,
)

from millwright.model import MONTH_NAMES

# Order code patterns: one for cell values, plus strict and loose variants for file names.
_ORDER_CODE = r"(?i)OSM\.MQ/EQ-(\d+)F2"
_STRICT_FILE_CODE = r"(?i)OSMMQEQ(\d+)F2"
_LOOSE_FILE_CODE = r"(?i)OSMMQEQ\s*[-_. ]?\s*0*(\d+)\s*F\s*0*(\d+)"


def order_code(text: Column | str) -> Column:
    """Extract the first order code in `text`, uppercased with leading zeros preserved, or null if there is none."""
    return upper(regexp_substr(text, lit(_ORDER_CODE)))


def is_order_code(text: Column) -> Column:
    """Return whether `text` fully matches the order code pattern, ignoring case; false for null."""
    return text.rlike(rf"^{_ORDER_CODE}\z").eqNullSafe(True)


def file_code(name: Column) -> Column:
    """Extract and normalize the code in a file name, dropping leading zeros: `osmmqeq-007 f2` becomes `OSMMQEQ7F2`."""
    return regexp_replace(
        regexp_substr(name, lit(_LOOSE_FILE_CODE)), _LOOSE_FILE_CODE, "OSMMQEQ$1F$2"
    )


def has_code_mismatch(name: Column, code: Column | str) -> Column:
    """Return whether a strictly formatted file name code has different digits than `code`. `007` differs from `7`."""
    file_digits = regexp_extract(name, _STRICT_FILE_CODE, 1)
    return (file_digits != "") & (file_digits != regexp_extract(code, _ORDER_CODE, 1))


def month_name(number: Column) -> Column:
    """Return the month name for 1 to 12, or null for any other number."""
    return get(lit(list(MONTH_NAMES)), number - 1)


def month_number(name: Column) -> Column:
    """Return the month number for `name`, or null if there is no exact match."""
    return nullifzero(find_in_set(name, lit(",".join(MONTH_NAMES))))


def month_key(year: Column, month: Column) -> Column:
    """Build a sortable YYYYMM key, such as 202207."""
    return year * 100 + month
