"""Strict parsing of CSV lines and fields.

Spark's CSV reader tolerates malformed input that a loader must reject: it accepts unbalanced
quotes, drops thousands separators and rounds excess decimals. These expressions return null instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    TimestampNTZType,
)

# All quantifiers are possessive, so matching takes linear time and constant stack on any line.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_PLAIN_TEXT = r'[^",]*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|{_PLAIN_TEXT})'
_WELL_QUOTED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = rf'"?+((?<="){_QUOTED_TEXT}|{_PLAIN_TEXT})"?+,'

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    IntegerType(): r"-?[0-9]++",
    DateType(): _DATE,
    TimestampNTZType(): _DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def split_fields(line: Column) -> Column:
    """Split a line into fields without enclosing quotes. Return null if its quoting is malformed.

    Inner quotes stay doubled; ``unescape_quotes`` and ``field_at`` unescape them.
    """
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_CONTENT))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_WELL_QUOTED_LINE), quoted_fields
    )


def unescape_quotes(field: Column) -> Column:
    return replace(field, lit('""'), lit('"'))


def field_at(fields: Column | str, index: Column | int) -> Column:
    """Return the unescaped field at a 0-based index, or null if the index is out of range."""
    return unescape_quotes(get(fields, index))


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as a number, date or timestamp. Return null if malformed or out of range."""
    if isinstance(data_type, DecimalType):
        pattern = rf"-?[0-9]++(?:\.[0-9]{{1,{data_type.scale}}})?"
    else:
        pattern = _TYPE_PATTERNS[data_type]
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type.simpleString()))
