"""Strict parsing of JSON columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
_NUMBER_PATTERN = r"^-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse ``text`` using ``fields_ddl``; return null unless it is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the input is
    wrapped in an array whose second element must be a sentinel. The sentinel is a hash of the
    input, so the input cannot spoof it.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"items":['), text, F.lit(',{"end_mark":"'), sentinel, F.lit('"}]}')
    )
    schema = f"items array<struct<{fields_ddl}, end_mark string>>, malformed string"

    def unwrap(parsed: Column) -> Column:
        items = parsed["items"]
        ends_with_sentinel = (F.size(items) == 2) & (
            F.get(items, 1)["end_mark"] == sentinel
        )
        return F.when(
            parsed["malformed"].isNull() & ends_with_sentinel, F.get(items, 0)
        )

    # Bind the result to a lambda variable so the JSON is parsed only once.
    return F.get(
        F.transform(
            F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap
        ),
        0,
    )


def parse_json_number(text: Column) -> Column:
    """Parse a JSON number as a double, returning infinity on overflow and null if invalid."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def extract_json_string(variant: Column) -> Column:
    """Extract a JSON string from a variant, returning null for any other type."""
    # Any variant can be cast to string, but only string variants can be cast to binary.
    return variant.try_cast("binary").cast("string")
