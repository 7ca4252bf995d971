"""Column functions for parsing JSON objects whose keys are not known in advance."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_position,
    btrim,
    concat,
    flatten,
    from_json,
    get,
    json_object_keys,
    length,
    lit,
    regexp_extract_all,
    reverse,
    right,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from rollbook.functions.text import normalize_name, text_array

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches JSON text up to and including the next structural character outside a string.
_JSON_SEGMENT_PATTERN = r'(?:"(?:[^"\\]++|\\.)*+"|[^"\[\]{},:]++)*+[\[\]{},:]'

# Matches a JSON value that needs no decoding. One of two groups captures it, or neither for null.
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_SIMPLE_VALUE_PATTERN = rf'(?>"([^"\\\x00-\x1f]*)"|({_NUMBER_PATTERN}|true|false)|null)'


def build_simple_record_pattern(
    fields: Sequence[str], optional: Collection[str] = ()
) -> str:
    """Build a regex for a JSON object with only ``fields``, in order, and no values to decode.

    This is the fast path for nearly all records: one match is much cheaper than parsing a record
    and normalising its keys. Keys may differ from the field names in case and common separators.
    """

    def build_member_pattern(field: str) -> str:
        separator = "[ _*.-]"
        key_pattern = f"{field}|(?i:{separator}*{field.replace('_', f'{separator}+')}{separator}*)"
        member_pattern = (
            rf'"(?:{key_pattern})": ?{_SIMPLE_VALUE_PATTERN}(?:, ?(?=")|(?=\}}))'
        )
        return f"(?:{member_pattern})?" if field in optional else member_pattern

    return rf"\A\{{{''.join(map(build_member_pattern, fields))}\}}\z"


def parse_json_object(text: Column) -> Column:
    """Parse exactly one strict JSON object into a string map, or return null for any other input.

    The map preserves key order and duplicate keys.
    """
    # from_json ignores anything after the first value, so wrap the text in an array followed by a
    # sentinel derived from its hash. The sentinel is second only if the text is one complete value.
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"seal":"'), sentinel, lit('"}]'))
    parsed = array(
        from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    )
    return transform(parsed, lambda x: when(get(x, 1)["seal"] == sentinel, get(x, 0)))[
        0
    ]


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one strict JSON value of any type."""
    members = parse_json_object(concat(lit('{"value":'), text, lit("}")))
    return size(members).eqNullSafe(1)


def extract_raw_values(text: Column) -> Column:
    """Extract the top-level values of a valid JSON object, verbatim and in order.

    Parsing is lossy: it rewrites ``1.50`` as ``1.5`` and can't distinguish ``"1"`` from ``1``.
    """

    def make_state(
        depth: Column, offset: Column, start: Column, values: Column
    ) -> Column:
        return struct(
            depth.alias("depth"),
            offset.alias("seen"),
            start.alias("start"),
            values.alias("values"),
        )

    def consume_segment(acc: Column, segment: Column) -> Column:
        delimiter = right(segment, lit(1))
        offset = acc.seen + length(segment)
        is_top_level = acc.depth == 1
        value = btrim(substr(text, acc.start, offset - acc.start), lit(" \t\r\n"))
        ends_value = is_top_level & delimiter.isin(",", "}") & (acc.start > 0)
        return make_state(
            acc.depth
            + delimiter.isin("{", "[").cast("int")
            - delimiter.isin("}", "]").cast("int"),
            offset,
            when(is_top_level & (delimiter == ":"), offset + 1).otherwise(acc.start),
            when(ends_value, array_append(acc["values"], value)).otherwise(
                acc["values"]
            ),
        )

    initial_state = make_state(lit(0), lit(0), lit(0), text_array([]))
    return aggregate(
        regexp_extract_all(text, lit(_JSON_SEGMENT_PATTERN), 0),
        initial_state,
        consume_segment,
    )["values"]


def get_last_value(names: Column, values: Column, name: Column | str) -> Column:
    """Return the value for the last occurrence of ``name``, or null if it is absent."""
    return get(reverse(values), (array_position(reverse(names), name) - 1).cast("int"))


def undeclared_keys(payload: Column, fields: Sequence[str]) -> Column:
    """Return the sorted, distinct, normalised top-level keys that are not in ``fields``.

    Strict JSON object validation is expensive, so it only runs on payloads with undeclared keys.
    """
    declared = text_array(fields)
    unmatched = array_except(json_object_keys(payload), declared)
    undeclared = array(array_except(transform(unmatched, normalize_name), declared))
    validated = F.filter(
        undeclared,
        lambda keys: (size(keys) > 0) & parse_json_object(payload).isNotNull(),
    )
    return sort_array(flatten(validated))


def may_have_undeclared_keys(payload: Column, fields: Sequence[str]) -> Column:
    """Return a cheap prefilter for :func:`undeclared_keys`: no false negatives, few false positives."""
    keys_differ = json_object_keys(payload) != text_array(fields)
    return keys_differ & ~payload.rlike(build_simple_record_pattern(fields))
