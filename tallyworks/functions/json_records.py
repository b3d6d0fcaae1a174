"""Represent JSON objects with inconsistent keys as ordered arrays of fields, so they can be repaired in the JVM.

A record is an `array<struct<key, value, is_text>>`. `value` is the decoded text for a JSON string, null for JSON
null, and compact JSON for anything else, with number literals preserved verbatim. `is_text` distinguishes strings from
other types when the record is serialized.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_BODY = r'((?:[^"\\]++|\\.)*+"?)'
_NEXT_NUMBER = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"?|[^"\d-]++)*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)


def parse_records(json_text: Column) -> Column:
    """Parse a JSON array of objects into records, preserving order. Return null for any other input.

    A duplicate key within an object keeps its first position and its last value.
    """
    return F.transform(_parse_objects(json_text), _fields)


def _parse_objects(json_text: Column) -> Column:
    """Parse with `from_json`, working around two of its limitations.

    It cannot distinguish "7" from 7 in a map of strings and it rounds numbers, so every JSON string is first prefixed
    with `s` and every number is converted to a string prefixed with `n`. It also ignores trailing content after the
    first value, so a sentinel derived from the input's hash is appended and checked after parsing.
    """
    tagged = F.regexp_replace(
        F.regexp_replace(json_text, f'"{_STRING_BODY}', '"s$1'), _NEXT_NUMBER, '$1"n$2"'
    )
    sentinel = F.xxhash64(json_text).cast("string")
    wrapped = F.concat(F.lit("["), tagged, F.lit(',[{"end":"'), sentinel, F.lit('"}]]'))
    parsed = F.from_json(wrapped, "array<array<map<string,string>>>", _STRICT_JSON)

    def validate_objects(parts: Column) -> Column:
        objects = F.get(parts, 0)
        parsed_sentinel = F.get(F.get(parts, 1), 0)["end"]
        return F.when(
            (parsed_sentinel == sentinel)
            & F.forall(objects, lambda item: item.isNotNull()),
            objects,
        )

    return _evaluate_once(parsed, validate_objects)


def _fields(tagged_object: Column) -> Column:
    keys = F.map_keys(tagged_object)
    values = F.map_values(tagged_object)

    def get_last_value(key: Column) -> Column:
        return F.element_at(values, -F.array_position(F.reverse(keys), key).cast("int"))

    def build_field(key: Column, value: Column) -> Column:
        is_text = value.startswith("s")
        untagged = F.when(
            is_text | value.startswith("n"), F.substr(value, F.lit(2))
        ).otherwise(
            F.regexp_replace(value, f'"n([^"]*+)"|(")s{_STRING_BODY}', "$1$2$3")
        )
        return F.struct(
            F.substr(key, F.lit(2)).alias("key"),
            untagged.alias("value"),
            is_text.alias("is_text"),
        )

    def build_fields(unique_keys: Column) -> Column:
        last_values = F.when(F.size(unique_keys) == F.size(keys), values).otherwise(
            F.transform(unique_keys, get_last_value)
        )
        return F.zip_with(unique_keys, last_values, build_field)

    return _evaluate_once(F.array_distinct(keys), build_fields)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once no matter how often `func` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def rename_by_position(record: Column, names: Sequence[str]) -> Column:
    """Rename the leading keys to `names`, and drop any later field whose key collides with one of them."""
    new_names = F.lit(list(names))
    retained_fields = F.filter(
        record, lambda field, index: (index < len(names)) | ~field["key"].isin(*names)
    )
    return F.transform(
        retained_fields,
        lambda field, index: _rename_field(field, F.get(new_names, index)),
    )


def rename_by_alias(
    record: Column, aliases_by_key: Mapping[str, Sequence[str]]
) -> Column:
    """Rename each known alias to its canonical key. If several fields share a canonical key, keep the first."""
    canonical_keys = F.create_map(
        *[
            F.lit(text)
            for name, aliases in aliases_by_key.items()
            for alias in aliases
            for text in (alias, name)
        ]
    )

    def deduplicate_keys(renamed: Column) -> Column:
        return F.filter(
            renamed,
            lambda field, index: ~field["key"].isin(*aliases_by_key)
            | (F.array_position(renamed["key"], field["key"]) == index + 1),
        )

    return _evaluate_once(
        F.transform(
            record, lambda field: _rename_field(field, canonical_keys[field["key"]])
        ),
        deduplicate_keys,
    )


def _rename_field(field: Column, key: Column) -> Column:
    return field.withField("key", F.coalesce(key, field["key"]))


def get_value(record: Column, key: str) -> Column:
    """Return the value for `key`, or null if the record has no such key."""
    return F.get(record["value"], F.array_position(record["key"], key).cast("int") - 1)


def to_json_object(record: Column) -> Column:
    """Serialize the record as a single-line JSON object, preserving key order and value types."""

    def serialize_field(field: Column) -> Column:
        value = F.when(field["is_text"], _json_string(field["value"])).otherwise(
            field["value"]
        )
        return F.concat(
            _json_string(field["key"]), F.lit(":"), F.coalesce(value, F.lit("null"))
        )

    return F.concat(
        F.lit("{"), F.array_join(F.transform(record, serialize_field), ","), F.lit("}")
    )


def _json_string(text: Column) -> Column:
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))
