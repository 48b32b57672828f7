"""Strict JSON parsing, canonical serialization and schema validation."""

import json
import operator
import re
from collections.abc import Iterator, Mapping
from typing import Any

Schema = Mapping[str, Any]

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Maps each JSON Schema bound keyword to the type it applies to and its comparison operator.
_BOUNDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_KEYWORDS = {
    *_BOUNDS,
    *"type enum const pattern items properties required additionalProperties anyOf".split(),
    *"$schema title description default examples format".split(),
}


def parse(text: str) -> Any:
    """Parse JSON strictly.

    Raises ValueError for malformed JSON, duplicate keys and values that `to_canonical_json`
    cannot serialize.
    """
    try:
        value = json.loads(
            text, parse_float=_parse_number, object_pairs_hook=_reject_duplicate_keys
        )
        to_canonical_json(value).encode()
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    return value


def to_canonical_json(value: Any) -> str:
    """Serialize to compact JSON with minimal escaping and keys sorted by code point.

    For values returned by `parse`, both 1.0 and 1e0 serialize as 1.
    """
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def validate_schema_keywords(schema: Schema) -> None:
    """Raise ValueError for schema keywords that `find_violations` would silently ignore."""
    if unsupported := schema.keys() - _KEYWORDS:
        raise ValueError(
            f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    nested = [
        schema.get("items"),
        schema.get("additionalProperties"),
        *schema.get("anyOf", []),
    ]
    for subschema in [*nested, *schema.get("properties", {}).values()]:
        if isinstance(subschema, Mapping):
            validate_schema_keywords(subschema)


def find_violations(
    value: Any, schema: Schema | bool, path: str = "$"
) -> Iterator[str]:
    """Yield each schema violation as "path:keyword".

    `Ellipsis` is a placeholder for a value that is not yet known, and is always valid.
    """
    if value is ... or schema is True:
        return
    if schema is False:
        yield f"{path}:unexpected"
        return
    yield from (
        f"{path}:{keyword}"
        for keyword, rule in schema.items()
        if not _satisfies_keyword(value, keyword, rule)
    )
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        missing = [name for name in schema.get("required", []) if name not in value]
        yield from (f"{path}.{name}:required" for name in missing)
        properties = schema.get("properties", {})
        additional = schema.get("additionalProperties", True)
        for name, item in value.items():
            yield from find_violations(
                item, properties.get(name, additional), f"{path}.{name}"
            )


def _satisfies_keyword(value: Any, keyword: str, rule: Any) -> bool:
    if keyword in _BOUNDS:
        json_type, compare = _BOUNDS[keyword]
        if type(value) not in _TYPES[json_type]:
            return True
        return compare(value if json_type == "number" else len(value), rule)
    match keyword:
        case "type":
            allowed_types = [rule] if isinstance(rule, str) else rule
            return any(type(value) in _TYPES[json_type] for json_type in allowed_types)
        case "const":
            return value == rule and isinstance(value, bool) == isinstance(rule, bool)
        case "enum":
            return any(_satisfies_keyword(value, "const", choice) for choice in rule)
        case "pattern":
            return not isinstance(value, str) or bool(re.search(rule, value))
        case "anyOf":
            return any(not any(find_violations(value, subschema)) for subschema in rule)
    return True


def _parse_number(text: str) -> int | float:
    number = float(text)
    return int(number) if number.is_integer() and abs(number) < 2**53 else number


def _reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("repeated key")
    return members
