"""Column expressions for lossless field extraction from JSON objects.

Spark's built-in JSON functions accept trailing text, convert numbers through doubles, and fail on deep nesting and on
long numbers and field names. This module only validates a message and splits it into fields of raw JSON text.

``fields`` extracts a known set of paths. ``members`` encodes all top-level fields as one string, marking the start of
each name and value with two control characters that can't appear unescaped in JSON. Both parse a typical message in a
single regex pass. The other functions operate on their output. For duplicate keys, the last value is used.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.columns import ColumnOrName, as_column

# RFC 8259 tokens. Groups use possessive quantifiers so that matching needs no backtracking stack.
WHITESPACE = r"[ \t\n\r]*"
_UNESCAPED = r'[^"\\\x00-\x1f]*'
STRING = rf'"{_UNESCAPED}(?:"|(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED})++")'
SCALAR = (
    rf"{STRING}|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null"
)

# Maximum nesting depth matched by regex. Deeper values fall back to a token-based parser that gives the same result.
PATTERN_DEPTH = 5

# Transition table of a pushdown automaton for JSON. Each key is the top stack symbol followed by the next token (s for
# a string, n for any other scalar), and its value replaces that symbol. V is a value, O and A the contents of a newly
# opened object or array, M and E what follows a member or an element, and K a subsequent member.
_GRAMMAR = {
    **{"Vs": "", "Vn": "", "V{": "O", "V[": "A"},
    **{"Os": ":VM", "O}": "", "M,": "K", "M}": "", "Ks": ":VM", "::": ""},
    **{"As": "E", "An": "E", "A{": "OE", "A[": "AE", "A]": "", "E,": "VE", "E]": ""},
}

_NAME, _VALUE = "\x02", "\x01"
_MAX_LENGTH = str(2**31 - 1)


def build_value_pattern(max_depth: int = PATTERN_DEPTH) -> str:
    """Build a regex that matches exactly the JSON values nested at most ``max_depth`` levels deep."""
    if not max_depth:
        return f"(?:{SCALAR})"
    inner_pattern = build_value_pattern(max_depth - 1)
    array_pattern = rf"\[{WHITESPACE}(?:{inner_pattern}{WHITESPACE}(?:,{WHITESPACE}+(?!\])|(?=\])))*+\]"
    object_pattern = _build_object_pattern(
        f"{STRING}{WHITESPACE}:{WHITESPACE}{inner_pattern}"
    )
    return f"(?:{SCALAR}|{array_pattern}|{object_pattern})"


def fields(column: str, paths: Sequence[str]) -> Column:
    """Extract a struct of the raw JSON at each dotted path (null if absent), or null if not exactly one JSON object.

    This is a single-row generator. Filters can't be pushed through it, so the text is parsed only once no matter how
    often the result is referenced.
    """
    group_paths: list[str] = []
    object_pattern = _build_capturing_object_pattern(
        [path.split(".") for path in paths], group_paths
    )
    # The last group captures the closing brace only if the entire text matched.
    pattern = rf"(?s)\A(?:{WHITESPACE}{object_pattern}(?={WHITESPACE}\z)(?<=(\}})))?.*"
    replacement = _VALUE.join(
        f"${index + 1}" for index in [len(group_paths), *map(group_paths.index, paths)]
    )
    regex_fields = ", ".join(
        f"'{path}', IF(parts[{n}] = '', NULL, parts[{n}])"
        for n, path in enumerate(paths, 1)
    )
    fallback_fields = ", ".join(
        f"'{path}', {_parse_nested_field_sql('marked', path.split('.'))}"
        for path in paths
    )
    return F.expr(
        f"""explode(transform(
            array(split(regexp_replace({column}, r'{pattern}', '{replacement}'), '{_VALUE}')),
            parts -> IF(parts[0] = '}}', named_struct({regex_fields}), transform(
                array({_parse_members_sql(column)}), marked -> nvl2(marked, named_struct({fallback_fields}), NULL))[0])))"""
    )


def members(column: str) -> Column:
    """Encode all top-level fields as a string, or null if not exactly one JSON object. A generator, like ``fields``."""
    member_pattern = rf'(?:\A{WHITESPACE}\{{|(?!\A),){WHITESPACE}("{_UNESCAPED}"){WHITESPACE}:{WHITESPACE}({build_value_pattern()}){WHITESPACE}'
    # If a member doesn't match, the rest of the text is consumed, leaving a trailing marker with no value.
    pattern = rf"(?s)\G(?:{member_pattern}(?:(?=,)|\}}{WHITESPACE}\z)|.+|\A)"
    return F.expr(
        f"""explode(transform(
            array(regexp_replace({column}, r'{pattern}', '{_NAME}$1{_VALUE}$2')),
            marked -> IF(endswith(marked, '{_VALUE}'), {_parse_members_sql(column)}, marked)))"""
    )


def _build_capturing_object_pattern(
    paths: list[list[str]], group_paths: list[str], prefix: str = ""
) -> str:
    """Build an object regex with a capture group for each path and its parents, appending them to ``group_paths``."""
    key_patterns = {
        path[0]: re.escape(json.dumps(path[0], ensure_ascii=False)) for path in paths
    }
    alternatives = []
    for name, key_pattern in key_patterns.items():
        group_paths.append(prefix + name)
        subpaths = [path[1:] for path in paths if path[0] == name and path[1:]]
        value_pattern = (
            f"{_build_capturing_object_pattern(subpaths, group_paths, f'{prefix}{name}.')}|{SCALAR}"
            if subpaths
            else build_value_pattern(1)
        )
        alternatives.append(f"{key_pattern}{WHITESPACE}:{WHITESPACE}({value_pattern})")
    alternatives.append(
        f'(?!{"|".join(key_patterns.values())})"{_UNESCAPED}"{WHITESPACE}:{WHITESPACE}{build_value_pattern()}'
    )
    return _build_object_pattern(f"(?:{'|'.join(alternatives)})")


def _build_object_pattern(member_pattern: str) -> str:
    return rf'\{{{WHITESPACE}(?:{member_pattern}{WHITESPACE}(?:,{WHITESPACE}(?=")|(?=\}})))*+\}}'


def _parse_members_sql(json_sql: str) -> str:
    """Build the SQL for the ``members`` fallback parser, which handles any nesting depth and escaped field names.

    The parser runs the tokens through ``_GRAMMAR`` and records where each top-level member ends. An unexpected token
    sets the stack to null.
    """
    transitions = ", ".join(f"'{key}', '{value}'" for key, value in _GRAMMAR.items())
    token_type = """CASE WHEN startswith(token, '"') THEN 's' WHEN contains('{}[],:', token) THEN token ELSE 'n' END"""
    raw_name = "tokens[ends[n] + 1]"
    unescaped = f"from_json('[' || {raw_name} || ']', 'array<string>', map('maxStringLen', '{_MAX_LENGTH}'))"
    normalized_name = rf"IF(contains({raw_name}, '\\'), btrim(to_json({unescaped}), '[]'), {raw_name})"
    # Text not enclosed in braces yields a single empty token, as does any remainder that can't be tokenized.
    token_pattern = rf"(?s)\G(?:(?:(?!\A)|(?={WHITESPACE}\{{.*\}}{WHITESPACE}\z)){WHITESPACE}({SCALAR}|[{{}}\[\],:]){WHITESPACE}|.+)"
    return f"""transform(
        array(regexp_extract_all({json_sql}, r'{token_pattern}')),
        tokens -> aggregate(
            tokens,
            struct(binary('V') AS stack, 0 AS place, array(0) AS ends),
            (walk, token) -> struct(
                binary(try_element_at(map({transitions}), string(substr(walk.stack, 1, 1)) || {token_type}))
                    || substr(walk.stack, 2) AS stack,
                walk.place + 1 AS place,
                IF(walk.stack = binary('M'), walk.ends || array(walk.place), walk.ends) AS ends),
            walk -> IF(walk.stack = binary(''), transform(array(walk.ends), ends -> array_join(
                transform(slice(ends, 2, size(ends)), (after, n) -> concat(
                    '{_NAME}', {normalized_name},
                    '{_VALUE}', array_join(transform(sequence(ends[n] + 3, after - 1), at -> tokens[at]), ''))),
                ''))[0], NULL)))[0]"""


def _parse_nested_field_sql(encoded_members: str, path: list[str]) -> str:
    value_sql = _field_sql(encoded_members, path[0])
    if not path[1:]:
        return value_sql
    return f"transform(array({_parse_members_sql(value_sql)}), child -> {_parse_nested_field_sql('child', path[1:])})[0]"


def _field_sql(encoded_members: str, name: str) -> str:
    marker = f"r'{_build_field_marker(name)}'"
    after_marker = f"substring_index({encoded_members}, {marker}, -1)"
    return f"IF(contains({encoded_members}, {marker}), substring_index({after_marker}, '{_NAME}', 1), NULL)"


def get_field(encoded_members: str, name: str) -> Column:
    """Return a field's raw JSON from a ``members`` column, or null if the field is absent."""
    return F.expr(_field_sql(encoded_members, name))


def get_entries(encoded_members: ColumnOrName) -> Column:
    """Convert a ``members`` column to an array of structs with ``name`` and ``value``, both as raw JSON."""
    patterns = {"name": f"{_NAME}([^{_VALUE}]*+)", "value": f"{_VALUE}([^{_NAME}]*+)"}
    return F.arrays_zip(
        *[
            F.regexp_extract_all(encoded_members, F.lit(pattern)).alias(field)
            for field, pattern in patterns.items()
        ]
    )


def truncate_values(encoded_members: ColumnOrName) -> Column:
    """Truncate each value in a ``members`` column to its first character, which is enough for ``get_json_type``."""
    return F.regexp_replace(encoded_members, f"({_VALUE}.)[^{_NAME}]*+", "$1")


def field_count(encoded_members: ColumnOrName) -> Column:
    return F.octet_length(encoded_members) - F.octet_length(
        F.replace(encoded_members, F.lit(_NAME))
    )


def set_integer_field(
    encoded_members: ColumnOrName, name: str, value: Column
) -> Column:
    """Set one field of a ``members`` column to an integer, preserving the order and raw text of the other fields."""
    other_fields = F.regexp_replace(
        encoded_members, f"{re.escape(_build_field_marker(name))}[^{_NAME}]*+", ""
    )
    return F.concat(
        other_fields, F.lit(_build_field_marker(name)), value.cast("string")
    )


def to_json_object(encoded_members: ColumnOrName) -> Column:
    """Serialize a ``members`` column to single-line JSON. Newlines only occur between tokens and are safe to drop."""
    text = F.substring(encoded_members, 2, int(_MAX_LENGTH))
    for old, new in {_NAME: ",", _VALUE: ":", "\n": "", "\r": ""}.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return F.concat(F.lit("{"), text, F.lit("}"))


def get_json_type(value: ColumnOrName) -> Column:
    """Return the JSON type name of a value."""
    first_char = F.substring(value, 1, 1)
    return (
        F.when(first_char == '"', "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "n", "null")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isNotNull(), "number")
    )


def parse_string_strict(value: ColumnOrName) -> Column:
    """Unquote and unescape a JSON string. Return null for any other type."""
    value = as_column(value)
    unescaped = F.from_json(
        F.concat(F.lit("["), value, F.lit("]")),
        "array<string>",
        {"maxStringLen": _MAX_LENGTH},
    )[0]
    unquoted = F.substr(value, F.lit(2), F.length(value) - 2)
    return F.when(
        value.startswith('"'),
        F.when(value.contains("\\"), unescaped).otherwise(unquoted),
    )


def parse_integer_strict(value: ColumnOrName, sql_type: str = "bigint") -> Column:
    """Parse a JSON integer as ``sql_type``. Return null on overflow or for any other value."""
    return as_column(value).try_cast(sql_type)


def parse_string_lenient(value: ColumnOrName) -> Column:
    """Unquote and unescape a JSON string, or return any other non-null value as compact JSON."""
    value = as_column(value)
    compact = F.regexp_replace(value, rf"({STRING})|[ \t\n\r]++", "$1")
    return F.coalesce(parse_string_strict(value), F.when(value != "null", compact))


def parse_integer_lenient(value: ColumnOrName) -> Column:
    """Parse a JSON number (truncated toward zero) or quoted integer as ``bigint``; null if invalid or out of range."""
    value = as_column(value)
    quoted_int = F.regexp_extract(
        parse_string_strict(value), r"\A *+([+-]?[0-9]++) *+\z", 1
    )
    return F.coalesce(
        parse_integer_strict(value),
        F.coalesce(quoted_int, _shift_decimal_point(value, places=0)).try_cast(
            "bigint"
        ),
    )


def parse_rounded_decimal(value: ColumnOrName, places: int) -> Column:
    """Parse a JSON number as ``decimal(38, places)``, rounding half away from zero; null if invalid or out of range."""
    return F.concat(
        _shift_decimal_point(value, places + 1), F.lit(f"e-{places + 1}")
    ).try_cast(f"decimal(38,{places})")


def _build_field_marker(name: str) -> str:
    return f"{_NAME}{json.dumps(name, ensure_ascii=False)}{_VALUE}"


def _shift_decimal_point(value: ColumnOrName, places: int) -> Column:
    """Return a JSON number times ``10 ** places`` as a string, truncated toward zero; null if it fits no Spark type.

    Shifting the decimal point in the text is exact for any number of digits and any exponent.
    """
    pattern = r"\A(-?+)([0-9]++)\.?+([0-9]*+)[eE]?+(.*+)"
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(value, pattern, group) for group in (1, 2, 3, 4)
    )
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    length = (
        F.length(digits)
        - F.length(fraction)
        + F.coalesce(exponent.try_cast("double"), F.lit(0.0))
        + places
    )
    return (
        F.when(integer_part == "", None)
        .when((digits == "") | (length < 1), "0")
        .when(
            length <= 40, F.concat(sign, F.rpad(digits, length.cast("int"), F.lit("0")))
        )
    )
