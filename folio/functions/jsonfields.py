"""JSON expressions shared by the result, job and submission operators.

Bodies are parsed with ``from_json`` and explicit schemas, so only the members
that are needed are materialised.  Members whose JSON type may vary are read
as ``STRING``: Spark then returns strings as their text and any other value as
compact JSON.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPTIONS = {"allowSingleQuotes": "false"}


def parse_object(body: Column, fields: str) -> Column:
    """Struct of ``fields`` when the text is exactly one JSON object, else null.

    The text is parsed as the first element of an array with one more after it.
    Text behind the object, a second object or an early end then change the
    number of elements or break the array, which a plain parse would not notice.
    A member of another type than its field's is null.
    """
    wrapped = F.from_json(F.concat(F.lit("["), body, F.lit(",{}]")), f"ARRAY<STRUCT<{fields}>>", _OPTIONS)
    return F.transform(F.array(wrapped), lambda found: F.when(F.size(found) == 2, found[0]))[0]


def parse_top_level(body: Column | str) -> Column:
    """Struct of ``id``, ``state`` and ``response`` (all text), null unless the body is one JSON object."""
    b = F.col(body) if isinstance(body, str) else body
    return parse_object(b, "id: STRING, state: STRING, response: STRING")


def with_top_level(df, body: str = "body", name: str = "_top"):
    """``df`` with the parsed top level of ``body`` added as column ``name``.

    The parse is produced by a one-row generator, so predicates written on its
    members later are not pushed beneath it and never repeat the parse.
    """
    return df.select("*", F.explode(F.array(parse_top_level(body))).alias(name))


def is_json_object(parsed: Column) -> Column:
    """True when ``parse_top_level`` read exactly one JSON object."""
    return parsed.isNotNull()


# Limits that a JSON reader sets on single values; a text beyond them is JSON all the same.
_NO_LIMITS = {"maxNumLen": "2147483647", "maxNestingDepth": "2147483647", "maxStringLen": "2147483647"}


def is_json_text(body: Column | str) -> Column:
    """True when the text is exactly one JSON value.

    Bare NaN counts as a number, as in parsing, and strings may hold unescaped
    control characters: what some readers accept must not go unmasked.  The text
    stands once as a member's value and once in an array: only one whole value
    fits both.  Nothing is read from either, so neither size nor depth matters.
    """
    b = F.col(body) if isinstance(body, str) else body
    wrapped = F.concat(F.lit('[{"a":'), b, F.lit('},{"a":['), b, F.lit("]},{}]"))
    found = F.from_json(wrapped, "ARRAY<STRUCT<none: STRING>>", _OPTIONS | _NO_LIMITS | {"allowUnquotedControlChars": "true"})
    # An empty text would leave an empty array behind.
    return F.coalesce((F.size(found) == 3) & b.rlike(r"[^ \t\r\n]"), F.lit(False))


def member_text(parsed: Column, member: str) -> Column:
    """A top-level member as text, null when the body is not a JSON object."""
    return F.when(is_json_object(parsed), parsed[member])


INTEGER_TEXT = r"^[+-]?[0-9]+$"
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(?i:inf|infinity|nan)$"


def as_int(text: Column) -> Column:
    """Integer value of an integer text (surrounding white space allowed), else null."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def as_double(text: Column) -> Column:
    """Numeric value of a number text; non-numeric text and NaN give null."""
    t = F.trim(text)
    value = F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))
    return F.nanvl(value, F.lit(None).cast("double"))


# A JSON reader turns numbers into its own notation (0.0005 into 5.0E-4).  To keep
# them as written, each number is first made a string between two marks, a
# character of the private use area.  The pattern walks over strings as a whole, so
# digits within them are left alone.  What is no number, or stands for a name, stays
# bare, so that the reader rejects it.
_MARK = "\ue000"
_NUMBER = r'\G((?:[^"\-0-9NI]|"(?:[^"\\]|\\.)*+")*+)(-?(?:(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+\-]?+[0-9]++)?+|NaN|Infinity))(?![0-9.eE+\-]|[ \t\r\n]*+:)'

# Elements read as text no longer show whether they were objects or strings that hold
# the text of one.  Such strings get a character in front that is no text at all.
_TEXT = "\ufdd0"
_BRACED = r'"(?=\{|\\u007[bB])'


def mark_values(body: Column) -> Column:
    """JSON text with every number as a marked string, and strings that begin like an object marked too.

    See ``as_written`` and ``element_object``.
    """
    numbers = F.regexp_replace(body, _NUMBER, f'$1"{_MARK}$2{_MARK}"')
    return F.when(body.contains('"{') | body.contains("\\u007"), F.regexp_replace(numbers, _BRACED, f'"{_TEXT}')).otherwise(numbers)


def element_object(element: Column) -> Column:
    """JSON text of an element read as text from marked text, null unless it was an object."""
    return F.when(element.startswith("{"), F.replace(element, F.lit(_TEXT), F.lit("")))


def as_written(value: Column) -> Column:
    """A value read from marked text, as it stood in the body."""
    plain = F.replace(value, F.lit(_TEXT), F.lit(""))
    return F.when(value.contains(_MARK), F.regexp_replace(plain, f'"?{_MARK}([^{_MARK}]*+){_MARK}"?', "$1")).otherwise(plain)


def marked_int(value: Column) -> Column:
    """The integer that a marked number stands for; null for strings and other numbers."""
    return F.regexp_extract(value, f"^{_MARK}(-?[0-9]+){_MARK}$", 1).try_cast("int")
