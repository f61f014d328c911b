"""API-key masking on raw JSON text.

Keys are rewritten with regular expressions on the body text, so white space,
member order and every other byte stay exactly as they were.  A JSON string
can only hold a quote as ``\\"``, so the pattern ``"apiKey"`` followed by a
colon can only match a real member name, never text inside a value.  Letters of the
name may be written as escapes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from folio.functions.jsonfields import is_json_text

# JSON insignificant white space: space, tab, line feed, carriage return.
_WS = r"[ \t\r\n]*"
# One character of a JSON string body: anything but quote or backslash, or an
# escape.  A character outside the basic plane is escaped as a pair.
_CHAR = r'(?:[^"\\]|\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}|\\u[0-9a-fA-F]{4}|\\[^u])'
# The name, each letter as itself or as an escape such as \u0061.
_NAME = "".join(rf"(?:{letter}|\\u00(?i:{ord(letter):02x}))" for letter in "apiKey")
_MEMBER = rf'((?<!\\)"{_NAME}"{_WS}:{_WS})'

MASK = "hidden"
PREFIX_CHARS = 15

_ANY_KEY = rf'{_MEMBER}"{_CHAR}*+"'
#: As above, also where the text breaks off within the key.
_ANY_KEY_OR_END = rf'{_MEMBER}"{_CHAR}*+(?:"|\\?[0-9a-zA-Z]*\z)'
_SHORT_KEY = rf'{_MEMBER}"{_CHAR}{{0,{PREFIX_CHARS}}}"'
_LONG_KEY = rf'{_MEMBER}"({_CHAR}{{{PREFIX_CHARS}}}){_CHAR}++"'

# An unmasked key: a string value that is neither "hidden" nor ends in "...".
LEAK_PATTERN = rf'(?<!\\)"{_NAME}"{_WS}:{_WS}"(?!{MASK}"){_CHAR}*+(?<!\.\.\.)"'


def _may_hold_key(body: Column) -> Column:
    """A quick look, which spares most texts the patterns."""
    return body.contains('"apiKey"') | body.contains("\\u00")


def hide_keys_in_text(body: Column) -> Column:
    """As ``hide_keys``, in any text: what is set aside for people may be broken off anywhere."""
    return F.when(_may_hold_key(body), F.regexp_replace(body, _ANY_KEY_OR_END, f'$1"{MASK}"')).otherwise(body)


def hide_keys(body: Column) -> Column:
    """Replace the string value of every ``apiKey`` member, at any depth, by "hidden".

    Only bodies that are JSON are rewritten; other text is returned unchanged.
    """
    masked = F.regexp_replace(body, _ANY_KEY, f'$1"{MASK}"')
    return F.when(_may_hold_key(body) & is_json_text(body), masked).otherwise(body)


def prefix_keys(body: Column) -> Column:
    """Keep the first 15 characters of long keys followed by "..."; hide short ones.

    Short values are hidden first, so the second pass, which only touches values
    of 16 or more characters, never sees the word "hidden".
    """
    short_done = F.regexp_replace(body, _SHORT_KEY, f'$1"{MASK}"')
    masked = F.regexp_replace(short_done, _LONG_KEY, '$1"$2..."')
    return F.when(_may_hold_key(body) & is_json_text(body), masked).otherwise(body)


def redact(body: Column, mode: str = "hidden") -> Column:
    """Mask keys with ``mode`` "hidden" (the default) or "prefix"."""
    if mode == "hidden":
        return hide_keys(body)
    if mode == "prefix":
        return prefix_keys(body)
    raise ValueError(f"unknown redaction mode {mode!r}; use 'hidden' or 'prefix'")


def leak_count(body: Column) -> Column:
    """Number of unmasked ``apiKey`` string values in a text, parsed or not."""
    return F.when(_may_hold_key(body), F.regexp_count(body, F.lit(LEAK_PATTERN))).otherwise(F.lit(0))
