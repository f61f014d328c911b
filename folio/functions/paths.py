"""Path-part expressions over slash-separated path strings.

Paths are taken exactly as written: no URL decoding, no normalisation, no
case folding.  All helpers are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_of(path: Column | str) -> Column:
    """Text after the last '/', or the whole path when it has none."""
    return F.substring_index(_col(path), "/", -1)


def dir_of(path: Column | str) -> Column:
    """Text before the last '/'; empty when the path has no '/'."""
    return F.regexp_extract(_col(path), r"^(.*)/[^/]*$", 1)


def ext_of(name: Column | str) -> Column:
    """Extension of a file name: text after its last '.', null when there is no '.'."""
    n = _col(name)
    return F.when(n.contains("."), F.substring_index(n, ".", -1))


def stem_of(name: Column | str) -> Column:
    """File name without its last '.' and extension; the whole name when it has no '.'."""
    n = _col(name)
    return F.when(n.contains("."), F.regexp_extract(n, r"^(.*)\.[^.]*$", 1)).otherwise(n)


def has_hidden_part(path: Column | str) -> Column:
    """True when the file name or any folder name starts with '_' or '.'.

    File scans skip such entries, so a listing taken from storage never holds
    them; this predicate applies the same rule to listings that come from
    elsewhere.
    """
    return _col(path).rlike(r"(^|/)[_.]")


def decoded_path(path: Column | str) -> Column:
    """A file path as stored, from the percent-encoded form file metadata reports.

    ``+`` is protected first, since URL decoding would turn it into a space.
    """
    return F.url_decode(F.regexp_replace(_col(path), r"\+", "%2B"))


def under_folder(dir_col: Column | str, root: str, recursive: bool) -> Column:
    """True when ``dir_col`` is ``root`` or, with ``recursive``, any folder below it."""
    d = _col(dir_col)
    root = root.rstrip("/") or "/"
    cond = d == F.lit(root)
    if recursive:
        prefix = root if root.endswith("/") else root + "/"
        cond = cond | d.startswith(prefix)
    return cond
