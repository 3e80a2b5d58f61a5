"""Rendering of structural types into feature keys.

A feature key is the text a Python program would print for the nested
list / tuple structure of a type, so keys are stable, human readable and
identical to the keys of matrices produced by earlier tooling.  Everything
here is a native Spark column expression; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pyrepr(col: Column | str) -> Column:
    """Python literal of a string column; null renders as ``None``.

    Single quotes are used unless the text holds a single quote and no
    double quote, in which case double quotes are used.  Backslashes are
    doubled, and tab, newline and carriage return are escaped as Python does.
    """
    c = F.col(col) if isinstance(col, str) else col
    esc = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    esc = F.replace(esc, F.lit("\t"), F.lit("\\t"))
    esc = F.replace(esc, F.lit("\n"), F.lit("\\n"))
    esc = F.replace(esc, F.lit("\r"), F.lit("\\r"))
    has_single = F.contains(c, F.lit("'"))
    has_double = F.contains(c, F.lit('"'))
    double_quoted = F.concat(F.lit('"'), esc, F.lit('"'))
    single_quoted = F.concat(F.lit("'"), F.replace(esc, F.lit("'"), F.lit("\\'")), F.lit("'"))
    return (
        F.when(c.isNull(), F.lit("None"))
        .when(has_single & ~has_double, double_quoted)
        .otherwise(single_quoted)
    )


def plain(col: Column | str) -> Column:
    """A string as printed by ``str()``: the text itself, ``None`` for null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit("None"))


def vertex_key_np(type_col: Column | str) -> Column:
    """Vertex type inside a level >= 1 key, kinds only (NP): ``'ent'``."""
    return pyrepr(type_col)


def vertex_key_p(type_col: Column | str, primitive_col: Column | str) -> Column:
    """Vertex type inside a level >= 1 key with application type (P):
    ``('ent', 'geo:Vote')``."""
    return F.concat(F.lit("("), pyrepr(type_col), F.lit(", "), pyrepr(primitive_col), F.lit(")"))


def zero_key(variant: str, type_col: Column | str, primitive_col: Column | str) -> Column:
    """Level-0 key: the bare type (NP) or the rendered pair (P)."""
    if variant == "NP":
        return plain(type_col)
    return vertex_key_p(type_col, primitive_col)


def end_key(variant: str, type_col: Column | str, primitive_col: Column | str) -> Column:
    """Type of a walk's end vertex as it appears inside level >= 1 keys."""
    if variant == "NP":
        return vertex_key_np(type_col)
    return vertex_key_p(type_col, primitive_col)


def one_item(rel_col: Column | str, vt: Column) -> Column:
    """One level-1 item: ``['der', 'ent']``."""
    return F.concat(F.lit("["), pyrepr(rel_col), F.lit(", "), vt, F.lit("]"))


def bracket_join(items: Column, sep: str = ", ") -> Column:
    """``[`` + items joined by ``sep`` + ``]`` for an array of strings."""
    return F.concat(F.lit("["), F.array_join(items, sep), F.lit("]"))


def walk_key(parts: Column) -> Column:
    """Level >= 2 key from an ordered array of distinct walk types.

    ``parts`` is an array of arrays of rendered strings, each inner array
    being one walk type ``[q(r1), ..., q(rk), vt]``.  One walk type renders
    as a list holding that list, ``[['gen', 'usd', 'ent']]``; several render
    as the tuples of their positions, ``[('der', 'gen'), ('der', 'usd'),
    ('ent', 'ent')]``.
    """
    single = F.concat(F.lit("[["), F.array_join(parts[0], ", "), F.lit("]]"))
    width = F.size(parts[0])
    columns = F.transform(
        F.sequence(F.lit(0), width - 1),
        lambda i: F.concat(
            F.lit("("), F.array_join(F.transform(parts, lambda p: p[i]), ", "), F.lit(")")
        ),
    )
    several = bracket_join(columns)
    return F.when(F.size(parts) == 1, single).otherwise(several)
