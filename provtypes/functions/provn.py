"""Reading and writing the lines of PROV-N documents as column expressions.

A record is ``keyword(arguments)`` or ``keyword(arguments,[attributes])``.  An
argument is a plain name, or any text as a string in double quotes with the
escapes of JSON; such strings may hold commas, brackets and line ends.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

KEYWORD = r"[A-Za-z][A-Za-z0-9]*"

# Possessive quantifiers let a value of any length take constant stack.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_ARGUMENTS = rf'[^\[\]()"]*+(?:(?:{_STRING}|")[^\[\]()"]*+)*+'
_RECORD = rf"(?s)^({KEYWORD})\({_ARGUMENTS}(?:\[.*\])?\)\z"
_ARGUMENT = rf"(?s)(?: *+{_STRING} *+|[^,]*+),"
_HEADER = r"(?s)^(default|prefix)(\s.*)?\z"

# prov:type = 'x' up to the quote that ends the value (a quote followed by the
# next attribute or the closing bracket), or prov:type = "x" %% type
_TYPE_SINGLE = r"(?s)prov:type\s*=\s*'(.*?)'\s*(?:,\s*[A-Za-z][\w:.-]*\s*=|\]\s*\z)"
_TYPE_DOUBLE = rf"(?s)prov:type\s*=\s*({_STRING})"

# names that need no quotes as an argument, and types that need no escapes
_PLAIN_NAME = r"(?s)^[^\s\p{Cntrl}\p{Z},\"()\[\]]+\z"
_PLAIN_TYPE = r"(?s)^[^\p{Cntrl},\"=\[\]]+\z"

#: What a line of a document is.
BLANK, START, END, RECORD, BAD = "blank", "start", "end", "record", "bad"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def quoted(text: Column) -> Column:
    """Any text as a string in double quotes."""
    array = F.to_json(F.array(text))
    return F.substring(array, F.lit(2), F.length(array) - 2)


def unquoted(argument: Column) -> Column:
    """The text of an argument: a string without its quotes and escapes, or the
    argument itself where it is no string."""
    text = F.get(F.from_json(F.concat(F.lit("["), argument, F.lit("]")), "array<string>"), F.lit(0))
    return F.when(argument.startswith('"') & argument.endswith('"'), F.coalesce(text, argument)).otherwise(argument)


def name(text: Column) -> Column:
    """A name as an argument: ``-`` for null, quoted where it isn't plain."""
    return F.when(text.isNull(), "-").when(text.rlike(_PLAIN_NAME) & (text != "-"), text).otherwise(quoted(text))


def named(argument: Column) -> Column:
    """The inverse of :func:`name`."""
    return F.when(argument != "-", unquoted(argument))


def type_attribute(text: Column) -> Column:
    """``prov:type = ...`` of a type with any characters; null for null."""
    value = F.when(text.rlike(_PLAIN_TYPE), F.concat(F.lit("'"), text, F.lit("'"))).otherwise(quoted(text))
    return F.concat(F.lit("prov:type = "), value)


def _arguments(text: Column) -> Column:
    split = F.when(
        F.contains(text, F.lit('"')),
        F.transform(F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_ARGUMENT), 0), lambda a: F.substring(a, F.lit(1), F.length(a) - 1)),
    ).otherwise(F.split(text, ","))
    return F.transform(split, lambda a: F.trim(a))


def _type(attributes: Column) -> Column:
    double = F.regexp_extract(attributes, _TYPE_DOUBLE, 1)
    text = F.substring(double, F.lit(2), F.length(double) - 2)
    plain = F.when(F.contains(text, F.lit("\\")), unquoted(double)).otherwise(text)
    # the words prov:type inside the string of another attribute give no type
    typed = F.regexp_replace(attributes, f"(?s){_STRING}", '""').rlike(r"prov:type\s*=")
    value = F.when(attributes.rlike(_TYPE_SINGLE), F.regexp_extract(attributes, _TYPE_SINGLE, 1)).when(double != "", plain)
    return F.when(F.contains(attributes, F.lit("prov:type")) & typed, value)


def parsed(line: Column) -> Column:
    """What a line is: a struct of ``mark`` (one of the constants above) and,
    for a record, its ``kind, args, prov_type``.  White space around the line
    and a carriage return at its end don't count.  Arguments stay as written."""

    def record(text: Column, kind: Column) -> Column:
        inner = F.substring(text, F.length(kind) + 2, F.length(text) - F.length(kind) - 2)

        def parts(inner: Column) -> Column:
            has_attributes = F.contains(inner, F.lit("["))
            head = F.when(has_attributes, F.regexp_extract(inner, f"(?s)^{_ARGUMENTS}", 0)).otherwise(inner)
            return let(head, lambda head: F.struct(
                F.lit(RECORD).alias("mark"), kind.alias("kind"), _arguments(F.regexp_replace(head, r",\s*$", "")).alias("args"),
                F.when(has_attributes, _type(F.substring(inner, F.length(head) + 1, F.length(inner)))).alias("prov_type"),
            ))

        return let(inner, parts)

    def other(text: Column) -> Column:
        mark = (
            F.when((text == "") | text.rlike(_HEADER), BLANK).when(text == "document", START).when(text == "endDocument", END).otherwise(BAD)
        )
        none = F.lit(None)
        return F.struct(mark.alias("mark"), none.cast("string").alias("kind"), none.cast("array<string>").alias("args"), none.cast("string").alias("prov_type"))

    def of(text: Column) -> Column:
        return let(F.regexp_extract(text, _RECORD, 1), lambda kind: F.when(kind != "", record(text, kind)).otherwise(other(text)))

    return let(F.trim(F.regexp_replace(line, "\r$", "")), of)
