"""Parsing of raw request and answer bodies into columns.

JSON bodies are parsed with ``from_json`` against a declared schema of string
fields: a number or nested value becomes its JSON text, a JSON null becomes
NULL, and a body that is not one JSON object lands in ``_corrupt_record``.
Form-encoded bodies are split into (key, value) pairs with built-in array
functions; the first occurrence of a key wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"


def json_fields(text: Column, fields: Sequence[str]) -> Column:
    """Struct of the named top-level fields (as text) plus ``_corrupt_record``."""
    schema = ", ".join([f"`{f}` string" for f in fields] + [f"{CORRUPT} string"])
    return F.from_json(text, schema, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false"})


def with_json(df, text_col: str, fields: Sequence[str], out: str = "_j"):
    """``df`` plus the parsed struct ``out`` and its validity flag ``out + '_ok'``.

    The body is parsed once into a column; later projections read that column,
    so the parser does not run again for every derived field.
    """
    parsed = df.withColumn(out, json_fields(F.col(text_col), fields))
    return parsed.withColumn(out + "_ok", is_json_object(F.col(text_col), F.col(out)))


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` held one JSON object (``parsed`` from :func:`json_fields`), with white space around it at most.

    The parser stops at the end of the first value, so what follows it is checked by counting: put into an array, the
    text must be its only element, and the first of two when another one is added. Text that closes the array early gives
    the same count both times.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    found = text.rlike(r"\A\s*\{") & parsed.isNotNull() & parsed[CORRUPT].isNull() & (alone == 1) & (followed == 2)
    return F.coalesce(found, F.lit(False))


def form_pairs(text: Column) -> Column:
    """URL-encoded ``k=v&k2=v2`` text as an array of (k, v) structs, decoded.

    '+' decodes to a space and %XX escapes are decoded; a malformed escape
    leaves the raw text instead of failing the row.
    """
    parts = F.filter(F.split(text, "&"), lambda p: p != "")
    return F.transform(parts, _pair_expr)


def _decode(c: Column) -> Column:
    return F.coalesce(F.try_url_decode(c), c)


def _pair_expr(p: Column) -> Column:
    eq = F.instr(p, "=")
    k = F.when(eq > 0, F.substring_index(p, "=", 1)).otherwise(p)
    v = F.when(eq > 0, p.substr(eq + F.lit(1), F.length(p))).otherwise(F.lit(""))
    return F.struct(_decode(k).alias("k"), _decode(v).alias("v"))


def form_value(pairs: Column, key: str) -> Column:
    """Value of the first pair named ``key``; NULL when absent."""
    return F.try_element_at(F.filter(pairs, lambda e: e["k"] == key), F.lit(1))["v"]
