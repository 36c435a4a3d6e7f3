"""Column types of delimited text, found from every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_WHOLE = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\z"
_TIMESTAMP = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
#: Types that a field can fit, narrowest first, with the form of their text.
FORMS = {"int": _WHOLE, "bigint": _WHOLE, "double": _DECIMAL, "timestamp_ntz": _TIMESTAMP}


def read_text_columns(spark: SparkSession, path: str, sep: str = ",", multi_line: bool = False) -> DataFrame:
    """Delimited text with a header, every field as it was written; an empty field is NULL.

    Quotes inside a quoted field are doubled. Fields that hold line breaks need ``multi_line``,
    which reads each file in one task.
    """
    options = {"header": True, "sep": sep, "quote": '"', "escape": '"', "multiLine": multi_line,
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "inferSchema": False}
    return spark.read.options(**options).csv(path)


def _fits(field: Column, kind: str) -> Column:
    return field.rlike(FORMS[kind]) & field.try_cast(kind).isNotNull()


def infer_types(text: DataFrame) -> dict[str, str]:
    """The first of int, bigint, double, timestamp_ntz and string that all fields of a column fit.

    Empty and NULL fields fit all types; a column without any other is a string. White space
    around a field makes it a string. One aggregate over all rows, combined before the shuffle.
    """
    fields = [F.col(f"`{c.replace('`', '``')}`") for c in text.columns]
    if not fields:
        return {}
    filled = [f != "" for f in fields]
    found = text.agg(
        *(F.max(has).alias(f"any{i}") for i, has in enumerate(filled)),
        *(F.min(F.when(has, _fits(f, kind))).alias(f"{kind}{i}") for i, (f, has) in enumerate(zip(fields, filled)) for kind in FORMS),
    ).first()
    pick = lambda i: next((kind for kind in FORMS if found[f"any{i}"] and found[f"{kind}{i}"]), "string")
    return {c: pick(i) for i, c in enumerate(text.columns)}


def with_types(text: DataFrame, types: dict[str, str]) -> DataFrame:
    """``text`` cast to ``types``; an empty field becomes NULL unless its column is a string."""
    def typed(name: str) -> Column:
        field = F.col(f"`{name.replace('`', '``')}`")
        return (field if types[name] == "string" else F.nullif(field, F.lit("")).cast(types[name])).alias(name)

    return text.select(*map(typed, text.columns))
