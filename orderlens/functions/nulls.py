"""Missing-value handling for landed text."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Text that the landing files use for "no value"; all three mean NULL.
NULL_TOKENS = ("", "NULL", "null")


def sql_str(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """A quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def null_if_token_sql(name: str, tokens=NULL_TOKENS) -> str:
    """SQL text: NULL when the column holds a null token, its value otherwise."""
    c = ident(name)
    return f"CASE WHEN {c} IN ({', '.join(sql_str(t) for t in tokens)}) THEN NULL ELSE {c} END"


def normalize_null_tokens(df: DataFrame, columns=None, tokens=NULL_TOKENS) -> DataFrame:
    """Turn null tokens into NULL in the given (default: all string) columns."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    wanted = set(columns)
    return df.selectExpr(*[
        f"{null_if_token_sql(name, tokens)} AS {ident(name)}" if name in wanted else ident(name)
        for name in df.columns
    ])


def is_missing_sql(col: str, data_type) -> str:
    """SQL text: NULL, or NaN in a floating column (pandas' notion of missing)."""
    c = ident(col)
    if data_type.simpleString() in ("double", "float"):
        return f"({c} IS NULL OR isnan({c}))"
    return f"{c} IS NULL"
