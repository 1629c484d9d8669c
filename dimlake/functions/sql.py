"""Helpers for SQL expressions, identifiers and literals."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, inline, struct

Expression = Column | str


def as_column(expression: Expression) -> Column:
    """Convert a SQL string such as ``"quantity > 50"`` to a Column; pass Columns through."""
    return expr(expression) if isinstance(expression, str) else expression


def alias_columns(expressions: Mapping[str, Expression]) -> list[Column]:
    """Return each expression as a column aliased to its key."""
    return [
        as_column(expression).alias(name) for name, expression in expressions.items()
    ]


def once(**expressions: Expression) -> Column:
    """Project named expressions so that each is evaluated only once per row.

    The optimizer inlines a column's expression into every downstream filter that references it. It
    cannot inline across a generator, so expensive expressions are wrapped in a single-row one.
    """
    return inline(array(struct(alias_columns(expressions))))


def identifier(name: str) -> str:
    """Quote a table or column name."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
