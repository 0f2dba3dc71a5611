"""Escaped Spark SQL fragments, for projections too wide to build with the Column API."""


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str) -> str:
    """Build a string literal, hex-encoded so quotes, escapes and ``${...}`` are not interpreted."""
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def double_literal(value: float) -> str:
    """Build a double literal without loss of precision."""
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def as_number(name: str) -> str:
    """Build SQL that casts a numeric or boolean column to double and replaces NaN with null."""
    return f"nanvl(double({quoted(name)}), NULL)"
