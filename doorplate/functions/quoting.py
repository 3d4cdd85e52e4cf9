"""Quoting for names and values that go into SQL expression text."""


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal(value: float) -> str:
    """Without the suffix SQL would read ``1.5`` as a decimal."""
    return f"({float(value)!r}D)"
