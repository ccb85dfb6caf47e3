"""Array literals built from one SQL expression.

A literal with hundreds of elements built element by element costs hundreds of
calls into the JVM while the plan is constructed; parsing one SQL expression
costs one. Strings are written with escapes the SQL parser understands, so any
Unicode text round-trips unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_string(s: str) -> str:
    out = []
    for ch in s:
        o = ord(ch)
        if ch == "'":
            out.append("\\'")
        elif ch == "\\":
            out.append("\\\\")
        elif 32 <= o < 127:
            out.append(ch)
        elif o < 0x10000:
            out.append(f"\\u{o:04x}")
        else:
            v = o - 0x10000
            out.append(f"\\u{0xD800 + (v >> 10):04x}\\u{0xDC00 + (v & 0x3FF):04x}")
    return "'" + "".join(out) + "'"


def _sql_value(v) -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return f"CAST({v!r} AS DOUBLE)"
    return sql_string(str(v))


def array_literal(values, element_type: str = "string") -> Column:
    """Array literal of ``values`` (empty arrays keep ``element_type``)."""
    if not values:
        return F.expr(f"CAST(array() AS array<{element_type}>)")
    return F.expr("array(" + ",".join(_sql_value(v) for v in values) + ")")
