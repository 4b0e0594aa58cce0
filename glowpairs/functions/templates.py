"""Compile answer templates into Spark `concat` expressions.

A layout is a tuple of pieces. A piece is literal text with `{slot}` placeholders; a piece
that starts with `[name]` is kept only when the slot `name` is not null, so an optional
quote or price clause disappears together with its lead-in.
"""

from __future__ import annotations

import re
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

_COND = re.compile(r"^\[(\w+)\]")


def fill(text: str, slots: dict[str, Column]) -> Column:
    """One piece: literals and slot columns concatenated (a null slot yields null)."""
    parts: list[Column] = []
    for literal, name, _spec, _conv in Formatter().parse(text):
        if literal:
            parts.append(F.lit(literal))
        if name is not None:
            parts.append(slots[name])
    if not parts:
        return F.lit("")
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def render(pieces: tuple[str, ...], slots: dict[str, Column]) -> Column:
    """A whole layout; conditional pieces collapse to '' when their slot is null."""
    out: list[Column] = []
    for piece in pieces:
        m = _COND.match(piece)
        if m:
            body = piece[m.end():]
            out.append(F.when(slots[m.group(1)].isNotNull(), fill(body, slots)).otherwise(F.lit("")))
        else:
            out.append(fill(piece, slots))
    return out[0] if len(out) == 1 else F.concat(*out)


def choose(variant: Column, texts: tuple[str, ...], slots: dict[str, Column]) -> Column:
    """The variant-th of several one-piece templates."""
    expr = None
    for i, t in enumerate(texts):
        expr = (F.when(variant == i, fill(t, slots)) if expr is None
                else expr.when(variant == i, fill(t, slots)))
    return expr
