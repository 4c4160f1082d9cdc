"""Business rules as data: code decoding, ordered rule classification, flags."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.functions.text import ColumnOrName, _col


def decode_codes(c: ColumnOrName, mapping: Mapping[str, str], default: Column | str | None = None) -> Column:
    """Map a code to its label.  ``default`` is used when the code is unknown:
    pass the original column to keep it, or a literal."""
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    looked = F.try_element_at(m, F.trim(_col(c)))
    if default is None:
        return looked
    return F.coalesce(looked, _col(default) if isinstance(default, Column) else F.lit(default))


@dataclass(frozen=True)
class Rule:
    """One classification rule: all conditions must hold; the first rule wins.

    ``equals``, ``like``, ``not_like`` and ``isin`` map a column name to the
    tested value(s).  ``isin`` compares upper-cased, trimmed text.
    """

    result: str
    equals: Mapping[str, str] = field(default_factory=dict)
    like: Mapping[str, str] = field(default_factory=dict)
    not_like: Mapping[str, str] = field(default_factory=dict)
    isin: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def condition(self) -> Column:
        cond = F.lit(True)
        for k, v in self.equals.items():
            cond = cond & (F.trim(F.col(k)) == v)
        for k, v in self.like.items():
            cond = cond & F.col(k).like(v)
        for k, v in self.not_like.items():
            cond = cond & ~F.col(k).like(v)
        for k, vs in self.isin.items():
            cond = cond & F.upper(F.trim(F.col(k))).isin([x.upper() for x in vs])
        return F.coalesce(cond, F.lit(False))


def classify_by_rules(rules: Sequence[Rule], default: Column | str | None = None) -> Column:
    """A ``when`` chain from rule data: the first matching rule gives the label.

    A guard on a rule applies to the whole rule, never to a part of it.
    """
    expr = None
    for r in rules:
        expr = F.when(r.condition(), F.lit(r.result)) if expr is None else expr.when(r.condition(), F.lit(r.result))
    if expr is None:
        return F.lit(default) if not isinstance(default, Column) else default
    if default is None:
        return expr
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def flag_when(test: Column) -> Column:
    """A boolean flag where an unknown test result counts as false."""
    return F.coalesce(test, F.lit(False))


def fill_default(c: ColumnOrName, default, guard: Column | None = None) -> Column:
    """Default label or number for a missing (NULL or blank) value, optionally only
    where ``guard`` holds."""
    col = _col(c)
    missing = col.isNull() | (F.trim(col.cast("string")) == "")
    if guard is not None:
        missing = missing & guard
    return F.when(missing, F.lit(default)).otherwise(col)


def pick_column(key: ColumnOrName, choices: Mapping[str, ColumnOrName]) -> Column:
    """Read the column chosen by a key value, e.g. one of 13 business-unit counts."""
    k = F.trim(_col(key))
    expr = None
    for value, c in choices.items():
        expr = F.when(k == value, _col(c)) if expr is None else expr.when(k == value, _col(c))
    return expr
