"""Report filters: the common filter set and the caller's where-condition list.

All predicates are ANDed and applied before aggregation. A value of ``None``, ``0``,
``''`` or an empty list means "no filter", and a year range applies only when both
bounds are given (a single bound still makes a report join the calendar).

Text comparisons (equality, lists, substring search) ignore case and accents;
keys and grouping stay exact. Patterns with ``%`` and ``_`` ignore case only.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal
from functools import reduce
from operator import and_
from typing import Any, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstar.functions.columns import ci_ai, text_contains, text_in


def _as_list(v: Any) -> list:
    if v is None or v == "" or v == []:
        return []
    if isinstance(v, (list, tuple, set, frozenset)):
        return [x for x in v]
    return [v]


@dataclass(frozen=True)
class Condition:
    """One where condition: ``field operator value``.

    Operators: ``=`` (default), ``!=``, ``>``, ``<``, ``>=``, ``<=``, ``LIKE``, ``IN``,
    ``NOT IN``, ``IS NULL``, ``IS NOT NULL`` and ``BETWEEN`` (value ``[lo, hi]``).
    ``field`` is a column name, optionally with a table prefix such as ``dtl.``, or a
    Spark ``Column``.
    """

    field: Any
    operator: str = "="
    value: Any = None


OPERATORS = {"=", "!=", "<>", ">", "<", ">=", "<=", "LIKE", "IN", "NOT IN",
             "IS NULL", "IS NOT NULL", "BETWEEN"}


@dataclass(frozen=True)
class ReportFilters:
    """The filters every report accepts."""

    genres: tuple[str, ...] | None = None
    title_types: tuple[str, ...] | None = None
    start_year: int | None = None
    end_year: int | None = None
    min_rating: float | None = None
    min_votes: int | None = None
    vote_min: int | None = None
    vote_max: int | None = None
    runtime_min: int | None = None
    runtime_max: int | None = None
    where: tuple[Condition, ...] = field(default_factory=tuple)

    @property
    def genre_list(self) -> list[str]:
        return _as_list(self.genres)

    @property
    def title_type_list(self) -> list[str]:
        return _as_list(self.title_types)

    @property
    def has_year_bound(self) -> bool:
        return bool(self.start_year) or bool(self.end_year)

    @property
    def year_range(self) -> tuple[int, int] | None:
        if self.start_year and self.end_year:
            return int(self.start_year), int(self.end_year)
        return None


NO_FILTERS = ReportFilters()


@dataclass(frozen=True)
class FilterColumns:
    """Where each filtered attribute lives in a report's row frame."""

    genre: str = "genreName"
    title_type: str = "titleType"
    year: str = "startYear"
    rating: str = "averageRating"
    votes: str = "numVotes"
    runtime: str = "runtimeMinutes"


def common_predicates(f: ReportFilters, cols: FilterColumns = FilterColumns(),
                      apply_genres: bool = True) -> list[Column]:
    preds: list[Column] = []
    if apply_genres and f.genre_list:
        preds.append(text_in(cols.genre, f.genre_list))
    if f.title_type_list:
        preds.append(text_in(cols.title_type, f.title_type_list))
    if f.year_range:
        lo, hi = f.year_range
        preds.append(F.col(cols.year).between(lo, hi))
    if f.min_rating:
        preds.append(F.col(cols.rating) >= F.lit(Decimal(str(f.min_rating))))
    if f.min_votes:
        preds.append(F.col(cols.votes) >= int(f.min_votes))
    if f.vote_min:
        preds.append(F.col(cols.votes) >= int(f.vote_min))
    if f.vote_max:
        preds.append(F.col(cols.votes) <= int(f.vote_max))
    if f.runtime_min:
        preds.append(F.col(cols.runtime) >= int(f.runtime_min))
    if f.runtime_max:
        preds.append(F.col(cols.runtime) <= int(f.runtime_max))
    return preds


def resolve_field(df: DataFrame, name: Any, aliases: dict[str, str] | None = None) -> Column:
    """A where/group field as a column of ``df``; table prefixes are resolved by name."""
    if isinstance(name, Column):
        return name
    if not isinstance(name, str) or not name:
        raise ValueError(f"invalid field: {name!r}")
    aliases = aliases or {}
    if name in aliases:
        return F.col(aliases[name])
    bare = name.split(".", 1)[1] if "." in name else name
    prefix = name.split(".", 1)[0] if "." in name else ""
    if f"{prefix}.{bare}" in aliases:
        return F.col(aliases[f"{prefix}.{bare}"])
    if bare in df.columns:
        return F.col(bare)
    raise ValueError(f"unknown field {name!r}; known columns: {sorted(df.columns)}")


def _is_text(df: DataFrame, c: Column, value: Any) -> bool:
    if isinstance(value, str):
        return True
    values = value if isinstance(value, (list, tuple)) else [value]
    return any(isinstance(v, str) for v in values)


def condition_column(df: DataFrame, cond: Condition | dict,
                     aliases: dict[str, str] | None = None) -> Column:
    if isinstance(cond, dict):
        cond = Condition(cond.get("field"), cond.get("operator") or "=", cond.get("value"))
    op = (cond.operator or "=").strip().upper()
    if op not in OPERATORS:
        raise ValueError(f"unknown operator {cond.operator!r}")
    c = resolve_field(df, cond.field, aliases)
    v = cond.value
    if op == "IS NULL":
        return c.isNull()
    if op == "IS NOT NULL":
        return c.isNotNull()
    if op == "BETWEEN":
        if not isinstance(v, (list, tuple)) or len(v) != 2:
            raise ValueError("BETWEEN needs a [low, high] value")
        return c.between(F.lit(v[0]), F.lit(v[1]))
    if op in ("IN", "NOT IN"):
        if not isinstance(v, (list, tuple)) or len(v) == 0:
            raise ValueError(f"{op} needs a non-empty list")
        test = ci_ai(c).isin(*v) if _is_text(df, c, v) else c.isin(*v)
        return ~test if op == "NOT IN" else test
    if v is None:
        raise ValueError(f"operator {op} needs a value")
    if op == "LIKE":
        return c.ilike(str(v))
    lhs = ci_ai(c) if isinstance(v, str) else c
    rhs = F.lit(v)
    return {
        "=": lhs == rhs, "!=": lhs != rhs, "<>": lhs != rhs, ">": lhs > rhs,
        "<": lhs < rhs, ">=": lhs >= rhs, "<=": lhs <= rhs,
    }[op]


def where_columns(df: DataFrame, conditions: Iterable[Condition | dict],
                  aliases: dict[str, str] | None = None) -> list[Column]:
    return [condition_column(df, c, aliases) for c in conditions]


def apply_all(df: DataFrame, predicates: list[Column]) -> DataFrame:
    """AND the predicates together; a null result drops the row."""
    if not predicates:
        return df
    return df.filter(reduce(and_, predicates))


def series_name_predicate(column: str, text: str | None) -> Column | None:
    if not text:
        return None
    return text_contains(column, text)


def completion_predicate(column: str, status: str | None) -> Column | None:
    """'ended': the series has an end year; 'ongoing': it has none; other values: no filter."""
    if status == "ended":
        return F.col(column).isNotNull()
    if status == "ongoing":
        return F.col(column).isNull()
    return None

