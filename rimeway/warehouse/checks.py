"""Enforce declared table constraints, since Parquet does not.

Every constraint reduces to one rule: each referenced key must be defined by exactly one row. This
validates any number of tables with one scan each and a single shuffle, with hot keys pre-aggregated
on the map side.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from rimeway.operators.integrity import union_all
from rimeway.parallel import run_concurrently
from rimeway.scratch import materialize
from rimeway.warehouse.store import Snapshot
from rimeway.warehouse.tables import Table


class IntegrityError(Exception):
    """Raised when a change is rejected because it would violate a constraint."""


@dataclass(frozen=True)
class _Constraint:
    """A constraint in which rows of `table` matching `where` reference a key of `owner`.

    The key is read from `columns`. If `holds` is true, the row defines the key itself; otherwise
    another row must define it. `complaint` is the error message for a violation.
    """

    table: Table
    columns: Sequence[str]
    where: str
    owner: str
    complaint: str
    holds: bool = False


def _unique_key_constraint(table: Table) -> _Constraint:
    key_not_null = " and ".join(f"`{column}` is not null" for column in table.key)
    return _Constraint(
        table,
        table.key,
        key_not_null,
        table.name,
        f"{table.name} repeats a key",
        holds=True,
    )


def _not_null_constraint(table: Table) -> _Constraint:
    """Model NOT NULL as a reference to an empty dummy owner, so every incomplete row fails."""
    has_null = " or ".join(
        f"`{column}` is null" for column in (*table.key, *table.required)
    )
    message = f"{table.name} lacks a required value"
    return _Constraint(table, table.key, has_null, f"complete {table.name}", message)


def _foreign_key_constraint(table: Table, column: str, parent: Table) -> _Constraint:
    message = f"{table.name}.{column} is not in {parent.name}"
    return _Constraint(table, [column], f"`{column}` is not null", parent.name, message)


def _iter_constraints(tables: Sequence[Table]) -> Iterator[_Constraint]:
    """Yield all constraints, unique keys first so duplicates are attributed to their own table."""
    parents = {
        parent.name: parent for table in tables for parent in table.parents.values()
    }
    keyed_tables = parents | {table.name: table for table in tables if table.key}
    yield from map(_unique_key_constraint, keyed_tables.values())
    for table in tables:
        if table.key or table.required:
            yield _not_null_constraint(table)
        for column, parent in table.parents.items():
            yield _foreign_key_constraint(table, column, parent)


def _build_key_references(
    snapshot: Snapshot, constraints: Sequence[_Constraint]
) -> DataFrame:
    """Return one key reference per table row and applicable constraint.

    `rule` and `owner` are indexes, and `holders` is 1 if the row defines `key` and 0 otherwise.
    """
    owners = [constraint.owner for constraint in constraints]
    stack_args_by_table: dict[str, list[str]] = defaultdict(list)
    for index, constraint in enumerate(constraints):
        key_parts = ", ".join(f"string(`{column}`)" for column in constraint.columns)
        key_expr = (
            f"if({constraint.where}, cast(array({key_parts}) as array<string>), null)"
        )
        owner_index = owners.index(constraint.owner)
        defines_key = int(constraint.holds)
        stack_args_by_table[constraint.table.name].append(
            f"{index}, {owner_index}, {defines_key}, {key_expr}"
        )
    tables = {constraint.table.name: constraint.table for constraint in constraints}
    return union_all(
        snapshot.read(tables[name]).selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) as (rule, owner, holders, key)"
        )
        for name, stack_args in stack_args_by_table.items()
    ).filter("key is not null")


def _format_violation(
    constraint: _Constraint, key_count: int, example: list[str]
) -> str:
    return f"{constraint.complaint} ({key_count}, such as {example})"


def find_violations(snapshot: Snapshot, *tables: Table) -> list[str]:
    """Return one message per violated constraint, with the offending key count and an example."""
    constraints = list(_iter_constraints(tables))
    violations = (
        _build_key_references(snapshot, constraints)
        .groupBy("owner", "key")
        .agg(expr("sum(holders) as holders"), expr("min(rule) as rule"))
        .filter("holders != 1")
        .groupBy("rule")
        .agg(count("*"), F.min("key"))
        .collect()
    )
    return sorted(
        _format_violation(constraints[index], key_count, example)
        for index, key_count, example in violations
    )


def enforce_constraints(snapshot: Snapshot, *tables: Table) -> None:
    """Raise `IntegrityError` on any unique key, NOT NULL or foreign key violation.

    When called on an open transaction, this aborts it before its changes are visible to readers.
    """
    if violations := find_violations(snapshot, *tables):
        raise IntegrityError("; ".join(violations))


def enforce_restrict_on_delete(before: Snapshot, after: Snapshot, table: Table) -> None:
    """Raise `IntegrityError` if `table` references a parent key in `before` but not in `after`.

    Only the deleted keys are looked up, and the table is not read if there are none.
    """

    def check_foreign_key(column: str, parent: Table) -> str | None:
        old_keys, new_keys = (
            snapshot.read(parent).select(*parent.key).toDF(column)
            for snapshot in (before, after)
        )
        deleted_keys = materialize(old_keys.join(new_keys, column, "left_anti"))
        if deleted_keys.isEmpty():
            return None
        orphan_keys = (
            after.read(table, among=deleted_keys)
            .select(column)
            .distinct()
            .join(deleted_keys, column)
        )
        key_count, example = orphan_keys.agg(count("*"), F.min(column)).first()
        return (
            _format_violation(
                _foreign_key_constraint(table, column, parent),
                key_count,
                [str(example)],
            )
            if key_count
            else None
        )

    if after.tables.get(table.name):
        checks = [
            partial(check_foreign_key, *foreign_key)
            for foreign_key in table.parents.items()
        ]
        if violations := list(filter(None, run_concurrently(after.spark, *checks))):
            raise IntegrityError("; ".join(violations))
