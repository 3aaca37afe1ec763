"""Apply corrections to existing facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from rimeway.operators.integrity import union_all
from rimeway.scratch import materialize
from rimeway.transforms.readings import get_revised_readings
from rimeway.warehouse import facts
from rimeway.warehouse.store import Transaction, Snapshot, collect_date_keys
from rimeway.warehouse.tables import FACT_TEMPERATURE, STG_TEMPERATURE, Table

FACT_CORRECTIONS = Table(
    "fact_corrections",
    """bkey string, kdate int, ktime int, weatherskey string, old_temperatur double,
    new_temperatur double, action string""",
)


def apply_revisions(
    txn: Transaction, entries: DataFrame, allowlist: DataFrame
) -> DataFrame:
    """Upsert the latest values in `entries` into the fact table and return the changed facts.

    Only days with a revised value are rewritten, and updated facts keep their surrogate keys.
    Missing facts are appended and nothing is deleted. Every change is logged in `fact_corrections`.
    """
    facts.stage_readings(txn, get_revised_readings(entries), allowlist)
    days = facts.staged_days(txn)
    last_skey = facts.last_skey(txn)

    joined = _join_staged_values(txn, days).withColumnRenamed(
        "temperatur", "old_temperatur"
    )
    updated = materialize(
        joined.filter(
            "new_temperatur is not null and not new_temperatur <=> old_temperatur"
        )
    )
    updated_days = collect_date_keys(updated, "kdate")
    revised = _join_staged_values(txn, updated_days).withColumn(
        "temperatur", coalesce("new_temperatur", "temperatur")
    )
    txn.replace_days(FACT_TEMPERATURE, revised, updated_days)

    inserted_count = facts.append_facts(txn, "skip").added
    inserted = txn.read(FACT_TEMPERATURE, days).filter(col("skey") > last_skey)
    changes_by_action = {
        "updated": updated,
        "inserted": inserted.withColumnRenamed("temperatur", "new_temperatur"),
    }
    change_log = union_all(
        df.withColumn("action", lit(action)) for action, df in changes_by_action.items()
    )
    if updated_days or inserted_count:
        txn.append(FACT_CORRECTIONS, change_log)
    return FACT_CORRECTIONS.conform(change_log)


def _join_staged_values(snapshot: Snapshot, days: list[int]) -> DataFrame:
    """Left join the facts for `days` to the staged readings, adding `new_temperatur`."""
    staged = snapshot.read(STG_TEMPERATURE).withColumnRenamed("value", "new_temperatur")
    return snapshot.read(FACT_TEMPERATURE, days).join(
        staged.drop("unit").withColumnsRenamed(facts.READING_TO_FACT_COLUMNS),
        ["weatherskey", "kdate", "ktime"],
        "left",
    )
