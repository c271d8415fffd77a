"""Erase closed accounts from the customer history and the staged bookings.

Earlier versions of those tables and the raw extracts still contain the accounts until they are
expired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.plans.dimensions import CUSTOMERS
from tripmart.plans.facts import BOOKING_FOREIGN_KEYS
from tripmart.plans.snapshots import CUSTOMER_SNAPSHOT
from tripmart.session import run_concurrently
from tripmart.storage.scratch import materialize
from tripmart.storage.tables import StoredTable
from tripmart.storage.transactions import transaction
from tripmart.storage.warehouse import Warehouse


def find_closed_accounts(extracts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the ``customer_id`` values found in earlier extracts but no longer in the source."""
    return (
        extracts.select("customer_id")
        .distinct()
        .join(customers, "customer_id", "left_anti")
    )


def get_erasure_targets(warehouse: Warehouse) -> dict[str, tuple[StoredTable, str]]:
    """Return each table subject to erasure and its customer id column, keyed by table name."""
    history = warehouse.snapshot(CUSTOMER_SNAPSHOT.name), CUSTOMERS.natural_key
    bookings = {
        name: (warehouse.staging(name), "customer_id") for name in BOOKING_FOREIGN_KEYS
    }
    return {CUSTOMER_SNAPSHOT.name: history} | bookings


def erase_accounts(warehouse: Warehouse, accounts: DataFrame) -> dict[str, int]:
    """Delete the accounts' history, anonymize their bookings and count affected rows per table.

    Each table is changed by one atomic statement, so the job is safe to rerun after a failure.
    """
    targets, accounts = get_erasure_targets(warehouse), materialize(accounts)

    def erase_from_table(name: str) -> int:
        table, column = targets[name]
        with transaction(table) as txn:
            if name in BOOKING_FOREIGN_KEYS:
                return txn.update({column: "NULL"}, among=accounts.toDF(column))
            return txn.delete(among=accounts.toDF(column))

    return run_concurrently(warehouse.spark, erase_from_table, targets)
