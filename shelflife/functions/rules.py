"""Business rules shared by the analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category names whose products cannot be repaired (not physical goods).
NON_PHYSICAL = ("Subscription Service", "Streaming Device")
# Repair statuses that are not free repairs; any other non-null status is free.
NOT_FREE = ("Warranty Void", "Paid Repaired")
# Launch cohorts: sales on days 0-30 after launch and sales after day 90.
EARLY_COHORT = "The First 30 Days"
LATE_COHORT = "After 3 Months"


def valid_sale(sale_date: Column, launch_date: Column) -> Column:
    """A sale counts once its product was on sale; null dates are never valid."""
    return sale_date >= launch_date


def valid_claim(claim_date: Column, sale_date: Column) -> Column:
    """A claim counts when made on or after its sale; null dates are never valid."""
    return claim_date >= sale_date


def physical(category_name: Column, non_physical=NON_PHYSICAL) -> Column:
    """Physical goods: a named category outside the non-physical list (exact text)."""
    return category_name.isNotNull() & ~category_name.isin(*non_physical)


def free_repair(repair_status: Column, not_free=NOT_FREE) -> Column:
    """A free repair: any non-null status other than the listed ones (exact text)."""
    return repair_status.isNotNull() & ~repair_status.isin(*not_free)


def revenue(quantity: Column, price: Column) -> Column:
    """Revenue of a sale at the current catalogue price; null if either is null."""
    return quantity * price


def launch_cohort(days_since_launch: Column, early_days: int = 30, late_days: int = 90) -> Column:
    return (F.when((days_since_launch >= 0) & (days_since_launch <= early_days), F.lit(EARLY_COHORT))
            .when(days_since_launch > late_days, F.lit(LATE_COHORT)))
