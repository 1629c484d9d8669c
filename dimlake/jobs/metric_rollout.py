"""Roll out the net revenue formula that deducts commission alongside the original formula."""

from pyspark.sql import DataFrame

from dimlake.jobs.star_load import FACT
from dimlake.lake import LakeTable
from dimlake.lake.inspection import analyze
from dimlake.lake.publishing import publish
from dimlake.plans.metrics import COMMISSION_RATE, COMMISSION_TYPE, NET_REVENUE_FORMULAS
from dimlake.sources.catalog import Namespace

_VIEW_COLUMNS = (
    "date_sk, customer_sk, product_sk, supplier_sk, geography_sk, order_number, line_number, "
    "quantity"
)


def backfill_commission(suppliers: LakeTable, rate: str = COMMISSION_RATE) -> None:
    """Add ``commission`` with a default of 0 if missing, then backfill all rows in one commit."""
    if "commission" not in suppliers.snapshot().names:
        suppliers.add_column("commission", COMMISSION_TYPE, default="0")
    suppliers.backfill({"commission": rate})
    analyze(suppliers)


def publish_revenue_views(
    star: Namespace, suppliers: LakeTable
) -> dict[str, DataFrame]:
    """Publish a ``net_revenue_<version>`` view for each formula without modifying the fact table.

    Each row includes ``formula_version``, so reports always show which formula they used.
    """
    publish(suppliers, star, "supplier_terms")
    views = {}
    for version, formula in NET_REVENUE_FORMULAS.items():
        from_clause = star.qualified(FACT)
        if "commission" in formula:
            from_clause += (
                f" JOIN {star.qualified('supplier_terms')} USING (supplier_sk)"
            )
        views[version] = star.create_view(
            f"net_revenue_{version}",
            f"SELECT '{version}' AS formula_version, {_VIEW_COLUMNS}, {formula} AS net_revenue "
            f"FROM {from_clause}",
        )
    return views
