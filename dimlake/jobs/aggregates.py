"""Refresh the materialized revenue aggregates and report their status."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from dimlake.jobs.versioned_star import VersionedStar
from dimlake.lake import LakeTable
from dimlake.lake.aggregates import (
    AggregateDefinition,
    AggregateSource,
    StoredAggregate,
    Versions,
)
from dimlake.parallel import parallel_map
from dimlake.plans.dimensions import Dimensions
from dimlake.plans.metrics import order_totals_with_v2
from dimlake.plans.mirror import MIRROR_TABLES, Mirror
from dimlake.sources.tables import get_table_fingerprints, union_all


@dataclass(frozen=True)
class MirrorSalesSource:
    """Aggregate source that reads sales directly from the Parquet mirror.

    Plain files are versioned by fingerprint and have no change log, so any change triggers a full
    refresh. If set, ``customers`` overrides the customer dimension derived from the mirror.
    """

    spark: SparkSession
    data_dir: str
    customers: LakeTable | None = None

    def versions(self) -> Versions:
        versions = get_table_fingerprints(
            self.spark, self.data_dir, list(MIRROR_TABLES.values())
        )
        return versions | (
            {"dim_customer": self.customers.version} if self.customers else {}
        )

    def rows(self, versions: Versions, definition: AggregateDefinition) -> DataFrame:
        mirror = Mirror.read(self.spark, self.data_dir)
        dimensions = Dimensions.of(mirror)
        if self.customers:
            dimensions = replace(
                dimensions, customer=self.customers.read(versions["dim_customer"])
            )
        return order_totals_with_v2(mirror, dimensions)

    def changes(
        self, since: Versions, until: Versions, definition: AggregateDefinition
    ) -> None:
        return None


def refresh_all(
    aggregates: Sequence[StoredAggregate], source: AggregateSource
) -> dict[str, str | None]:
    """Refresh the aggregates with auto-refresh enabled and return the refresh mode each used."""
    to_refresh = [
        aggregate for aggregate in aggregates if aggregate.definition.auto_refresh
    ]
    if not to_refresh:
        return {}
    modes = parallel_map(
        to_refresh[0].table.spark,
        lambda aggregate: aggregate.refresh(source),
        to_refresh,
    )
    return {
        aggregate.definition.name: mode for aggregate, mode in zip(to_refresh, modes)
    }


def aggregate_status(
    aggregates: Sequence[StoredAggregate], star: VersionedStar
) -> DataFrame:
    """Report each built aggregate's source fact version and staleness from its stored metadata."""
    status_dfs = []
    for aggregate in aggregates:
        properties = aggregate.table.properties
        definition = properties["definition"]
        status_dfs.append(
            aggregate.read().agg(
                lit(definition["name"]).alias("mv_name"),
                lit(star.fact.version).alias("source_version"),
                lit(properties["sources"]["fact"]).alias("reflected_version"),
                lit(aggregate.is_stale(star)).alias("is_stale"),
                lit(definition["auto_refresh"]).alias("auto_refresh"),
                lit(definition["refresh_mode"]).alias("refresh_mode"),
                expr("count(*) AS group_count"),
                expr(f"coalesce(sum({definition['weight']}), 0) AS covered_lines"),
            )
        )
    return union_all(status_dfs)
