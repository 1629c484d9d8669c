"""The sales star schema in versioned tables, for batch loads and incremental aggregate refresh."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from dimlake.errors import DimlakeError
from dimlake.lake import LakeTable, Partitioning
from dimlake.lake.aggregates import AggregateDefinition, Versions
from dimlake.operators.changes import INSERT, UPDATE, MergeClause
from dimlake.parallel import parallel_map
from dimlake.plans.dimensions import Dimensions
from dimlake.plans.metrics import NET_REVENUE_FORMULAS, with_commission
from dimlake.plans.mirror import Mirror
from dimlake.plans.star import BY_ORDER_YEAR, Star, fact_revenue

logger = logging.getLogger(__name__)

# Maps each dimension to the attributes that affect how existing sales are reported.
_DIMENSIONS = {
    "customer": ("segment",),
    "product": (),
    "supplier": ("commission",),
    "geography": ("nation", "region"),
}

_CUTOFF_PREFIX = "loaded before "


class VersionedStar:
    """The revenue fact table and its four dimensions under ``path``; feeds stored aggregates."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.fact = LakeTable(spark, f"{path}/fact_revenue")
        self.dimensions = {
            role: LakeTable(spark, f"{path}/dim_{role}") for role in _DIMENSIONS
        }

    @classmethod
    def load(
        cls, mirror: Mirror, path: str, partitioning: Partitioning = BY_ORDER_YEAR
    ) -> "VersionedStar":
        """Load the mirror's sales as version 1 of each table, skipping tables already loaded."""
        star = cls(mirror.lineitem.sparkSession, path)
        source_dims = with_commission(Dimensions.of(mirror))
        loads = [(fact_revenue(mirror, source_dims), star.fact.path, partitioning)]
        loads += [
            (getattr(source_dims, role), t.path, None)
            for role, t in star.dimensions.items()
        ]
        parallel_map(star.spark, lambda args: LakeTable.create_from(*args), loads)
        return star

    def catch_up(self, mirror: Mirror, cutoff: date) -> None:
        """Run an incremental load: upsert dimensions, then append lines loaded before ``cutoff``.

        The cutoff is recorded in the fact table's commit as the watermark for the next run. The
        first run creates the tables.
        """
        source_dims = with_commission(Dimensions.of(mirror))
        schema = fact_revenue(mirror, source_dims).schema
        LakeTable.create(self.spark, self.fact.path, schema, BY_ORDER_YEAR)
        cutoffs = self.fact.applied_batches(_CUTOFF_PREFIX)
        if not cutoffs and self.fact.snapshot().total_rows:
            raise DimlakeError(
                f"{self.fact.path} does not record which lines it already holds"
            )
        watermark = max(map(date.fromisoformat, cutoffs), default=None)
        if watermark and cutoff <= watermark:
            return

        def upsert_dimension(role: str) -> None:
            _upsert(self.dimensions[role], getattr(source_dims, role))

        parallel_map(self.spark, upsert_dimension, _DIMENSIONS)
        lines = mirror.lineitem.filter(col("loaded_on") < cutoff)
        if watermark:
            lines = lines.filter(col("loaded_on") >= watermark)
        sales = fact_revenue(mirror.for_batch(lines))
        snapshot = self.fact.append(sales, batch=f"{_CUTOFF_PREFIX}{cutoff}")
        logger.info("%d sales were loaded before %s", snapshot.inserted_rows, cutoff)

    def sales_of(self, mirror: Mirror) -> DataFrame:
        """Build fact rows for the mirror's order lines, using keys from the stored dimensions."""
        return fact_revenue(mirror, self._dimensions_at(self.versions()))

    def versions(self) -> Versions:
        """Return the latest version of each table."""
        return {"fact": self.fact.version} | {
            r: t.version for r, t in self.dimensions.items()
        }

    def rows(self, versions: Versions, definition: AggregateDefinition) -> DataFrame:
        """Return sales as of ``versions``, with the dimension attributes the aggregate needs."""
        return self._sales(self.fact.read(versions["fact"]), versions, definition)

    def changes(
        self, since: Versions, until: Versions, definition: AggregateDefinition
    ) -> DataFrame | None:
        """Return the changed fact rows, or None if a full refresh is required.

        That is the case when ``since`` has expired or a dimension change affects existing sales.
        """
        if since["fact"] < self.fact.log.oldest_version():
            return None
        if any(self._regroups(role, since[role], until[role]) for role in _DIMENSIONS):
            return None
        return self._sales(
            self.fact.changes(since["fact"], until["fact"]), until, definition
        )

    def _regroups(self, role: str, since: int, until: int) -> bool:
        """Return whether a dimension row was deleted or had a reporting attribute changed.

        Inserts and changes to other attributes are ignored, as they do not affect aggregates.
        """
        dimension = self.dimensions[role]
        if since == until:
            return False
        if since < dimension.log.oldest_version():
            return True
        grouped = dimension.changes(since, until).groupBy(
            f"{role}_sk", *_DIMENSIONS[role]
        )
        return (
            not grouped.agg(F.sum("sign").alias("balance"))
            .filter("balance < 0")
            .isEmpty()
        )

    def _dimensions_at(self, versions: Versions) -> Dimensions:
        return Dimensions(
            **{role: t.read(versions[role]) for role, t in self.dimensions.items()}
        )

    def _sales(
        self, fact: DataFrame, versions: Versions, definition: AggregateDefinition
    ) -> DataFrame:
        dimensions = self._dimensions_at(versions)
        sales = Star(fact, dimensions).sales()
        if not definition.uses("revenue_v2"):
            return sales
        rates = dimensions.supplier.select("supplier_sk", "commission")
        revenue_v2 = expr(NET_REVENUE_FORMULAS["v2"])
        return sales.join(rates, "supplier_sk").withColumn("revenue_v2", revenue_v2)


def _upsert(dimension: LakeTable, source: DataFrame) -> None:
    """Insert new dimension rows and update changed ones, using the first column as merge key."""
    has_changed = " OR ".join(
        f"NOT source.{name} <=> target.{name}" for name in source.columns
    )
    clauses = [MergeClause(UPDATE, has_changed), MergeClause(INSERT)]
    LakeTable.create(dimension.spark, dimension.path, source.schema)
    dimension.merge(source, source.columns[:1], clauses, unique_keys=True)
