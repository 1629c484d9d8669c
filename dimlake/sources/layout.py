"""Physical table layout: distribution, partitioning, bucketing and sort order."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod


@dataclass(frozen=True)
class Layout:
    """A distribution key and a compound sort key.

    Rows with the same ``distribute_by`` value are co-located, and each file is sorted by
    ``sort_by`` to enable data skipping. Setting ``buckets`` records the distribution in the
    catalog, so identically bucketed tables join without a shuffle. Each ``partition_by`` value
    gets its own folder. Using ``range_by`` instead of a distribution key range-partitions the data
    on those columns, so a filter on the first column skips entire files.

    A derived bucket key can be given as the SQL expression ``key_sql``. It is stored in the
    ``distribute_by`` column after the shuffle, so it does not add to the shuffle size.
    """

    distribute_by: str | None = None
    sort_by: tuple[str, ...] = ()
    buckets: int | None = None
    partition_by: tuple[str, ...] = ()
    range_by: tuple[str, ...] = ()
    key_sql: str | None = None

    def __post_init__(self) -> None:
        if self.buckets and not self.distribute_by:
            raise ValueError("buckets need a distribution key")
        if self.key_sql and not self.buckets:
            raise ValueError("a computed key needs buckets")

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for ``df`` configured with this layout.

        Rows are rebalanced instead of repartitioned, so Spark can use shuffle statistics to split
        a skewed key across several tasks.
        """
        writer = self._bucketed(df) if self.buckets else self._clustered(df)
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer

    def bucket(self) -> Column:
        """Return an expression for each row's bucket ID."""
        return pmod(F.hash(self._key()), lit(self.buckets))

    def _key(self) -> Column:
        return expr(self.key_sql) if self.key_sql else col(self.distribute_by)

    def _bucketed(self, df: DataFrame) -> DataFrameWriter:
        df = df.withColumn("_bucket", self.bucket()).hint("rebalance", "_bucket")
        df = df.drop("_bucket").withColumn(self.distribute_by, self._key())
        writer = df.write.bucketBy(self.buckets, self.distribute_by)
        return writer.sortBy(*self.sort_by) if self.sort_by else writer

    def _clustered(self, df: DataFrame) -> DataFrameWriter:
        if self.range_by:
            df = df.repartitionByRange(*self.range_by)
        elif self.distribute_by:
            df = df.hint("rebalance", self.distribute_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        return df.write
