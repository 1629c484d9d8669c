"""Slowly changing dimensions.

A change record has the member's natural key, a ``change_id`` that increases in recording order,
an effective date ``valid_from``, and ``old_<name>`` and ``new_<name>`` for each tracked
attribute. Changes may be duplicated, share an effective date and arrive out of order.

Changes are always aggregated to one row per member and day before any window function runs, so
window partition size is bounded by the number of days, not by the number of changes.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    expr,
    first,
    isnull,
    lead,
    lit,
    md5,
    row_number,
    struct,
    substring,
    when,
)

from dimlake.functions.dates import BEGINNING_OF_TIME, END_OF_TIME
from dimlake.operators.changes import latest_per_key

_BEGINNING_OF_TIME_SQL = f"DATE '{BEGINNING_OF_TIME}'"
_END_OF_TIME_SQL = f"DATE '{END_OF_TIME}'"


@dataclass(frozen=True)
class ScdConfig:
    """A dimension's natural key, surrogate key and tracked attributes."""

    key: str
    surrogate_key: str
    attributes: tuple[str, ...]


def get_latest_attributes(changes: DataFrame, config: ScdConfig) -> DataFrame:
    """Return each member's latest tracked attributes and their effective date, ``changed_on``."""
    new_values = [f"new_{name} AS {name}" for name in config.attributes]
    changes = changes.selectExpr(
        config.key, "valid_from AS changed_on", "change_id", *new_values
    )
    return latest_per_key(changes, [config.key], ["changed_on", "change_id"]).drop(
        "change_id"
    )


def scd1_apply(members: DataFrame, changes: DataFrame, config: ScdConfig) -> DataFrame:
    """Overwrite tracked attributes with their latest values (SCD type 1) and add ``changed_on``."""
    latest = get_latest_attributes(changes, config).select(
        config.key, struct("*").alias("_newest")
    )
    updates = {
        name: expr(f"IF(_newest IS NULL, {name}, _newest.{name})")
        for name in config.attributes
    }
    member_columns = [name for name in members.columns if name != "changed_on"]
    return (
        members.join(latest, config.key, "left")
        .withColumns(updates)
        .select(*member_columns, "_newest.changed_on")
    )


def scd2_build(members: DataFrame, changes: DataFrame, config: ScdConfig) -> DataFrame:
    """Build an SCD type 2 dimension with one row per member and version.

    ``valid_from`` and ``valid_to`` are inclusive. ``members`` holds current values, so a changed
    member's first version uses the old values of its first change. Each day with changes starts a
    new version with that day's latest values. ``change_id`` records the change that produced a
    version, which is all ``scd2_merge_rows`` needs to apply late-arriving changes. Changes for
    unknown members are ignored.
    """
    timeline = _build_versions(_events_from_changes(changes, config), config)
    versions = timeline.select(config.key, struct("*").alias("_version"))
    columns = [
        (
            f"IF(_version IS NULL, {name}, _version.{name}) AS {name}"
            if name in config.attributes
            else name
        )
        for name in members.columns
        if name != config.surrogate_key
    ]
    return (
        members.join(versions, config.key, "left")
        .selectExpr(
            *columns,
            "coalesce(_version.version_no, 1) AS version_no",
            f"coalesce(_version.valid_from, {_BEGINNING_OF_TIME_SQL}) AS valid_from",
            f"coalesce(_version.valid_to, {_END_OF_TIME_SQL}) AS valid_to",
            "coalesce(_version.is_current, true) AS is_current",
            "_version.change_id",
        )
        .select(
            version_key(config.key, col("version_no")).alias(config.surrogate_key), "*"
        )
    )


def scd2_merge_rows(
    dimension: DataFrame, changes: DataFrame, config: ScdConfig
) -> DataFrame:
    """Return the inserts and updates needed to apply ``changes`` to a type 2 dimension.

    Upserting them by surrogate key yields the same versions as a full rebuild, but existing
    versions keep their keys. Only members with changes are processed, and changes that have
    already been applied produce no rows.
    """
    changed_keys = changes.select(config.key).distinct()
    affected = dimension.join(changed_keys, config.key, "left_semi").select(
        dimension.columns
    )
    return scd2_rebuild_versions(affected, changes, config)


def scd2_rebuild_versions(
    existing: DataFrame, changes: DataFrame, config: ScdConfig
) -> DataFrame:
    """Like ``scd2_merge_rows``, but ``existing`` is already filtered to the changed members."""
    key = config.key
    surrogate_key = config.surrogate_key
    existing_events = _events_from_versions(existing, config)
    timeline = _build_versions(
        _events_from_changes(changes, config).union(existing_events), config
    ).join(
        existing.select(key, "valid_from", struct(existing.columns).alias("_stored")),
        [key, "valid_from"],
        "left",
    )

    running_window = Window.partitionBy(key).orderBy("valid_from")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    seq_no = count("_stored").over(full_window) + count_if(isnull("_stored")).over(
        running_window
    )
    numbered = timeline.withColumns(
        {"_member": first("_stored").over(full_window), "_serial": seq_no}
    ).withColumn(
        surrogate_key,
        coalesce(f"_stored.{surrogate_key}", version_key(key, col("_serial"))),
    )
    row = struct(
        [c if c in numbered.columns else f"_member.{c}" for c in existing.columns]
    )
    return (
        numbered.filter("_member IS NOT NULL")
        .select(row.alias("_row"), "_stored")
        .filter("NOT _row <=> _stored")
        .select("_row.*")
    )


def scd2_as_of(dimension: DataFrame, as_of_date: date | None = None) -> DataFrame:
    """Return the versions valid on ``as_of_date``, or the current versions if it is omitted."""
    if as_of_date is None:
        return dimension.filter("is_current")
    return dimension.filter(lit(as_of_date).between(col("valid_from"), col("valid_to")))


def version_key(key: str, seq_no: Column) -> Column:
    """Return the surrogate key of a member's n-th version: ``key * 10 + n`` for the first nine.

    Later versions use a 60-bit hash of the key and n with a trailing 0, so they cannot collide with
    the first nine. Keys are independent of other members and stable as versions are added. With
    ten million hashed keys the collision probability is below 1 in 20,000, and loads check for it.
    """
    natural_key = col(key).cast("bigint")
    hex_prefix = substring(md5(concat_ws(":", natural_key, seq_no)), 1, 15)
    hashed = conv(hex_prefix, 16, 10).cast("bigint") - 2**59
    return when(seq_no <= 9, natural_key * 10 + seq_no).otherwise(hashed * 10)


def _events_from_changes(changes: DataFrame, config: ScdConfig) -> DataFrame:
    """Convert changes to events with before (``opened``) and after (``closed``) states."""

    def build_state_sql(prefix: str) -> str:
        fields = ", ".join(f"{prefix}_{name} AS {name}" for name in config.attributes)
        return f"struct(change_id, {fields})"

    return changes.filter(f"valid_from > {_BEGINNING_OF_TIME_SQL}").selectExpr(
        config.key,
        "valid_from",
        f"{build_state_sql('old')} AS opened",
        f"{build_state_sql('new')} AS closed",
    )


def _events_from_versions(dimension: DataFrame, config: ScdConfig) -> DataFrame:
    """Reconstruct events from existing versions, with the schema of ``_events_from_changes``."""
    state_sql = f"struct(change_id, {', '.join(config.attributes)})"
    return dimension.filter("change_id IS NOT NULL").selectExpr(
        config.key,
        "IF(version_no = 1, date_add(valid_to, 1), valid_from) AS valid_from",
        f"IF(version_no = 1, {state_sql}, NULL) AS opened",
        f"IF(version_no = 1, NULL, {state_sql}) AS closed",
    )


def _build_versions(events: DataFrame, config: ScdConfig) -> DataFrame:
    """Build version rows from events, with the key, version columns and tracked attributes."""
    window = Window.partitionBy(config.key).orderBy("valid_from")
    daily_events = (
        events.groupBy(config.key, "valid_from")
        .agg(F.min("opened").alias("opened"), F.max("closed").alias("closed"))
        .withColumns(
            {"nth": row_number().over(window), "next": lead("valid_from").over(window)}
        )
    )
    initial_version = (
        f"struct(1 AS version_no, {_BEGINNING_OF_TIME_SQL} AS valid_from, "
        "date_sub(valid_from, 1) AS valid_to, false AS is_current, opened AS state)"
    )
    new_version = (
        "struct(nth + 1 AS version_no, valid_from, "
        f"coalesce(date_sub(next, 1), {_END_OF_TIME_SQL}) AS valid_to, next IS NULL AS is_current, "
        "closed AS state)"
    )
    return daily_events.selectExpr(
        config.key,
        f"inline(IF(nth = 1, array({initial_version}, {new_version}), array({new_version})))",
    ).selectExpr("* EXCEPT (state)", "state.*")
