"""The end-to-end jobs: ingest, process and load, plus rebuild and backfill.

- ``ingest``: landing rows to the staging zone, as text, null tokens applied.
- ``process``: staged rows of a range of ingest dates to processed snapshots,
  rejected rows to quarantine (or a failure before anything is written).
- ``load_mart``: processed trips to the star schema, by ``replace`` (fresh ids
  from 1, validated before any table is overwritten) or ``merge`` (existing rows
  and ids kept, new members and unseen facts appended).

Paths are arguments; nothing here names a data folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import utc_date
from tripmart.operators import quality, star
from tripmart.operators.ids import number_rows
from tripmart.operators.trips import classified, enrich, processed_rows, staged, trips_from_processed
from tripmart.schemas import NULL_TOKENS
from tripmart.session import at_once, broadcast_if_small, checkpointed, session_settings
from tripmart.sources import mart_store, zones
from tripmart.sources.key_index import LOOKUP_SETTINGS, rows_known_to
from tripmart.sources.mart_store import MartTables


class RejectedRowsError(ValueError):
    """Raised by ``on_error='fail'`` when some rows cannot be loaded; nothing was written."""


class LoadValidationError(RuntimeError):
    """Raised when a new mart, or the facts that a merge would add, fail their checks.
    The mart in use keeps its facts then."""


@dataclass
class Zones:
    """Where a deployment keeps its zones and mart."""

    staging: str
    processed: str
    quarantine: str
    mart: str

    @classmethod
    def under(cls, root: str) -> Zones:
        root = root.rstrip("/")
        return cls(f"{root}/staging", f"{root}/processed", f"{root}/quarantine", f"{root}/mart")


def ingest(
    landing: DataFrame,
    staging_zone: str,
    null_tokens: Sequence[str] = NULL_TOKENS,
    mode: str = "append",
    malformed_zone: str | None = None,
) -> None:
    """Append landing rows to staging: text kept as is, null tokens to NULL, by UTC ingest date.

    ``mode='overwrite'`` replaces the zone, so a full rebuild can be rerun.
    Rows of CSV files whose line is ``malformed`` go to ``malformed_zone`` with
    their text; without one they fail the job before anything is staged.
    """
    if "malformed" in landing.columns:
        bad = landing.where(F.col("malformed").isNotNull())
        landing = landing.where(F.col("malformed").isNull()).drop("malformed")
        if malformed_zone is not None:
            bad = bad.withColumn("ingest_date", utc_date(F.col("landed_at")))
            bad.write.mode(mode).partitionBy("ingest_date").parquet(malformed_zone)
        elif sample := bad.select("source_file", "region", "malformed").limit(5).collect():
            raise RejectedRowsError(f"lines without five fields, e.g. {[tuple(r) for r in sample]}")
    zones.append_staging(staged(landing, null_tokens), staging_zone, mode)


def process(
    spark: SparkSession,
    zone: Zones,
    first: dt.date | str,
    last: dt.date | str | None = None,
    on_error: str = "fail",
) -> list[dt.date]:
    """Replace the processed snapshots of the ingest dates from ``first`` to ``last``.

    Reads only those staging partitions. With ``on_error='fail'`` any row
    that cannot be loaded raises before anything is written; with
    ``'quarantine'`` such rows are written to the quarantine zone with their
    reason. Returns the ingest dates that were processed.
    """
    if on_error not in ("fail", "quarantine"):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    last = last if last is not None else first
    checked = classified(zones.read_staging_days(spark, zone.staging, first, last))
    return _write_snapshots(spark, zone, checked, on_error, str(first), str(last))


def _write_snapshots(
    spark: SparkSession, zone: Zones, checked: DataFrame, on_error: str, first: str = "", last: str = "~"
) -> list[dt.date]:
    """Write the processed snapshots (and quarantine) of the staged ingest dates from ``first`` to ``last``.

    Dates in that range that are not staged any more lose their old snapshots.
    ``checked`` is read once per zone: parsing the columnar staging zone again
    costs less than keeping all of its rows.
    """
    if on_error == "fail":
        sample = checked.where(F.col("reason").isNotNull()).select("source_file", "reason").limit(5).collect()
        if sample:
            raise RejectedRowsError(f"rows that cannot be loaded, e.g. {[tuple(r) for r in sample]}")

    def days_of(path: str) -> list[dt.date]:
        return sorted(day for day in zones.existing_days(spark, path) if first <= day.isoformat() <= last)

    writes = [lambda: zones.replace_processed(spark, processed_rows(enrich(checked)), zone.processed, days_of(zone.processed))]
    if on_error == "quarantine":
        bad = checked.where(F.col("reason").isNotNull())
        writes.append(lambda: zones.replace_quarantine(spark, bad, zone.quarantine, days_of(zone.quarantine)))
    at_once(*writes)
    return days_of(zone.staging)


def _max_id(df: DataFrame) -> int:
    value = df.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


def build_mart(trips: DataFrame) -> MartTables:
    """A complete star schema from trips, ids from 1.

    The distinct trips are checkpointed once; dimensions and facts are all
    derived from that copy, so the input is scanned a single time.
    """
    rows = checkpointed(star.staging_rows(trips))
    count = rows.count()
    d_region = star.number_members(rows.select(F.col("region").alias("region_name")), "region_name")
    d_datasource = star.number_members(rows.select("datasource"), "datasource")
    d_date = star.with_date_parts(star.number_members(rows.select("date"), "date"))
    # Numbering shuffles the facts once; the numbered copy then feeds the
    # checks and both fact tables.
    staging = checkpointed(star.fact_staging(rows, count=count))
    lookups = star.lookups_from_dimensions(d_region, d_datasource, d_date)
    facts = star.fact_rows(star.resolve_keys(staging, lookups))
    return MartTables(d_region, d_datasource, d_date, staging, facts)


def validate(tables: MartTables) -> None:
    """Checks a computed mart before it replaces the old one: every staging fact resolved
    to all three dimensions, and no NULL id or key."""
    staged_count = tables.f_trips_staging.count()
    keys = ["id", "sk_region", "sk_datasource", "sk_date", "sk_business"]
    counts = tables.f_trips.agg(F.count(F.lit(1)), *[F.count(k) for k in keys]).first()
    if counts[0] != staged_count:
        raise LoadValidationError(f"{staged_count - counts[0]} staging facts did not resolve to dimension keys")
    if any(n != counts[0] for n in counts[1:]):
        raise LoadValidationError("facts with a NULL id or key")


def integrity_violations(spark: SparkSession, mart: str) -> DataFrame:
    """Primary-key violations of all five tables and orphan fact keys, as written.

    ``kind`` is 'primary_key' (``name`` is the table, ``value`` the id) or
    'foreign_key' (``name`` is the fact column, ``value`` the orphan key).
    """
    m = mart_store.read_mart(spark, mart)
    pk = [
        quality.primary_key_violations(df, "id").select(
            F.lit("primary_key").alias("kind"), F.lit(name).alias("name"), F.col("id").cast("long").alias("value"), "rows"
        )
        for name, df in m.as_dict().items()
    ]
    fk = [
        quality.foreign_key_orphans(m.f_trips, column, dim).select(
            F.lit("foreign_key").alias("kind"), F.col("column_name").alias("name"), F.col("value").cast("long"), "rows"
        )
        for column, dim in (("sk_region", m.d_region), ("sk_datasource", m.d_datasource), ("sk_date", m.d_date))
    ]
    out = pk[0]
    for df in pk[1:] + fk:
        out = out.unionByName(df)
    return out


def check_mart(spark: SparkSession, mart: str) -> None:
    """Raise if the written mart has a repeated or NULL id, or a fact key with no member."""
    sample = integrity_violations(spark, mart).limit(5).collect()
    if sample:
        raise LoadValidationError(f"integrity violations after the load, e.g. {[tuple(r) for r in sample]}")


def _validated_mart(trips: DataFrame) -> MartTables:
    tables = build_mart(trips)
    validate(tables)
    return tables


def load_replace(trips: DataFrame, mart: str) -> MartTables:
    """Replace the whole mart with one built from ``trips``. Returns the written tables.

    The new tables are validated before they are written, and their stored
    primary and foreign keys before readers see them. Until then, the old mart
    stays in use.
    """
    tables = _validated_mart(trips)
    mart_store.replace_mart(tables, mart, check=check_mart)
    return tables


def compact(spark: SparkSession, mart: str) -> None:
    """Rewrite the facts of many small merges into few files, each with a range of business keys of its own."""
    current = mart_store.read_mart(spark, mart)
    mart_store.replace_mart(replace(current, f_trips=current.f_trips.repartitionByRange("sk_business")), mart)


def check_new_facts(facts: DataFrame, count: int, largest_id: int) -> None:
    """Raise unless all ``count`` new facts found their members and have ids of their own above ``largest_id``."""
    keys = ["sk_region", "sk_datasource", "sk_date", "sk_business"]
    found = facts.agg(
        F.count("*").alias("rows"), F.min("id").alias("first"), F.countDistinct("id").alias("ids"), *[F.count(k).alias(k) for k in keys]
    ).first()
    if any(found[name] != count for name in ("rows", *keys)):
        raise LoadValidationError(f"only {min(found[name] for name in ('rows', *keys))} of {count} new facts have all keys")
    if found.ids != count or (count and found.first <= largest_id):
        raise LoadValidationError("new facts would repeat an id")


def _known_members(lookups: star.Lookups) -> DataFrame:
    """``kind, member``: every existing member name, and every existing date as yyyy-MM-dd."""
    return (
        lookups.region.select(F.lit("region").alias("kind"), F.col("region_name").alias("member"))
        .unionByName(lookups.datasource.select(F.lit("datasource").alias("kind"), F.col("datasource").alias("member")))
        .unionByName(lookups.date.select(F.lit("date").alias("kind"), F.date_format("date", "yyyy-MM-dd").alias("member")))
    )


def _candidate_members(rows: DataFrame) -> DataFrame:
    """``kind, member`` of every staging row: its region, datasource and date."""
    return rows.select(
        F.explode(
            F.array(
                F.struct(F.lit("region").alias("kind"), F.col("region").alias("member")),
                F.struct(F.lit("datasource").alias("kind"), F.col("datasource").alias("member")),
                F.struct(F.lit("date").alias("kind"), F.date_format("date", "yyyy-MM-dd").alias("member")),
            )
        ).alias("m")
    ).select("m.kind", "m.member").distinct()


def load_merge(spark: SparkSession, trips: DataFrame, mart: str) -> DataFrame:
    """Merge ``trips`` into the mart at ``mart``; returns the facts it appended.

    Existing rows and ids are never changed, repeats included. Names match an
    existing member by trimmed, case-sensitive equality (smallest id first);
    unmatched names and dates become members numbered from the table's
    maximum id, in name or date order. Facts whose business key the fact table
    already holds are skipped, so merging the same batch twice adds nothing.
    Dimensions are appended before facts.

    New members of all three dimensions are found in one pass, and only the
    dimensions that gained members are renumbered and appended, so a batch
    of known members costs a single anti join.

    The cost of a small batch does not grow with the mart's history: its business
    keys are looked up through the fact table's index, and the largest id comes
    from file footers. New facts are checked before any is written.
    """
    current = mart_store.read_mart(spark, mart)
    rows = checkpointed(star.staging_rows(trips))
    count = rows.count()
    lookups = star.lookups_from_dimensions(current.d_region, current.d_datasource, current.d_date)
    known = broadcast_if_small(_known_members(lookups))
    fresh_members = checkpointed(_candidate_members(rows).join(known, ["kind", "member"], "left_anti"))
    kinds = {r[0] for r in fresh_members.select("kind").distinct().collect()}
    if "region" in kinds:
        names = fresh_members.where(F.col("kind") == "region").select(F.col("member").alias("region_name"))
        region_rows = number_rows(names, ["region_name"], start=_max_id(current.d_region))
        mart_store.write_table(region_rows, mart, "d_region", "append")
    if "datasource" in kinds:
        names = fresh_members.where(F.col("kind") == "datasource").select(F.col("member").alias("datasource"))
        source_rows = number_rows(names, ["datasource"], start=_max_id(current.d_datasource))
        mart_store.write_table(source_rows, mart, "d_datasource", "append")
    if "date" in kinds:
        dates = fresh_members.where(F.col("kind") == "date").select(F.to_date("member").alias("date"))
        date_rows = star.with_date_parts(number_rows(dates, ["date"], start=_max_id(current.d_date)))
        mart_store.write_table(date_rows, mart, "d_date", "append")

    merged = mart_store.read_mart(spark, mart)
    lookups = star.lookups_from_dimensions(merged.d_region, merged.d_datasource, merged.d_date)
    with session_settings(spark, LOOKUP_SETTINGS):
        known_facts = rows_known_to(rows, "business_key", count, current.f_trips, "sk_business")
        fresh = checkpointed(star.unseen(rows, known_facts, rows=count))
    fresh_count = fresh.count()
    largest_id = mart_store.largest_fact_id(spark, mart)
    staging = star.fact_staging(fresh, start=largest_id, count=fresh_count)
    facts = checkpointed(star.fact_rows(star.resolve_keys(staging, lookups)))
    check_new_facts(facts, fresh_count, largest_id)
    mart_store.write_table(star.fact_staging(rows, count=count), mart, "f_trips_staging", "overwrite")
    if fresh_count:
        mart_store.write_table(facts, mart, "f_trips", "append")
    return facts


def load_mart(spark: SparkSession, zone: Zones, ingest_date: dt.date | str, mode: str = "replace") -> DataFrame:
    """Load one ingest date's processed snapshot into the mart; returns the fact table
    (``replace``) or the appended facts (``merge``)."""
    trips = trips_from_processed(zones.read_processed_day(spark, zone.processed, ingest_date))
    if mode == "replace":
        return load_replace(trips, zone.mart).f_trips
    if mode == "merge":
        return load_merge(spark, trips, zone.mart)
    raise ValueError("mode must be 'replace' or 'merge'")


def rebuild(spark: SparkSession, landing: DataFrame, zone: Zones) -> MartTables:
    """Ingest every landing row, process every ingest date (quarantining bad rows)
    and replace the mart with one built from all accepted trips.

    Every step replaces what it writes (the staging zone, each ingest
    date's snapshot and quarantine, the mart), so a rerun after an interruption
    ends like an uninterrupted run.
    """
    ingest(landing, zone.staging, mode="overwrite")
    # The mart is built from the staged rows too; the processed zone's many
    # small folders are not read back. Replacing them mostly waits for the disk,
    # so the mart is computed meanwhile. It takes the old one's place afterwards.
    checked = classified(zones.read_staging(spark, zone.staging))
    _, tables = at_once(
        lambda: _write_snapshots(spark, zone, checked, on_error="quarantine"),
        lambda: _validated_mart(enrich(checked)),
    )
    mart_store.replace_mart(tables, zone.mart, check=check_mart)
    return tables


def backfill(
    spark: SparkSession, zone: Zones, first: dt.date | str | None = None, last: dt.date | str | None = None
) -> list[dt.date]:
    """Reprocess a range of ingest dates (default: all staged dates), quarantining bad rows."""
    if first is None or last is None:
        days = sorted(zones.existing_days(spark, zone.staging))
        if not days:
            return []
        first = days[0] if first is None else first
        last = days[-1] if last is None else last
    return process(spark, zone, first, last, on_error="quarantine")
