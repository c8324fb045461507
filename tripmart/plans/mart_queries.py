"""Named queries over the existing mart tables, alone or against new landing trips.

The existing mart was written without constraints, so these checks find
repeated and NULL ids, orphan keys, twin members and facts held twice, and
report facts by member. The ``*_SQL`` constants state the same results in
DuckDB SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import quality, star
from tripmart.operators.trips import distinct_trips
from tripmart.plans.trip_queries import landing_trips
from tripmart.plans.trip_sql import with_trips
from tripmart.session import broadcast_if_small, work_dir
from tripmart.sources import mart_store, tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Surrogate ids of the mart tables that are NULL or held by more than one row."""
    return _union(
        [
            quality.primary_key_report(tables.mart_regions(spark, folder), "mart_regions"),
            quality.primary_key_report(tables.mart_datasources(spark, folder), "mart_datasources"),
            quality.primary_key_report(tables.mart_dates(spark, folder), "mart_dates"),
            quality.primary_key_report(tables.mart_trips(spark, folder), "mart_trips"),
        ]
    )


def _pk_sql(table: str) -> str:
    return f"""SELECT '{table}' AS table_name, CAST(id AS BIGINT) AS id, sum(n) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL)
GROUP BY id HAVING id IS NULL OR sum(n) > 1"""


PRIMARY_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    _pk_sql(t) for t in ("mart_regions", "mart_datasources", "mart_dates", "mart_trips")
)


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Fact key values that name no dimension member, with their fact counts."""
    facts = tables.mart_trips(spark, folder)
    return _union(
        [
            quality.foreign_key_orphans(facts, "sk_region", tables.mart_regions(spark, folder)),
            quality.foreign_key_orphans(facts, "sk_datasource", tables.mart_datasources(spark, folder)),
            quality.foreign_key_orphans(facts, "sk_date", tables.mart_dates(spark, folder)),
        ]
    )


def _fk_sql(column: str, dim: str) -> str:
    return f"""SELECT '{column}' AS column_name, {column} AS value, count(*) AS rows
FROM mart_trips WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {dim} WHERE id IS NOT NULL)
GROUP BY {column}"""


FOREIGN_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    [
        _fk_sql("sk_region", "mart_regions"),
        _fk_sql("sk_datasource", "mart_datasources"),
        _fk_sql("sk_date", "mart_dates"),
    ]
)


def duplicate_member_check(spark: SparkSession, folder: str) -> DataFrame:
    """Members that repeat another member's trimmed name, or date, under a different id."""
    return _union(
        [
            quality.duplicate_members(
                tables.mart_regions(spark, folder), "mart_regions", F.coalesce(F.trim("region_name"), F.lit(""))
            ),
            quality.duplicate_members(
                tables.mart_datasources(spark, folder), "mart_datasources", F.coalesce(F.trim("datasource"), F.lit(""))
            ),
            quality.duplicate_members(
                tables.mart_dates(spark, folder), "mart_dates", F.date_format("date", "yyyy-MM-dd")
            ),
        ]
    )


def _dup_sql(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, k AS natural_key, list_sort(list(DISTINCT id)) AS ids
FROM (SELECT {key} AS k, id FROM {table}) GROUP BY k HAVING count(DISTINCT id) >= 2"""


DUPLICATE_MEMBER_CHECK_SQL = "\nUNION ALL\n".join(
    [
        _dup_sql("mart_regions", "coalesce(trim(region_name), '')"),
        _dup_sql("mart_datasources", "coalesce(trim(datasource), '')"),
        _dup_sql("mart_dates", "strftime(date, '%Y-%m-%d')"),
    ]
)


def doubled_fact_check(spark: SparkSession, folder: str) -> DataFrame:
    """Business keys that the fact table holds under more than one id."""
    return quality.doubled_facts(tables.mart_trips(spark, folder))


DOUBLED_FACT_CHECK_SQL = """SELECT sk_business, list_sort(list(DISTINCT id)) AS ids, count(*) AS rows
FROM mart_trips WHERE sk_business IS NOT NULL
GROUP BY sk_business HAVING count(DISTINCT id) >= 2"""


def mart_member_fact_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Facts per region key, with the member's stored name or NULL when the key names no member."""
    facts = tables.mart_trips(spark, folder)
    counts = facts.groupBy("sk_region").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.countDistinct("sk_business").cast("long").alias("distinct_business_keys"),
    )
    regions = tables.mart_regions(spark, folder).select(F.col("id").alias("_id"), "region_name")
    return counts.join(broadcast_if_small(regions), counts["sk_region"] == F.col("_id"), "left").select(
        "sk_region", "region_name", "rows", "distinct_business_keys"
    )


MART_MEMBER_FACT_COUNTS_SQL = """SELECT f.sk_region, r.region_name, f.rows, f.distinct_business_keys
FROM (SELECT sk_region, count(*) AS rows, count(DISTINCT sk_business) AS distinct_business_keys
      FROM mart_trips GROUP BY sk_region) f
LEFT JOIN mart_regions r ON r.id = f.sk_region"""


def facts_per_region_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trips and fact rows per trimmed region name, year and month of the member date."""
    facts = tables.mart_trips(spark, folder)
    regions = tables.mart_regions(spark, folder).select(
        F.col("id").alias("_rid"), F.trim("region_name").alias("region_name")
    )
    dates = tables.mart_dates(spark, folder).select(F.col("id").alias("_did"), "year", "month")
    joined = facts.join(broadcast_if_small(regions), facts["sk_region"] == F.col("_rid")).join(
        broadcast_if_small(dates), facts["sk_date"] == F.col("_did")
    )
    return joined.groupBy("region_name", "year", "month").agg(
        F.countDistinct("sk_business").cast("long").alias("trips"), F.count(F.lit(1)).cast("long").alias("rows")
    )


FACTS_PER_REGION_MONTH_SQL = """SELECT trim(r.region_name) AS region_name, d.year, d.month,
       count(DISTINCT f.sk_business) AS trips, count(*) AS rows
FROM mart_trips f JOIN mart_regions r ON r.id = f.sk_region JOIN mart_dates d ON d.id = f.sk_date
GROUP BY ALL"""


def _existing_lookups(spark: SparkSession, folder: str) -> star.Lookups:
    return star.lookups_from_dimensions(
        tables.mart_regions(spark, folder), tables.mart_datasources(spark, folder), tables.mart_dates(spark, folder)
    )


def resolve_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct accepted trip's member ids in the existing dimensions; unknown members drop out."""
    rows = star.staging_rows(landing_trips(spark, folder))
    return star.resolve_keys(rows, _existing_lookups(spark, folder)).select(
        "business_key", "sk_region", "sk_datasource", "sk_date"
    )


_LOOKUPS_SQL = """, region_ids AS (SELECT trim(region_name) AS name, min(id) AS sk FROM mart_regions
                    WHERE id IS NOT NULL AND region_name IS NOT NULL GROUP BY 1),
source_ids AS (SELECT trim(datasource) AS name, min(id) AS sk FROM mart_datasources
               WHERE id IS NOT NULL AND datasource IS NOT NULL GROUP BY 1),
date_ids AS (SELECT date, min(id) AS sk FROM mart_dates WHERE id IS NOT NULL AND date IS NOT NULL GROUP BY 1)
"""

RESOLVE_FACT_KEYS_SQL = with_trips(
    _LOOKUPS_SQL
    + """SELECT DISTINCT t.business_key, r.sk AS sk_region, s.sk AS sk_datasource, d.sk AS sk_date
FROM trips t
JOIN region_ids r ON r.name = t.region_member
JOIN source_ids s ON s.name = t.datasource_member
JOIN date_ids d ON d.date = t.trip_date"""
)


def unseen_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct accepted trips whose business key is not in the existing fact table."""
    trips = distinct_trips(landing_trips(spark, folder), "region_member", "datasource_member", "trip_date")
    return star.unseen(trips, tables.mart_trips(spark, folder)).select(
        "business_key",
        F.col("region_member").alias("region"),
        F.col("datasource_member").alias("datasource"),
        F.col("trip_date").alias("date"),
    )


UNSEEN_FACTS_SQL = with_trips(
    """SELECT DISTINCT business_key, region_member AS region, datasource_member AS datasource, trip_date AS date
FROM trips
WHERE business_key NOT IN (SELECT sk_business FROM mart_trips WHERE sk_business IS NOT NULL)"""
)


def new_dimension_members(spark: SparkSession, folder: str) -> DataFrame:
    """Region, datasource and date members of accepted trips that the existing dimensions lack.

    One pass: every distinct trip yields its three (dimension, member) pairs,
    which are counted together and anti-joined with the known members.
    """
    trips = distinct_trips(landing_trips(spark, folder), "region_member", "datasource_member", "trip_date")
    pairs = trips.select(
        F.explode(
            F.array(
                F.struct(F.lit("region").alias("dimension"), F.col("region_member").alias("member")),
                F.struct(F.lit("datasource").alias("dimension"), F.col("datasource_member").alias("member")),
                F.struct(F.lit("date").alias("dimension"), F.date_format("trip_date", "yyyy-MM-dd").alias("member")),
            )
        ).alias("p")
    ).select("p.dimension", "p.member")
    counts = pairs.groupBy("dimension", "member").agg(F.count(F.lit(1)).cast("long").alias("trips"))
    lookups = _existing_lookups(spark, folder)
    known = _union(
        [
            lookups.region.select(F.lit("region").alias("_dimension"), F.col("region_name").alias("_member")),
            lookups.datasource.select(F.lit("datasource").alias("_dimension"), F.col("datasource").alias("_member")),
            lookups.date.select(
                F.lit("date").alias("_dimension"), F.date_format("date", "yyyy-MM-dd").alias("_member")
            ),
        ]
    )
    condition = (counts["dimension"] == F.col("_dimension")) & (counts["member"] == F.col("_member"))
    return counts.join(broadcast_if_small(known), condition, "left_anti")


NEW_DIMENSION_MEMBERS_SQL = with_trips(
    _LOOKUPS_SQL
    + """, keys AS (SELECT DISTINCT business_key, region_member, datasource_member, trip_date FROM trips)
SELECT 'region' AS dimension, region_member AS member, count(*) AS trips FROM keys
WHERE region_member NOT IN (SELECT name FROM region_ids) GROUP BY region_member
UNION ALL
SELECT 'datasource', datasource_member, count(*) FROM keys
WHERE datasource_member NOT IN (SELECT name FROM source_ids) GROUP BY datasource_member
UNION ALL
SELECT 'date', strftime(trip_date, '%Y-%m-%d'), count(*) FROM keys
WHERE trip_date NOT IN (SELECT date FROM date_ids) GROUP BY trip_date"""
)


def mart_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """Existing facts that the landing data does not back up.

    For each business key of the fact table: 'not_in_landing' when no
    accepted landing trip has it; otherwise one row per attribute whose
    member differs from the landing trip's: 'region_differs',
    'datasource_differs' or 'date_differs' (names compared trimmed, so twin
    members agree; a key naming no member counts as different).
    ``mart_value`` and ``landing_value`` show both sides as text; ``rows`` is
    the number of fact rows with that key and those members.

    Both sides are reduced to distinct keys first and meet in one shuffle
    join on the business key; the dimensions are broadcast after a size
    check.
    """
    facts = tables.mart_trips(spark, folder).where(F.col("sk_business").isNotNull())
    regions = tables.mart_regions(spark, folder).select(F.col("id").alias("_rid"), F.trim("region_name").alias("m_region"))
    sources = tables.mart_datasources(spark, folder).select(
        F.col("id").alias("_sid"), F.trim("datasource").alias("m_datasource")
    )
    dates = tables.mart_dates(spark, folder).select(F.col("id").alias("_did"), F.col("date").alias("m_date"))
    named = (
        facts.join(broadcast_if_small(regions), facts["sk_region"] == F.col("_rid"), "left")
        .join(broadcast_if_small(sources), facts["sk_datasource"] == F.col("_sid"), "left")
        .join(broadcast_if_small(dates), facts["sk_date"] == F.col("_did"), "left")
        .groupBy("sk_business", "m_region", "m_datasource", "m_date")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
    )
    trips = distinct_trips(landing_trips(spark, folder), "region_member", "datasource_member", "trip_date")
    joined = named.join(trips, named["sk_business"] == trips["business_key"], "left")
    missing = F.col("business_key").isNull()

    def check(issue: str, hit, mart_value, landing_value):
        return F.struct(
            F.lit(issue).alias("issue"),
            hit.alias("hit"),
            mart_value.cast("string").alias("mart_value"),
            landing_value.cast("string").alias("landing_value"),
        )

    none = F.lit(None).cast("string")
    def differs(mart_col: str, landing_col: str):
        return ~missing & ~F.col(mart_col).eqNullSafe(F.col(landing_col))

    checks = F.array(
        check("not_in_landing", missing, none, none),
        check("region_differs", differs("m_region", "region_member"), F.col("m_region"), F.col("region_member")),
        check(
            "datasource_differs",
            differs("m_datasource", "datasource_member"),
            F.col("m_datasource"),
            F.col("datasource_member"),
        ),
        check(
            "date_differs",
            differs("m_date", "trip_date"),
            F.date_format("m_date", "yyyy-MM-dd"),
            F.date_format("trip_date", "yyyy-MM-dd"),
        ),
    )
    return (
        joined.select("sk_business", "rows", F.explode(checks).alias("c"))
        .where(F.col("c.hit"))
        .select("sk_business", "c.issue", "c.mart_value", "c.landing_value", "rows")
    )


MART_DRIFT_CHECK_SQL = with_trips(
    """, named AS (
  SELECT f.sk_business, trim(r.region_name) AS m_region, trim(s.datasource) AS m_datasource, d.date AS m_date,
         count(*) AS rows
  FROM mart_trips f
  LEFT JOIN mart_regions r ON r.id = f.sk_region
  LEFT JOIN mart_datasources s ON s.id = f.sk_datasource
  LEFT JOIN mart_dates d ON d.id = f.sk_date
  WHERE f.sk_business IS NOT NULL
  GROUP BY ALL
),
keys AS (SELECT DISTINCT business_key, region_member, datasource_member, trip_date FROM trips),
joined AS (SELECT * FROM named n LEFT JOIN keys k ON k.business_key = n.sk_business)
SELECT sk_business, 'not_in_landing' AS issue, NULL AS mart_value, NULL AS landing_value, rows
FROM joined WHERE business_key IS NULL
UNION ALL
SELECT sk_business, 'region_differs', m_region, region_member, rows
FROM joined WHERE business_key IS NOT NULL AND m_region IS DISTINCT FROM region_member
UNION ALL
SELECT sk_business, 'datasource_differs', m_datasource, datasource_member, rows
FROM joined WHERE business_key IS NOT NULL AND m_datasource IS DISTINCT FROM datasource_member
UNION ALL
SELECT sk_business, 'date_differs', strftime(m_date, '%Y-%m-%d'), strftime(trip_date, '%Y-%m-%d'), rows
FROM joined WHERE business_key IS NOT NULL AND m_date IS DISTINCT FROM trip_date"""
)


def compact_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table rewritten into fewer files by trip date, as read back."""
    path = f"{work_dir(spark, 'compact')}/f_trips"
    mart_store.compact_facts(tables.mart_trips(spark, folder), tables.mart_dates(spark, folder), path)
    return mart_store.read_compacted(spark, path)


COMPACT_FACT_TABLE_SQL = """SELECT f.id, f.origin, f.destination, f.sk_region, f.sk_datasource, f.sk_date, f.sk_business, d.date
FROM mart_trips f LEFT JOIN mart_dates d ON f.sk_date = d.id"""
