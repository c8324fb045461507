"""DuckDB SQL stating which landing rows are accepted trips, for tests.

``ACCEPTED_TRIPS_CTE`` defines ``staged`` (null tokens applied, ingest date),
``classified`` (parsed parts and the reject reason) and ``trips`` (accepted
rows with calendar parts, fingerprint, business key, member names and
coordinates as doubles). Query SQL elsewhere starts with ``WITH`` and this
text. It reads a view named ``landing_trips``.
"""

from __future__ import annotations

from tripmart.functions.points import POINT_PATTERN
from tripmart.functions.times import DATETIME_SHAPE
from tripmart.schemas import MAX_NAME_LENGTH, NULL_TOKENS


def sql_text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("'", "''") + "'"


NULL_TOKENS_SQL = ", ".join(sql_text(t) for t in NULL_TOKENS)
POINT_SQL = sql_text(POINT_PATTERN)
_SHAPE = sql_text(DATETIME_SHAPE)


def _untoken(col: str) -> str:
    return f"CASE WHEN {col} IN ({NULL_TOKENS_SQL}) THEN NULL ELSE {col} END AS {col}"


ACCEPTED_TRIPS_CTE = f"""
staged AS (
  SELECT {_untoken("region")}, {_untoken("origin_coord")}, {_untoken("destination_coord")},
         {_untoken("datetime")}, {_untoken("datasource")},
         source_file, landed_at, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS ingest_date
  FROM landing_trips
),
parsed AS (
  SELECT *,
         NULLIF(regexp_extract(origin_coord, {POINT_SQL}, 1), '') AS origin_x,
         NULLIF(regexp_extract(origin_coord, {POINT_SQL}, 2), '') AS origin_y,
         NULLIF(regexp_extract(destination_coord, {POINT_SQL}, 1), '') AS destination_x,
         NULLIF(regexp_extract(destination_coord, {POINT_SQL}, 2), '') AS destination_y,
         CASE WHEN regexp_matches(datetime, {_SHAPE})
              THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM staged
),
classified AS (
  SELECT *,
         CASE WHEN origin_x IS NULL THEN 'bad_origin'
              WHEN destination_x IS NULL THEN 'bad_destination'
              WHEN ts IS NULL THEN 'bad_datetime'
              WHEN length(trim(region)) > {MAX_NAME_LENGTH} THEN 'region_too_long'
              WHEN length(trim(datasource)) > {MAX_NAME_LENGTH} THEN 'datasource_too_long'
         END AS reason
  FROM parsed
),
fingerprinted AS (
  SELECT *,
         split_part(datetime, ' ', 1) AS date_text,
         CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
         CAST(day(ts) AS INTEGER) AS day, CAST(hour(ts) AS INTEGER) AS hour,
         CAST(ts AS DATE) AS trip_date,
         md5(concat_ws('', region, origin_x || ' ' || origin_y, destination_x || ' ' || destination_y,
                       datetime, datasource, split_part(datetime, ' ', 1),
                       CAST(year(ts) AS VARCHAR), CAST(month(ts) AS VARCHAR),
                       CAST(day(ts) AS VARCHAR), CAST(hour(ts) AS VARCHAR),
                       origin_x, origin_y, destination_x, destination_y)) AS md5,
         coalesce(trim(region), '') AS region_member,
         coalesce(trim(datasource), '') AS datasource_member,
         CAST(origin_x AS DOUBLE) AS origin_lon, CAST(origin_y AS DOUBLE) AS origin_lat,
         CAST(destination_x AS DOUBLE) AS destination_lon, CAST(destination_y AS DOUBLE) AS destination_lat
  FROM classified
  WHERE reason IS NULL
),
trips AS (
  SELECT *, substr(md5, 1, 8) || '-' || substr(md5, 9, 4) || '-' || substr(md5, 13, 4) || '-'
            || substr(md5, 17, 4) || '-' || substr(md5, 21, 12) AS business_key
  FROM fingerprinted
)"""


def with_trips(select: str) -> str:
    """A full query: the accepted-trips CTEs, then ``select`` (which may add CTEs after a comma)."""
    return f"WITH {ACCEPTED_TRIPS_CTE}\n{select}"
