"""Place hierarchy rollups and migration network analysis."""

from pyspark.sql import DataFrame, SparkSession

from corridora.operators import hierarchy, network
from corridora.plans.sql_fragments import CORRIDOR_YEAR_TOTALS
from corridora.sources.tables import read_table

_HIERARCHY = f"""
WITH RECURSIVE figures AS {CORRIDOR_YEAR_TOTALS},
parents (place, parent) AS (
    SELECT location_code, parent_code FROM locations WHERE parent_code <> location_code
    UNION ALL
    SELECT location_code, parent_code FROM districts ANTI JOIN locations USING (location_code)
    WHERE parent_code <> location_code
),
ancestors (place, ancestor) AS (
    SELECT place, parent FROM parents
    UNION
    SELECT a.place, p.parent FROM ancestors a JOIN parents p ON a.ancestor = p.place
    WHERE p.parent <> a.place
)
"""

HIERARCHY_ROLLUP_SQL = f"""
{_HIERARCHY}
SELECT ancestor AS location_code, origin_code, year, sum(total) AS total,
       count(DISTINCT place) AS leaf_count
FROM figures JOIN ancestors ON place = destination_code
WHERE place NOT IN (SELECT parent FROM parents) GROUP BY ALL
"""


def rollup_stock_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up leaf destination totals to the district, country and world levels."""
    return hierarchy.roll_up(
        _read_stock(spark, data_dir), _read_place_parents(spark, data_dir)
    )


NET_OUTFLOW_SQL = f"""
{_HIERARCHY}
SELECT origin_code, year, sum(total) AS plain_total,
       coalesce(sum(total) FILTER (NOT covered), 0) AS net_total,
       count(*) FILTER (covered) AS covered_destinations
FROM (
    SELECT *, EXISTS (
        FROM ancestors JOIN figures wider ON wider.destination_code = ancestor
        WHERE place = f.destination_code AND wider.origin_code = f.origin_code
          AND wider.year = f.year
    ) AS covered
    FROM figures f
)
GROUP BY ALL
"""


def outflow_without_double_counting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum emigrants per origin and year without double counting nested destinations."""
    return hierarchy.net_outflow(
        _read_stock(spark, data_dir), _read_place_parents(spark, data_dir)
    )


PARENT_TOTALS_SQL = f"""
{_HIERARCHY}
SELECT wider.origin_code, wider.destination_code, wider.year, wider.total AS published,
       sum(part.total) AS members_total, count(*) AS member_count,
       published - members_total AS difference,
       CASE WHEN abs(difference) <= 0.5 THEN 'match' WHEN difference > 0 THEN 'unallocated'
            ELSE 'exceeded' END AS status
FROM figures wider
JOIN parents ON parent = wider.destination_code
JOIN figures part
  ON part.destination_code = place AND part.origin_code = wider.origin_code
 AND part.year = wider.year
GROUP BY 1, 2, 3, 4
"""


def reconcile_parent_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each parent destination's published total with the sum of its direct children."""
    return hierarchy.reconcile_parents(
        _read_stock(spark, data_dir), _read_place_parents(spark, data_dir)
    )


def rank_places_by_pull(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Compute each place's PageRank in the migration corridor graph for ``year``."""
    return network.page_rank(network.links(_read_stock(spark, data_dir), year))


def migration_systems(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Group places into migration systems by linking each origin to its top destination."""
    return network.find_migration_systems(
        network.links(_read_stock(spark, data_dir), year)
    )


def balance_stock_matrix(
    spark: SparkSession, data_dir: str, base_year: int = 2020, year: int = 2024
) -> DataFrame:
    """Scale the ``base_year`` stock matrix to fit the origin and destination totals of ``year``."""
    return network.balance_matrix(_read_stock(spark, data_dir), base_year, year)


def _read_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_rows")


def _read_place_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    place_dfs = (
        read_table(spark, data_dir, name) for name in ("locations", "districts")
    )
    return hierarchy.get_place_parents(*place_dfs)
