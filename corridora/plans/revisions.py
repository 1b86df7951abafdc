"""Batch processing of the stock revision feed."""

from pyspark.sql import DataFrame, SparkSession

from corridora.jobs import restatement, revisions
from corridora.operators.revisions import stock_as_of
from corridora.plans.sql_fragments import HAS_FULL_KEY
from corridora.sources.tables import read_table
from corridora.storage.warehouse import Warehouse

LATEST_REVISIONS_SQL = f"""
FROM stock_revisions WHERE {HAS_FULL_KEY}
QUALIFY row_number() OVER (
    PARTITION BY origin_code, destination_code, year ORDER BY published_at DESC, revision_id DESC
) = 1
"""

MERGED_STOCK_SQL = f"""
WITH winners AS ({LATEST_REVISIONS_SQL})
SELECT destination, destination_code, origin, origin_code, year, total, male, female, revision_id
FROM winners WHERE NOT withdrawn
UNION ALL
SELECT destination, destination_code, origin, origin_code, year, total, male, female, NULL
FROM stock_rows ANTI JOIN winners USING (origin_code, destination_code, year)
"""


def merge_stock_revisions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Initialize the stock table, upsert revisions, apply withdrawals and return the result."""
    warehouse = Warehouse(spark, root)
    revisions.initialize_revised_stock(
        read_table(spark, data_dir, "stock_rows"), warehouse
    )
    return revisions.merge_revisions(
        read_table(spark, data_dir, "stock_revisions"), warehouse
    )


_OUTFLOW = """
SELECT destination, year, sum(total) AS total, sum(male) AS male, sum(female) AS female
FROM ({rows}) WHERE destination IS NOT NULL AND lower(origin) LIKE '%brazil%' GROUP BY ALL
"""

RESTATED_OUTFLOW_SQL = f"""
SELECT coalesce(old.destination, new.destination) AS destination,
       coalesce(old.year, new.year) AS year, old.total AS previous_total,
       new.total AS total_migrants, new.male AS total_male, new.female AS total_female,
       CASE WHEN old.destination IS NULL THEN 'added' WHEN new.destination IS NULL THEN 'removed'
            WHEN (old.total IS NULL) <> (new.total IS NULL) OR abs(old.total - new.total) > 1e-6
            THEN 'revised' ELSE 'unchanged' END AS change
FROM ({_OUTFLOW.format(rows="FROM stock_rows")}) AS old
FULL JOIN ({_OUTFLOW.format(rows=MERGED_STOCK_SQL)}) AS new
  ON old.destination = new.destination AND old.year IS NOT DISTINCT FROM new.year
"""


def restate_outflow_marts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the summary and outflow marts, apply revisions, and return old and new totals."""
    warehouse = Warehouse(spark, root)
    restatement.publish_baseline(read_table(spark, data_dir, "stock_rows"), warehouse)
    return restatement.restate(
        read_table(spark, data_dir, "stock_revisions"), warehouse
    )


REVISION_HISTORY_SQL = f"""
SELECT *, valid_to IS NULL AND NOT withdrawn AS is_current
FROM (
    SELECT revision_id, destination_code, origin_code, year,
           (row_number() OVER figure)::INTEGER AS version, total, withdrawn,
           published_at AS valid_from, lead(published_at) OVER figure AS valid_to
    FROM (SELECT DISTINCT * FROM stock_revisions WHERE {HAS_FULL_KEY})
    WINDOW figure AS (
        PARTITION BY origin_code, destination_code, year ORDER BY published_at, revision_id
    )
)
"""


def stock_revision_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write every version of each revised corridor-year with its validity interval (SCD Type 2)."""
    revisions_df = read_table(spark, data_dir, "stock_revisions")
    return revisions.write_history(revisions_df, Warehouse(spark, root))


STOCK_AT_MID_2025_SQL = MERGED_STOCK_SQL.replace(
    "FROM stock_revisions WHERE",
    "FROM stock_revisions WHERE published_at <= '2025-07-01' AND",
)


def past_stock(
    spark: SparkSession, data_dir: str, as_of: str = "2025-07-01"
) -> DataFrame:
    """Return the point-in-time stock table, applying only revisions published by ``as_of``."""
    source_dfs = (
        read_table(spark, data_dir, name) for name in ("stock_rows", "stock_revisions")
    )
    return stock_as_of(*source_dfs, as_of)
