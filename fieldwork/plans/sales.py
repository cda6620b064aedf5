"""Sales reports from a folder of CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldwork.session import prepare

SALES_BY_NATION = """
WITH bought AS (
    SELECT o_custkey, count(*) AS orders, sum(coalesce(CAST(o_totalprice AS DOUBLE), 0)) AS revenue
    FROM orders GROUP BY o_custkey
), buyers AS (
    SELECT c.c_nationkey, c.c_custkey, b.orders, b.revenue
    FROM bought b FULL OUTER JOIN customer c ON b.o_custkey = c.c_custkey
), known AS (
    SELECT n.n_nationkey, count(b.c_custkey) AS customers, count(b.orders) AS buyers,
           coalesce(sum(b.orders), 0) AS orders, coalesce(sum(b.revenue), 0) AS revenue
    FROM buyers b LEFT JOIN nation n ON b.c_nationkey = n.n_nationkey
    GROUP BY n.n_nationkey
), listed AS (
    SELECT r.r_name AS region, n.n_name AS nation, coalesce(k.customers, 0) AS customers,
           coalesce(k.orders, 0) AS orders, coalesce(k.revenue, 0) AS revenue
    FROM known k RIGHT JOIN nation n ON k.n_nationkey = n.n_nationkey
    LEFT JOIN region r ON n.n_regionkey = r.r_regionkey
    UNION ALL
    SELECT NULL, NULL, customers, orders, revenue FROM known
    WHERE n_nationkey IS NULL AND (customers > 0 OR orders > 0)
)
SELECT region, nation, CAST(customers AS BIGINT) AS customers, CAST(orders AS BIGINT) AS orders, revenue,
       100 * revenue / nullif((SELECT sum(revenue) FROM listed), 0) AS share_pct
FROM listed
"""


def load_csv_folder(spark: SparkSession, folder: str) -> list[str]:
    """Make every CSV export in ``folder`` a table of the session, named after
    it; returns the names. An export is a file or a folder of parts called
    ``<name>.csv``, with a header; values are text."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = sorted(f.getPath().getName() for f in files)
    tables = [name.removesuffix(".csv") for name in names if name.endswith(".csv")]
    for table in tables:
        spark.read.option("header", "true").csv(f"{folder.rstrip('/')}/{table}.csv").createOrReplaceTempView(table)
    return tables


def nation_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, orders and revenue per nation and its share of all revenue,
    from the exports ``customer``, ``orders``, ``nation`` and ``region``.

    Nations without customers are listed too. One more row without names holds
    customers of no known nation and orders of no known customer, if any.
    """
    prepare(spark)
    load_csv_folder(spark, folder)
    return spark.sql(f"SELECT *, format_number(round(revenue, 2), 2) AS revenue_text FROM ({SALES_BY_NATION})")
