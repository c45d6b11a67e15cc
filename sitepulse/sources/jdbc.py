"""Reporting-database connector: JDBC reads, and publishing by stage-and-merge.

Spark's JDBC writer can only append or overwrite, so publishing a dashboard
table writes the rows to a staging table in parallel and then issues one
``MERGE`` on the report key, which updates matched rows and inserts the rest
inside the database.  No rows pass through the Spark driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from sitepulse.config import DateRange


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    partition_column: str | None = None,
    lower_bound: str | None = None,
    upper_bound: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table; with a partition column the read is split into parallel range queries."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()


def day_conditions(column: str, window: DateRange, parts: int, id_column: str | None = None) -> list[str]:
    """Conditions that cut a range of days into about ``parts`` pieces, one for each parallel query.

    Pieces are runs of whole days.  Where there are fewer days than ``parts``, each day is cut
    further by the remainder of its rows' entry ids, so that a read of one day is parallel too.
    """
    step = -(-window.days // parts)
    starts = [window.start + dt.timedelta(days=i) for i in range(0, window.days, step)]
    edges = [f"'{day:%Y%m%d}'" for day in (*starts, window.end_exclusive)]
    days = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(edges, edges[1:])]
    cuts = parts // len(days) if id_column else 1
    if cuts < 2:
        return days
    # A negative id leaves a negative remainder, and a NULL id none.
    shares = [f"ABS({id_column} % {cuts}) = {i}" for i in range(cuts)]
    shares[0] = f"({shares[0]} OR {id_column} IS NULL)"
    return [f"{day} AND {share}" for day in days for share in shares]


def read_days(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    column: str,
    window: DateRange,
    parts: int,
    id_column: str | None = None,
) -> DataFrame:
    """The rows of a range of days, read as parallel queries over runs or shares of days."""
    conditions = day_conditions(column, window, parts, id_column)
    return spark.read.jdbc(url, table, predicates=conditions, properties=dict(properties))


def bounds_query(table: str, column: str) -> str:
    """The subquery that finds a column's bounds for a partitioned read."""
    return f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"


def id_bounds(
    spark: SparkSession, url: str, table: str, column: str, properties: Mapping[str, str]
) -> tuple[int | None, int | None]:
    """Smallest and largest value of an integer column, computed by the database (one row back)."""
    row = read_table(spark, url, bounds_query(table, column), properties).first()
    if row is None or row["lo"] is None:
        return None, None
    return int(row["lo"]), int(row["hi"])


def _q(name: str) -> str:
    return "[" + name.replace("]", "]]") + "]"


def merge_statement(
    target: str,
    staging: str,
    key: Sequence[str],
    update_columns: Sequence[str],
    insert_columns: Sequence[str],
) -> str:
    """A T-SQL ``MERGE`` of a staging table into a target on the key.

    Keys match null-safely, so rows with a NULL key part update instead of
    duplicating.  Matched rows get ``update_columns``; unmatched staged rows
    are inserted with ``insert_columns``.  Nothing is ever deleted.
    """
    if not key:
        raise ValueError("merge needs a key")
    on = " AND ".join(
        f"(t.{_q(k)} = s.{_q(k)} OR (t.{_q(k)} IS NULL AND s.{_q(k)} IS NULL))" for k in key
    )
    sets = ", ".join(f"t.{_q(c)} = s.{_q(c)}" for c in update_columns)
    cols = ", ".join(_q(c) for c in insert_columns)
    vals = ", ".join(f"s.{_q(c)}" for c in insert_columns)
    parts = [f"MERGE INTO {target} AS t USING {staging} AS s ON {on}"]
    if sets:
        parts.append(f"WHEN MATCHED THEN UPDATE SET {sets}")
    parts.append(f"WHEN NOT MATCHED BY TARGET THEN INSERT ({cols}) VALUES ({vals});")
    return "\n".join(parts)


def publish(
    rows: DataFrame,
    url: str,
    target: str,
    key: Sequence[str],
    update_columns: Sequence[str],
    properties: Mapping[str, str],
    staging: str | None = None,
    num_partitions: int = 8,
) -> str:
    """Stage ``rows`` into the database and merge them into ``target`` on ``key``.

    The staging write runs on the executors (``numPartitions`` connections);
    the single ``MERGE`` runs inside the database over one driver connection.
    Returns the statement that was executed.
    """
    staging = staging or f"{target}_staging"
    writer = rows.repartition(num_partitions).write.format("jdbc").mode("overwrite")
    writer = writer.option("url", url).option("dbtable", staging).option("truncate", "true")
    for k, v in properties.items():
        writer = writer.option(k, v)
    writer.save()
    stmt = merge_statement(target, staging, key, update_columns, rows.columns)
    _execute(rows.sparkSession, url, properties, stmt)
    return stmt


def _execute(spark: SparkSession, url: str, properties: Mapping[str, str], statement: str) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        st = conn.createStatement()
        try:
            st.execute(statement)
        finally:
            st.close()
    finally:
        conn.close()


def stage_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows as they go to the staging table: one per key (the greatest row wins), key columns first.

    A ``MERGE`` fails when two staged rows match one target row, so repeated
    keys are resolved here, with a map-side pre-aggregate, before staging.
    """
    from sitepulse.operators.dedup import last_per_key

    rest = [c for c in rows.columns if c not in key]
    return last_per_key(rows, list(key)).select(*key, *rest)
