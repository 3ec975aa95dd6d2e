"""Publishing Gold into the serving database, gated by its contracts.

Each Gold table is shaped to its serving contract and checked for NOT NULL,
primary-key, length and range breaches first. Only when all six tables are
clean is anything written; then every serving table is emptied (keeping its
declared keys) and refilled. A single breach anywhere blocks the whole load,
so the database never holds a mix of old and new tables.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from assayer.operators.profile import union_all
from assayer.plans.gold import GOLD_TABLES
from assayer.sources import serving

Writer = Callable[[DataFrame, str], None]


def serving_load(spark: SparkSession, gold: dict[str, DataFrame], write: Writer) -> DataFrame:
    """Check the six Gold tables and, only when all are clean, replace the serving tables.

    ``write(df, table)`` replaces one serving table; for a database use
    :func:`jdbc_writer`. Returns TableName, Violations, Loaded, RowsLoaded.
    """
    breaches = serving.all_violations({name: gold[name] for name in GOLD_TABLES})
    per_table = {
        r["TableName"]: int(r["Violations"])
        for r in breaches.groupBy("TableName").agg(F.sum("Violations").alias("Violations")).collect()
    }
    clean = all(per_table.get(name, 0) == 0 for name in GOLD_TABLES)
    loaded: dict[str, int] = {}
    if clean:
        for name in GOLD_TABLES:
            # Rows are counted as they are written.
            seen = Observation()
            conformed = serving.conform(gold[name], serving.CONTRACTS[name])
            write(conformed.observe(seen, F.count(F.lit(1)).alias("rows")), name)
            loaded[name] = int(seen.get["rows"])
    rows = [(name, per_table.get(name, 0), clean, loaded.get(name, 0)) for name in GOLD_TABLES]
    return spark.createDataFrame(rows, "TableName string, Violations bigint, Loaded boolean, RowsLoaded bigint")


def jdbc_writer(url: str, properties: dict[str, str] | None = None) -> Writer:
    def write(df: DataFrame, table: str) -> None:
        serving.jdbc_replace(df, url, table, properties)

    return write


def serving_counts(spark: SparkSession, url: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Row count of each serving table, as one labelled report."""
    return union_all([serving.jdbc_count(spark, url, name, properties) for name in GOLD_TABLES])
