"""Finding references between tables whose keys are not declared."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from melodia import schema
from melodia.catalog import MusicCatalog

ANY = ""  # stands for a table that has every value


def find_references(cat: MusicCatalog, min_share: float = 0.99) -> DataFrame:
    """Columns of whole numbers of which at least ``min_share`` of the values are ids of some table.

    ``filled`` rows of the column have a value, ``matched`` of them an id of
    ``referenced_table``, of which ``ids_used`` occur.  Column names play no part, so a
    column whose values happen to be small numbers refers to every large table.

    All columns are compared with all tables at once.  Each column is first reduced to its
    distinct values with their counts and each table to its ids.  Then every value meets
    the few columns and tables that have it, so a common value is no larger a group than a rare one.
    """
    values, ids = [], []
    for name in cat.names:
        ids.append(cat.ids(name).select(F.col("id").alias("value"), F.lit(name).alias("owner")))
        columns = [f.name for f in schema.struct_type(name) if f.dataType == LongType() and f.name != "id"]
        if columns:
            cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
            values.append(cat.table(name, *columns).select(F.lit(name).alias("table_name"), cells.alias("c")).select("table_name", "c.*"))
    counted = reduce(DataFrame.unionByName, values).where("value is not null").groupBy("table_name", "column_name", "value")
    counted = counted.agg(F.count(F.lit(1)).alias("n")).select("value", F.struct("table_name", "column_name", "n").alias("place"))
    met = counted.unionByName(reduce(DataFrame.unionByName, ids), allowMissingColumns=True).groupBy("value")
    met = met.agg(F.collect_list("place").alias("places"), F.collect_list("owner").alias("owners"))
    pairs = met.select(F.explode("places").alias("p"), F.array_append("owners", F.lit(ANY)).alias("owners"))
    pairs = pairs.select("p.*", F.explode("owners").alias("referenced_table")).groupBy("table_name", "column_name", "referenced_table")
    pairs = pairs.agg(F.sum("n").alias("matched"), F.count(F.lit(1)).alias("ids_used"))
    # One row per column and table is left.
    filled = F.max("matched").over(Window.partitionBy("table_name", "column_name"))
    found = pairs.withColumn("filled", filled).where((F.col("referenced_table") != ANY) & (F.col("matched") >= min_share * F.col("filled")))
    return found.select("table_name", "column_name", "referenced_table", "filled", "matched", "ids_used")


def _find_references_sql() -> str:
    columns = [(t, f.name) for t in schema.TABLE_NAMES for f in schema.struct_type(t) if f.dataType == LongType() and f.name != "id"]
    one = """SELECT '{t}' AS table_name, '{c}' AS column_name, '{r}' AS referenced_table, count(v) AS filled,
       count(v) FILTER (v IN (SELECT id FROM {r})) AS matched, count(DISTINCT v) FILTER (v IN (SELECT id FROM {r})) AS ids_used
FROM (SELECT DISTINCT id, {c} AS v FROM {t}) HAVING count(v) > 0 AND matched >= 0.99 * filled"""
    return "\nUNION ALL\n".join(one.format(t=t, c=c, r=r) for t, c in columns for r in schema.TABLE_NAMES)


FIND_REFERENCES_SQL = _find_references_sql()
