"""A property table beside the triples: one row per subject, one column per predicate.

Several patterns about one subject are then answered by one scan, without joins. A predicate that gives each
subject at most one value has a plain column; one that gives some subject a few values has a list. A
predicate with more values than that for some subject stays in the triples alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.terms import value_column

SUBJECT = "s"
MOST_VALUES = 64


def _value(predicate: str, kind: str) -> Column:
    return F.when((F.col("p") == predicate) & (F.col("o_type") == kind), F.col(value_column(kind)))


def property_table(triples: DataFrame, kinds: dict[str, str], most_values: int = MOST_VALUES) -> DataFrame:
    """Column ``s`` and a column named by each predicate in ``kinds`` that fits.

    Predicates with an object of another kind than stated there are left out.
    """
    per_subject = triples.where(F.col("p").isin(*kinds)).groupBy("p", "s").agg(F.count(F.lit(1)).alias("values"), F.min("o_type").alias("lowest"), F.max("o_type").alias("highest"))
    found = per_subject.groupBy("p").agg(F.max("values").alias("values"), F.min("lowest").alias("lowest"), F.max("highest").alias("highest")).collect()
    columns = []
    for row in sorted(found):
        if row["values"] <= most_values and row["lowest"] == row["highest"] == kinds[row["p"]]:
            value = _value(row["p"], row["lowest"])
            gathered = F.max(value) if row["values"] == 1 else F.collect_list(value)
            columns.append(gathered.alias(row["p"]))
    used = [r["p"] for r in found]
    return triples.where(F.col("p").isin(*used)).groupBy("s").agg(*columns) if columns else triples.select("s").distinct()


def star(table: DataFrame, subject: str, wanted: list[tuple[str, str | None, object]]) -> DataFrame:
    """Solutions of patterns that share the variable ``subject``: its column and one per object variable.

    ``wanted`` has a predicate, the name of the object's variable or None, and, without a name, the value.
    """
    kinds = dict(table.dtypes)
    df = table
    for predicate, name, value in wanted:
        column = F.col(f"`{predicate}`")
        if name is None:
            df = df.where(F.array_contains(column, value) if kinds[predicate].startswith("array") else column == F.lit(value))
        elif not kinds[predicate].startswith("array"):
            df = df.where(column.isNotNull())
    columns = {subject: F.col(SUBJECT)}
    lists = {}
    for predicate, name, _ in wanted:
        if name is not None:
            (lists if kinds[predicate].startswith("array") else columns)[name] = F.col(f"`{predicate}`")
    df = df.select(*(c.alias(n) for n, c in (columns | lists).items()))
    for name in lists:
        df = df.select(*(c for c in df.columns if c != name), F.explode(name).alias(name))
    return df
