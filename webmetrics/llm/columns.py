"""Column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from webmetrics.storage import work_dir


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it (whatever the case)."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def row_key(id_column: str, text_column: str) -> Column:
    """What tells documents apart, should two rows share an id."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text"))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table under the shared checkpoint folder, so that it is computed once and survives lost workers."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
