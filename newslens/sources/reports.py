"""Report sinks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_tsv_report(df: DataFrame, path: str, fields: list[str | Column],
                     order: list[str], single_file: bool = True) -> None:
    """Write headerless tab-separated lines, nulls as empty fields.

    With ``single_file`` the (already small) report is gathered into one
    sorted file; otherwise each task writes its sorted range.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in fields]
    line = F.concat_ws("\t", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])
    keyed = df.select(*order, line.alias("value"))
    if single_file:
        keyed = keyed.repartition(1).sortWithinPartitions(*order)
    else:
        keyed = keyed.orderBy(*order)
    keyed.select("value").write.mode("overwrite").text(path)
