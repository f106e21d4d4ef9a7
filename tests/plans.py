"""What a query deals out between tasks, read from its plan."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import DataFrame


def dealt_out(df: DataFrame) -> list[set[str]]:
    """The columns of every exchange, as planned for tables too large to broadcast."""
    spark, key = df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            df.select("*").explain("formatted")
    finally:
        spark.conf.set(key, before)
    found = re.findall(r"^\(\d+\) Exchange\s*\nInput \[\d+\]: \[(.*)\]", plan.getvalue(), re.M)
    return [{re.sub(r"#\d+L?$", "", c) for c in columns.split(", ")} for columns in found]
