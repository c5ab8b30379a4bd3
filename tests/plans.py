"""Helpers for inspecting Spark query plans."""

from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame, SparkSession


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame that is written, counted or collected within the block."""
    plans, df_class = [], type(spark.range(0))

    def capture_plan(action):
        def wrapper(df, *args):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("collect", "count", "isEmpty", "toArrow"):
            patch.setattr(df_class, name, capture_plan(getattr(df_class, name)))
        patch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
        yield plans
