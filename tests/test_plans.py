"""Physical plans of the batch jobs: no Python evaluation, no window over all rows."""

import contextlib
import inspect
import io
import re

import pytest

from vitalake.plans import message_jobs, patient_jobs, reading_jobs

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _batch_jobs():
    found = {}
    for module in (reading_jobs, patient_jobs, message_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]:
                    found[name] = fn
    return found


def _plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(_batch_jobs()))
def test_batch_plan_is_jvm_only_and_windows_are_partitioned(spark, sf0001, name):
    plan = _plan_text(_batch_jobs()[name](spark, sf0001))
    physical = plan.split("== Physical Plan ==")[-1]
    assert not [op for op in PYTHON_OPERATORS if op in physical]
    for line in physical.splitlines():
        if re.search(r"\bWindow \[", line):
            assert is_partitioned_window(line), line


def is_partitioned_window(line: str) -> bool:
    """True when every window spec on the line has a partition key.

    A spec reads ``windowspecdefinition(<keys>, <orderings>, <frame>)``; keys
    are the entries without an ASC or DESC ordering.
    """
    specs = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", line)
    return bool(specs) and all(
        any(part.strip() and " ASC" not in part and " DESC" not in part for part in spec.split(", "))
        for spec in specs
    )


def test_window_check_tells_partitioned_from_global(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("k", F.col("id") % 2)
    global_plan = _plan_text(df.withColumn("r", F.row_number().over(Window.orderBy("id"))))
    keyed_plan = _plan_text(df.withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy("id"))))

    def pick(text):
        return [line for line in text.split("== Physical Plan ==")[-1].splitlines() if re.search(r"\bWindow \[", line)]

    assert [is_partitioned_window(l) for l in pick(global_plan)] == [False]
    assert [is_partitioned_window(l) for l in pick(keyed_plan)] == [True]
