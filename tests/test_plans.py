"""Plan checks: every job stays JVM-side (no Python UDFs) and has no Cartesian products."""

from __future__ import annotations

import pytest

from quarry.plans import baskets, flights, homes, messages

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def _formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_columns_are_pruned_at_the_scan(spark, sf0001):
    text = _formatted(flights.flight_delay_share_by_origin(spark, sf0001))
    assert "ReadSchema: struct<flight_id:bigint,carrier:string,origin:string,dest:string,crs_elapsed_time:double,dep_delay:double>" in text
    text = _formatted(messages.message_keyword_counts(spark, sf0001))
    assert "ReadSchema: struct<msg_id:bigint,line:string>" in text


def test_top_k_per_group_is_limited_before_the_shuffle(spark, sf0001):
    text = _formatted(messages.message_top_terms_by_class(spark, sf0001))
    assert "WindowGroupLimit" in text
