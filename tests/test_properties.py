"""Properties of cleaning and of the filters, over generated text."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bookroute.functions.text import clean
from bookroute.schema import NULL_TOKENS, WHITESPACE
from bookroute.sources.extracts import cell_at

texts = st.text(alphabet=st.sampled_from(list(WHITESPACE) + list("aB0-–é ßN/A")), max_size=12)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), texts), min_size=1, max_size=20))
def test_clean_equals_python_strip_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.c for r in df.select(clean("s").alias("c")).collect()]
    assert got == [(v or "").strip() for v in values]
    again = [r.c for r in df.select(clean(clean("s")).alias("c")).collect()]
    assert again == got


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.sampled_from(list(NULL_TOKENS) + [" N/A ", "007", "x"])), min_size=1, max_size=8))
def test_null_tokens_blank_only_exact_cells(spark, cells):
    df = spark.createDataFrame([(cells,)], "cells array<string>")
    out = df.select(*[clean(cell_at(F.lit(i + 1))).alias(f"c{i}") for i in range(len(cells))]).first()
    want = ["" if (c is None or c in NULL_TOKENS) else c.strip() for c in cells]
    assert list(out) == want
