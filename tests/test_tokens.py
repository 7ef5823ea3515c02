"""The Spark tokenizer agrees with an independent Python tokenizer on generated text."""

import regex
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from shopflow.functions.text import tokens

# Han characters, Latin and full-width letters, digits, other scripts, and separators.
ALPHABET = list("abcXYZ019") + list("雅山红色外套") + list("ＡＢｃ１") + list("éßДж") + list(" -_.,/\t") + ["😀"]


def python_tokens(text: str) -> list[str]:
    low = text.lower()
    return regex.findall(r"\p{Han}|[[\p{L}\p{N}]--\p{Han}]+", low, flags=regex.V1)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=20))
def test_tokens_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(tokens(F.col("t"))).collect()]
    assert got == [python_tokens(t) for t in texts]
