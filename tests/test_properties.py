"""Generated inputs: rounding and text parsing agree with Python's decimal arithmetic."""

import decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from gridmart.functions import expressions as X


def half_away(value: float, digits: int) -> float:
    """Round the stored binary value of ``value * 10**digits`` half away from zero."""
    scaled = decimal.Decimal(value * float(10**digits))
    whole = scaled.quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP)
    return float(whole) / float(10**digits) + 0.0


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=40),
       st.sampled_from([0, 1, 2]))
def test_rounding_matches_decimal(spark, values, digits):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(X.rnd("x", digits)).collect()]
    assert got == [half_away(v, digits) for v in values]


decimal_texts = st.builds(
    lambda sign, whole, frac, pad: f"{pad}{sign}{whole}{'.' + frac if frac is not None else ''}{pad}",
    st.sampled_from(["", "-", "+"]), st.integers(min_value=0, max_value=10**9),
    st.one_of(st.none(), st.text(alphabet="0123456789", min_size=0, max_size=4)), st.sampled_from(["", " "]),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(decimal_texts, st.sampled_from(["ND", "", "abc", "1e3", "--1", None])), min_size=1,
                max_size=40))
def test_lenient_int_matches_decimal(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r[0] for r in df.select(X.lenient_int("p")).collect()]

    def expected(t):
        body = (t or "").strip(" ")
        if not body or set(body) - set("+-.0123456789"):
            return 0
        try:
            value = decimal.Decimal(body)
        except decimal.InvalidOperation:
            return 0
        return int(value.quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP))

    assert got == [expected(t) for t in texts]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.builds(lambda s, n, pad: f"{pad}{s}{n}{pad}", st.sampled_from(["", "-", "+"]),
                          st.integers(min_value=0, max_value=10**12), st.sampled_from(["", " ", "  "])),
                min_size=1, max_size=40))
def test_integer_text_round_trip(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "w string")
    got = [r[0] for r in df.select(X.parse_sentinel_int("w")).collect()]
    assert got == [int(t) for t in texts]
