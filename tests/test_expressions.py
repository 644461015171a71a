"""Display and validation expressions against plain-Python versions of the
same rules, over generated values."""

from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from farebox.functions.expressions import duration_text, money_text, strip_ws


def money_py(x):
    if x is None:
        return "0 TL"
    units = int(Decimal(x).quantize(Decimal("1"), rounding=ROUND_HALF_EVEN))
    return f"{units:,}".replace(",", ".") + " TL"


def duration_py(m):
    if not m:
        return "-"
    h, r = divmod(m, 60)
    if h == 0:
        return f"{r}m"
    return f"{h}h" if r == 0 else f"{h}h {r}m"


money = st.decimals(min_value=0, max_value=Decimal("99999999.99"), places=2,
                    allow_nan=False, allow_infinity=False)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), money), st.one_of(st.none(),
                st.integers(min_value=0, max_value=5000))), min_size=1, max_size=200))
def test_display_formats(spark, rows):
    df = spark.createDataFrame([(None if p is None else str(p), m) for p, m in rows],
                               "p string, m int")
    got = df.select(money_text(df.p.cast("decimal(10,2)")), duration_text("m")).collect()
    assert [tuple(r) for r in got] == [(money_py(p), duration_py(m)) for p, m in rows]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=" \t\n abcÇğİı.-@", max_size=12), min_size=1, max_size=100))
def test_strip_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strip_ws("v")).collect()]
    assert got == [v.strip() for v in values]
