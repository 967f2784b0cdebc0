"""Properties checked on generated inputs against plain-Python statements of the
same semantics, and invariants of the reports."""

import datetime as dt
import decimal

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions import parse_lenient, truncated_int
from strata.operators import quality, reports

# Each example runs a Spark job, so examples are few and failures are not shrunk.
PROFILE = settings(max_examples=15, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate])

number_text = st.one_of(
    st.from_regex(r"\A\s?[+-]?[0-9]{0,12}(\.[0-9]{0,3})?\s?\Z", fullmatch=True),
    st.text(alphabet="0123456789.+-e ", max_size=8),
)


def _truncate(text):
    s = text.strip(" \t\n\r\f\v")
    body = s[1:] if s[:1] in "+-" else s
    whole, _, frac = body.partition(".")
    if not (whole + frac) or not (whole + frac).isdigit() or body.count(".") > 1 or not body:
        return None
    if not all(c.isdigit() for c in whole) or not all(c.isdigit() for c in frac):
        return None
    value = int(decimal.Decimal(s if whole else s.replace(".", "0.", 1)))
    return value if -(2**31) <= value < 2**31 else None


@PROFILE
@given(st.lists(number_text, min_size=1, max_size=40))
def test_truncation_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(truncated_int(F.col("v"))).collect()]
    assert got == [_truncate(v) for v in values]


fields = st.tuples(
    st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61),
    st.integers(0, 61), st.one_of(st.none(), st.from_regex(r"\A[0-9]{1,6}\Z", fullmatch=True)),
    st.booleans(), st.sampled_from([" ", "T"]), st.booleans(),
)


def _render(f):
    year, month, day, hour, minute, second, fraction, pad, sep, bare = f
    w = 2 if pad else 1
    date = f"{year:04d}-{month:0{w}d}-{day:0{w}d}"
    if bare:
        return date
    text = f"{date}{sep}{hour:0{w}d}:{minute:0{w}d}:{second:0{w}d}"
    return text + (f".{fraction}" if fraction else "")


def _lenient(f):
    year, month, day, hour, minute, second, fraction, pad, sep, bare = f
    if bare:
        hour = minute = second = 0
        fraction = None
    try:
        micros = int(fraction.ljust(6, "0")) if fraction else 0
        return dt.datetime(year, month, day, hour, minute, second, micros)
    except ValueError:
        return None


@PROFILE
@given(st.lists(fields, min_size=1, max_size=40))
def test_lenient_parse_matches_python(spark, generated):
    texts = [_render(f) for f in generated]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(F.unix_micros(parse_lenient(F.col("v")))).collect()]
    epoch = dt.datetime(1970, 1, 1)
    want = [None if (v := _lenient(f)) is None or v.year == 0
            else (v - epoch) // dt.timedelta(microseconds=1) for f in generated]
    assert [g for g, f in zip(got, generated) if f[0] != 0] == [w for w, f in zip(want, generated) if f[0] != 0]


def test_split_covers_the_input_and_results_ignore_partitioning(spark, odd_tables):
    raw = spark.read.parquet(f"{odd_tables}/taxi_trips.parquet")
    tagged = quality.tag_novice(raw)
    clean, quarantine = quality.quarantine_split(tagged)
    assert clean.count() + quarantine.count() == raw.count()
    one = reports.daily_summary(tagged, valid="is_valid").collect()
    other = reports.daily_summary(quality.tag_novice(raw.repartition(7, "source_file")), valid="is_valid").collect()
    assert one == other
    basic = quality.tag_basic(raw)
    counts = {r[0]: r[1] for r in reports.verdict_counts(basic).collect()}
    assert sum(counts.values()) == raw.count()


def test_results_do_not_depend_on_ansi_mode(spark, odd_tables):
    from strata.plans import basic, novice

    previous = spark.conf.get("spark.sql.ansi.enabled")
    results = []
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            results.append((
                counter_of(basic.tagged_trips(spark, odd_tables)),
                counter_of(novice.tagged_trips(spark, odd_tables)),
            ))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert results[0] == results[1]


def counter_of(df):
    from collections import Counter

    from oracle import rows_of

    return Counter(rows_of(df))


def _cents(text):
    s = text.strip(" \t\n\r\f\v")
    body = s[1:] if s[:1] in "+-" else s
    whole, point, frac = body.partition(".")
    if not body or (not whole and not frac) or len(frac) > 2 or body.count(".") > 1:
        return None
    if not (whole + frac).isdigit() or not all("0" <= ch <= "9" for ch in whole + frac):
        return None
    value = decimal.Decimal(f"{s[0] if s[:1] in '+-' else ''}{whole or '0'}.{frac or '0'}")
    return value if abs(value) < decimal.Decimal(10) ** 16 else None


@PROFILE
@given(st.lists(number_text, min_size=1, max_size=40))
def test_exact_cents_match_python(spark, values):
    from strata.functions import exact_cents

    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(exact_cents(F.col("v"))).collect()]
    assert got == [_cents(v) for v in values]
