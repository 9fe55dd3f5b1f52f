import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricelab.operators.clean import (
    CLEAN_PRICES_SQL,
    clean_prices,
    cleaning_report,
    dedupe_first,
    drop_invalid_dates,
    drop_nonpositive_prices,
    normalize_columns,
    select_clean_columns,
    valid_rows,
)
from pricelab.schema import RAW_SCHEMA
from pricelab.session import read_table
from tests.conftest import duck
from tests.helpers import rows_of, same_multiset


def raw_frame(spark, rows):
    """Raw records: (seq, date, commodity, price) with gold defaults; made up for the test."""
    full = [(s, 1, d, c, p, "USD/oz", cat, "test", None) for s, d, c, p, cat in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def g(seq, date, price, commodity="gold", category="metals"):
    return (seq, date, commodity, price, category)


def test_nonpositive_prices_dropped(spark):
    raw = raw_frame(spark, [g(1, "2024-01-01", "100"), g(2, "2024-01-02", "-50"), g(3, "2024-01-03", "0"), g(4, "2024-01-04", "200")])
    out = clean_prices(raw).collect()
    assert len(out) == 2 and all(r.price > 0 for r in out)


def test_bad_date_dropped_and_parts_added(spark):
    raw = raw_frame(spark, [g(1, "2024-01-15", "100"), g(2, "2024-02-20", "150"), g(3, "invalid_date", "200"), g(4, "2024-03-10", "250")])
    out = clean_prices(raw).orderBy("seq").collect()
    assert [r.date for r in out] == [dt.date(2024, 1, 15), dt.date(2024, 2, 20), dt.date(2024, 3, 10)]
    assert [(r.year, r.month) for r in out] == [(2024, 1), (2024, 2), (2024, 3)]


def test_duplicates_first_valid_row_wins(spark):
    raw = raw_frame(
        spark,
        [g(1, "2024-01-01", "100"), g(2, "2024-01-01", "100"), g(3, "2024-01-02", "150"), g(4, "2024-01-02", "150", "silver")],
    )
    assert clean_prices(raw).count() == 3
    # The first *valid* row wins: -1 is dropped before deduplication.
    raw2 = raw_frame(spark, [g(1, "2024-01-01", "-1"), g(2, "2024-01-01", "10"), g(3, "2024-01-01", "20")])
    assert [r.price for r in clean_prices(raw2).collect()] == [10.0]


def test_dedupe_before_normalising_names(spark):
    raw = raw_frame(spark, [g(1, "2024-01-01", "1", "Gold"), g(2, "2024-01-01", "2", "gold"), g(3, "2024-01-01", "3", " Crude Oil")])
    out = sorted((r.commodity, r.price) for r in clean_prices(raw).collect())
    assert out == [("_crude_oil", 3.0), ("gold", 1.0), ("gold", 2.0)]


def test_repeated_lines_count_once_and_report_law(spark):
    rows = [g(1, "2024-01-01", "1"), g(1, "2024-01-01", "1"), g(2, "x", "1"), g(3, "2024-01-02", "n/a"), g(4, "2024-01-03", "0"), g(5, "2024-01-01", "7")]
    raw = raw_frame(spark, rows)
    assert clean_prices(raw).count() == 1
    r = cleaning_report(raw).first()
    assert (r.rows_in, r.bad_date, r.bad_price, r.nonpositive, r.duplicate, r.rows_out) == (6, 1, 1, 1, 2, 1)


def test_empty_input_gives_empty_typed_result(spark):
    out = clean_prices(spark.createDataFrame([], RAW_SCHEMA))
    assert out.count() == 0 and dict(out.dtypes)["date"] == "date"


def test_missing_required_columns_rejected(spark):
    with pytest.raises(ValueError):
        clean_prices(spark.createDataFrame([(1, "x")], "seq long, date string"))


def test_native_names_and_optional_columns(spark):
    df = spark.createDataFrame([(" 2024-01-01", "1")], "date string, prix string")
    df = spark.createDataFrame([("2024-01-01", "1.5", "Gold", "METALS ")], "` Date` string, PRIX string, matiere string, categorie string")
    out = clean_prices(df)
    assert out.columns == ["date", "year", "month", "commodity", "category", "price"]
    assert out.first().category == "metals"


def test_select_clean_columns_keeps_present_in_order(spark):
    df = spark.createDataFrame([(1, 2.0, "x", "y")], "id long, price double, commodity string, extra string")
    assert select_clean_columns(df).columns == ["commodity", "price"]
    assert normalize_columns(spark.createDataFrame([(1,)], "` Annee ` int")).columns == ["year"]


def test_filters_keep_repeats(spark):
    raw = raw_frame(spark, [g(1, "2024-1-5", "1"), g(1, "2024-1-5", "1"), g(2, "2024-02-30", "1")])
    assert drop_invalid_dates(raw).count() == 2
    assert drop_nonpositive_prices(raw).count() == 3


def _compare_with_sql(spark, tables_dir):
    expected = duck(tables_dir).execute(CLEAN_PRICES_SQL).df()
    got = clean_prices(read_table(spark, tables_dir, "raw_prices")).toPandas()
    cols = list(expected.columns)
    assert same_multiset(rows_of(got, cols), rows_of(expected, cols))


def test_clean_matches_sql_sf001(spark, sf01):
    _compare_with_sql(spark, sf01)


def test_clean_matches_sql_odd(spark, odd):
    _compare_with_sql(spark, odd)


def test_report_law_on_tables(spark, odd):
    raw = read_table(spark, odd, "raw_prices")
    r = cleaning_report(raw).first()
    assert r.rows_in == r.bad_date + r.bad_price + r.nonpositive + r.duplicate + r.rows_out
    assert r.rows_out == clean_prices(raw).count()


price_text = st.sampled_from(["1", "2.5", "$1,000", "0", "-3", "n/a", "NaN", "7e1", ""])
date_text = st.sampled_from(["2024-1-1", "2024-01-02", "2024-02-30", "bad", None])
name = st.sampled_from(["gold", "Gold", " gold", "silver", None])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(date_text, name, price_text), min_size=1, max_size=25), st.integers(1, 5))
def test_partitioning_does_not_change_result(spark, rows, parts):
    data = [(i, 1, d, c, p, "u", "metals", "s", None) for i, (d, c, p) in enumerate(rows)]
    raw = spark.createDataFrame(data, RAW_SCHEMA)
    a = sorted(map(tuple, clean_prices(raw).collect()), key=str)
    b = sorted(map(tuple, clean_prices(raw.repartition(parts)).collect()), key=str)
    assert a == b
    r = cleaning_report(raw).first()
    assert r.rows_in == len(rows) and r.rows_out == len(a)
    # Brute force: first valid row per (date, commodity) in seq order.
    valid = valid_rows(raw, ("yyyy-M-d",)).orderBy("seq").collect()
    seen, kept = set(), []
    for v in valid:
        if (v.date, v.commodity) not in seen:
            seen.add((v.date, v.commodity))
            kept.append(v.seq)
    assert sorted(x.seq for x in dedupe_first(valid_rows(raw, ("yyyy-M-d",))).collect()) == sorted(kept)


def test_clean_with_report_matches_separate_passes(spark, odd):
    from pricelab.operators.clean import clean_with_report

    raw = read_table(spark, odd, "raw_prices")
    rows, report = clean_with_report(raw)
    want = clean_prices(raw)
    assert same_multiset(rows_of(rows.toPandas(), want.columns), rows_of(want.toPandas(), want.columns))
    assert report.first().asDict() == cleaning_report(raw).first().asDict()
