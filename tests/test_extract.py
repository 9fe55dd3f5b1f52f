import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from pricelab.operators import extract as X
from pricelab.operators.html_table import price_rows, table_rows
from pricelab.schema import CATALOG_SCHEMA
from pricelab.session import read_table

# Page fragments below are made up for the test.
LAYOUTS = {
    "container after decoy": (
        '<table><tbody><tr><td>decoy</td><td>1</td></tr></tbody></table>'
        '<div id="tableContainer1"><table><tbody><tr><td>2024-01-02</td><td>$1.50</td></tr></tbody></table></div>'
    ),
    "plain dataTable": '<table class="dataTable"><tbody><tr><td>2024-01-02</td><td>1.50</td></tr></tbody></table>',
    "no tbody": '<table><tr><th>Date</th><th>Price</th></tr><tr><td>2024-01-02</td><td>1 .50</td></tr></table>',
    "modal first": (
        '<div class="overlay modal"><table><tbody><tr><td>Subscribe</td><td>$9.99</td></tr></tbody></table></div>'
        '<table><thead><tr><th>Date</th></tr></thead><tbody><tr><td>2024-01-02</td><td>&#36;1.50</td></tr></tbody></table>'
    ),
}


def test_layouts_yield_the_price_row():
    for name, html in LAYOUTS.items():
        got = [(d, p) for _, d, p in price_rows(html)]
        assert got == [("2024-01-02", 1.5)], name


def test_cells_and_skipped_rows():
    html = (
        "<table><tbody><tr><th>Date</th><th>Price</th></tr><tr><td>only</td></tr>"
        "<tr><td> 2024-01-03 </td><td><b>$1,200</b></td><td>+1%</td></tr>"
        "<tr><td></td><td>5</td></tr><tr><td>d</td><td>&nbsp;</td></tr><tr><td>d</td><td>1_000</td></tr>"
        "<tr><td>d<td>NaN<tr><td>2024-01-04<td>7</table>"
    )
    assert price_rows(html) == [(3, "2024-01-03", 1200.0), (8, "2024-01-04", 7.0)]
    assert table_rows(None) == [] and price_rows("<html><body>Just a moment</body></html>") == []


def test_allowed_urls_rules(spark):
    urls = [
        "https://m.example.com/commodities/gold/1",
        "https://m.example.com/chart/2",
        "https://m.example.com/search/?q=gold",
        "https://m.example.com/stock-comparison",
        "https://m.example.com/series/123",
        "https://m.example.com/search/a b",
        "https://m.example.com/search",
        "https://m.example.com/de/search/x",
        "/stats/x?y=1",
    ]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    kept = {r.url for r in X.allowed_urls(pages).collect()}
    assert kept == {urls[0], urls[1], urls[6], urls[7]}


def test_tagging_numbering_and_coverage(spark):
    t = dt.datetime(2026, 1, 1)
    html = '<table><tbody><tr><td>2024-01-0{}</td><td>{}</td></tr><tr><td>2024-01-09</td><td>2</td></tr></tbody></table>'
    pages = spark.createDataFrame(
        [
            (1, "https://a/silver", html.format(1, 5), t),
            (2, "https://a/gold", html.format(2, 6), t + dt.timedelta(hours=1)),
            (3, "https://a/gold", html.format(3, 7), t),
            (4, "https://a/gold?x=1", html.format(4, 8), t),
            (5, "https://a/search/copper", html.format(5, 9), t),
        ],
        "page_id long, url string, html string, fetched_at timestamp_ntz",
    )
    catalog = spark.createDataFrame(
        [(1, 0, "gold", "metals", "USD/oz", "https://a/gold"), (2, 1, "silver", "metals", None, "https://a/silver"),
         (3, 2, "copper", "metals", "USD/lb", "https://a/search/copper"), (4, 3, "tin", "metals", "USD/t", "https://a/tin")],
        CATALOG_SCHEMA,
    )
    extracted = X.extract_price_rows(pages, keep=("fetched_at",))
    tagged = X.attach_catalog(extracted, catalog)
    assert tagged.count() == 8  # the page with a query string matches nothing
    seq = [(r.page_id, r.row_no) for r in X.union_batches(tagged).orderBy("seq").collect()]
    assert seq == [(3, 1), (3, 2), (2, 1), (2, 2), (1, 1), (1, 2), (5, 1), (5, 2)]
    cov = {r.commodity: (r.n_rows, r.status) for r in X.source_coverage(catalog, X.tagged_rows(pages, catalog)).sources.collect()}
    assert cov == {"gold": (4, "ok"), "silver": (2, "ok"), "copper": (0, "failed"), "tin": (0, "failed")}


def test_extract_over_stored_pages(spark, sf01):
    pages = read_table(spark, sf01, "price_pages")
    got = sorted((r.page_id, r.row_no, r.date_text, r.price) for r in X.extract_price_rows(pages).collect())
    want = sorted((r.page_id, no, d, p) for r in pages.collect() for no, d, p in price_rows(r.html))
    assert got == want and len(got) > 0


def _render(rows, layout):
    """A page in one of the four layouts the price pages use; made up for the test."""
    def fmt(p):
        return f"${p:,.2f}"

    body = "".join(f"<tr><td>{d}</td><td>{fmt(p)}</td><td>+0.1%</td></tr>" for d, p in rows)
    if layout == "container":
        return (
            '<table class="decoy"><tbody><tr><td>1999-01-01</td><td>1</td></tr></tbody></table>'
            f'<div id="tableContainer1"><table><thead><tr><th>Date</th><th>Price</th></tr></thead><tbody>{body}</tbody></table></div>'
        )
    if layout == "plain":
        return f'<table class="dataTable"><thead><tr><th>Date</th></tr></thead><tbody>{body}</tbody></table>'
    if layout == "no_tbody":
        return f"<table><thead><tr><th>Date</th><th>Price</th></tr></thead>{body}</table>"
    return (
        '<div class="modal"><table><tbody><tr><td>Subscribe</td><td>$9.99</td></tr></tbody></table></div>'
        f"<table><tbody>{body}</tbody></table>"
    )


@settings(max_examples=40, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.dates(min_value=dt.date(1984, 1, 1), max_value=dt.date(2030, 1, 1)).map(lambda d: d.isoformat()),
            st.decimals(min_value="0.01", max_value="99999", places=2).map(float),
        ),
        min_size=1,
        max_size=30,
    ),
    st.sampled_from(["container", "plain", "no_tbody", "modal"]),
)
def test_rendered_rows_extract_back(rows, layout):
    got = [(d, p) for _, d, p in price_rows(_render(rows, layout))]
    assert got == [(d, round(p, 2)) for d, p in rows]
