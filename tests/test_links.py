"""Tests for extracting archive links from listing pages."""

import random
from collections import defaultdict
from datetime import UTC, datetime

import pytest

from filingworks.functions.links import extract_first_link
from filingworks.plans.listings import archive_links
from filingworks.streaming.ingest import stream_listing_watch
from tests.brute_force import find_archive_announcements, extract_first_cell_link
from tests.builders import write_tables
from tests.compare import assert_same_rows, records, read_table_records

LINK_CASES = {
    '<a href="/n">n</a><td class="x"> <a href="/new.zip">a</a></td><td><a href="/old.zip">': "/new.zip",
    '<td><span><a href="/no">x</a></span></td>': None,
    '<td><br/><a href="/no">': None,
    '<td>x</td></tr></table><a href="/after">y</a>': "/after",
    "<TD><A class=k HREF='/up.zip'>": "/up.zip",
    '<td><a name="x">x</a></td><td><a href = /second.zip>': "/second.zip",
    '<!-- <td><a href="/c"> --><td><!-- <b> --><a href="/real.zip">': "/real.zip",
    "<script>'<td><a href=/s>'</script><style><td><a href=/t></style>": None,
    "<td><script></script><a href=/no>": None,
    '<td title="a>b"><a title="<td><a href=/q>" data-href="/d" href="/one" href="/two">': "/two",
    '<td><a data-href="/d"><td><a href><td><a href="">': "",
    '<td><a href="/f?a=1&amp;b=2&copy=3&#47;&#x2F;&eacute;&amp;amp;">': "/f?a=1&b=2&copy=3//é&amp;",
    '<tdx><a href="/no"><td><abbr href="/no">': None,
    '<td>1 < 2<a href="/cut': None,
    "": None,
    None: None,
}

HTML_FRAGMENTS = [
    *["<td>", "<TD class=x>", "<td\ntitle='>'>", "<td/>"] * 3,
    *[
        '<a href="/{n}">',
        "<A HREF={n}>",
        "<a id=k href='{n}' href=\"&lt;{n}\"/>",
        "<a href\n=\n'a>{n}'>",
    ]
    * 2,
    *[
        "<a name={n}>",
        "<a data-href={n}>",
        "<span>",
        "<br/>",
        '<img alt="<td>">',
        "</td>",
        "</a >",
        "text",
        " < ",
        "&amp;",
    ],
    *[
        "<!-- <td><a href=c{n}> -->",
        "<script>x = '<td><a href=s{n}>'</script>",
        "<STYLE>td>a{{}}</style>",
        "<!DOCTYPE html>",
    ],
]


def extract_links(spark, pages, **options):
    df = spark.createDataFrame([(page,) for page in pages], "html string")
    return dict(df.select("html", extract_first_link("html", **options)).collect())


def test_extracts_expected_links_from_known_pages(spark):
    assert extract_links(spark, LINK_CASES) == LINK_CASES


def test_extracts_link_after_custom_tag(spark):
    page = "<td><a href=/cell><li><a href=/item>"
    assert extract_links(spark, [page], after_tag="li") == {page: "/item"}


def test_extraction_matches_html_parser_on_random_pages(spark):
    rng = random.Random(0)
    pages = [
        "".join(rng.choice(HTML_FRAGMENTS).format(n=n) for n in range(12))
        for _ in range(2000)
    ]
    assert extract_links(spark, pages) == {
        page: extract_first_cell_link(page) for page in pages
    }


def test_extracts_link_at_end_of_long_page(spark):
    page = (
        "<tr><td class='x'>cell</td><!-- note --></tr>" * 50_000
        + "<td><a "
        + "a=b " * 50_000
        + "href=/last>"
    )
    assert list(extract_links(spark, [page]).values()) == ["/last"]


def test_extracts_archive_links_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_table_records(sample_dir, "listing_pages"):
        href = extract_first_cell_link(page["html"])
        url = None if href is None else f"https://filings.example/{href}"
        expected.append(
            {
                "page_id": page["page_id"],
                "href": href,
                "archive_url": url,
                "file_name": url and url.split("/")[-1],
            }
        )
    assert_same_rows(records(archive_links(spark, sample_dir)), expected)


@pytest.fixture(params=["sample", "built"])
def pages_dir(request, sample_dir, tmp_path):
    """Provide sample pages, or synthetic ones with out-of-order and tied timestamps, missing HTML and non-archive links."""
    if request.param == "sample":
        return sample_dir
    choice = random.Random(0).choice
    bodies = [
        None,
        "",
        "<td><a href=a.pdf>",
        "<td><a href=/a_form345.zip>",
        "<td><a href='b&amp;_form345.zip'>",
    ]
    timestamps = [datetime(2025, 1, day, tzinfo=UTC) for day in range(1, 9)]
    pages = [
        {
            "page_id": n,
            "url": choice("uU"),
            "html": choice(bodies),
            "fetched_at": choice(timestamps),
        }
        for n in range(90)
    ]
    return write_tables(tmp_path, pages=pages)


def test_listing_watch(spark, pages_dir):
    fetches_by_link = defaultdict(list)
    for page in find_archive_announcements(
        read_table_records(pages_dir, "listing_pages")
    ):
        fetches_by_link[page["url"], page["file_name"]].append(
            (page["fetched_at"], page["page_id"])
        )
    expected = [
        {
            "url": url,
            "file_name": name,
            "first_seen": min(fetches)[0],
            "last_seen": max(fetches)[0],
        }
        | {"n_pages": len(fetches), "first_page_id": min(fetches)[1]}
        for (url, name), fetches in fetches_by_link.items()
    ]
    assert_same_rows(records(stream_listing_watch(spark, pages_dir)), expected)
