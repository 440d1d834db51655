"""Tests for wrapper inference and main-text extraction. All sites and pages are synthetic."""

import html
import random
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filingworks.llm.html_tokens import Close, Text, tokenize_html
from filingworks.llm.main_text import (
    extract_main_text,
    infer_wrappers,
    extract_page_text,
)
from filingworks.llm.queries import extract_page_texts
from filingworks.llm.wrappers import (
    generalized,
    packed,
    prune_wrapper,
    unpacked,
    build_page_wrapper,
)
from tests.compare import get_final_plan, records, read_table_records
from tests.llm.texts import EDGE_CASE_TEXTS, collect_sorted_by_id, generate_prose

PAGES_SCHEMA = "page_id long, url string, html string"


def infer_wrapper(*pages):
    return unpacked(
        packed(
            reduce(
                generalized, (build_page_wrapper(tokenize_html(page)) for page in pages)
            )
        )
    )


def make_site_page(layout, seed):
    """Return a page with no semantic layout markup, along with its expected article text."""
    rng = random.Random(f"{layout} {seed}")

    def make_text(min_words, max_words):
        return generate_prose(rng.random(), rng.randint(min_words, max_words))

    blocks = [("h1", make_text(3, 8)), ("p", make_text(5, 80))]
    blocks += [
        (rng.choice(["p", "p", "p", "h2", "blockquote"]), make_text(5, 80))
        for _ in range(rng.randint(0, 9))
    ]
    comments = (
        f"<div><div>{make_text(1, 2)}</div><p>{make_text(20, 120)}</p></div>"
        for _ in range(rng.randint(0, 9))
    )
    page = layout.format(
        article="".join(f"<{tag}>{content}</{tag}>" for tag, content in blocks),
        links="<ul>"
        + "".join(
            f"<li><a href=/>{make_text(1, 9)}</a>" for _ in range(rng.randint(2, 9))
        )
        + "</ul>",
        notice=rng.choice(["", "<div><p>We use biscuits.</p></div>"]),
        teaser=f"<h4>More</h4><p>{make_text(20, 60)}</p>",
        comments="".join(comments),
        legal=generate_prose("legal", 400),
    )
    return page, "\n\n".join(content for _, content in blocks)


LAYOUTS = [
    "<div>{links}</div>{notice}<div><div>{article}<div>Tell a friend</div></div><div>{teaser}</div></div>"
    "<div><h3>Your say</h3>{comments}</div><div>{legal}</div>",
    "<table><tr><td>{links}<td>{article}<td>{teaser}<tr><td>{legal}</table>{notice}",
    "<div class=k1>{teaser}</div><div class=k2>{article}<div class=k3>{links}</div>{comments}</div><p>{legal}",
]


@pytest.mark.parametrize(
    ("pages", "expression"),
    [
        (
            ["<h1>Books</h1><p>a</p>", "<h1>Books</h1><p>b</p>"],
            "<h1>TEXT</h1><p>SLOT</p>",
        ),
        (
            ["<h1>a</h1><pre>b</pre><p>c", "<h1>d</h1><p>e"],
            "<h1>SLOT</h1>(<pre>TEXT</pre>)?<p>SLOT</p>",
        ),
        (
            ["<ul><li>a<li>b</ul>", "<ul><li>c<li>d<li>e</ul>"],
            "<ul>(<li>SLOT</li>)+</ul>",
        ),
        (["<dt>By<dd>a", "<dt>By<dd>b<dt>By<dd>c"], "(<dt>TEXT</dt><dd>SLOT</dd>)+"),
        (
            ["<ol><li>a</ol>", "<ol><li>b<li>c</ol><ol><li>d</ol>"],
            "(<ol>(<li>SLOT</li>)+</ol>)+",
        ),
        (
            ["<p>a", "<p>b<h2>c</h2><p>d", "<p>e<p>f<h2>g</h2>"],
            "((<p>SLOT</p>)?(<h2>SLOT</h2>)?)+",
        ),
    ],
)
def test_mismatches_generalize_to_slots_optionals_and_repetitions(pages, expression):
    assert str(infer_wrapper(*pages)) == expression


def _elements_strategy(content):
    tags = st.sampled_from(["div", "p", "ul", "li", "section"])
    return st.lists(
        st.builds("<{0}>{1}</{0}>".format, tags, content) | st.just("a"), max_size=4
    ).map("".join)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.recursive(st.sampled_from("ab"), _elements_strategy, max_leaves=10),
        min_size=1,
        max_size=5,
    )
)
def test_wrapper_regex_matches_training_pages_and_assigns_each_block_once(pages):
    wrapper = infer_wrapper(*pages)
    for page in pages:
        tokens = tokenize_html(page)
        stream = [
            (
                "SLOT"
                if isinstance(token, Text)
                else f"<{'/' * isinstance(token, Close)}{token.tag}>"
            )
            for token in tokens
        ]
        assert re.fullmatch(str(wrapper).replace("TEXT", "SLOT"), "".join(stream))

        def collect_blocks(node):
            return [
                *(node.blocks or ()),
                *(block for child in node.parts for block in collect_blocks(child)),
            ]

        for variant in (wrapper, prune_wrapper(wrapper, 3)):
            assert sorted(
                collect_blocks(generalized(variant, build_page_wrapper(tokens)))
            ) == list(range(stream.count("SLOT")))


@pytest.mark.parametrize("layout", LAYOUTS, ids=["boxes", "table", "meaningless names"])
def test_wrapper_extracts_articles_that_single_page_heuristics_miss(layout):
    pages = [make_site_page(layout, seed) for seed in range(60)]
    wrapper = infer_wrapper(*(page for page, _ in pages[:20]))
    assert [extract_page_text(page, wrapper) for page, _ in pages] == [
        article for _, article in pages
    ]
    assert sum(extract_page_text(page) == article for page, article in pages) < 30


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;lt; b&nbsp;&#x1F600;\n\t<b>c</b>d<br>e<br> <br>f</p>",
            "a &lt; b 😀 cd e\n\nf",
        ),
        (
            "<title>t</title><script>'</p><p>'</script><style>p{}</style><!-- <p>x --><P title='>'>1 < 2",
            "1 < 2",
        ),
        (
            "<nav>m</nav><div class='Cookie-Bar'>c</div><aside>s</aside><footer>f</footer><form><p>q</form>",
            "",
        ),
        (
            "<div>long long long long</div><article><p>a</p><div class=adSlot>x</div><p hidden>y<p>b</article>",
            "a\n\nb",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1>by me</header>a<footer>f</article>",
            "T\n\na",
        ),
        (
            "<form><div class='has-sidebar'><h1>T</h1><p>a<button>Go</button></div></form>",
            "T\n\na",
        ),
        (
            "<main><article>a</article><div id=comments><article>long long long</article></div></main>",
            "a",
        ),
        (
            "<article><table><tr><td>a<td>b</table><ul><li>c<li>c</ul><p><a href=/>d</a>",
            "a\n\nb\n\nc\n\nc\n\nd",
        ),
        ("</div></p>plain <i>text", "plain text"),
        ("<p>a<script>never closed <p>b", "a"),
        (
            "<p>a</p><script src=/x/>'</script-x>' + y</script><script src='x'/><p>b",
            "a\n\nb",
        ),
        ("<p>a</p><svg><svg/><svg></svg><text>label</text></svg><p>b", "a\n\nb"),
        (
            "<p>a<span hidden>x</span> <i style='display:none'>x<i>y</i>z</i>b <img hidden>c <a class=ad>x</a>",
            "a b c",
        ),
        (
            "<p>a</p><ad-box class=advert><p>Buy</p></ad-box><pre><span class=comment># b</span></pre>",
            "a\n\n# b",
        ),
        ("<p>a <span hidden>never <span>closed</span>", "a never closed"),
        (
            "<div class='page with-sidebar'><article class='tag-social category-ads'><h2>T</h2><p>a",
            "T\n\na",
        ),
        (
            "<article><h2 id=side-effects>T</h2><section id=related-work>a</section><section id=related-posts>x",
            "T\n\na",
        ),
    ],
)
def test_extracts_text_without_wrapper(page, text):
    assert extract_page_text(page) == text


def make_blog_page(layout, seed):
    """Return a blog page and its expected article text. ``aside`` varies per page and is not part of the article."""
    rng = random.Random(seed)

    def make_text(min_words, max_words):
        return generate_prose(rng.random(), rng.randint(min_words, max_words))

    def repeat_template(template, min_count, max_count):
        return "".join(
            template.format(make_text(1, 3), make_text(10, 25))
            for _ in range(rng.randint(min_count, max_count))
        )

    title = make_text(3, 8)
    paragraphs = [make_text(30, 80) for _ in range(rng.randint(2, 7))]
    page = layout.format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        lines="<br><br>".join(paragraphs),
        aside=make_text(4, 12),
        comments=repeat_template("<div><div>{}</div><p>{}</p></div>", 0, 5),
        replies=repeat_template("<article><p>{} {}</p></article>", 0, 5),
        teasers=repeat_template(
            "<article><h3><a href=/>{}</a></h3><p>{}</p></article>", 2, 4
        ),
    )
    return page, "\n\n".join([title, *paragraphs])


SINGLE_PAGE_LAYOUTS = {
    "unclosed menu": "<nav><ul><li><a href=/>Home</a></ul><main><h1>{title}</h1>{body}</main><footer>c</footer>",
    "unclosed header": "<header><a href=/>Site</a><div><h1>{title}</h1>{body}</div><footer>c</footer>",
    "unclosed sidebar": "<div><aside>{aside}<article><h2>{title}</h2>{body}</article></div><aside>{teasers}</aside>",
    "glued names": "<article><h1>{title}</h1>{body}<div class=sharebar>{aside}</div><div id=relatedposts>{aside}</div>",
    "teasers after": "<main><article><h1>{title}</h1>{body}</article>{teasers}</main>",
    "teasers before": "<main><section>{teasers}</section><div><h1>{title}</h1>{body}</div></main>",
    "linked title": "<article><header><h4>{aside}</h4><h2><a href=/>{title}</a></h2>{aside}</header>{body}</article>",
    "lines of links": "<div><a href=/>{aside}</a><h1>{title}</h1>{body}<p><a href=/>{aside}</a> | <a href=/>Next</a>",
    "labels": "<article><h1>{title}</h1>{body}<p aria-label=Advertisement>{aside}<p itemprop=comment>{aside}",
    "loose form": "<article><h1>{title}</h1>{body}<fieldset><label>{aside}<input></label></fieldset></article>",
    "nested replies": "<article><h1>{title}</h1>{body}<section>{replies}</section></article>",
    "nested body": "<article><h1>{title}</h1><article>{body}</article></article>",
    "state in a name": "<article class='post comments-open'><h2>{title}</h2>{body}</article><div>{aside}</div>",
    "misleading name": "<div class=content-sidebar-wrap><div><h2>{title}</h2>{body}</div><div class=sidebar>{aside}",
    "widgets": "<div class=widget><div class=post><h3>{title}</h3><div>{lines}</div></div></div><p class=widget>{aside}",
    "one big form": "<form><div><a href=/>Home</a></div><div class=sidebar-layout><h2>{title}</h2>{body}</div></form>",
}
MULTI_PAGE_LAYOUTS = {
    "counted comments": "<div><h1>{title}</h1>{body}<h3>{aside}</h3><div class=commentlist>{comments}</div></div>",
    "unnamed comments": "<div><h1>{title}</h1>{body}<h3>{aside}</h3>{comments}</div>",
    "flat page": "<a href=/>Home</a> | <a href=/>{aside}</a><h1>{title}</h1>{body}<hr>Made by hand",
}


@pytest.mark.parametrize("name", SINGLE_PAGE_LAYOUTS | MULTI_PAGE_LAYOUTS)
def test_extracts_exact_article_from_common_layouts(name):
    pages = [
        make_blog_page((SINGLE_PAGE_LAYOUTS | MULTI_PAGE_LAYOUTS)[name], seed)
        for seed in range(40)
    ]
    inferred_wrapper = infer_wrapper(*(page for page, _ in pages[:20]))
    for wrapper in (
        (inferred_wrapper, None) if name in SINGLE_PAGE_LAYOUTS else (inferred_wrapper,)
    ):
        assert [extract_page_text(page, wrapper) for page, _ in pages] == [
            article for _, article in pages
        ]


@pytest.mark.parametrize(
    ("article", "text"),
    [
        ("<p>a</p>", "a"),
        ("<h1>T</h1><div>a</div>", "T\n\na"),
        ("<article>a</article>", "a"),
    ],
)
def test_prefers_short_article_over_long_comments(article, text):
    assert (
        extract_page_text(
            f"{article}<div id=comments><h3>Nine replies</h3><p>{generate_prose(0, 500)}</div>"
        )
        == text
    )


def test_keeps_near_duplicate_article_body_but_drops_long_boilerplate():
    body = generate_prose("story", 200)
    near_duplicates = [
        f"<article><h1>Story</h1><p>{body}<p>Read {n} times</article>" for n in range(5)
    ]
    assert (
        extract_page_text(near_duplicates[0], infer_wrapper(*near_duplicates))
        == f"Story\n\n{body}\n\nRead 0 times"
    )
    short_articles = [
        f"<article><h1>Brief {n}</h1><p>News of day {n}<p>{body}</article>"
        for n in range(5)
    ]
    assert (
        extract_page_text(short_articles[0], infer_wrapper(*short_articles))
        == "Brief 0\n\nNews of day 0"
    )


def test_keeps_shared_headings_only_inside_main_text():
    layout = "<article><h4>Recipes</h4><h1>Dish {0}</h1><h2>Method</h2><p>Stir {0}<h3>More</h3><ul><li><a href=/>{0}"
    pages = [layout.format(i) for i in range(5)]
    assert (
        extract_page_text(pages[0], infer_wrapper(*pages))
        == "Dish 0\n\nMethod\n\nStir 0"
    )


def test_preserves_text_in_deeply_nested_long_and_malformed_markup():
    assert extract_page_text("<article>" + "<div>x" * 5000).count("x") == 5000
    assert extract_page_text("<p>x<h2>y</h2>" * 20_000).count("\n\n") == 39_999
    assert (
        extract_page_text(
            "<p>x&#" + "9" * 5000 + ";" + "<button>" * 50_000 + "<a b='" * 50_000
        )
        == "x\ufffd"
    )
    assert extract_page_text("<b hidden>x" * 50_000 + "</b>") == "x" * 50_000


@pytest.fixture(scope="module")
def sites():
    pages = [
        (host, *make_site_page(layout, seed))
        for host, layout in enumerate(LAYOUTS)
        for seed in range(40)
    ]
    return [
        (page_id, f"http://Host{host}.example:80/{page_id}", *page)
        for page_id, (host, *page) in enumerate(pages)
    ]


def test_wrappers_are_independent_of_partitioning_and_apply_to_unseen_pages(
    spark, sites
):
    pages = spark.createDataFrame(sites, f"{PAGES_SCHEMA}, article string")
    wrappers = infer_wrappers(pages.where("page_id % 2 = 0").coalesce(1))
    assert sorted(wrappers.collect()) == sorted(
        infer_wrappers(pages.where("page_id % 2 = 0").repartition(7)).collect()
    )
    extracted = extract_main_text(pages, wrappers)
    assert "hashpartitioning" not in get_final_plan(extracted)
    assert [row["text"] for row in collect_sorted_by_id(extracted, "page_id")] == [
        site[-1] for site in sites
    ]


def test_wrappers_above_broadcast_threshold_use_shuffle_join(
    spark, sites, cluster_plans, monkeypatch
):
    monkeypatch.setattr("filingworks.llm.main_text.BROADCAST_BYTES", 0)
    extracted = extract_main_text(
        spark.createDataFrame(sites, f"{PAGES_SCHEMA}, article string")
    )
    assert "Broadcast" not in get_final_plan(extracted)
    assert [row.text == row.article for row in extracted.collect()] == [True] * len(
        sites
    )


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    rows = [
        (page_id, url, page)
        for page_id, page in enumerate(EDGE_CASE_TEXTS)
        for url in (None, "no host", "http://a/")
    ]
    rows += [(None, "http://copies/", "<h1>Same</h1><p>on every page")] * 5
    pages = spark.createDataFrame(rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS text", "2 AS host", "3 AS wrapper", "4 AS row"
    )
    actual = collect_sorted_by_id(extract_main_text(pages), "page_id")
    expected = [" ".join((page or "").split()) for _, _, page in rows[:-5]] + [
        "Same\n\non every page"
    ] * 5
    assert [(row["text"], row["n_chars"]) for row in actual] == [
        (text, len(text)) for text in expected
    ]
    assert {(row["host"], row["wrapper"], row["row"]) for row in actual} == {(2, 3, 4)}


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []


def test_sample_page_text_matches_article_element(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", " ", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = {
        page["page_id"]: extract_article(page["html"])
        for page in read_table_records(sample_dir, "pages")
    }
    assert {
        row["page_id"]: row["text"]
        for row in records(extract_page_texts(spark, sample_dir))
    } == expected
