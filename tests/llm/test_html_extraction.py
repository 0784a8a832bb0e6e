import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm import plans
from claimloom.llm.html_extraction import extract_main_text
from claimloom.llm.wrappers import extract_articles
from tests.compare import assert_same_rows
from tests.llm.corpora import prose, with_conflicting_columns

# All pages in this file are synthetic; any malformed markup is intentional.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{links}</nav><main><article><header><h1>{title}</h1></header>
        {body}<aside>{advert}</aside><form>Write to us<input></form><footer>{advert}</footer></article>
        <section id="comments">{comments}</section></main><footer>All rights reserved</footer>""",
    "named": """<div class="page has-sidebar"><div class="cookie-notice">We use cookies</div><div id="menu">{links}
        </div><div class="post"><h1>{title}</h1><div class="entry">{body}<div class="adBox">{advert}</div></div></div>
        <div class="comment-list">{comments}</div><div class="sidebar"><p>{advert}</p></div></div>""",
    "nameless": """<div><div>Welcome to our site</div><div>{links}</div></div>{banner}<div><div><h2>{title}</h2>{body}
        <p>Share this story</p><div>{links}</div></div><div><h3>Readers say</h3>{comments}</div></div>
        <div><p>{legal}</p></div>""",
    "meaningless names": """<div class="q1">{links}</div>{banner}<div class="q2"><h1>{title}</h1>{body}
        <div class="q3">Sign up today</div></div><div class="q4">{comments}</div><div class="q5">{advert}</div>""",
    "long thread": """<div class="a">{links}</div><div class="b"><h1>{title}</h1><div class="c">{first}</div>
        <div class="d">{rest}</div></div><div class="e"><p>{thread}</p></div>""",
    "wrapped paragraphs": """<div class="a">{links}</div><div class="b"><h1>{title}</h1>{wrapped}
        <div><h3>Readers say</h3>{comments}</div></div><div class="e">{advert}</div>""",
    "sections": """<form><div class="sidebar-left"><section><header><h2>{title}</h2></header>{body}</section>
        <section><h3>Readers say</h3>{comments}</section></div></form><div>Made with care</div>""",
    "tables": """<table><tr><td colspan=2>Welcome to our site<tr><td>{links}<td><h1>{title}</h1>{body}
        <tr><td>{legal}</table>""",
}


def make_synthetic_page(layout, seed):
    """Return a page's HTML and its expected article text."""
    title = prose(seed, 5)
    paragraphs = [prose(100 * seed + i, 30) for i in range(1, 2 + seed % 4)]
    links = "".join(
        f"<li><a href='/'>{prose(seed + i, 2)}</a>" for i in range(2 + seed % 3)
    )
    page = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        first=paragraphs[0],
        rest="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs[1:]),
        wrapped="".join(
            f"<div class=row><div><p>{paragraph}</p></div></div>"
            for paragraph in paragraphs
        ),
        thread=prose(seed + 6000, 150),
        links=f"<ul>{links}</ul>",
        advert=prose(seed + 7000, 8),
        banner="<div>Our offices are closed today</div>" * (seed % 2),
        comments="".join(
            f"<div><div>reader{seed}{n}</div><p>{prose(seed * 50 + n + 9000, 25)}</p></div>"
            for n in range(seed % 5)
        ),
        legal=prose(5000, 300),
    )
    return (
        f"<html><head><title>{title} | Site</title></head><body>{page}</body></html>",
        "\n".join([title, *paragraphs]),
    )


def make_pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


@pytest.mark.parametrize("count", [6, 30])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_from_pages_sharing_a_template(layout, count):
    sources, articles = zip(
        *(make_synthetic_page(layout, seed) for seed in range(1, count + 1))
    )
    assert extract_articles(sources) == list(articles)


@pytest.mark.parametrize("layout", ["semantic", "named"])
def test_extracts_single_page_using_markup_hints(layout):
    source, article = make_synthetic_page(layout, 4)
    assert extract_articles([source]) == [article]


def test_duplicate_articles_and_shared_paragraphs_are_not_boilerplate():
    duplicate_pages = [
        f"<div class=ad>{prose(seed, 90)}</div><article><p>the one story</article>"
        for seed in range(9)
    ]
    assert set(extract_articles(duplicate_pages)) == {"the one story"}
    bodies = [["A common line."] * (seed % 2) + [prose(seed, 20)] for seed in range(20)]
    assert extract_articles([f"<article><p>{'<p>'.join(body)}" for body in bodies]) == [
        *map("\n".join, bodies)
    ]


@pytest.mark.parametrize(
    ("source", "article"),
    [
        (
            "<p> a &amp;amp;\n\t<b>b</b>c &#233;&lt;i&gt; <p>d<br>e",
            "a &amp; bc é<i>\nd\ne",
        ),
        (
            "<script>s = '</p>x'</script><style>p{}</style><!-- <p>no --><p>yes<span hidden>no</span>",
            "yes",
        ),
        (
            "<article><p>see <a href=x>this</a><ul><li>one<li>two</ul><blockquote>end",
            "see this\none\ntwo\nend",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<![if x]><![odd]></div></p>plain", "plain"),
        (
            "<nav><a href=x>Home</a></nav><div class=ad>Buy now</div><article></article><footer>Legal</footer>",
            "",
        ),
    ],
    ids=range(6),
)
def test_handles_block_elements_entities_and_malformed_html(source, article):
    assert extract_articles([source]) == [article]


def test_preserves_table_cells_repeated_across_articles():
    bodies = [[prose(seed, 40), ("yes", "no")[seed % 2]] for seed in range(10)]
    sources = [
        f"<article><p>{text}<table><tr><td>{cell}</table></article>"
        for text, cell in bodies
    ]
    assert extract_articles(sources) == [*map("\n".join, bodies)]


def test_does_not_truncate_long_lists():
    items = [[f"item {page} {number}" for number in range(5000)] for page in range(2)]
    assert extract_articles([f"<ul><li>{'<li>'.join(page)}" for page in items]) == [
        *map("\n".join, items)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [*re.findall(r"<[^>]*>", "".join(LAYOUTS.values())), *"<>&!x[ "]
            )
        )
    )
)
def test_wrapper_induction_handles_arbitrary_markup(page_fragments):
    assert len(extract_articles([*map("".join, page_fragments)])) == len(page_fragments)


def test_splits_hosts_into_batches_and_preserves_edge_case_rows(spark, any_size):
    cases = [
        (seed, f"https://a.example/{seed}", *make_synthetic_page("nameless", seed))
        for seed in range(1, 120)
    ]
    cases += [
        (seed, f"http://B.example:80/{seed}", *make_synthetic_page("tables", seed))
        for seed in range(1, 9)
    ]
    cases += [
        cases[0],
        (None, None, "<p>no address 😀", "no address 😀"),
        (1, "::", None, ""),
        (2, "", "", ""),
    ]
    pages_df = with_conflicting_columns(
        make_pages(spark, [row[:3] for row in cases]), "host", "cohort", "TEXT"
    )
    result_df = extract_main_text(pages_df, cohort=30).select(
        "page_id", "url", "host", "text", "n_chars"
    )
    assert_same_rows(
        result_df,
        [(page_id, url, "mine", text, len(text)) for page_id, url, _, text in cases],
    )


def test_handles_empty_input(spark):
    assert extract_main_text(make_pages(spark, [])).collect() == []


def test_plan_extracts_text_blocks_from_each_article_element(spark, data_root):
    data_dir, expected = str(data_root / "sf0.1"), []
    for page_id, url, source in plans.read(spark, data_dir, "pages").collect():
        blocks = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", source, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(plans.html_extraction(spark, data_dir), expected)
