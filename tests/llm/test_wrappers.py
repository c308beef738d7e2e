import html
import re

import pytest

from tests.builders import create_df
from tests.compare import row_multiset
from tests.llm.corpus import (
    physical_plan,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)
from tracklake.llm import queries
from tracklake.llm.dom import parse
from tracklake.llm.wrappers import Slot, extract_text, extract_main_texts, match_trees

PAGES_SCHEMA = "page_id long, url string, html string"
LEGAL_NOTICE = generate_prose("legal", 300)

# Synthetic page layouts.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{links}</nav></header><main><article><header>
        <h1>{title}</h1></header>{body}<footer>{other}</footer></article>
        <section id="comments"><article><p>{comment}</p></article></section></main>
        <aside><p>{other}</p></aside>""",
    "named": """<div class="page has-sidebar"><div class="topMenu">{links}</div><div class="post">
        <h1>{title}</h1><div class="post-body">{body}<div class="ad-slot">{other}</div></div>
        <div class="comment-list"><p>{comment}</p></div></div></div><form>{other}</form>""",
    "nameless": """<div><h1>Site</h1>{links}</div><div><p>{legal}</p></div><div><h1>{title}</h1>
        {body}<div>Tell your friends.</div><ul>{links}</ul></div><div>{other}</div>""",
    "obscure": """<div class="x"><div class="q">{legal}</div><h1>{title}</h1><div class="k">{body}
        <p>Thanks for reading.</p></div><div class="z"><div class="w"><p>{other}</p></div>
        <div class="w"><p>{other}!</p></div></div></div>""",
    "table": """<table><tr><td>{links}<td><h1>{title}</h1>{body}<td><p>{legal}<tr><td>{other}""",
    "topic classes": """<nav>{links}</nav><article class="post category-social tag-{word}">
        <h2>{title}</h2>{body}<div>Tell your friends.</div></article>""",
    "headline in the site header": """<header>{links}<h1>{title}</h1></header><div>{body}</div>""",
}
# Synthetic layouts whose article can be identified from a single page.
LAYOUTS_WITH_HINTS = {
    "state class": """<div class="layout has-sidebar"><div class="post"><h2>{title}</h2>{body}</div>
        <div class="sidebar">{other}</div></div>""",
    "misnamed wrapper": """<div class="content-sidebar-wrap"><div><h1>{title}</h1>{body}</div></div>
        <div class="comments"><p>{comment}</p></div>""",
    "page in a form": """<form><div>{links}</div><div><h2>{title}</h2>{body}</div></form>""",
    "custom elements": """<cookie-banner>{other}</cookie-banner><div><h1>{title}</h1>{body}
        <amp-ad>{other}</amp-ad></div>""",
    "own header": """<header><h1>Site</h1></header><div><header class="entry-header">
        <h1>{title}</h1></header><div class="k">{body}</div></div>""",
    "second-level headline": """<div><h1>Site</h1>{links}</div><div><h2>{title}</h2>
        <div class="k">{body}</div></div><div class="f">{other}</div>""",
    "headline by title": """<title>{title} | Site</title><div><div class="t">{title}</div>
        <div class="k">{body}</div></div><div class="f">{other}</div>""",
    "separate lead": """<div><h1>{title}</h1><div class="l">{lead}</div><div class="k">{rest}</div>
        </div><div class="f">{other}</div>""",
    "boxed paragraphs": """<div><h1>{title}</h1>{boxed}</div><div class="f">{other}</div>""",
    "longer plain comments": """<div class="k"><h1>{title}</h1>{body}</div><div class="c">
        <h3>Responses</h3><div class="d">{comment}</div><div class="d">{other}</div></div>""",
    "comments as articles": """<main><div><h1>{title}</h1>{body}</div><section>
        <article><p>{comment}</p></article><article><p>{other}</p></article></section></main>""",
    "comments in the article": """<article><h1>{title}</h1><div class="k">{body}</div>
        <div class="z"><h3>2 thoughts</h3><div class="w"><b>{word}</b><p>{other}</p></div>
        <div class="w"><b>{word}</b><p>{comment}</p></div></div></article>""",
    "teasers": """<div><h1>{title}</h1>{body}</div><div><article><h3><a>{word}</a></h3>
        <p>{other}</p></article><article><h3><a>{word}</a></h3><p>{other}!</p></article></div>""",
}
LAYOUTS |= LAYOUTS_WITH_HINTS


def page(layout, seed):
    """Return the HTML of a generated page and its expected article text."""
    title, *paragraphs = (generate_prose((seed, n), 25) for n in range(3 + seed % 4))
    parts = {
        "title": title,
        "body": "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        "lead": paragraphs[0],
        "rest": "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs[1:]),
        "boxed": "".join(f"<div><p>{paragraph}</p></div>" for paragraph in paragraphs),
        "word": generate_prose((seed, "word"), 1).lower(),
        "links": "".join(
            f'<li><a href="/">{word}</a>' for word in generate_prose(seed, 5).split()
        ),
        "other": generate_prose((seed, "other"), 20),
        "comment": generate_prose((seed, "comment"), 400),
    }
    return LAYOUTS[layout].format(legal=LEGAL_NOTICE, **parts), "\n".join(
        [title, *paragraphs]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_separates_article_from_template(layout):
    pages, articles = zip(*(page(layout, seed) for seed in range(10)))
    assert extract_main_texts(pages) == list(articles)


@pytest.mark.parametrize("layout", LAYOUTS_WITH_HINTS)
def test_extracts_article_from_single_page_host(layout):
    markup, article = page(layout, 2)
    assert extract_main_texts([markup]) == [article]


def test_extracts_full_article_when_data_table_dominates():
    cells = [
        [generate_prose((row, column), 20) for column in range(3)] for row in range(4)
    ]
    table = "".join("<tr>" + "".join(f"<td>{cell}" for cell in row) for row in cells)
    markup = (
        f"<div><h1>Results</h1><p>Before.</p><table>{table}</table><p>After.</p></div>"
    )
    assert extract_main_texts([markup]) == [
        "\n".join(["Results", "Before.", *sum(cells, []), "After."])
    ]


def test_detecting_unmarked_boilerplate_requires_multiple_pages():
    (first, article), (second, _) = page("nameless", 0), page("nameless", 1)
    assert extract_main_texts([first]) != [article]
    assert extract_main_texts([first, second])[0] == article


def test_duplicated_article_is_not_treated_as_boilerplate():
    (first, article), (second, _) = page("semantic", 3), page("semantic", 1)
    assert (
        extract_main_texts([first] * 9 + [second])[0]
        == extract_main_texts([first] * 2)[0]
        == article
    )
    edited_pages = [first.replace("<p>", f"<p>Edit {n}: ", 1) for n in range(10)]
    assert extract_main_texts(edited_pages)[0] == article.replace("\n", "\nEdit 0: ", 1)


def test_tree_matching_preserves_sibling_order():
    first = parse("<h1>a</h1><div><p>b</p></div><ul>c</ul>")
    second = parse("<ul>c</ul><div><p>d")
    wrapper = Slot(first.label)
    wrapper.absorb(first)
    size, pairs = match_trees(wrapper, second)
    assert (
        size,
        {run_index: slot_index for run_index, (slot_index, _) in pairs.items()},
    ) == (4, {1: 1})


@pytest.mark.parametrize("place", [0, 3, 6])
def test_removes_trailing_boilerplate_from_unusually_long_article(place):
    cases = [page("nameless", seed) for seed in range(6)]
    sections = [
        (generate_prose((n, "heading"), 4), generate_prose((n, "section"), 25))
        for n in range(30)
    ]
    body = "".join(f"<h2>{heading}</h2><p>{text}</p>" for heading, text in sections)
    markup, article = page("nameless", 6)
    markup = markup.replace("<div>Tell", f"{body}<div>Tell")
    cases.insert(place, (markup, "\n".join([article, *sum(sections, ())])))
    pages, articles = zip(*cases)
    assert extract_main_texts(pages) == list(articles)


def test_long_sibling_lists_are_fully_matched():
    sections = "<h2>a</h2><p>b</p>" * 1000
    first = parse(sections + "<div>c")
    second = parse("<ul>d</ul><pre>e</pre>" * 70 + sections)
    wrapper = Slot(first.label)
    wrapper.absorb(first)
    size, pairs = match_trees(wrapper, second)
    assert size == 4001
    assert {run_index: slot_index for run_index, (slot_index, _) in pairs.items()} == {
        140 + n: n for n in range(2000)
    }


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> a \n\t b&nbsp;&amp;&#233;&lt;p&gt; </p><P>c<b>d</b>e", "a b &é<p>\ncde"),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        ("<p>one<br>line<br><br>two<p>1 < 2", "one line\ntwo\n1 < 2"),
        ('<p>a<span hidden>x<span>y</span>z</span>b<p style="display: none">c', "ab"),
        ("</div></p>plain<script>never closed", "plain"),
        ("<div>" * 5000 + "deep" + "</div>" * 5000, "deep"),
        ("<h2>a</h2><p>b</p>" * 3000, "\n".join("ab" * 3000)),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=lambda value: value[:12],
)
def test_handles_markup_edge_cases(markup, text):
    assert extract_main_texts([markup, markup]) == [text, text]


def test_splits_skewed_host_and_handles_malformed_rows():
    pages, articles = zip(*(page("nameless", seed) for seed in range(120)))
    rows = [
        (n, f"HTTPS://user@Hot.example:{n}/x", markup) for n, markup in enumerate(pages)
    ]
    malformed_rows = [
        (None, None, "<p>no host"),
        (200, "not a url", None),
        (201, "http://b.example", ""),
    ]
    df = with_conflicting_columns(
        create_df(PAGES_SCHEMA, rows + malformed_rows * 2),
        "id",
        "host",
        "cohort",
        "text",
    )
    result_df = extract_text(df, cohort_pages=20)
    expected = {(None, "no host"): 2, (200, ""): 2, (201, ""): 2}
    assert (
        row_multiset(result_df, "page_id", "text")
        == dict.fromkeys(enumerate(articles), 1) | expected
    )
    assert physical_plan(result_df).count("Exchange hashpartitioning") == 1
    assert extract_text(create_df(PAGES_SCHEMA, [])).collect() == []


def extract_host_texts(pages, cohort_pages):
    rows = [(n, f"http://a.example/{n}", markup) for n, markup in enumerate(pages)]
    result_df = extract_text(create_df(PAGES_SCHEMA, rows), cohort_pages=cohort_pages)
    return [row.text for row in sorted(result_df.collect())]


XFAIL_SHARED_MARKUP = pytest.mark.xfail(
    strict=True,
    reason="its article has the same markup as the rare layout's legal notice",
)


@pytest.mark.parametrize(
    "usual",
    [
        "semantic",
        pytest.param("headline in the site header", marks=XFAIL_SHARED_MARKUP),
    ],
)
def test_removes_boilerplate_from_rare_layout_on_large_host(usual):
    pages, articles = zip(
        *(page(usual if n % 50 else "nameless", n) for n in range(300))
    )
    assert extract_host_texts(pages, cohort_pages=4) == list(articles)


def test_keeps_shared_quotation_that_varies_across_host():
    pages, articles = map(list, zip(*(page("nameless", n) for n in range(200))))
    for n in range(0, 200, 5):
        quotation = generate_prose((n % 2, "quotation"), 12)
        pages[n] = pages[n].replace(
            "<div>Tell", f"<blockquote>{quotation}</blockquote><div>Tell"
        )
        articles[n] += f"\n{quotation}"
    assert extract_host_texts(pages, cohort_pages=10) == articles


def test_duplicate_pages_count_once_across_cohorts():
    pages, articles = zip(
        *[page("nameless", 0)] * 60, *(page("nameless", n) for n in (1, 2))
    )
    assert extract_host_texts(pages, cohort_pages=4) == list(articles)


def test_learns_every_layout_from_single_page_cohorts():
    cases = [
        (k, *page(layout, n)) for k, layout in enumerate(LAYOUTS) for n in range(10)
    ]
    rows = [
        (n, f"http://{k}.example", markup) for n, (k, markup, _) in enumerate(cases)
    ]
    result_df = extract_text(
        create_df(PAGES_SCHEMA, [*rows, (-1, "http://0.example", None)]), cohort_pages=1
    )
    assert [row.text for row in sorted(result_df.collect())] == [
        "",
        *(text for *_, text in cases),
    ]


def test_extracted_articles_match_reference_on_sample_data(spark, sample_dir):
    def extract_reference_article(markup):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = read_table_rows(sample_dir, "pages")
    expected = [
        (page["page_id"], page["url"], extract_reference_article(page["html"]))
        for page in pages
    ]
    actual = row_multiset(queries.extract_articles(spark, sample_dir))
    assert actual == {(*row, len(row[2])): 1 for row in expected}
