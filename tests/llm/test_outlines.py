import pytest

from tests.builders import create_df
from tests.costs import capture_task_metrics
from tracklake.llm import outlines
from tracklake.llm.dom import parse
from tracklake.llm.wrappers import extract_text

# Synthetic test pages.
PAGES = [
    "",
    "<p>no title</p>",
    "<title>only a title</title>",
    "<title>Zoë | Süße\nNüsse</title><h1>Süße Nüsse</h1><p>a <a href=x>link</a></p><p>Zoë</p>",
]


def summarize_tree(tree, transform_text=str):
    return tree.title, [
        (node.label, node.text and transform_text(node.text), node.chars, node.linked)
        for node in tree.walk()
    ]


@pytest.mark.parametrize("page", PAGES)
def test_stored_page_loads_as_full_tree_or_outline(page):
    tree = parse(page)
    stored = outlines.store(tree)
    full_tree = outlines.load_tree({name: stored[name] for name in ("markup", "texts")})
    outline = outlines.load_tree(
        {name: stored[name] for name in outlines.OUTLINE_COLUMNS}
    )
    assert summarize_tree(full_tree) == summarize_tree(tree)
    expected = summarize_tree(
        tree, lambda text: text if text in tree.title else outlines.digest(text)
    )
    assert summarize_tree(outline) == expected


def test_texts_are_shuffled_without_digests(spark):
    texts = [[f"Page {page} says {n}." for n in range(500)] for page in range(20)]
    rows = [
        (n, f"http://{n}.example", "<p>" + "<p>".join(lines))
        for n, lines in enumerate(texts)
    ]
    with capture_task_metrics(spark) as metrics:
        extracted_rows = extract_text(
            create_df("page_id long, url string, html string", rows)
        ).collect()
    assert [row.text.split("\n") for row in sorted(extracted_rows)] == texts
    assert metrics["shuffled"] < 20 * 500 * 8
