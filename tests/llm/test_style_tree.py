"""Tests for HTML parsing and boilerplate removal. All sites and pages are synthetic."""

import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import assert_rows_equal, generate_text, read_table_rows
from tillsight.llm.html_outline import Outline
from tillsight.llm.queries import page_main_text
from tillsight.llm.style_tree import compute_keep_mask


def make_page_without_hints(page_id: int) -> tuple[str, str]:
    """Return the HTML and article text of a page whose markup has no semantic hints."""
    shared_quotes = ["A line that a few articles quote."] if page_id < 3 else []
    blocks = [
        generate_text(page_id, 6),
        *(generate_text(100 * page_id + i, 30) for i in range(page_id % 3 + 1)),
    ]
    blocks += shared_quotes
    html = (
        "<div class=q1><div>Home</div><div>Shop</div></div><div class=zz>"
        f"<div class=k{page_id}>{''.join(f'<p>{block}' for block in blocks)}</div>"
        f"<div class=w><p>Offer of the day: {generate_text(page_id % 2, 12)}</p></div>"
        f"<ul><li><a href=/x>{generate_text(page_id + 500, 5)}</a></ul></div>All rights reserved."
    )
    return html, "\n".join(blocks)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d</p><p> </p><P>e<br>f", ["a bc d", "e", "f"]),
        ("&lt;p&gt; &amp;amp; &#x1F600;&eacute;&nbsp;1 < 2", ["<p> &amp; 😀é 1 < 2"]),
        (
            '<title>t</title><script>"</p>"</script>a<!-- <p>x --><STYLE>p{}</style >b',
            ["ab"],
        ),
        (
            "<p title='>' x=\"<p>\">a<span hidden>b<span>c</span>d</span>e<script>f",
            ["ae"],
        ),
        (
            "<ul><li>a<li>b</ul></div><table><tr><td>c<td>d</table>e",
            ["a", "b", "c", "d", "e"],
        ),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=[
        "white space",
        "references",
        "raw text",
        "attributes",
        "implied ends",
        "huge number",
    ],
)
def test_extracts_text_blocks(html, blocks):
    assert [text for _, text, _ in Outline("site", html).blocks] == blocks


@given(
    st.lists(
        st.sampled_from([*"<>/=\"'&#; !-", "p", "div", "td", "a", "main", "script"])
    )
)
def test_arbitrary_markup_parses_to_valid_tree(fragments):
    outline = Outline("site", "".join(fragments))
    assert all(node.parent < index for index, node in enumerate(outline.nodes))


@pytest.mark.parametrize(("presentation", "stays"), [(0.0, False), (1.0, True)])
def test_prunes_mostly_static_subtree_unless_layout_varies(presentation, stays):
    defaults = {
        "hint": 0,
        "layouts": 1,
        "presentation": 0.0,
        "content": 1.0,
        "link_share": 0.0,
    }
    nodes = [
        defaults | {"parent": -1, "chars": 0},
        defaults | {"parent": 0, "chars": 500},
        defaults
        | {"parent": 0, "chars": 0, "layouts": 30, "presentation": presentation},
        defaults | {"parent": 2, "chars": 200, "content": 0.1},
        defaults | {"parent": 2, "chars": 20, "content": 0.8},
    ]
    assert compute_keep_mask(nodes, 0.75) == [False, True, False, False, stays]


def test_query_extracts_article_text_from_sample_pages(spark, medium_dir):
    expected = []
    for page_id, url, html in read_table_rows(
        medium_dir, "pages", "page_id", "url", "html"
    ):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None, (" ".join(unescape(fragment).split()) for fragment in fragments)
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(page_main_text(spark, medium_dir), expected)
