"""Main texts of pages in layouts made up for the test."""

from __future__ import annotations

import pytest

from rigwatch.llm.article import main_text, main_texts

LONG = "The council met on Tuesday, and after a long debate, it agreed on the plan. Work begins in May; costs are shared."
OTHER = "Residents had asked for the bridge, which closed in winter, to be mended first. That will happen, the mayor said."
WANT = f"A plan for the bridge\n\n{LONG}\n\nShort.\n\n{OTHER}"
TEXT = f"<h1>A plan for the bridge</h1><p>{LONG}</p><p>Short.<p>{OTHER}</p>"
MENU = "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(8))
COMMENTS = f"<p>I disagree, and strongly so. {LONG}</p><p>Me too. {OTHER} {OTHER}</p>" * 2

PAGES = {
    "semantic": f"<head><title>T</title></head><body><header><h1>The Paper</h1></header><nav><ul>{MENU}</ul></nav><main><article>{TEXT}"
    f"</article></main><aside><p>{LONG}</p></aside><footer><p>All rights reserved, {LONG}</p></footer>",
    "comments": f'<body><article>{TEXT}<section id="comments">{COMMENTS}</section></article>',
    "nested comments": f'<body><article>{TEXT}</article><ol class="commentlist"><li><article>{COMMENTS}</article></li></ol>',
    "only divisions": f'<body><div id="sideBar"><ul>{MENU}</ul></div><div class="cookie-notice"><p>{LONG}</p></div><div class="text">{TEXT}</div>'
    f'<div class="newsletter"><form><p>Write to us. {OTHER}</p></form></div>',
    "unnamed menu": f"<body><div><ul>{MENU}</ul></div><div>{TEXT}</div><div><a href='/'>Up</a></div>",
    "one big form": f'<body class="has-sidebar"><form id="page"><div>{TEXT}</div><select><option>One<option>Two</select></form>',
    "in between": f'<body><article><header>{TEXT[:30]}</header>{TEXT[30:]}<div class="ad">Buy, buy!</div><script>var x = "<p>no</p>";</script>'
    '<style>p{}</style><!-- <p>no</p> --><p hidden>Not shown.</p></article>',
    "doubtful wrapper": f'<body><div class="with-sidebar"><article>{TEXT.replace("h1", "h2")}</article></div><div class="ad">{LONG * 3}</div>',
    "teasers": f'<body><article>{TEXT}</article><section><div><article class="card"><h3>More news</h3><p>Read, now.</p></article></div></section>',
}


@pytest.mark.parametrize("layout", PAGES)
def test_article_without_what_surrounds_it(layout):
    assert main_text(PAGES[layout]) == WANT


def test_blocks_and_character_references():
    page = "<article><h2>A &amp; B</h2><p> one\n <b>two</b>&nbsp;three<br>four <span class=ad>Buy!</span>five</p><ul><li>x<li>&#233;</ul><table><tr><td>1<td>2</table>end"
    assert main_text(page) == "A & B\n\none two three four five\n\nx\n\né\n\n1\n\n2\n\nend"


def test_pages_without_an_article():
    assert [main_text(p) for p in (None, "", "<nav>Menu</nav>", "<!-- open", "<", "<script>x", "<div class=ad>Buy</div>")] == ["", "", "", "", "<", "", ""]
    assert main_text("just text") == "just text"
    assert main_text("<div>" * 20_000 + "deep" + "</b></div>" * 20_000) == "deep"
    assert main_text(f"<article><p>{'long text, ' * 100_000}</article>") == ("long text, " * 100_000).strip()


def test_every_row_has_a_text(spark):
    rows = [(1, "u", PAGES["semantic"], "clash", 0), (1, None, None, "clash", 0), (None, "u", "", "clash", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, `a.b` int")
    assert sorted(map(tuple, main_texts(pages).collect()), key=str) == sorted([(1, "u", WANT), (1, None, ""), (None, "u", "")], key=str)
    assert main_texts(pages.limit(0)).collect() == []
