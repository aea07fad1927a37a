"""The pages of a host decide what is template; odd markup costs neither text nor time."""

import time

import pytest

from fleetfold.llm import wrappers


def _texts(spark, pages):
    rows = [(i, "http://site.example/x", html) for i, html in enumerate(pages)]
    found = wrappers.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def _page(i, body, top="<div class=topnav><ul><li>Home<li>About</ul></div>"):
    return f"<title>T{i}</title>{top}<div class=story><h1>Title {i}</h1>{body}</div><div class=x7>All rights reserved</div>"


def test_constant_parts_without_a_known_name_are_template(spark):
    pages = [_page(i, f"<p>Text {i} of its own.<p>More {i}") for i in range(20)]
    # A second layout has its own notice, and wraps the story in a differently named element.
    other = "<section><div>Read this first</div></section>"
    pages += [_page(i, f"<p>Text {i} of its own.", other).replace("story", "entry") for i in range(20, 28)]
    texts = _texts(spark, pages)
    assert texts[3] == "Title 3\n\nText 3 of its own.\n\nMore 3"
    assert texts[22] == "Title 22\n\nText 22 of its own."


@pytest.mark.parametrize("others", [0, 30])
def test_a_copied_article_is_no_template(spark, others):
    copies = [_page("same", f"<p>The article, served often.<p>Second part.<i>{i}</i>") for i in range(12)]
    texts = _texts(spark, copies + [_page(i, f"<p>Text {i}") for i in range(others)])
    assert all("The article, served often.\n\nSecond part." in t for t in texts[:12])
    assert ("Home" in texts[0]) == (others == 0)  # one article alone tells nothing about its host


def test_a_quoted_text_stays(spark):
    pages = [_page(i, f"<p>Text {i}<p>{'A saying.' if i % 3 == 0 else f'Other {i}'}") for i in range(30)]
    assert _texts(spark, pages)[3].endswith("Text 3\n\nA saying.")


MARKUP = {
    "<article><div class='social-history'>Kept</div><div class='social-links'>Gone</div></article>": "Kept",
    "<p class=x\">Hello": "Hello",
    "<script src=/x/>var a = '<p>no</p>';</script><p>Yes": "Yes",
    "<p>One<select><option>2<p>Three": "One2\n\nThree",
    "<p>a < b &amp; c <3<!-- <p>no --><br>d": "a < b & c <3 d",
    "<p title='a > b'>Quoted</p><p title='open>Still</p>": "Quoted\n\nStill",
    "<p>Before<a href='x": "Before",
    "<ul><li>One<ul><li>Inner</ul><li>Two</ul>": "One\n\nInner\n\nTwo",
    "": "",
}


def test_odd_markup(spark):
    pages = [wrappers.parse_page(html)[1] for html in MARKUP]
    assert ["\n\n".join(t for _, t in blocks) for blocks in pages] == list(MARKUP.values())


@pytest.mark.parametrize("part", ["<a ", "<div>", "<p title='", "<select>", "<!--", "</p", "<ul><li>", "<", "<svg>", "<div class=a", "&", "<td>"])
def test_long_runs_take_linear_time(part):
    began = time.process_time()
    tree, _, _ = wrappers.parse_page(part * (400_000 // len(part)))
    assert time.process_time() - began < 10
    if part == "<div>":
        deep = wrappers.parse_page("<div>" * 1500 + "x")[0]
        assert len(wrappers.match_trees(deep, deep.replace("0 div", "0 div a", 1))) == 1501


def test_tree_matching_keeps_order_and_parents():
    a = wrappers.parse_page("<div class=b><ul>x</ul><ol><li>y</ol></div>")[0]
    b = wrappers.parse_page("<div class=c><ol><li>y</ol><ul>x</ul></div>")[0]
    assert a.split("\n") == ["0 ", "0 div b", "1 ul", "1 ol", "3 li"]
    assert wrappers.match_trees(a, b) == {0: 0, 1: 1, 3: 2, 4: 3}
