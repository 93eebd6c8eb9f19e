"""Main text of pages with different layouts. All pages here are made up for the tests."""

import pytest

from emporium.llm.pages import main_text

STORY = ("The committee met on Tuesday and agreed to rebuild the old bridge over the river, which had been closed "
         "since the spring floods damaged two of its piers and left the village cut off.")
OTHER = ("I live right next to the bridge and can say that nobody ever asked us what we think about any of this, "
         "which is typical of the council and its endless meetings. ") * 4

BLOG = f"""<body class="single post has-sidebar"><header class="site-header"><nav><a href=/>Home</a></nav></header>
<div class="layout-with-sidebar"><main><article class="post category-news tag-search">
<header class="entry-header"><h1 class="entry-title">Bridge opens</h1></header>
<div class="entry-content"><p>{STORY}</p><ul><li>First point</li></ul><p>{STORY}</p></div></article>
<div id="comments"><ol><li><article class="comment-body"><div class="comment-content"><p>{OTHER}</p></div></article>
</ol></div></main><aside><p>{OTHER}</p></aside></div><footer><p>{OTHER}</p></footer></body>"""
PAGE_IN_FORM = f"""<form id="page"><div id=menu><a>Home</a></div><div id="content"><h1>Bridge opens</h1><p>{STORY}</p></div>
<div class="cookie-notice"><p>{OTHER}</p></div></form>"""
COMMENTS_IN_ARTICLE = f"""<main><article><h1>Bridge opens</h1><p>{STORY}</p><section class="comments">
<div class="content text"><p>{OTHER}</p><p>{OTHER}</p></div></section>
<form class="newsletter"><div class="text"><p>{OTHER}</p></div></form></article></main>"""
NO_STRUCTURE = f"<title>Site</title><h1>Bridge opens</h1><p>{STORY}<p>Yes.<p>{STORY}"

OPEN_HEAD = f"""<!doctype html><html><head><meta charset=utf-8><title>Site</title><link rel=icon href=i>
BODY<h1>Bridge opens</h1><p>{STORY}</p>"""
EMPTY_DRAWINGS = f"""<body><svg class="icon" data-path="a>b"/><h1>Bridge opens</h1><p>{STORY}</p><svg/>
<p>{STORY}</p><svg viewBox="0 0 1 1"><path d="M0"/><text>Logo</text></svg></body>"""


@pytest.mark.parametrize("page, expected", [
    (OPEN_HEAD.replace("BODY", "<body>"), ["Bridge opens", STORY]),
    (OPEN_HEAD.replace("BODY", ""), ["Bridge opens", STORY]),
    (EMPTY_DRAWINGS, ["Bridge opens", STORY, STORY]),
    (BLOG, ["Bridge opens", STORY, "First point", STORY]),
    (PAGE_IN_FORM, ["Bridge opens", STORY]),
    (COMMENTS_IN_ARTICLE, ["Bridge opens", STORY]),
    (NO_STRUCTURE, ["Bridge opens", STORY, "Yes.", STORY]),
], ids=["head open up to body", "head open up to text", "empty drawings", "blog", "page in form", "comments in article", "no structure"])
def test_main_text_of_layouts(page, expected):
    assert main_text(page) == expected


@pytest.mark.parametrize("attributes, shown", [
    ('aria-hidden="false"', True), ("aria-hidden=false", True), ('class="float-none overflow-hidden"', True),
    ("class='overflow-hidden'", True), ('data-state="hidden"', True), ('style="float: none; overflow: hidden"', True),
    ("hidden", False), ('class="wide" hidden=""', False), ('aria-hidden="true"', False), ("ARIA-HIDDEN=true", False),
    ('style="color: red; display: none"', False), ("style=display:none", False),
])
def test_only_hidden_elements_are_left_out(attributes, shown):
    page = f"<body><h1>Bridge opens</h1><p>{STORY}</p><div {attributes}><p>{STORY}</p><p>{STORY}</p></div></body>"
    assert main_text(page) == ["Bridge opens", STORY] + [STORY, STORY] * shown
