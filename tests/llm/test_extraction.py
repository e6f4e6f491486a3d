"""Tests for HTML main text extraction. All pages, including their comments and notices, are synthetic."""

import html
import math
import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm import queries
from tallyworks.llm.dom import BLOCK_TAGS, parse_html
from tallyworks.llm.extraction import (
    TITLED_WEIGHT,
    DensityTree,
    composite_density,
    extract_main_text,
    main_text,
)
from tallyworks.llm.furniture import ContentOutline
from tests.llm.support import prose, run_corpus_sql, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

A, B, C = prose(1, 70), prose(2, 40), prose(3, 90)
BODY = f"<p>{A}</p><p>Short.</p><p>{B}</p><p>{C}</p>"
TEXT = f"{A}\nShort.\n{B}\n{C}"
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f'<div><a href="/u">reader</a><p>{prose(n, 25)}</p></div>' for n in range(4, 8)
)
LONG_COMMENTS_HTML = f"<article><p>{prose(9, 900)}</p></article>" * 3
HTML_FRAGMENTS = "<p>|</p>|<a href=1>|</a>|<div>|</div>|<article>|<li>|<td>|<h1>|<nav>|<![x|<!--|&#|<|x| |<b/>".split(
    "|"
)
HTML_FRAGMENTS += ["<b>", "</b>", "<span>", "</span>", "</br>"]

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header><h1>Title</h1></header>
        {BODY}<footer>Filed under news</footer></article><aside>{prose(8)}</aside></main><footer>{B}</footer>""",
    "named boxes": f"""<div id="topMenu">{MENU}</div><div class="cookie-notice">{prose(8, 300)}</div>
        <div class="content has-sidebar"><h1>Title</h1>{BODY}<div class="ad">Buy it</div></div>
        <section id="comments">{LONG_COMMENTS_HTML}</section>""",
    "unnamed boxes": f"""<div>{MENU}</div><div>{prose(8, 20)}</div>
        <div><div><h1>Title</h1>{BODY}</div><div>{MENU}<p>About us</p></div></div>
        <div>{COMMENTS_HTML}</div><div>{prose(9, 30)}</div>""",
    "table layout": f"<table><tr><td>{MENU}<td><h1>Title</h1>{BODY}<tr><td>All rights reserved</table>",
    "form around all": f"<form><div>{MENU}</div><div><h1>Title</h1>{BODY}</div><button>Go</button></form>",
    "title apart": f"<div>{MENU}</div><div><div><h1>Title</h1></div><div><div>{BODY}</div></div></div>",
    "split by an advert": f"""<div><h1>Title</h1><div class="x"><p>{A}<p>Short.</div><div class="y">Buy it now</div>
        <div class="x"><p>{B}<p>{C}</div></div><div>{MENU}</div>""",
    "lead apart": f"""{MENU}<div><div class="x"><h1>Title</h1><p>{A}</div>
        <div class="y"><p>Short.<p>{B}<p>{C}</div></div>""",
    "sections": f"<div><h1>Title</h1><section><p>{A}<p>Short.</section><section><p>{B}<p>{C}</section></div>{MENU}",
    "bare body": f"{MENU}<h1>Title</h1>{BODY}<div>{MENU}</div>",
    "line breaks": f"<div>{MENU}</div><div><h2>Title</h2>{A}<br><br>Short.<br>{B}<hr>{C}</div>",
    "links in the article": f"<article><h1>Title</h1>{BODY}<div><h3>More</h3>{MENU}</div></article>",
    "bold that ends in an advert": f"""<b><div><h1>Title</h1><div class="ad">Buy</b> it now</div>{BODY}</div>""",
    "link left open": f"""<a href=top><div class="sidebar">{MENU}<p>{A}</div><div><h1>Title</h1>{BODY}</div>""",
    "link left open around all": f"<a href=top><div><nav>{MENU}</nav><div><h1>Title</h1>{BODY}</div></div>",
    "font that ends in the article": f"<font><article><h1>Title</h1></font>{BODY}</article>",
    "paragraph left open": f"<article><h1>Title</h1><noscript><p>Turn scripts on</noscript>{BODY}</article>",
    "roles and microdata": f"""<article><h1>Title</h1><div role="Navigation menu">Go elsewhere</div>
        <div itemprop="articleBody">{BODY}</div><div itemprop="comment"><p>{A}</div></article>""",
    "topic in the class": f'{MENU}<h1>Title</h1><article class="post topic-social">{BODY}</article>',
    "layout in the class": f"""<div>{prose(8, 20)}</div><div class="content-sidebar-wrap">
        <div><h2>Title</h2>{BODY}</div><div class="sidebar"><p>{prose(9, 300)}</div></div>""",
    "wrapper named like furniture": f'<div>{B}</div><div class="sidebar-left"><div><h2>Title</h2>{BODY}</div></div>',
    "form around a lesser title": f"<form><div>{MENU}</div><div><h2>Title</h2>{BODY}</div></form><div>{B}</div>",
    "comments under a heading": f"<div><h1>Title</h1>{BODY}</div><div><h3>Comments</h3><p>{A}<p>{C}</div>",
    "comments to the end": f"<article><h1>Title</h1>{BODY}<h2>2 replies:</h2><p>{A}<div>{B}</div></article>",
    "signed comments inside": f"<article><h1>Title</h1>{BODY}<div>{COMMENTS_HTML}</div></article>",
    "named comments inside": f'<div><h1>Title</h1>{BODY}<div><div id="discussion">{LONG_COMMENTS_HTML}</div></div></div>',
    "suspected boxes inside": f"""<div><h1>Title</h1><div class="share-it">Tell your friends</div>{BODY}
        <div class="related-reading"><p>See also <a href=1>this other page</a></div></div>""",
    "compound names": f"""<article><h1>Title</h1>{BODY}<div class="privacy-notice-box">{A}</div></article>
        <div class="user-replies"><p>{prose(8, 200)}<p>{prose(9, 200)}</div>""",
    "hidden parts": f"""<article><h1>Title</h1><script>x = "</p>" < 1</script><style>p {{}}</style><!-- <p>no -->
        <p hidden>no</p><div style="display: none">no</div><form>no</form><noscript>no</noscript>{BODY}</article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = f"<!DOCTYPE html><html><head><title>Tab</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert main_text(page) == f"Title\n{TEXT}"


@pytest.mark.parametrize("box", ["article", "div"])
@pytest.mark.parametrize(
    "section",
    [
        '<section id="discussion"><h2>Related work</h2><p>{}</section>',
        '<section id="side-effects"><h2 class="header">Related work</h2><p>{}</section>',
        '<div id="related-work"><h2>Related work</h2><p>{}</div>',
        '<div class="social-history"><p>Related work<p>{}</div>',
    ],
)
def test_keeps_sections_and_inline_text_with_boilerplate_like_class_or_id(box, section):
    sentence = 'The <span class="share-price">42 dollar</span> price, <i class="ad">AD</i> 1900.'
    page = f"{MENU}<{box}><h1>Title</h1>{BODY}{section.format(sentence)}</{box}>"
    assert (
        main_text(page) == f"Title\n{TEXT}\nRelated work\nThe 42 dollar price, AD 1900."
    )


def test_keeps_section_whose_id_matches_its_heading():
    page = f'<div><h1>Title</h1>{BODY}<div id="cookie-recipe"><h2>Cookie recipe</h2><p>Bake.</div></div>'
    assert main_text(page) == f"Title\n{TEXT}\nCookie recipe\nBake."


def test_extracts_dense_text_despite_boilerplate_class():
    assert (
        main_text(
            f'<div>{MENU}</div><div class="sidebar">{BODY}</div><div class="ad">{B}</div>'
        )
        == TEXT
    )


def random_nested_divs(rng, depth):
    def make_leaf():
        text = prose(rng.random(), rng.choice([1, 5, 60]))
        return rng.choice(
            ["<p>{}</p>", "<h1>{}</h1>", "<p>{0}<a href=1>{0}</a></p>", "{}<br>", MENU]
        ).format(text)

    children = [
        (
            random_nested_divs(rng, depth - 1)
            if depth and rng.random() < 0.6
            else make_leaf()
        )
        for _ in range(4)
    ]
    return f"<div>{''.join(children[: rng.randint(1, 4)])}</div>"


def reference_densest_block(nodes):
    def get_children(index):
        return [child for child in range(1, len(nodes)) if nodes[child].parent == index]

    def get_counts(index):
        if nodes[index].tag is None:
            n_chars = len(nodes[index].text.strip())
            return n_chars, 0, n_chars * (nodes[nodes[index].parent].tag == "a"), 0
        tag_counts = [
            (0, nodes[child].tag is not None, 0, nodes[child].tag == "a")
            for child in get_children(index)
        ]
        return tuple(
            map(
                sum,
                zip(*tag_counts, *map(get_counts, get_children(index)), strict=True),
            )
        )

    def sum_child_densities(index):
        tags = {child: nodes[child].tag for child in get_children(index)}
        weights = {"p": TITLED_WEIGHT} if "h1" in tags.values() else {}
        return sum(
            composite_density(*get_counts(child), link_ratio) * weights.get(tag, 1)
            for child, tag in tags.items()
        )

    link_ratio = max(get_counts(0)[2], 1) / get_counts(0)[0]
    return max(
        (index for index, node in enumerate(nodes) if node.tag in BLOCK_TAGS),
        key=sum_child_densities,
    )


def test_densest_subtree_matches_recursive_reference():
    for seed in range(100):
        nodes = parse_html(random_nested_divs(Random(seed), 3))
        outline = ContentOutline(nodes)
        assert DensityTree(
            nodes, outline.weights, outline.in_link
        ).densest_subtree() == reference_densest_block(nodes)


def test_density_finds_sample_articles_without_semantic_markup(medium_tables):
    pages = [
        page for (page,) in run_corpus_sql("SELECT html FROM pages", medium_tables)
    ]
    texts = list(map(main_text, pages))
    assert [main_text(page.replace("article>", "div>")) for page in pages] == texts
    stripped_pages = [
        re.sub(r"(article|footer|nav)>", "div>", page).replace(' class="ad"', "")
        for page in pages
    ]
    assert sum(
        main_text(page) == text
        for page, text in zip(stripped_pages, texts, strict=True)
    ) > 0.95 * len(pages)


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<article><p> A&amp;B &lt;p&gt;\n\t&#233;&#x20AC;&nbsp; un<i>bro</i>ken <a href=x>link</a>. "
    assert (
        main_text(page + "<p><b>open<br><p>end")
        == "A&B <p> é€ unbroken link.\nopen\nend"
    )


@pytest.mark.parametrize(
    "inner",
    [
        "<blockquote><p>{0}<p>{0}</blockquote>",
        "<ul><li>{0}<li>{0}</ul>",
        "<table><tr><td>{0}<td>{0}</table>",
    ],
)
def test_keeps_article_text_around_dense_blockquote_list_or_table(inner):
    page = f"<div>{MENU}</div><div><h1>Title</h1><p>Lead.</p>{inner.format(C)}<p>End.</p></div>"
    assert main_text(page) == f"Title\nLead.\n{C}\n{C}\nEnd."


@pytest.mark.parametrize("box", ["article", "div"])
def test_prefers_short_article_with_h1_over_longer_unlabeled_divs(box):
    page = f"<div>{prose(8, 30)}</div><{box}><h1>Title</h1><p>{B}</p></{box}><div>{COMMENTS_HTML}</div><div>{A}</div>"
    assert main_text(page) == f"Title\n{B}"


def test_block_boundaries_in_malformed_html_match_browser_parsing():
    assert (
        main_text("<article><font><p>one</font> two</p>three</br>four</p>five")
        == "one two\nthree\nfour\nfive"
    )


def test_handles_many_formatting_tags_closed_in_deeply_nested_blocks():
    assert (
        main_text("<b>" * 20_000 + "<div>" * 20_000 + "one" + "</b>" * 20_000 + " two")
        == "one two"
    )


def test_keeps_comments_in_code_blocks():
    assert (
        main_text(
            '<article><pre>x = 1 <span class="comment"># one</span></pre></article>'
        )
        == "x = 1 # one"
    )


def test_links_lower_composite_density():
    base = math.log(100 / 80 * 20 + 0.5 * 100 + math.e)
    assert composite_density(100, 4, 20, 1, 0.5) == pytest.approx(
        25 * math.log(5 * 4) / math.log(base)
    )
    assert composite_density(100, 4, 0, 0, 0.5) > composite_density(100, 4, 20, 1, 0.5)
    assert composite_density(100, 4, 100, 4, 0.5) == 0


def test_density_tie_selects_first_article():
    assert (
        main_text(
            "<article><p>aa<p>bb<p>cc<p>dd</article><article><p>ee<p>ff<p>gg<p>hh"
        )
        == "aa\nbb\ncc\ndd"
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_nonempty_normalized_blocks(fragments):
    text = main_text("".join(fragments))
    assert all(
        block and block == " ".join(block.split()) for block in text.splitlines()
    )


def test_handles_null_empty_deeply_nested_long_and_duplicate_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav><div>{MENU}</div><footer>{A}</footer>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<p>{A}" * 5_000, "\n".join([A] * 5_000)),
        ("&#" + "9" * 5_000 + ";", "�"),
    ]
    rows = [(page_id, None, page) for page_id, (page, _) in enumerate(cases)] + [
        (None, "u", "plain")
    ] * 2
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    ).selectExpr("*", "1 text")
    expected = [(page_id, None, text) for page_id, (_, text) in enumerate(cases)] + [
        (None, "u", "plain")
    ] * 2
    assert collect_sorted_rows(extract_main_text(pages_df)) == expected
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_sample_page_text_matches_article_element(spark, medium_tables):
    expected = []
    for page_id, url, page in run_corpus_sql("FROM pages ORDER BY 1", medium_tables):
        blocks = re.split(
            "<p>|</h1>|<br>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, medium_tables)) == expected
