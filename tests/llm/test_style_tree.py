"""Tests for main-text extraction on synthetic sites."""

import math
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fairnight.llm.page_outline import outline
from fairnight.llm.style_tree import extract_main_text, build_site_style_tree
from tests.llm.support import prose, table
from tests.support import assert_same_rows, collect_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"


def blocks(html):
    return [block.text for block in outline(html)[1]]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p> a\n <b>b</b>c&amp;&#x41;&nbsp;&lt;p&gt; </p>d", ["a bc&A <p>", "d"]),
        (
            "<p><b>one<br><p>two<ul><li>x<li>y</ul>tail",
            ["one", "two", "x", "y", "tail"],
        ),
        (
            "<title>t</title><script>'</p><p>'</script><style>p{}</style><!-- <p>no --><p>yes",
            ["yes"],
        ),
        (
            "<p>a<span hidden>b</span><button>c</button>d<div style='DISPLAY: none'><p>e</div>f",
            ["ad", "f"],
        ),
        ("<table><tr><th>a<td>b<tr><td>c</table></div></span>d", ["a", "b", "c", "d"]),
        ("<a href=x><p>one</a> two</p><![odd]>3 < 4", ["one two", "3 < 4"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=["inline", "unclosed", "unseen", "hidden", "table", "misnested", "deep"],
)
def test_outline_extracts_text_blocks(html, expected):
    assert blocks(html) == expected


FRAGMENTS = "<p> </p> <div> </div> <b> </b> <li> <td> <tr> <br> <svg> </svg> <![ <!-- &# < > <article> x".split()


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_outline_tolerates_malformed_markup(html):
    assert blocks(f"<p>first</p>{html}")[0] == "first"


def make_article(seed):
    return [
        prose((seed, "title"), 4),
        "In short",
        *(prose((seed, part), 30) for part in range(2 + seed % 3)),
    ]


def body(seed):
    title, heading, *paragraphs = make_article(seed)
    return f"<h1>{title}</h1><h2>{heading}</h2>" + "".join(
        f"<p>{paragraph}</p>" for paragraph in paragraphs
    )


def unmarked_page(seed):
    """Build a page with no semantic markup to distinguish boilerplate from the article."""
    links = "".join(
        f"<a href='/{link}'>{prose((seed, link), 3)}</a> " for link in range(4)
    )
    return (
        f"<div class='k1'><div>{prose('motto', 25)}</div><div>No. {seed}</div></div><div>{links}</div>"
        f"<div><div>{body(seed)}<div class='q'>Tell a friend</div></div><div>{prose('legal', 300)}</div></div>"
    )


def marked_page(seed):
    """Build a page whose boilerplate varies by seed but is identified by semantic markup."""
    filler = [prose((seed, "filler", i), 200 if i == 5 else 12) for i in range(8)]
    return (
        "<form><div class='has-sidebar'><header><h1>{}</h1></header><nav>{}</nav><div id='cookieNotice'>{}</div>"
        "<article>{body}<div class='ad'>{}</div><form>{}</form></article><section class='comments'><article>{}"
        "</article></section><div>{}</div><footer>{}</footer></div></form>"
    ).format(*filler, body=body(seed))


def test_extracts_only_article_text(spark, any_size):
    cases = [
        (f"https://Plain.example:80/{seed}", unmarked_page(seed), make_article(seed))
        for seed in range(12)
    ]
    cases += [cases[0]] * 30
    cases += [
        (f"http://marked.example/{seed}", marked_page(seed), make_article(seed))
        for seed in range(3)
    ]
    cases += [
        (
            f"//same.example/{n}",
            f"<div>{body(1)}</div><nav>{n}</nav><p>Bye",
            make_article(1),
        )
        for n in range(5)
    ]
    cases += [
        (None, marked_page(7), make_article(7)),
        (
            None,
            "<div class='post has-comments'>Without a title</div>",
            ["Without a title"],
        ),
        ("no host", "just text", ["just text"]),
        ("https://plain.example/null", None, []),
        ("https://plain.example/empty", "", []),
        ("https://plain.example/menu", "<nav>Home</nav>", []),
        (
            "https://long.example/",
            f"<p>{prose(1, 20)}" * 20_000,
            [prose(1, 20)] * 20_000,
        ),
    ]
    rows = [(page_id, *case) for page_id, case in enumerate(cases)]
    rows += [rows[1], (None, *cases[2]), (3, *cases[4])]
    result_df = extract_main_text(table(spark, [row[:3] for row in rows], PAGES_SCHEMA))
    assert_same_rows(
        result_df.collect(),
        [(page_id, url, "\n".join(text)) for page_id, url, _, text in rows],
    )


def test_importance_increases_with_entropy(spark):
    # Across four pages, the divs have one, two and four distinct texts respectively.
    html = "<div class='fixed'>same</div><div class='rotating'>text {}</div><div class='own'>page {}</div>"
    pages_df = table(
        spark,
        [(n, "http://a.example", html.format(n % 2, n)) for n in range(4)],
        PAGES_SCHEMA,
    )
    tree_df = build_site_style_tree(pages_df).filter("chars > 0")
    expected = [("div.fixed", 4, 0.0), ("div.own", 4, 1.0), ("div.rotating", 4, 0.5)]
    assert_same_rows(collect_tuples(tree_df, "label", "pages", "importance"), expected)


def test_recrawled_articles_are_extracted_in_full(spark):
    html = (
        "<div class='motto'>Always the same</div><div class='ad'>Offer {}</div><article><header><h1>{}</h1></header>"
        "<p class='lead'>{}</p><div class='story'>{}</div><p class='caption'>{}</p><p class='q'>Tell a friend</article>"
    )
    parts = [
        [prose((seed, count), count) for count in (5, 20, 80, 8)] for seed in range(60)
    ]
    rows = [
        (n, f"https://large.example/{n}", html.format(n, *parts[n % 60]))
        for n in range(5 * 60)
    ]
    result_df = extract_main_text(table(spark, rows, PAGES_SCHEMA))
    assert collect_tuples(result_df, "page_id", "text") == [
        (n, "\n".join(parts[n % 60])) for n in range(5 * 60)
    ]


# Page template for each site, with placeholders that vary per page. Extraction should keep only
# placeholders {0} to {2} and the "Heading" blocks.
SITES = {
    "sections named like furniture": (
        "<article><h1>{0}</h1><section id='related-work'><h2>Heading</h2><p>{1}</section>"
        "<h2 id='social-history'>Heading</h2><p>{2}<div class='related-posts'>{3}</div></article>"
    ),
    "title in a header": "<header><h1>Site</h1></header><main><header><h1>{0}</h1></header><p>{1}<p>{2}</main>",
    "blocks with classes": (
        "<article><p class='lead'><a href='/x'>{0}</a></p><h2 class='title'>Heading</h2><p>{1}"
        "<div class='band'><h2>Heading</h2></div><p>{2}</article>"
    ),
    "many siblings": "".join(f"<div>Fixed {n}</div>" for n in range(12))
    + "<div><p>{0}<p>{1}<p>{2}</div><div>Fixed",
    "deep": "<div>" * 3000
    + f"<div>{prose('motto', 900)}</div>"
    + "<div><p>{0}<p>{1}<p>{2}</div>",
    "fixed paragraphs": "<p><a href='/'>Home</a> <a href='/a'>About</a><h1>{0}</h1><p>{1}<p>{2}<p>Copyright Nobody",
    "fixed notice": "<article><h1>{0}</h1><div>We use cookies</div><p>{1}<p>{2}<h3>Legal</h3><p>Small print</article>",
    "comments": (
        "<article><h1>{0}</h1><p>{1}<p>{2}<section id='discussion'><h2>Replies</h2><article><p>{3}</article>"
        "<article><p>{4}</article></section></article>"
    ),
}


def test_entropy_scoring_keeps_full_article_and_removes_boilerplate(spark):
    rows, expected = [], []
    for site_id, template in enumerate(SITES.values()):
        article_blocks = [
            text
            for text in blocks(template)
            if text in ("{0}", "{1}", "{2}", "Heading")
        ]
        for page_index in range(30):
            parts = [
                prose((page_index, count), count) for count in (8, 40, 50, 30, 2000)
            ]
            expected.append((len(rows), "\n".join(article_blocks).format(*parts)))
            rows.append(
                (
                    len(rows),
                    f"https://site{site_id}.example/{page_index}",
                    template.format(*parts),
                )
            )
    assert_same_rows(
        collect_tuples(
            extract_main_text(table(spark, rows, PAGES_SCHEMA)), "page_id", "text"
        ),
        expected,
    )


def test_main_node_ties_are_broken_by_document_order(spark):
    html = "<div class='b'>first</div><div class='a'>other</div><nav>{}</nav>"
    pages_df = table(
        spark,
        [(page_id, "//tie.example", html.format(page_id)) for page_id in range(6)],
        PAGES_SCHEMA,
    )
    assert collect_tuples(extract_main_text(pages_df), "text") == [("first",)] * 6


def test_importance_matches_reference_style_tree(spark):
    pages = [
        make_page(seed)
        for seed in range(9)
        for make_page in (unmarked_page, marked_page)
    ]
    layouts = defaultdict(Counter)
    leaves = defaultdict(Counter)
    for regions, page_blocks in map(outline, pages):
        paths = {None: ()}
        for region in regions:
            paths[region] = (*paths[region.parent], (region.label, region.weight))
            layouts[paths[region]][tuple(region.layout)] += 1
        for block in set(page_blocks):
            leaves[paths[block.region]][block.text, block.link_chars] += 1

    def compute_importance(path):
        count = layouts[path].total()
        texts = leaves[path].items()
        if not texts:
            return 0.0
        entropy = sum(len(text) * math.log(freq, count) for (text, _), freq in texts)
        link_density = sum(links * freq for (_, links), freq in texts) / sum(
            len(text) * freq for (text, _), freq in texts
        )
        content_score = (1 - entropy / sum(len(text) for (text, _), _ in texts)) * (
            1 - link_density
        )
        layout_entropy = -sum(
            freq / count * math.log(freq / count, count)
            for freq in layouts[path].values()
        )
        return path[-1][1] * (
            content_score
            + (1 - content_score) * layout_entropy * (1 - 0.9 ** len(layouts[path]))
        )

    tree_df = build_site_style_tree(
        table(spark, [(0, "//one.example", page) for page in pages], PAGES_SCHEMA)
    )
    expected = [
        (path[-1][0], layouts[path].total(), compute_importance(path))
        for path in layouts
    ]
    assert_same_rows(collect_tuples(tree_df, "label", "pages", "importance"), expected)
