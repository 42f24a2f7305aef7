import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from courtcast.llm.html_text import extract_main_text, extract_page_text
from courtcast.llm.stop_words import STOP_WORDS
from tests.llm.corpus import (
    preserves_conflicting_columns,
    prose,
    add_conflicting_columns,
)
from tests.support import make_df

# All pages in this file, including their ads and comments, are synthetic test data.
FIRST, SECOND, OTHER = (prose(seed, 50) for seed in range(3))
NAV_LINKS_HTML = "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(4))
KEYWORD_SPAM = (
    "cheap flights hotels deals discount tickets holidays rental cars cruises insurance"
)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        pytest.param(
            f"<div><ul>{NAV_LINKS_HTML}</ul></div><div>Sign in</div><h1>Title</h1>"
            f"<div><p>{FIRST}<p>Short.<p>{SECOND}<p>The end.</div><div>{KEYWORD_SPAM}</div><div>© Us",
            ["Title", FIRST, "Short.", SECOND, "The end."],
            id="rules alone",
        ),
        pytest.param(
            f"<div>{FIRST}</div><div>Between</div><div>{SECOND}</div><div>After</div>"
            f"<div>{OTHER[:100]}</div>{NAV_LINKS_HTML}<div>{OTHER[:120]}</div>{NAV_LINKS_HTML}",
            [FIRST, "Between", SECOND, OTHER[:100].strip()],
            id="doubtful blocks follow their neighbours",
        ),
        pytest.param(
            f"<div>{' '.join([KEYWORD_SPAM] * 9)}</div><div>{FIRST}</div>",
            [FIRST],
            id="length without stop words is not enough",
        ),
        pytest.param(
            f"<header>{OTHER}</header><div class='has-sidebar'><div class='topAd'>{OTHER}</div>"
            f"<p>{FIRST}</p><form><p>{OTHER}</form><aside>{OTHER}</aside><p hidden>{OTHER}</div>"
            f"<div id='user-comments'><article>{OTHER}</article></div><footer>{OTHER}</footer>",
            [FIRST],
            id="furniture that reads like prose",
        ),
        pytest.param(
            f"<p>{OTHER}</p><article><header><h1>Brief</h1></header><p>{KEYWORD_SPAM}"
            f"<ul>{NAV_LINKS_HTML}</ul><p>More links<ul>{NAV_LINKS_HTML}</ul><p>Bye <i class=ad>Buy</i></article>",
            ["Brief", KEYWORD_SPAM, "Bye"],
            id="declared article",
        ),
        pytest.param(
            f"<main><p>{FIRST}<article>Teaser</article></main><p>{OTHER}",
            [FIRST, "Teaser"],
            id="declared main region",
        ),
        pytest.param(
            "<title>T</title><style>p{}</style><article><script>s='</p>x'</script><!-- <p>c -->"
            "<P> a&amp;amp; <b>&lt;b</b>&gt;\n\t&#233;&nbsp;<br>1 < 2<br> <br><![odd]>next</div>",
            ["a&amp; <b> é 1 < 2", "next"],
            id="references, breaks and broken markup",
        ),
        pytest.param(
            "<article><h1>Title</h1><section>One.</section><section>Two.</section></article>",
            ["Title", "One.", "Two."],
            id="brief sections without headings",
        ),
        pytest.param(
            f"<nav>{OTHER}</nav><ul>{NAV_LINKS_HTML}</ul><p>Log in", [], id="no article"
        ),
        pytest.param(
            f"<ul>{NAV_LINKS_HTML}</ul><p>{'日本語' * 30}",
            ["日本語" * 30],
            id="unknown language",
        ),
    ],
)
def test_extracts_main_text(html, blocks):
    assert extract_page_text(html) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "layout",
    [
        "<form id=page><nav>Home</nav><article>{article}</article>{aside}</form>",
        "<form id=page><nav>Home</nav><div>{article}</div>{aside}</form>",
        "<form><div class=content-sidebar-wrap><article>{article}</article>{aside}</div></form>",
        "<article class='post comments-open'>{article}</article>{aside}",
        "<nav><a href=/>Home</a><article>{article}</article>{aside}",
        "<div class=content-sidebar-wrap><div>{article}</div>{aside}</div>",
    ],
)
@pytest.mark.parametrize("heading", ["h1", "h2"])
def test_extracts_article_from_boilerplate_like_wrapper(layout, heading):
    article = f"<{heading}>Title</{heading}><p>{FIRST}<p>{SECOND}"
    html = layout.format(article=article, aside=f"<div class=sidebar>{OTHER}</div>")
    assert extract_page_text(html) == f"Title\n\n{FIRST}\n\n{SECOND}"


@pytest.mark.parametrize(
    "furniture",
    [
        f"<div class=comments><h2>Comments</h2>{f'<article>{OTHER}</article>' * 9}</div>",
        f"<header><h1>Site</h1><p>{OTHER}</header>",
    ],
    ids=["most of the prose", "a top headline"],
)
def test_removes_boilerplate_with_only_one_article_signal(furniture):
    html = f"<div><h1>Title</h1><p>{FIRST}<p>{SECOND}</div>{furniture}"
    assert extract_page_text(html) == f"Title\n\n{FIRST}\n\n{SECOND}"


@pytest.mark.parametrize(
    ("part", "blocks"),
    [
        (
            "<section id=related-work><h2>Related work</h2><p>None.",
            ["Related work", "None."],
        ),
        (f"<div class=social-impact><p>{SECOND}<p>Short.</div>", [SECOND, "Short."]),
        (
            "<p>The <span class=share-price>42 dollars</span> quote.",
            ["The 42 dollars quote."],
        ),
        ("<pre>x = 1 <span class='token comment'># one</span></pre>", ["x = 1 # one"]),
        (f"<div class=ad>{OTHER}</div><p>Between.<aside>{OTHER}</aside>", ["Between."]),
        (
            f"<h2>Comments</h2><h3>Ann</h3><p>{OTHER}<h2>Notes</h2><p>None.",
            ["Notes", "None."],
        ),
        (
            "<section id=ad-hoc-rules><h2>Ad hoc rules</h2><p>None.",
            ["Ad hoc rules", "None."],
        ),
        ("<section><section><h2>Responses</h2><p>None.", ["Responses", "None."]),
        (f"<section><p>Short.</section><p>{SECOND}", ["Short.", SECOND]),
        ("<pre><span class=hljs-comment># one</span></pre>", ["# one"]),
        (f"<section><h3>2 comments</h3><p>{OTHER}<div><p>Thanks!</div></section>", []),
        (
            f"<section><article>{OTHER}</article><article>Thanks!</article></section>",
            [],
        ),
        (f"<section><p>Thanks!<p>{OTHER[:120]}</section>", []),
        (f"<div class=related-posts><h2>More</h2><p>{OTHER}</div>", []),
        (f"<div class=comments-thread><h2>Talk</h2>{f'<p>{OTHER}' * 9}</div>", []),
    ],
    ids=lambda value: value[:30] if isinstance(value, str) else "",
)
def test_classifies_article_elements_by_markup_and_content(part, blocks):
    html = f"<article><h1>Title</h1><p>{FIRST}</p>{part}</article>"
    assert extract_page_text(html).split("\n\n") == ["Title", FIRST, *blocks]


def reference_block_label(text, is_link):
    words = re.findall(r"\w+", text.lower())
    stop_word_density = sum(word.encode() in STOP_WORDS for word in words) / len(words)
    if is_link:
        return "bad"
    if len(text) >= 200 and stop_word_density >= 0.16:
        return "good"
    return "nearly" if len(text) >= 70 and stop_word_density >= 0.08 else "doubtful"


@given(
    st.lists(
        st.tuples(
            st.builds(prose, st.integers(0, 9), st.integers(1, 60))
            | st.just(KEYWORD_SPAM * 3),
            st.booleans(),
        )
    ).flatmap(lambda blocks: st.permutations([*blocks, (FIRST, False)]))
)
def test_pages_without_markup_hints_match_two_pass_reference(blocks):
    labels = [reference_block_label(*block) for block in blocks]
    expected = []
    for index, (text, _) in enumerate(blocks):
        sides = labels[index::-1], labels[index:]
        nearest_labels = [
            next((label for label in side if label in ("good", "bad")), "bad")
            for side in sides
        ]
        if nearest_labels.count("good") >= (1 if labels[index] == "nearly" else 2):
            expected.append(text)
    html = "".join(
        f"<div><a {'href=/' * is_link}>{text}</a></div>" for text, is_link in blocks
    )
    assert extract_page_text(html) == "\n\n".join(expected)


@given(
    st.lists(
        st.sampled_from([*"<>/!-[]&#;=\"' x", "<p>", "</p>", "<a href>", "<script>"])
    )
)
def test_handles_malformed_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert text == text.strip()


def test_handles_edge_case_pages(spark):
    long_text = prose(9, 100_000)
    html_inputs = [
        None,
        "",
        f"<p>{long_text}",
        "<div>" * 20_000 + "😀",
        "plain",
        "plain",
    ]
    pages = make_df(
        spark, {"page_id": "bigint", "html": "string"}, enumerate(html_inputs)
    )
    result = (
        extract_main_text(add_conflicting_columns(pages)).orderBy("page_id").collect()
    )
    expected = ["", "", long_text, "😀", "plain", "plain"]
    assert [(row.text, row.n_chars) for row in result] == [
        (text, len(text)) for text in expected
    ]
    assert preserves_conflicting_columns(result)
    assert extract_main_text(pages.limit(0)).collect() == []
