import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfmark.llm import html_templates
from shelfmark.llm.html_templates import infer_templates, sight_classes
from shelfmark.llm.html_text import extract_text, main_text
from tests.comparing import assert_same_rows
from tests.helpers import configured
from tests.llm.corpora import PAGES_SCHEMA, prose

MARKUP_FRAGMENTS = [
    *(
        "<p>",
        "</p>",
        "<div>",
        "</div>",
        "<li>",
        "<h1>",
        "<article>",
        "</article>",
        "<nav>",
        "<a href=x>",
        "<td>",
    ),
    *(
        "<br>",
        "<!--",
        "-->",
        "<script>",
        "<span hidden>",
        "</span>",
        "<",
        ">",
        '="',
        "&#x110000;",
    ),
    *("&", "text ", "\xa0"),
]


def line(seed, n_words):
    return " ".join(prose(seed, n_words).split())


def article(seed):
    """Generate an article's text blocks. Some articles are shorter than their sidebar; a third share a paragraph."""
    paragraphs = [
        line((seed, i), 4 if seed % 6 == 0 else 90) for i in range(1 + seed % 4)
    ]
    return [
        line(seed, 5),
        *paragraphs,
        *["A line that many articles have."] * (seed % 3 == 0),
    ]


def make_non_semantic_page(seed):
    """Build a page whose tags and class names do not distinguish the article from the boilerplate."""
    title, *paragraphs = article(seed)
    comments = "".join(
        f"<div class=r><div class=u>user{seed}{i}</div><div class=v>{line((i, seed, 'c'), 80)}</div></div>"
        for i in range(seed % 5)
    )
    return f"""<div class=t>The Daily Example, trusted since 1901</div>
        <div class=w><div class=s><p>{line((seed, "s"), 25)}</div>
        <div class=m><h1>{title}</h1><div class=k>Tell your friends about this story</div>
        {"".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)}{comments}</div></div>
        <div class=z>{line("terms", 300)}</div>"""


def make_semantic_page(seed):
    title, *paragraphs = article(seed)
    return f"""<!DOCTYPE html><head><title>{title}</title><script>var t = "</p>";</script></head>
        <nav><ul><li><a href="/">Home</a></ul></nav><div class="ad">{line((seed, "ad"), 30)}</div>
        <article><h1>{title}</h1><p><b>{"<p>".join(paragraphs)}</article><footer>&copy; {line(-seed, 9)}"""


@pytest.mark.parametrize("broadcast_entries", [html_templates.BROADCAST_ENTRIES, 0])
def test_templates_recover_articles_missed_by_single_page_extraction(
    spark, monkeypatch, broadcast_entries
):
    monkeypatch.setattr(html_templates, "BROADCAST_ENTRIES", broadcast_entries)
    urls = ["http://Daily.example/", "https://me@daily.example:8080/?a"]
    cases = [(n, urls[n % 2], make_non_semantic_page(n), article(n)) for n in range(24)]
    assert not any(
        main_text(html, {}) == "\n".join(blocks) for _, _, html, blocks in cases
    )
    cases += [
        (n, f"http://{min(n, 40)}.example/", make_semantic_page(n), article(n))
        for n in range(38, 50)
    ]
    cases += [
        (n, "http://copies.example/", make_semantic_page(4) + str(n), article(4))
        for n in range(60, 70)
    ]
    cases += [
        cases[0],
        cases[0],
        (None, None, None, []),
        (70, urls[0], "", []),
        (71, "no url", "é &lt;", ["é <"]),
    ]
    cases.append(
        (72, "http://long.example/", "<p>many words" * 50_000, ["many words"] * 50_000)
    )
    pages_df = spark.createDataFrame(
        [case[:3] for case in cases], PAGES_SCHEMA
    ).coalesce(2)
    pages_df = pages_df.withColumns(
        dict.fromkeys(["text", "host", "entries", "tokens"], F.lit(1))
    )
    expected = [
        (page_id, url, "\n".join(blocks), len("\n".join(blocks)))
        for page_id, url, _, blocks in cases
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(extract_text(pages_df, infer_templates(pages_df)), expected)


def test_only_ordered_and_nested_classes_are_valid():
    candidates = {
        token: {"class_id": token // 10, "size": 2}
        for token in (10, 11, 20, 21, 30, 31)
    }

    def get_parent_classes(*tokens):
        return {
            record["class_id"]: record["parent_class"]
            for record in sight_classes(list(tokens), candidates)
        }

    assert get_parent_classes(10, 20, 99, 30, 31, 21, 20, 21, 11) == {1: 0, 2: 1, 3: 2}
    assert get_parent_classes(10, 20, 21, 21, 20, 11) == {1: 0}
    assert get_parent_classes(10, 20, 11, 21) == {1: 0}
    assert get_parent_classes(10, 20, 21, 11, 20, 21) == {1: 0}


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a\n\t b<i>c</i> </p><p>d<br>e</p><p>&nbsp;</p>", "a bc\nd\ne"),
        ("<p>&amp;lt; &#233; &#x4E2D; &euro; 1 < 2 &nope;", "&lt; é 中 € 1 < 2 &nope;"),
        (
            "<p title='a>b'>x<!-- <p>no --><style>p{}</style><SCRIPT>'<p>'</SCRIPT >y",
            "xy",
        ),
        (
            "<p>a <button>no</button><span hidden>no <span>no</span> no</span>b</p><form><p>no</form>",
            "a b",
        ),
        (
            "<article><header><h1>T</h1>by me</header><p>x</p><aside>no</aside><div id=comments>no</div>",
            "T\nx",
        ),
        (
            "<header><h1>Site</h1></header><main><p>x</p><ul><li>a<li>b</ul></main><div>no</div>",
            "x\na\nb",
        ),
        (
            "<form><div class='has-sidebar'><h1>T</h1><p>all of it</p></div><div class=cookie-bar>no</div></form>",
            "T\nall of it",
        ),
        (
            "<article><p><a href=1>all</a> <a href=2>links</a><ul><li><a href=1>no</a><li><a href=2>no</a>",
            "all links",
        ),
        ("<nav>only</nav><article></article><footer>furniture</footer>", ""),
        ("<p>kept</p><script>never closed <p>", "kept"),
        pytest.param("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep", id="deep"),
        pytest.param(
            "<p>x&#" + "9" * 5000 + ";" + "<a b='" * 20_000,
            "x\N{REPLACEMENT CHARACTER}",
            id="endless",
        ),
    ],
)
def test_extracts_main_text_without_template(html, text):
    assert main_text(html, {}) == text


@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)).map("".join))
def test_arbitrary_markup_produces_trimmed_blocks(html):
    text = main_text(html, {})
    assert not text or all(
        block and block == block.strip(" ") and "  " not in block
        for block in text.split("\n")
    )
