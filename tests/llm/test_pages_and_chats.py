"""Main-text extraction and chat formatting on small, made-up pages and conversations."""

from __future__ import annotations

import pytest

from cartwheel.llm.chat import escape, format_conversations, read_back, unescape
from cartwheel.llm.main_text import cheapest_labels, extract_main_text, main_text
from cartwheel.llm.template import Constant, TemplateError, compile_template, fold

PAGE = """<html><head><title>T</title><script>if(a<b)x="</p>"</script></head><body><header><a href=/>Home</a></header>
<div class="cookie-notice">We use cookies, please accept them all.</div><main><article><h1>Big   title</h1>
<p>First para with <a href=x>a link</a> &amp; more &eacute;.<p>Yes.<div class="ad">Buy this</div>
<form>Name <input> send</form><p>Next <b>bold</b>face text.</p></article></main>
<aside>Side story that is long enough to look like the article itself.</aside>
<section id="comments"><p>Great post! I loved it and will write a long comment.</p></section><footer>(c) x</footer></body>"""


def test_main_text_leaves_out_everything_around_the_article(spark):
    expected = "Big title\nFirst para with a link & more é.\nYes.\nNext boldface text."
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "plain &am"), (5, "u", "<p>a</p><div"), (1, "u", PAGE)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [(r.page_id, r.text) for r in found] == [(1, expected), (2, ""), (3, ""), (4, "plain &am"), (5, "a"), (1, expected)]
    assert all(r.n_chars == len(r.text) for r in found)


@pytest.mark.parametrize(
    "around",
    [
        '<body class="no-sidebar"><article>{}</article>',
        '<body class="sidebar"><main id="comments">{}</main>',
        '<article class="post has-comments">{}</article>',
        '<div class="with-sidebar comments-open">{}</div>',
    ],
)
def test_names_that_tell_about_the_rest_of_the_page_do_not_cost_its_text(around):
    assert main_text(around.format("<p>First part.<p>Second part.")) == "First part.\nSecond part."


def test_a_form_around_the_page_is_not_a_form_in_it():
    search, login = "<form><input> Search <button>Go</button></form>", "<form><p>Name <input></p><p>Password <input></p></form>"
    article = "<h1>Title</h1><p>" + "First part. " * 9 + "</p><p>Second part.</p>"
    kept = "Title\n" + ("First part. " * 9).strip() + "\nSecond part."
    menu = "<nav><a href='/'>Home</a></nav>"
    assert main_text(f'<body><form id="form1">{menu}<article>{article}</article></form></body>') == kept
    assert main_text(f'<body><form id="form1">{menu}<div>{article}</div></form></body>') == kept
    assert main_text(f"<body>{search}<article>{article}{login}</article>{login}</body>") == kept


def test_lists_of_links_in_an_article_stay():
    links = "".join(f'<li><a href="/{i}">Source number {i}</a></li>' for i in range(4))
    sources = "\n".join(f"Source number {i}" for i in range(4))
    page = "<ul>{0}</ul><article><p>First part.</p><ul>{0}</ul><p>Second part.</p></article><div class='related'>{0}</div>"
    assert main_text(page.format(links)) == f"First part.\n{sources}\nSecond part."
    inside = f"<article><p>First part.</p><ul class='related'>{links}</ul><p>Second part.</p></article>"
    assert main_text(inside) == "First part.\nSecond part."


@pytest.mark.parametrize("name", ["sidebar", "wide site-footer", "mainNav", "post-comments", "widget-area-2"])
def test_names_of_boilerplate_cost_its_text(name):
    assert main_text(f'<article><p>Text.</article><div class="{name}"><p>Something else.</div>') == "Text."


@pytest.mark.parametrize(
    "skipped",
    [
        '<svg class="icon" viewBox="0 0 9 9"/>',
        "<div><svg><path d=x></div>",
        "<a href=x><svg><g><path d=x></a>",
        "<svg><path d=x>",
        "<svg><title/><style/><text>drawn</text></svg>",
        "<svg><foreignObject><div>label</div></foreignObject><text>drawn</text></svg>",
        "<svg><svg><text>drawn</text></svg><text>drawn</text></svg>",
        "<div><object data=x>no player</div>",
        "<div><select><option>one<option>two</div>",
        "<div><noscript>turn it on</div>",
        "<div><template><b>later</b></div>",
        "<template><div>later</div><script>'</template>'</script>later</template>",
    ],
)
def test_skipped_elements_end_with_their_parent_at_the_latest(skipped):
    page = f"{skipped}<article><p>First part.</p>{skipped}<p>Second part.</p></article>"
    assert main_text(page) == "First part.\nSecond part."
    assert main_text(f"{page}<svg></svg><select></select>") == "First part.\nSecond part."


def test_head_ends_where_the_body_begins():
    for end in ("</head><body>", "<body>", "</head>", ""):
        assert main_text(f"<html><head><title>T</title><script>'<p>'</script>{end}<p>Text.") == "Text."
    assert main_text("<head><title>T</head><p>Text.") == "Text."


def test_minimum_cut_is_cheapest_of_all_labellings():
    evidence, edges = [3.0, -1.0, 0.5, -2.0, -0.3, 1.0], [(i, i + 1, 0.9) for i in range(5)] + [(0, 3, 0.7), (1, 5, 0.4)]

    def cost(labels) -> float:
        own = sum(abs(e) for e, content in zip(evidence, labels) if (e > 0) != content)
        return own + sum(w for a, b, w in edges if labels[a] != labels[b])

    every = [[bool(n >> i & 1) for i in range(6)] for n in range(64)]
    assert cost(cheapest_labels(evidence, edges)) == pytest.approx(min(map(cost, every)))


def test_long_menus_take_linear_time():
    assert main_text("<ul>" + "<li><a href=x>menu</a>" * 20_000 + "</ul><p>" + "word " * 100 + "</p>").startswith("word")
    assert main_text("<p>word</p>" + "<div><svg><style></div>" * 20_000) == "word"


def test_chat_texts_come_back_unchanged(spark):
    rows = [
        (1, 2, "assistant", "<|end|><|turn|>user<|text|>\\<| \\"),
        (1, 1, "user", "hi\n"),
        (1, 1, "user", "hi\n"),
        (2, 0, None, None),
        (None, 0, "assistant", "é"),
    ]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in read_back(format_conversations(frame)).collect()}
    assert (found[1].n_turns, found[1].loss_chars) == (3, len(rows[0][3]))
    assert (found[2].n_turns, found[2].loss_chars, found[None].loss_chars) == (1, 0, 1)
    assert read_back(format_conversations(frame.limit(0))).count() == 0
    for text in ("<|", "<\\|", "\\\\<<||", "\\"):
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_template_language():
    scope = {"turn.role": "user", "turn.text": " hi ", "loop.first": True, "loop.last": False, "loop.index": 1}
    source = (
        "A{% for turn in turns %}{% if not loop.first %}x{% elif turn.role == 'user' %}{{ (turn.text | trim) + '!' }}"
        "{% else %}y{% endif %}{% if 1 == 2 %}never{% endif %}{% generation %}{{ loop.index + 1 }}{% endgeneration %}"
        "{% endfor %}Z"
    )
    out = compile_template(source, {"trim": str.strip})(scope)
    assert ("".join(out.parts), out.spans) == ("Ahi!2", [(4, 5)])
    assert fold([Constant("a"), Constant("b")]) == [Constant("ab")]
    for wrong in ("no loop", "{% for turn in turns %}", "{% for turn in turns %}{{ turn.__class__ }}{% endfor %}", "{{ open }}"):
        with pytest.raises(TemplateError):
            compile_template(wrong, {})
