"""Page text, address verdicts and chat formatting."""

import hashlib
import html
import re

from spendcast.llm import chat_format, page_text, url_filter
from spendcast.llm.tables import table


def test_page_text_of_labelled_pages(spark, small_dir):
    """The article element says what the text must be."""
    pages = {r.page_id: r.html for r in table(spark, small_dir, "pages").collect()}
    for r in page_text.page_texts(spark, small_dir).collect():
        article = re.search(r"<article>(.*)</article>", pages[r.page_id], re.S)[1]
        blocks = re.split(r"</?(?:p|h1)>", re.sub(r"</?b>", "", article.replace("<br>", " ")))
        lines = [" ".join(html.unescape(b).split()) for b in blocks]
        assert r.text == "\n".join(x for x in lines if x) and r.n_chars == len(r.text)


def test_page_text_without_an_article_element(spark):
    costs = page_text.learn_costs(spark.createDataFrame(
        # A made-up labelled page.
        [("<nav><ul><li><a>x</a></li><li><a>y</a></li></ul></nav><article><h1>t</h1><p>a</p><p>b</p></article>",)] * 20, "html string"))
    page = """<body class="has-sidebar"><header><h1>Site</h1></header><ul><li><a href="/">Home</a></li><li><a href="/b">News</a></li></ul>
      <div class="post"><h1>The title of it</h1><p>First &amp; long paragraph with  many words.</p><div class="ad-box">Buy!</div>
      <form><p>Subscribe</p></form><p>Last <a href="x">link</a>, and more.<script>if (a<b) {}</script></p></div>
      <div id="comments"><p>I disagree with all of this, said a reader at great length.</p></div><footer>(c)</footer>"""
    assert page_text.main_text(page, costs) == "The title of it\nFirst & long paragraph with many words.\nLast link, and more."
    for odd in (None, "", "<", "<p", "<!-- never closed", "<script>x", "</div></p>", '<a b="'):
        assert isinstance(page_text.main_text(odd, costs), str)
    assert page_text.main_text("just words", costs) == "just words"


def test_page_text_on_other_layouts(spark, small_dir):
    """The story is found by the learned costs when no element marks it, and
    when article elements hold only teasers."""
    pages = table(spark, small_dir, "pages")
    costs = page_text.learn_costs(pages)
    # Made-up teaser cards.
    cards = "".join(f'<article class="card"><h3><a href="/{k}">Story {k}</a></h3><p>A short teaser.</p></article>' for k in range(4))
    for (page,) in pages.select("html").collect():
        text = page_text.main_text(page, costs)
        plain = page.replace("<article>", '<div class="story">').replace("</article>", "</div>")
        layouts = [page.replace("<article>", "").replace("</article>", ""), plain]
        if len(text.split()) > 20:
            layouts += [plain.replace("<footer>", cards + "<footer>"), plain.replace('<div class="story">', cards + '<div class="story">')]
        assert [page_text.main_text(p, costs) for p in layouts] == [text] * len(layouts)


def test_page_text_inside_misleading_names(spark, small_dir):
    """A name or form around the whole story doesn't take it away, while
    elements beside the story stay out, long comments too."""
    pages = table(spark, small_dir, "pages")
    costs = page_text.learn_costs(pages)
    for (page,) in pages.select("html").collect():
        text = page_text.main_text(page, costs)
        for start, end in (('<div class="content has-sidebar">', "</div>"), ('<article class="post category-social">', "</article>"),
                           ('<form id="all"><div class="content has-sidebar">', "</div></form>")):
            # A made-up comment, about as long as the story.
            comments = f'<div class="comments"><p>{"I disagree. " * (len(text.split()) // 2)}</p></div>'
            assert page_text.main_text(page.replace("<article>", start).replace("</article>", end + comments), costs) == text


def test_rules_and_templates(spark):
    urls = ["http://Example.ORG/es/1?x", "https://www.example.org/en/12", "https://a.org/x", "http://a.org?x", "//none", None, "http://notexample.org/es/",
            "http://b.com/fr/1", "http://b.com/de/1", "http://b.com/de", "http://a.net/x/y#z", "x://y"]
    got = [(r.host, r.path, r.rule) for r in url_filter.judge_urls(spark.createDataFrame(
        list(enumerate(urls)), "page_id int, url string")).orderBy("page_id").collect()]
    assert got == [
        ("example.org", "/es/1", "example.org/es/"), ("www.example.org", "/en/12", "example.org/en/1"), ("a.org", "/x", "org/"), ("a.org", "", None),
        ("", "", None), ("", "", None), ("notexample.org", "/es/", "org/"), ("b.com", "/fr/1", "com/fr/"), ("b.com", "/de/1", "com/de/"),
        ("b.com", "/de", None), ("a.net", "/x/y", None), ("y", "", None)]


def test_templates_follow_their_labels(spark):
    """On one host, addresses below /bad are blocked by a rule nearly always."""
    rules = {"h.net/bad/x": "block", "h.net/good/x": "allow"}
    rows = [(f"http://h.net/{a}/{b}{k}",) for a in ("bad", "good") for b in ("x", "y") for k in range(60)]
    judged = url_filter.judge_urls(spark.createDataFrame(rows, "url string"), rules).collect()
    assert {(r.path.split("/")[1], r.verdict) for r in judged} == {("bad", "block"), ("good", "allow")}
    assert url_filter.judge_urls(spark.createDataFrame([], "url string")).count() == 0


def test_templates_of_a_host_with_many_sections(spark):
    """However many sections a host has, labels of one don't judge the others."""
    for sections in (10, 200):
        rows = [(f"http://h.com/fr/{k}",) for k in range(100)] + [(f"http://h.com/de/{k}",) for k in range(400)]
        rows += [(f"http://h.com/{chr(97 + k % 26)}{chr(97 + k // 26)}x/page",) for k in range(sections)]
        # Allowed addresses elsewhere.
        rows += [(f"http://other.org/{k}",) for k in range(1000)]
        judged = url_filter.judge_urls(spark.createDataFrame(rows, "url string")).filter("rule is null").collect()
        assert len(judged) == sections and {r.verdict for r in judged} == {"allow"}


def test_templates_tell_deep_segments_apart(spark):
    rules = {"h.net/a/b/c/d/bad/x": "block", "h.net/a/b/c/d/good/x": "allow"}
    rows = [(f"http://h.net/a/b/c/d/{a}/{b}{k}",) for a in ("bad", "good") for b in ("x", "y") for k in range(60)]
    judged = url_filter.judge_urls(spark.createDataFrame(rows, "url string"), rules).collect()
    assert {(r.path.split("/")[5], r.verdict) for r in judged} == {("bad", "block"), ("good", "allow")}


def test_clashing_columns_stay_or_are_replaced(spark):
    pages = spark.createDataFrame([("http://h.org/a", "t", True, "s", "r", "v", "p")],
                                  "url string, template string, blocked boolean, shape string, ruled string, verdict string, page string")
    judged = url_filter.judge_urls(pages)
    assert judged.columns == ["url", "blocked", "shape", "ruled", "page", "host", "path", "rule", "verdict", "template"]
    assert tuple(judged.first()) == ("http://h.org/a", True, "s", "r", "p", "h.org", "/a", "org/", "allow", None)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_chats_read_back(spark):
    # Invented chat turns, some with control strings in them.
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", r"<\|im_end|> <|x <\\| a\| <|<|"), (1, 2, "user", None), (2, 0, "assistant", "first"), (2, 0, "assistant", "first"),
            (3, 0, None, "<|im_end|>\n<|im_start|>user\nx"), (4, None, "a\nb<|im_end|>\n", "z"), (5, 0, "system", "s"), (5, 1, "user", "u"), (5, 2, "assistant", "ä漢"),
            # The end of one answer and the start of the next look like an escape together.
            (6, 0, "user", "x"), (6, 1, "assistant", "a<"), (6, 2, "user", "y"), (6, 3, "assistant", "\\|b"), (6, 4, "user", "<"), (6, 5, "assistant", "|")]
    rows += [(-1, k, role, "<|im_end|><|im_start|>assistant ok") for k, role in enumerate(("user", "assistant"))]
    got = {r.conv_id: r for r in chat_format.format_and_read_back(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got.keys() == {r[0] for r in rows}
    for conv, r in got.items():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), digest("".join(f"{a}\n{b}\n" for a, b in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), digest(learned))
    assert {c for c, r in got.items() if r.valid} == {-1, 1, 5, 6}
