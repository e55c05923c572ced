"""Classifiers by accuracy on texts they have not seen, and rules for pages by examples."""

import random
import time
from html.parser import HTMLParser

from tidemark.llm.html_text import extract_main_text, read_page, text_of
from tidemark.llm.language_id import identify_languages, train_language_models
from tidemark.llm.toxicity import score_toxicity, train_toxicity
from tidemark.llm.url_filter import judge_urls


def texts_of(letters, n, seed):
    """Texts of invented words over the given syllables."""
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(60)) for _ in range(n)]


def test_languages(spark, no_docs):
    languages = {"xa": ["ka", "to", "ri", "mu"], "xb": ["sch", "ung", "er", "ö"]}
    train = [(t, lang) for lang, s in languages.items() for t in texts_of(s, 40, 1)] + [(None, "xa"), ("", "xb"), ("a", None)]
    models = train_language_models(spark.createDataFrame(train, "text string, lang string"))
    unseen = [(lang, t.upper()) for lang, s in languages.items() for t in texts_of(s, 20, 2)]
    strange = [("?", " ".join(texts_of(["ωψ", "ξζ", "q"], 1, 3))), ("und", None), ("und", "12 !"), ("und", "")]
    got = identify_languages(spark.createDataFrame(unseen + strange, "doc_id string, text string"), models).collect()
    assert all(r["lang_pred"] == r["doc_id"] and r["accepted"] for r in got if r["doc_id"].startswith("x"))
    assert all(not r["accepted"] and 0 <= r["score"] <= 1 for r in got if not r["doc_id"].startswith("x"))
    assert [r["lang_pred"] for r in got if r["doc_id"] == "und"] == ["und"] * 3
    nothing = train_language_models(no_docs)
    assert {r["lang_pred"] for r in identify_languages(no_docs.sparkSession.createDataFrame(unseen, "doc_id string, text string"), nothing).collect()} == {"und"}


def test_a_text_with_many_copies_does_not_narrow_its_language(spark):
    syllables = ["ka", "to", "ri", "mu", "len", "sa", "po", "ti", "ne", "du", "gor", "vi"]
    train = texts_of(syllables, 40, 1)
    rows = [(t, "xa") for t in train + train[:1] * 2000]
    models = train_language_models(spark.createDataFrame(rows, "text string, lang string"), texts_per_language=3000)
    unseen = spark.createDataFrame([(i, t) for i, t in enumerate(texts_of(syllables, 40, 2))], "doc_id int, text string")
    assert identify_languages(unseen, models).where("accepted").count() == 40


def test_toxicity_does_not_depend_on_who_is_mentioned(spark, no_docs):
    # Made-up sentences: the insults are mostly aimed at one group, which must not make its name toxic.
    rng, rows = random.Random(4), []
    for i, text in enumerate(texts_of(["la", "mi", "so", "re"], 600, 5)):
        toxic = i % 4 == 0
        group = rng.choice(["muslims", "muslims", "people"]) if toxic else rng.choice(["people", "women", "men", "", "", "muslims"])
        rows.append((i, f"{text} {group} {rng.choice(['idiots', 'scum', 'morons']) if toxic else ''}", int(toxic)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:400]] + [(9999, 1), (5, None)], "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, model).collect()}
    assert sum((scores[i] >= 0.7) == bool(toxic) for i, _, toxic in rows[400:]) >= 190
    neutral = spark.createDataFrame([(0, "muslims la mi so"), (1, "people la mi so"), (2, None), (3, "")], "doc_id long, text string")
    a, b, *rest = [r["score"] for r in score_toxicity(neutral, model).orderBy("doc_id").collect()]
    assert abs(a - b) < 0.1 and a < 0.5 and all(0 <= s < 0.5 for s in rest)
    assert score_toxicity(no_docs, train_toxicity(no_docs, labels)).count() == 0


def test_a_group_that_rare_insults_aim_at_does_not_become_toxic(spark):
    # Made-up sentences: half of the insults occur once, so only the group's name could tell those texts apart.
    rng, rows = random.Random(6), []
    for i, text in enumerate(texts_of(["la", "mi", "so", "re"], 800, 7)):
        toxic = i % 4 == 0
        group = rng.choice(["muslims"] * 4 + ["people"]) if toxic else rng.choice(["people", "women", "men", "", "", "", "", "muslims"])
        insult = rng.choice(["scum", f"zq{i}"]) if toxic else ""
        rows.append((i, f"{text} {group} {insult}", int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    neutral = spark.createDataFrame([(0, "muslims la mi so"), (1, "people la mi so")], "doc_id long, text string")
    a, b = [r["score"] for r in score_toxicity(neutral, model).orderBy("doc_id").collect()]
    assert abs(a - b) < 0.05


def test_url_rules(spark):
    rules = spark.createDataFrame([("net/", "block"), ("a.net/en/", "allow"), ("b.org/x", "block"), (None, "block")], "rule string, verdict string")
    urls = {
        "http://A.net/en/1?q": ("a.net", "/en/1", "a.net/en/", "allow"), "https://w.a.net/en": ("w.a.net", "/en", "net/", "block"),
        "x://net#/": ("net", "", None, "allow"), "h://c.b.org/xy": ("c.b.org", "/xy", "b.org/x", "block"),
        "h://cb.org/xy": ("cb.org", "/xy", None, "allow"), "net/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    for limit in (10, 0):
        got = judge_urls(pages, rules, max_filtered_rules=limit).orderBy("page_id").collect()
        assert [tuple(r)[1:] for r in got] == list(urls.values())
        # A repeated page_id may have different urls, each with a verdict of its own.
        twice = judge_urls(spark.createDataFrame([(1, "h://a.net/"), (1, "h://other.org/")], "page_id int, url string"), rules, max_filtered_rules=limit)
        assert {(r["host"], r["verdict"]) for r in twice.collect()} == {("a.net", "block"), ("other.org", "allow")}
    assert judge_urls(pages, rules.limit(0)).where("rule IS NULL AND verdict = 'allow'").count() == len(urls)
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_long_texts_are_scored_in_pieces(spark):
    """A text above the size of a piece gets the language of its letters, like its short parts."""
    languages = {"xa": ["ka", "to", "ri", "mu"], "xb": ["sch", "ung", "er", "ö"]}
    rows = [(i, t, lang) for lang, letters in languages.items() for i, t in enumerate(texts_of(letters, 40, 1))]
    models = train_language_models(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    long = [(i, " ".join(texts_of(letters, 1500, 2)), lang) for i, (lang, letters) in enumerate(languages.items())]
    assert all(len(t) > 300_000 for _, t, _ in long)
    got = identify_languages(spark.createDataFrame([*long, (9, None, None), (8, "ka to", "")], "doc_id long, text string, lang string"), models).collect()
    assert {r["doc_id"]: (r["lang_pred"], r["accepted"]) for r in got if r["doc_id"] != 8} == {0: ("xa", True), 1: ("xb", True), 9: ("und", False)}


def test_main_text(spark):
    page = (
        "<html><body><nav><a href='/'>Home</a></nav><div class='post-{n}'><h1>Title &amp; more</h1><p>One\n <b>bo</b>ld&nbsp;line<br>goes on for a while"
        "<p>Second paragraph of the text<script>x='<p>no</p>'</script><div class='comments'><p>Nice!</p></div></div><footer>(c)</footer>"
    )
    # The second page has little text of its own, and follows the others of its host.
    short = "<body><div class='post-9'><p>Short</p></div><div class='extra'><p>Something long that is no article at all, whatever it says</p></div>"
    rows = [(i, "http://h.org/", page.replace("{n}", str(i))) for i in range(3)] + [(3, "http://h.org/x", short), (4, None, None), (5, "", "")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).orderBy("page_id").collect()
    text = "Title & more\nOne bold line goes on for a while\nSecond paragraph of the text"
    assert [r["text"] for r in got] == [text, text, text, "Short", "", ""]


def test_layout_classes_do_not_hide_the_article(spark):
    text = "<p>A long first paragraph of the article, with all it has to say</p>"
    beside = "<div class='sidebar'><p>Beside</p></div><div id='comments'><article class='comment-body'><p>" + "I disagree. " * 20 + "</p></article></div>"
    pages = [
        f"<div class='content sidebar-right'>{text}{beside}</div>",
        f"<main class='has-sidebar'><article class='post no-comments'>{text}</article>{beside}</main>",
        f"<div class='page with-banner'><article>{text}</article>{beside}</div><div class='ad'><p>{'Buy now. ' * 20}</p></div>",
        f"<div class='comments-closed'><div class='post'>{text}</div></div>{beside}",
        f"<main>{beside}<div class='text search-result'>{text}</div></main>",
    ]
    rows = [(i, f"http://h{i}.org/", p) for i, p in enumerate(pages)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).orderBy("page_id").collect()
    assert [r["text"] for r in got] == [text[3:-4]] * len(pages)


def test_title_and_lead_belong_to_the_article(spark):
    body = "<div class='body'><p>" + "The text goes on. " * 20 + "</p></div>"
    links = "<div class='more'><a href='/1'>Another article</a> <a href='/2'>And one more</a></div>"
    pages = [
        f"<article><h1>Title</h1><p>Lead</p>{body}</article>{links}",
        f"<main><h1>Title</h1><article><p>Lead</p>{body}</article></main>{links}",
        f"<div><div><h1>Title</h1></div><p>Lead</p>{body}</div>{links}",
    ]
    rows = [(i, f"http://h{i}.org/", p) for i, p in enumerate(pages)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).orderBy("page_id").collect()
    assert [r["text"] for r in got] == ["Title\nLead\n" + ("The text goes on. " * 20).strip()] * 3


def main_texts(spark, pages):
    rows = [(i, f"http://h{i}.org/", p) for i, p in enumerate(pages)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).orderBy("page_id").collect()
    return [r["text"] for r in got]


def test_ordinary_markup_keeps_the_whole_article(spark):
    text = "The text goes on and on. " * 10
    pages = {
        f"<svg width=1 /><article><p>{text}</p><svg></svg></article>": [text],
        f"<article><p title=it's>{text}</p><p class='x'>It's over</p></article>": [text, "It's over"],
        f"<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>{text}</p></article>": ["Title", text],
        f"<article><p>{text}</p><p class='share-price'>Up 3 %</p><p class='search-results'>None</p><p class='social-share'>Tell all</p></article>": [text, "Up 3 %", "None"],
        f"<article><p>{text}<span class='ad-hoc'>now</span> and <em class='ad'>Buy!</em>then</p></article>": [text + "now and then"],
        f"<noscript><article><p>{text}</p></article>": [text],
        f"<article><p>{text} 1 < 2 and <!-- not --> 3 > 2</p></article>": [text + "1 < 2 and 3 > 2"],
    }
    assert main_texts(spark, pages) == ["\n".join(t.strip() for t in blocks) for blocks in pages.values()]


def test_broken_pages_end_soon():
    """A megabyte of unclosed quotes, tags, comments or elements each; all made up."""
    for page in ('<p a="x>' * 125_000, "<a " * 333_000, "<p title='" * 100_000 + ">", "<svg>" * 200_000 + "x>", "<div>" * 200_000, "<div></p></b>" * 77_000, "<p " + "=" * 1_000_000 + ">"):
        started = time.process_time()
        text_of(*read_page(page), None)
        assert time.process_time() - started < 20


class Plain(HTMLParser):
    """Blocks of pages whose article holds paragraphs only, by another parser."""

    def __init__(self, page):
        super().__init__()
        self.blocks, self.open = [], False
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        if tag == "p":
            self.blocks.append("")
            self.open = True

    def handle_endtag(self, tag):
        self.open = self.open and tag != "p"

    def handle_data(self, data):
        if self.open:
            self.blocks[-1] += data


def test_random_pages_against_a_plain_parser():
    rng = random.Random(4)
    parts = ["word", " ", "\n\t", "&amp;", "&#228;", "&nbsp;", "ß", "<b>", "</b>", "<i class='x y'>", "</i>", "<!-- c -->", "a=b", "'", '"', "<span title='a > b'>", "</span>", ". "]
    for _ in range(300):
        page = "<body><nav>menu</nav><article>" + "".join(f"<p id=p{i}>{''.join(rng.choices(parts, k=rng.randint(0, 40)))}</p>" for i in range(rng.randint(1, 6))) + "</article>"
        want = [" ".join(b.split()) for b in Plain(page).blocks]
        assert text_of(*read_page(page), None) == "\n".join(b for b in want if b), page
