"""Per-text operators: tokens, personal data, page text and quality."""

import itertools
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from lurelens.llm.page_text import extract_main_text, main_text, minimum_cut
from lurelens.llm.personal_data import IP, disguised_spans, find_emails, find_personal_data, find_spans
from lurelens.llm.quality import PassageAttention, encode_passages, is_held_out, score_quality, train_quality_model
from lurelens.llm.token_counts import TokenCounter, count_tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_agree_with_the_library():
    r = random.Random(1)
    parts = ["a", "b", "the", "'s", "'ll", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "​", "é", "ß", "½", "٣", "中", "😀", "<|endoftext|>", "...", "aaa", "\x00"]
    texts = ["".join(r.choice(parts) for _ in range(r.randint(0, 40))) for _ in range(3000)] + ["a" * 5000, ""]
    wanted = [len(e.ids) for e in Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)]
    assert TokenCounter(TOKENIZER).count(texts) == wanted


def test_token_counts_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "é"), (3, "é"), (4, "x y " * 600)], "doc_id long, text string")
    assert sorted(map(tuple, count_tokens(docs).collect()))[:4] == [(1, 0, 0, False), (2, 0, 0, False), (3, 2, 1, False), (3, 2, 1, False)]
    assert count_tokens(docs.limit(0)).count() == 0


def test_plain_identifiers_match_their_patterns():
    r = random.Random(3)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for letters in ("ab@.-_1 %", "12.3 ", "@.a"):
        for _ in range(5000):
            text = "".join(r.choice(letters) for _ in range(r.randint(0, 30)))
            assert [m.span() for m in email.finditer(text)] == list(find_emails(text))
            assert [m.span() for m in ip.finditer(text)] == [m.span() for m in IP.finditer(text)]


# Made-up identifiers; none belongs to anyone.
@pytest.mark.parametrize("text, found", [
    ("write to john [at] example [dot] com now", ["john [at] example [dot] com"]),
    ("jane.doe at example dot org, thanks", ["jane.doe at example dot org"]),
    ("call plus one four one five five five five two six seven one today", ["plus one four one five five five five two six seven one"]),
    ("mail jоhn@exаmple.com x", ["jоhn@exаmple.com"]),
    ("１９２．１６８．１．１ is up", ["１９２．１６８．１．１"]),
    ("he was at the dot of noon", []),
])
def test_disguised_identifiers_map_back_to_the_source(text, found):
    plain, every = find_spans(text)
    assert plain == [] and [text[a:b] for _, a, b in every] == found


def test_personal_data_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "😀 a@b.example 10.0.0.256, 4111 1111 1111 1111")], "doc_id long, text string")
    rows = {x.doc_id: x for x in find_personal_data(docs).collect()}
    assert rows[1].spans == rows[2].spans == "" and rows[1].base_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert (rows[3].n_email, rows[3].n_ip, rows[3].n_card, rows[3].spans) == (1, 0, 1, "email:2:13,card:26:45")


def test_minimum_cut_is_the_best_labelling():
    r = random.Random(1)
    for _ in range(500):
        n = r.randint(1, 6)
        scores = [round(r.uniform(-3, 3), 1) for _ in range(n)]
        edges = [(a, b, round(r.uniform(0, 2), 1)) for a, b in itertools.combinations(range(n), 2) if r.random() < 0.4]

        def cost(labels, scores=scores, edges=edges):
            return sum(abs(s) for s, keep in zip(scores, labels) if s and (s > 0) != keep) + sum(c for a, b, c in edges if labels[a] != labels[b])

        assert cost(minimum_cut(scores, edges)) == pytest.approx(min(map(cost, itertools.product([False, True], repeat=n))))


PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><a href="/">Home</a></nav><div id="cookie-notice"><p>We use cookies on this site,
please accept all of them now.</p></div><div class="post"><h2>Title</h2><p>First&nbsp;part &amp; <b>mo</b>re of it.<p>Short.</p><form>Name <input></form>
<div class="comments"><p>Great article, I loved it and will read it again.</p></div></div><aside>About me and my two dogs.</aside><footer>&copy; 2020</footer></body></html>"""


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "no markup < 5")], "page_id long, url string, html string")
    rows = {x.page_id: (x.url, x.text, x.n_chars) for x in extract_main_text(pages).collect()}
    assert rows == {1: ("u", "Title First part & more of it. Short.", 37), 2: (None, "", 0), 3: ("v", "", 0), 4: ("w", "no markup < 5", 13)}
    for broken in ("<!--", "<b ", "<b \"", "<b x='", "<p>a", "&", "<div>", "<span hidden>", "<form><input>a"):
        main_text(broken * 20_000)


ARTICLE = "<h1>Rivers</h1>" + "<p>The river rises in the hills and runs through four towns before it meets the sea.</p>" * 5


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><meta charset=utf-8><body>{}</body></html>",
    "<head><title>T</title><link rel=x><div>{}</div>",
    "<head><title>T</title></head><body><form action=/ method=post><input type=hidden>{}<select><option>One</select><button>Send</button></form></body>",
])
def test_text_after_an_unclosed_head_or_inside_a_page_wide_form(page):
    assert main_text(page.format(ARTICLE)) == " ".join(re.sub("<[^>]*>", " ", ARTICLE).split())


@pytest.mark.parametrize("page, found", [
    ("<div class='layout has-sidebar'><article>{}</article><div class=sidebar><p>About me and my two dogs.</p></div></div>", True),
    ("<div class=no-sidebar><div class='post comments-open'>{}</div></div>", True),
    ("<div class='page sidebar'><h1>News</h1>{}</div>", True),
    ("<div title='see <i>this</i> note'>{}</div>", True),
    ("<p title=\"it's > that\">Short.</p>{}<span style='display:none'>secret <span>words</span> here</span>", True),
    ("<form method=post><input type=hidden name=state>{}<input type=submit></form>", True),
    ("<article>{}</article><div class=comments>" + "<article class=comment><p>I once lived by this river and still think of it every day.</p></article>" * 9 + "</div>", True),
])
def test_page_shapes_that_keep_their_text(page, found):
    text = "<p>The river rises in the hills and runs through four towns.</p><p>It meets the sea near the old harbour.</p>"
    got = main_text(page.format(text))
    assert "The river rises in the hills and runs through four towns. It meets the sea near the old harbour." in got
    assert not any(w in got for w in ("dogs", "secret", "note", "that", "lived"))


def test_questions_of_a_form_are_left_out():
    questions = "".join(f"<p>How often did you visit place number {i} this year?</p><input type=radio name=q{i}> Never <input type=radio name=q{i}> Often" for i in range(8))
    assert main_text(f"<body>{ARTICLE}<form>{questions}<button>Send</button></form></body>") == main_text(f"<body>{ARTICLE}</body>") != ""


def test_spans_are_checked_in_order():
    # Made-up addresses; none belongs to anyone.
    r = random.Random(2)
    for _ in range(300):
        text = " ".join(r.choice(["a@b.example", "jоe@b.example", "joe at b dot example", "1.2.3.4", "x", "１.2.3.4", "+1 415 555 2671"]) for _ in range(r.randint(0, 12)))
        plain, every = find_spans(text)
        added = []
        for span in disguised_spans(text):
            if all(span[2] <= a or b <= span[1] for _, a, b in plain + added):
                added.append(span)
        assert sorted(every) == sorted(plain + added)
    assert len(find_spans("a@b.example " * 100_000 + "jоe@b.example")[1]) == 100_001


def test_text_that_ends_a_head():
    assert main_text("<head><title>A <b>bold</b> title</title><noscript><img src=x>Off</noscript>Hello <i>there</i>") == "Hello there"


def test_attention_gradients():
    r = np.random.default_rng(0)
    shapes = {"encode": (5, 4), "encode_bias": (4,), "attend": (4, 3), "gate": (4, 3), "weigh": (3,), "score": (4,), "bias": (1,)}
    model = PassageAttention({k: r.normal(size=s) for k, s in shapes.items()})
    x, owner, label = r.normal(size=(7, 5)), np.array([0, 0, 1, 1, 1, 2, 2]), np.array([1.0, 0, 1])

    def loss():
        score = model.forward(x, owner, 3)["score"]
        return -(label * np.log(score) + (1 - label) * np.log(1 - score)).mean()

    for name, gradient in model.gradients(x, owner, label).items():
        at = tuple(0 for _ in shapes[name])
        model.weights[name][at] += 1e-5
        high = loss()
        model.weights[name][at] -= 2e-5
        assert gradient[at] == pytest.approx((high - loss()) / 2e-5, abs=1e-6)
        model.weights[name][at] += 1e-5


def test_quality_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    known = docs.join(labels, "doc_id")
    scored = score_quality(known.where(is_held_out(known["doc_id"])), train_quality_model(docs, labels, max_docs=2000)).toPandas()
    good = scored[scored.quality == 1].predicted.mean()
    bad = scored[scored.quality == 0].predicted.mean()
    assert good > 0.97 and bad < 0.2
    odd = spark.createDataFrame([(1, None), (2, "")], "score long, text string")
    assert [x.score for x in score_quality(odd, None).collect()] == [0.5, 0.5]
    assert encode_passages([""])[0].shape[0] == 1
