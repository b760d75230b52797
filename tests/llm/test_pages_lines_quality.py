"""Page text, archive records, line templates and quality rules."""

import gzip
import hashlib
import random
import zlib

import pytest

from stockpulse.llm import groups, jobs, line_templates, main_text, quality_rules, warc_derivatives

# A page made up for the test, with the furniture and the broken markup of real ones.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
<nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies on this site and you can read all about it here.</div>
<div id="main-ad">Buy the best of the best for all of you and your family today.</div><article><header><h1>Title &amp; more</h1></header>
<p><b>First of the paragraphs that <a href="a>b">we</a> have in this\n  text, and it is&nbsp;long.<br>Next line<p>Short.</p><script>if (a < b) "</p>"</script>
<ul><li>One<li>Two</ul><p><a href="/x">Read also: something else</a></p><form><p>Sign up for it and the rest of the news now.</p></form>
<table><tr><td>a<td>b</table></article><aside>All of the other things that you can read on this site.</aside>
<section class="comments"><p>I think that this is the best of all and I will read it.</p></section><footer>&copy; us</footer></body></html>"""


def test_main_text_of_a_page():
    assert main_text.main_text(PAGE).split("\n\n") == [
        "Title & more", "First of the paragraphs that we have in this text, and it is long. Next line", "Short.", "One", "Two", "Read also: something else", "a b"]


@pytest.mark.parametrize("page,text", [
    (None, ""), ("", ""), ("plain & simple", "plain & simple"), ("<p>open", "open"), ("<p title='it>x</p>", "x"), ("a < b <!-- c", "a < b"),
    ("</p></div>x<div>y", "x\n\ny"), ("<script>never closed", ""), ("<p>" * 2000 + "deep", "deep"),
])
def test_odd_pages(page, text):
    assert main_text.main_text(page) == text


@pytest.mark.parametrize("page,text", [
    ('<p><span class="notice">Note</span> long article text</p>', "long article text"), ('<p>one<b class="ad">Buy</b>two</p>', "one two"),
    ('<table><tr><td class="share">Share<td>a<td>b</table>', "a b"), ('<p class="ad"><b>Buy</b> it</p><p>x', "x"), ('<span class="ad"><p>Buy</p></span><p>x', "x"),
])
def test_furniture_inside_a_block(page, text):
    assert main_text.main_text(page) == text


@pytest.mark.parametrize("page,text", [
    ('<form role="form"><nav>Home</nav><article><p>Text</p><form><p>Sign up</form></article></form>', "Text"), ("<form><main>Text</main><p>Send</p></form>", "Text"),
    ("<form><div>This is the text of a page that has all of it in a form.</div></form>", "This is the text of a page that has all of it in a form."),
    ("<form><p>Your name</p></form>", ""), ("<p>Text</p><form><p>This is what you get if you sign up for all of the news.</p></form>", "Text"),
])
def test_pages_in_a_form(page, text):
    assert main_text.main_text(page) == text


@pytest.mark.parametrize("inner,text", [
    ('<section id="discussion"><h2 id="social-impact">Impact</h2><p>Text</p></section>', "Impact\n\nText"), ('<div class="related-work">Text</div>', "Text"),
    ('<section class="discussion">Text</section>', "Text"), ('<div class="ad-box">Buy</div>Text', "Text"), ('<ul class="share-buttons"><li>Send</ul>Text', "Text"),
    ('<p><a href="/a">All of it is a link</a></p><p>Text</p>', "All of it is a link\n\nText"), ('<section class="comments"><p>I read it</p></section>Text', "Text"),
    ('<aside>Aside</aside><div role="search">Find</div>Text', "Text"),
])
def test_articles_keep_their_sections(inner, text):
    assert main_text.main_text(f"<nav><a href=/>Home</a></nav><article>{inner}</article>") == text


def test_second_pass():
    assert main_text.second_pass([None, True, None, False, None, False, None]) == [True, True, True, False, False, False, False]
    assert main_text.second_pass([None, False, None], True) == [True, False, True]
    assert main_text.second_pass([None]) == [True]


def test_derived_records(spark):
    response = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-A: 1\r\nx-a: 2\r\n\r\n<p>caf\xe9</p><p>b"
    rows = [("<urn:1>", "http://a", None, bytearray(response)), ("<urn:2>", None, None, None), (None, "u", None, bytearray(b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89"))]
    table = spark.createDataFrame(rows + rows[:1], "record_id string, target_uri string, record_date timestamp, response binary")
    found = warc_derivatives.derive_records(table).collect()
    assert len(found) == 8 and all(r.block_digest == warc_derivatives.digest(r.block.encode()) for r in found)
    meta, text = [r for r in found if r.refers_to == "<urn:1>"][:2]
    assert (meta.record_type, text.record_type, text.block, text.content_length) == ("metadata", "conversion", "café\nb", 7)
    assert text.source_headers == {"content-type": "text/html; charset=latin-1", "x-a": "1, 2"} and "http-x-a: 1, 2\r\n" in meta.block
    assert text.source_digest == warc_derivatives.digest(b"<p>caf\xe9</p><p>b") and len({r.record_id for r in found}) == 6
    assert {r.block for r in found if r.record_type == "conversion" and r.refers_to != "<urn:1>"} == {""}
    assert warc_derivatives.derive_records(table.limit(0)).count() == 0


@pytest.mark.parametrize("coding,pack", [
    ("gzip", gzip.compress), ("GZIP", lambda b: gzip.compress(b[:9]) + gzip.compress(b[9:])), ("deflate", zlib.compress), ("identity", bytes),
    ("deflate", lambda b: zlib.compress(b)[2:-4]), ("deflate, gzip", lambda b: gzip.compress(zlib.compress(b))), ("", bytes),
])
def test_packed_and_chunked_responses(coding, pack):
    page = "<p>café</p><p>b</p>".encode() * 9000
    body = pack(page)
    chunks = b"".join(b"%x;x=1\r\n%s\r\n" % (len(c), c) for c in (body[i : i + 1000] for i in range(0, len(body), 1000))) + b"0\r\nX-After: 1\r\n\r\n"
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: {coding}\r\n"
    for response in (head.encode() + b"\r\n" + body, head.encode() + b"Transfer-Encoding: chunked\r\n\r\n" + chunks):
        meta, text = warc_derivatives.derive("<urn:1>", "u", None, response)
        assert text["block"] == "\n".join(["café", "b"] * 9000) and text["source_digest"] == warc_derivatives.digest(body)


def test_damaged_bodies_give_what_can_be_read():
    whole = gzip.compress(("<p>" + " ".join(map(str, range(30_000)))).encode())
    assert warc_derivatives.unpacked(whole[: len(whole) // 2], "gzip").startswith(b"<p>0 1 2")
    assert warc_derivatives.unpacked(b"no gzip", "gzip") == warc_derivatives.unpacked(b"x", "br") == warc_derivatives.unpacked(b"", "gzip") == b""
    assert warc_derivatives.joined_chunks(b"<p>no chunks") == b"<p>no chunks"


def test_recurring_lines_go_but_for_the_first(spark):
    own = lambda i: f"line {hashlib.md5(str(i).encode()).hexdigest()} that only this one has"
    long = "share this article number {} with all of your friends and family {} before the day is over"
    texts = [f"{own('a').replace('0', 'o')}\n{long.format(1, 'now')}", long.format(25, "soon"), "the end", "the end", None, "", f"x\n{long.format(3, 'now')}\n\ny", long.format(3, "now")]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)] + [(None, texts[1], "n")], "doc_id long, text string, dropped_lines string")
    found = {(r.doc_id, r.text): r.dropped_lines for r in line_templates.drop_recurring_lines(docs).collect()}
    assert found == {(0, texts[0]): 0, (1, ""): 1, (2, "the end"): 0, (3, "the end"): 0, (4, None): 0, (5, ""): 0, (6, "x\n\ny"): 1, (7, ""): 1, (None, texts[1]): 0}
    assert line_templates.drop_recurring_lines(docs.limit(0)).count() == 0


def test_templates_need_equal_length_and_leading_tokens():
    keys = lambda t: set(line_templates.template_keys(t))
    base = "a b c d e f g h i j k l m n"
    assert keys(base) & keys(base.replace("h", "X")) and keys("error 17 in disk sda1") == keys("error 4 in disk sdb2")
    assert not keys(base) & keys(base + " o") and not keys(base) & keys(base.replace("b", "X")) and not keys(base) & keys(base.replace("d", "X").replace("n", "Y"))
    assert keys("") == set() and keys("one two three") == keys("one  two three ") != keys("one two four")


def test_leaves_agree_with_the_codes_of_lines(odd_texts):
    for line in "\n".join(t for t in odd_texts if t).split("\n") + ["a b 3 c d e f", "x " * 30, "one two three"]:
        codes = line_templates.token_codes(line)
        assert [f["leaf"] for f in line_templates.leaves_of(line)] == ([line_templates._leaf(codes)] if codes else [])


def test_short_lines_recur_from_several_copies_on(spark):
    texts = [f"own text number {chr(97 + i)} of them\nRead more\n\nThe end" if i < 9 else "Read more" for i in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    assert found == {i: t if i == 0 else t.replace("Read more\n", "") if i < 9 else "" for i, t in enumerate(texts)}


@pytest.mark.parametrize("block", [5, 600])
def test_long_lines_equal_brute_force(spark, monkeypatch, block):
    """Lines of made-up words from a few templates that share tokens with each other."""
    monkeypatch.setattr(groups, "BLOCK", block)
    rng = random.Random(8)
    base = [f"w{i}x".replace("0", "o").translate(str.maketrans("123456789", "abcdefghi")) for i in range(40)]
    forms = [[w if i < 8 or rng.random() < 0.4 else f"{w}{chr(107 + k)}" for i, w in enumerate(base)] for k in range(12)]
    rows = [[w if i < 3 or rng.random() < 0.88 else f"y{rng.choice('abcdefgh')}{rng.choice('abcdefgh')}" for i, w in enumerate(forms[rng.randrange(12)])] for _ in range(150)]
    docs = spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], "doc_id long, text string")
    like = lambda a, b: sum(x == y for x, y in zip(a, b)) >= line_templates.SIMILAR * len(a)
    want = {i for i, r in enumerate(rows) if any(like(r, earlier) for earlier in rows[:i])}
    found = {r.doc_id for r in line_templates.recurring_lines(docs).collect()}
    assert found <= want and len(found) >= 0.95 * len(want) > 100


def test_an_unlike_earlier_line_hides_nothing(spark):
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(60)]
    unlike = [w if i % 20 < 8 else f"other{chr(97 + i % 26)}" for i, w in enumerate(words)]
    near = ["changed" if i in (30, 31, 50) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame(list(enumerate(map(" ".join, (unlike, words, near)))), "doc_id long, text string")
    assert [(r.doc_id, list(r.lines)) for r in line_templates.recurring_lines(docs).collect()] == [(2, [0])]


def test_long_lines_may_differ_in_several_places(spark):
    # Lines of made-up words; the second differs from the first in five places, the third in most.
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(60)]
    changed = lambda at: " ".join("other" if i in at else w for i, w in enumerate(words))
    texts = [changed(()), "own\n" + changed((5, 17, 29, 41, 58)), changed(range(3, 60, 2))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()} == {0: texts[0], 1: "own", 2: texts[2]}


def test_rows_of_numbers_recur_only_as_they_are(spark):
    # Made-up rows of number tables.
    rows = ["10 20 30 40 50", "11 21 31 41 51", "| 1 | 2 | 3 |", "| 4 | 5 | 6 |", "12 kg 13 kg 14 kg", "15 kg 16 kg 17 kg",
            "Sales in the north 1 2 3 4 5 6 7 8 9", "Sales in the north 9 8 7 6 5 4 3 2 1", "10 20 30 40 50"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()} == dict(enumerate([*rows[:-1], ""]))


def test_quality_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    rows = jobs.score_quality(spark, folder).where("held_out").join(labels, "doc_id").select("quality", "score", "predicted").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    ranked = sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))
    assert ranked > 0.97 and sum(r.predicted == r.quality for r in rows) > 0.97 * len(rows)


def test_quality_of_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)] + [(3, None), (None, 1)], "doc_id long, quality int")
    for known in (labels, labels.where("quality = 1"), labels.limit(0)):
        ensemble = quality_rules.fit_rules(odd_docs, known)
        scores = [r[0] for r in odd_docs.select(ensemble.score(odd_docs.text)).collect()]
        assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)


def test_tree_paths():
    tree = "T\n  If (feature 0 <= 1.5)\n   If (feature 0 <= 0.5)\n    Predict: 0.0\n   Else (feature 0 > 0.5)\n    Predict: 1.0\n  Else (feature 0 > 1.5)\n   Predict: 1.0"
    assert quality_rules.tree_rules(tree, ["a"]) == {(("a", False, 1.5),), (("a", False, 0.5),), (("a", False, 1.5), ("a", True, 0.5)), (("a", True, 1.5),)}


def test_jobs_on_odd_tables(spark, odd_dir):
    """Tables with nulls, repeated rows and repeated keys give a row for each input row."""
    n = spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    for job in (jobs.shard_documents, jobs.group_near_duplicates, jobs.drop_boilerplate_lines, jobs.find_contamination, jobs.count_document_tokens, jobs.score_quality):
        assert job(spark, odd_dir).count() == n, job.__name__
    assert jobs.link_embeddings(spark, odd_dir).count() == spark.read.parquet(f"{odd_dir}/embeddings.parquet").count()
    assert jobs.extract_articles(spark, odd_dir).count() == spark.read.parquet(f"{odd_dir}/pages.parquet").count()
