"""Tokens, token counts and benchmark matches against plain versions of the same."""

import hashlib
import random
import re
from collections import Counter

import pytest

from stockpulse.llm import byte_bpe, decontaminate, token_counts


@pytest.mark.parametrize("leaf", [1, 3, 7, 50])
def test_tree_encoding_equals_whole_encoding(odd_texts, leaf):
    enc = byte_bpe.encoding(byte_bpe.ranks_path())
    rng = random.Random(leaf)
    made = ["".join(rng.choice("ab 'sre\n\t1!é \x1c") for _ in range(rng.randrange(80))) for _ in range(300)]
    for text in [t for t in odd_texts if t] + made:
        if len(text) > 500 and leaf < 7:
            continue
        ids = byte_bpe.encode(text, enc, leaf)
        assert ids.tolist() == enc.encode_ordinary(text), repr(text)
        assert byte_bpe.decode(ids, enc, leaf) == text.encode()


def test_encoding_columns_round_trip(odd_docs):
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(odd_docs)).collect()
    assert len(rows) == odd_docs.count()
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in rows)
    assert all(len(r.token_ids) == 0 for r in rows if not r.text)


@pytest.mark.parametrize("frequent", [0, 5, 10_000])
def test_counts_equal_the_tokenizer(odd_docs, frequent):
    tok = token_counts.tokenizer(token_counts.vocabulary_path())
    want = sorted((r.doc_id, len((r.text or "").encode()), len(tok.encode(r.text or "", add_special_tokens=False).ids)) for r in odd_docs.collect())
    assert sorted(map(tuple, token_counts.count_tokens(odd_docs, frequent=frequent).collect())) == want


def test_pre_tokens_are_shared_between_words_and_count_like_the_tokenizer():
    units = token_counts.pre_tokens(token_counts.vocabulary_path())
    assert units.count(Counter(["Read", "read,", "(READ)", "it's"])) == {"read": 3, ",": 1, "(": 1, ")": 1, "it": 1, "'s": 1}
    rng = random.Random(1)
    signs = "ab'stredlvmS19_!|\x1f\x00é\u0301Σ東。\u0558 "
    for _ in range(3000):
        text = "".join(rng.choice([*signs, "<|endoftext|>"]) for _ in range(rng.randrange(30)))
        got = sum(n * units.pieces(unit) for unit, n in units.count(Counter(token_counts.words(text))).items())
        assert got == len(units.tokenizer.encode(text, add_special_tokens=False).ids), repr(text)


def plain_match(text, items, window):
    """The contamination rule by comparing every window with every place."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, ids = split(text), set(), set()
    for item_id, item in items:
        w = split(item)
        for part in [w[i : i + window] for i in range(max(1, len(w) - window + 1))] if w else []:
            for at in range(len(words) - len(part) + 1):
                if words[at : at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    ids.add(str(item_id))
    return len(words), len(hit), sorted(ids)


@pytest.mark.parametrize("automaton_chars", [10, 10**6])
def test_benchmark_matches_equal_plain_search(spark, odd_texts, automaton_chars):
    items = [(1, odd_texts[18]), (2, "The, OF and"), (10, odd_texts[19][:200]), (3, None), (4, "..."), (5, odd_texts[18]), (6, "東京 it")]
    texts = odd_texts + ["see the of AND the of and!", f"before {odd_texts[19]} after", "東京-it 東京 it", "the of andes"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for r in decontaminate.find_benchmark(docs, bench, automaton_chars=automaton_chars).collect():
        m = r.benchmark_match
        assert (m.n_words, m.n_hit, list(m.item_ids)) == plain_match(r.text, items, 13), r.text
        assert sum(plain_match(r.text[s.start : s.end], [], 13)[0] for s in m.spans) == m.n_hit
    empty = decontaminate.find_benchmark(docs, bench.limit(0)).select("benchmark_match.n_hit").distinct().collect()
    assert [r[0] for r in empty] == [0]
    assert decontaminate.find_benchmark(docs.limit(0), bench).count() == 0


def test_digests_of_ids_and_bytes(spark, small_dir):
    from stockpulse.llm import jobs

    enc = byte_bpe.encoding(byte_bpe.ranks_path())
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    for r in jobs.encode_documents(spark, small_dir).collect():
        ids = enc.encode_ordinary(texts[r.doc_id] or "")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
