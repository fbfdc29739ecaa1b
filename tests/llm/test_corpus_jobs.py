"""Corpus operators against plain counterparts on small made-up rows, odd ones included."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from ledgerline.llm import archive, bpe, idfiles, language, letters, neighbours, ngrams, packing, queries, rules, simhash, webtext

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Made-up sentences in two languages, enough to tell them apart.
ENGLISH = "the quick brown fox jumps over the lazy dog while the others are watching from the hill"
GERMAN = "der schnelle braune Fuchs springt über den faulen Hund während die anderen vom Hügel zuschauen"
TEXTS = [
    None, "", " \n\t ", "word", "Two words", "a b c a b c a b c", "line\nline\n\nline \n", "tail ###$ | <x>\x1c\x85",
    ENGLISH, ENGLISH, f"{ENGLISH} again", GERMAN, "x" * 3000, "日本語 テスト " * 50, " ".join(f"w{i}" for i in range(400)), "don't  stop\n\n now <|endoftext|> then",
]


def tokenizer(name: str) -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with a null key, a repeated row, null sources and a column named like a result."""
    rows = [(i, t, "en" if t and t.startswith("the") else "de" if t == GERMAN else None, f"s{i % 3}" if i % 5 else None, 1) for i, t in enumerate(TEXTS)]
    rows += [(None, "without a key", None, "s0", 1), rows[5]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality int").cache()


def packed(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_language_held_out_accuracy(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices((ENGLISH, GERMAN)[i % 2].split(), k=12)), ("en", "de")[i % 2]) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn(table.filter("doc_id < 40"))
    found = table.filter("doc_id >= 40").select("lang", language.predict(F.col("text"), model).alias("p")).collect()
    assert all(r.p.lang == r.lang and 0 <= r.p.score <= 1 for r in found)


def test_language_phrases_match_search():
    text, new = "abracadabra", "cadabrazabracad"
    model = language.train({"x": [text]})
    codes = language.encode(new, model.letters)
    phrases, at = 0, 0
    while at < len(new):
        size = 1
        while at + size < len(new) and new[at:at + size + 1] in text:
            size += 1
        phrases, at = phrases + 1, at + size
    assert language.phrase_counts(codes[:, None].astype(np.int32), model.tables[0]).tolist() == [phrases]


def test_language_without_letters_or_labels(spark, docs):
    none = language.learn(docs.filter("false"))
    assert {r.p.lang for r in docs.select(language.predict(F.col("text"), none).alias("p")).collect()} == {"und"}
    found = docs.select("text", language.predict(F.col("text"), language.learn(docs)).alias("p")).collect()
    assert all((r.p.lang == "und") == (not any(c.isalpha() for c in r.text or "")) for r in found)


def test_every_letter_of_every_labelled_text_is_learned(spark):
    """Made-up texts: more of them, and longer ones, than an excerpt of the table would hold; the last words stand in one text only."""
    rows = [(f"{ENGLISH} {i} " * 40, "en") for i in range(150)] + [("ab" * letters.PART + " zulu", "en"), ("ignored", None)]
    model = letters.learn(spark.createDataFrame(rows, "text string, lang string"))
    table = model.table("en")
    assert list(model.languages) == ["en"]
    assert all(table[letters.buckets(letters.encode(word))[2, -1]] == n for word, n in (("zulu", 1), ("fox", 150 * 40)))


def measures(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_measures(docs):
    for r in rules.verdicts(docs, name="judged").collect():
        assert tuple(r.judged)[:5] == measures(r.text)
        assert r.judged.base_failed == (r.judged.n_words < 50 or 100 * r.judged.n_repeat_words > 50 * r.judged.n_words)


def test_bad_hosts_are_rejected_and_small_ones_spared(spark):
    rows = [("bad", i < 95) for i in range(100)] + [("tiny", True)] + [(f"good{h}", i < 5) for h in range(10) for i in range(100)]
    assert [r.host for r in rules.rejected_hosts(spark.createDataFrame(rows, "host string, failed boolean")).collect()] == ["bad"]


def test_fuzzy_keys_miss_no_close_fingerprint():
    rng = np.random.default_rng(5)
    one = rng.integers(0, 1 << 63, 5000, dtype=np.uint64)
    other = one.copy()
    for _ in range(4):
        other ^= np.uint64(1) << rng.integers(0, 64, 5000, dtype=np.uint64)
    keys = [set(zip(*(x.tolist() for x in simhash.fuzzy_keys(p)))) for p in (one, other)]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(5000))


def test_similar_groups_follow_chains(spark):
    start = 0x0123456789ABCDEF
    chain = [start]
    for k in range(12):
        chain.append(chain[-1] ^ (0b1111 << 4 * k))
    far = [1 << 63 | 0xFFFF_0000_1111, 0]
    rows = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(chain + far + [start])], "id long, print long")
    groups = {r.id: r.group for r in simhash.with_groups(rows).collect()}
    assert len({groups[i] for i in [*range(13), 15]}) == 1
    assert len(set(groups.values())) == 3


def test_one_document_of_each_group_stays(docs):
    kept = simhash.first_of_groups(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 0 in ids and not {1, 2, 9} & set(ids) and ids.count(5) == 1


def test_archive_round_trip(spark, tmp_path):
    fake = "see WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\nWARC/1.1\r\nend"
    pages = [(1, "http://a/ b", "same"), (2, None, fake), (3, "u", None), (4, "u", ""), (5, "u", "same"), (6, "u", "é" * 40)] + [(i, "u", f"WARC/1.1\r\n{i}" * (i % 9)) for i in range(7, 120)]
    path = str(tmp_path / "files")
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        read = {int(r.record_id): r for r in archive.read_archive(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    last = {(h or "").encode(): i for i, _, h in pages}
    assert set(read) == {i for i, *_ in pages}
    for i, _, html in pages:
        data = (html or "").encode()
        assert read[i].digest == base64.b32encode(hashlib.sha1(data).digest()).decode() and read[i].payload_bytes == len(data)
        assert (read[i].record_type, read[i].refers_to) == (("response", None) if last[data] == i else ("revisit", str(last[data])))
        assert read[i].payload is None or bytes(read[i].payload) == data


def test_archive_read_does_not_depend_on_splits(spark, tmp_path):
    pages = [(i, "u", f"{i} WARC/1.1\r\nwithin " * (i % 7)) for i in range(200)]
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "files"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
        read = archive.read_archive(spark, str(tmp_path / "files"))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
        found = {int(r.record_id): bytes(r.payload).decode() for r in read.filter("record_type = 'response'").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {i: html for i, _, html in pages if html or i == 196}


def test_page_text(spark):
    page = '<html><body><nav><a href="/">Home of news</a></nav><div class="post-{0}"><h1>Title &amp; {0}</h1><p>First  <b>part</b>\n goes<p>Second part of the story &lt;{0}&gt;</div><div class="comments"><p>Reader says no, at length, again and again and again and again</div><script>"</p>"</script><footer>Imprint</footer>'
    rows = [(i, f"http://h/{i}", page.format(i)) for i in range(5)] + [(9, "http://h/9", None), (10, None, ""), (11, "x", "no tags"), (12, "http://h/12", "<p>open <")]
    texts = {r.page_id: r.main_text for r in webtext.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[3] == "Title & 3\n\nFirst part goes\n\nSecond part of the story <3>"
    assert (texts[9], texts[10], texts[11], texts[12]) == ("", "", "no tags", "open <")


@pytest.mark.parametrize("attributes, kept", [
    ('style="overflow:hidden"', True), ("title='hidden role=menu'", True), ('data-role="navigation"', True), ("data-hidden aria-hidden=false", True), ('data-class="sidebar"', True),
    ("hidden", False), ('style="x" HIDDEN=""', False), ("role=navigation", False), ('aria-hidden = "true"', False)])
def test_only_whole_attribute_names_hide_text(attributes, kept):
    page = f"<body><div {attributes}><p>The story is told here</p></div></body>"
    assert webtext.main_text(page) == ("The story is told here" if kept else "")


@pytest.mark.parametrize("page", [
    '<div class="content-sidebar-wrap"><div class="text">{0}</div><div class="sidebar">{1}</div></div>',
    '<article class="has-sidebar">{0}<div class="share">{1}</div></article><div id="comments"><article class="comment">{1}{1}{1}{1}{1}{1}{1}{1}</article></div>',
    '<div>{1}</div><main class="no-comments">{0}<ul><li class="related">{1}</li></ul></main>',
    '<div class="widget-wrap"><div class="widget text">{0}</div><div class="widget links">{1}</div></div>',
    '<div class="text">{0}</div><div class="comments">{1}{1}{1}</div>'])
def test_words_for_asides_on_wrappers_keep_the_article(page):
    story, beside = "The story is told here at some length. " * 10, "Something else."
    assert webtext.main_text(f"<body>{page.format(f'<p>{story}</p>', f'<p>{beside}</p>')}</body>") == story.strip()


@pytest.mark.parametrize("page", ["<article>{0}</article>", '<main><div class="x"><article>{0}</article><div>Written by somebody</div></div></main>', '<div class="post-wrap">{0}</div><div>Other</div>'])
def test_heading_lead_and_body_in_containers_of_their_own(page):
    body = "The story is told here at some length. " * 10
    parts = f'<h1>Title</h1><div class="intro">What it is about</div><div class="body"><svg/><p>{body}</p><p>so <math><mi>x</mi><mo>=</mo><mn>2</mn></math></p></div>'
    assert webtext.main_text(f"<body>{page.format(parts)}</body>") == f"Title\n\nWhat it is about\n\n{body.strip()}\n\nso x=2"


def test_deep_nesting_takes_linear_time():
    start = time.process_time()
    assert webtext.main_text("<div>" * 20_000 + "text" + "</div>" * 20_000) == "text"
    assert webtext.containers("<div>text" * 20_000)
    assert time.process_time() - start < 20


def test_pages_without_an_id_come_back_from_the_archive(spark, tmp_path):
    pages = [(None, "http://a/", "x" * 10), (1, "http://a/", "x" * 10), (2, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert sorted((r.page_id or 0, r.payload_bytes) for r in queries.archived_pages(spark, str(tmp_path)).collect()) == [(0, 10), (1, 10), (2, 0)]


def test_of_many_labels_the_most_frequent_are_learned(spark):
    rows = [(f"x{i}", f"some text {i}") for i in range(2000)] + [("en", f"{ENGLISH} {i}") for i in range(5)]
    samples = language.labelled_samples(spark.createDataFrame(rows, "lang string, text string"), max_languages=3)
    assert len(samples) == 3 and len(samples["en"]) == 5


def test_every_template_of_a_host_has_its_votes(spark):
    page = '<body><div class="story-{0}"><p>{1}</p></div><div class="box"><p>About this place and the people who write here</p></div></body>'
    rows = [(f"http://h/{c}/{i}", page.format(c, f"Long story {i}. " * 20)) for c in "abcdefghijklmnop" for i in range(4)] + [("http://h/p", page.format("p", "Brief"))] * 2
    found = webtext.extract(spark.createDataFrame(rows, "url string, html string"))
    assert found.columns == ["url", "html", "main_text"] and found.count() == len(rows)
    assert [r.main_text for r in found.filter("url = 'http://h/p'").collect()] == ["Brief"] * 2


def test_streaming_encoder_equals_library():
    text = tokenizer("byte_bpe_50k.json")
    own, native, library = bpe.Encoder(bpe.Vocabulary(text)), packing.encoder(text), Tokenizer.from_str(text)
    rng = random.Random(2)
    cases = [t or "" for t in TEXTS] + ["".join(rng.choices("ab c\n'sté1.²  <|", k=150)) for _ in range(200)] + ["".join(rng.choices(["tion", "ing", "pre", "un", "er"], k=900))]
    for case in cases:
        ids = library.encode(case, add_special_tokens=False).ids
        assert own.encode(case) == native.encode(case) == packed(ids)
        assert "".join(bpe.decode_packed(packed(ids), own.vocabulary)) == "".join(bpe.decode(ids, own.vocabulary)) == case


@pytest.mark.parametrize("at_once", [1, 7, 40])
def test_encoder_in_small_parts_equals_library(monkeypatch, at_once):
    monkeypatch.setattr(bpe, "AT_ONCE", at_once)
    text = tokenizer("byte_bpe_50k.json")
    own, library, rng = bpe.encoder(text), Tokenizer.from_str(text), random.Random(3)
    cases = ["", " ", "  a", "x" * 1500, "词语" * 400 + " end", " a b" * 30 + "   "] + ["".join(rng.choices("ab c\n\t'sté1.²  <|词", k=150)) for _ in range(200)]
    for case in cases:
        parts = list(own.stream(case))
        assert b"".join(parts) == packed(library.encode(case, add_special_tokens=False).ids)
        assert "".join(bpe.decode_stream(parts, own.vocabulary)) == case


def test_long_words_are_not_remembered():
    words = bpe.Remembered(lambda word: word.encode())
    assert words["a" * 1000] == b"a" * 1000 and words["b"] == b"b"
    assert list(words) == ["b"]


def test_packing_is_gapless_and_tight(docs):
    rows = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), capacity=64).collect()
    places: dict[int, list] = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        ends = np.cumsum([size for _, size in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(places) <= math.ceil(sum(r.length for r in rows) / 64) + 1
    assert all(r.length == 64 for r in rows if r.piece)


def test_coder_round_trip():
    rng = np.random.default_rng(3)
    ids = np.minimum(rng.geometric(0.01, 70_000) - 1, 4000).astype(np.uint32)
    table = idfiles.frequencies(np.bincount(ids))
    assert table.sum() == 1 << idfiles.PRECISION and (table[np.unique(ids)] > 0).all()
    coder = idfiles.Coder(table)
    for size in (0, 1, 255, 257, 70_000):
        assert (coder.decode(coder.encode(ids[:size]), size) == ids[:size]).all()
    assert len(coder.encode(ids)) < 2 * len(ids)


def test_words_as_the_library_encodes_them():
    text = tokenizer("word_bpe_49k.json")
    words, library = idfiles.word_encoder(text), Tokenizer.from_str(text)
    shapes = ["{0}", "a{0}B", "1{0}!", "{0}{0}{0}", "it'{0}", "Word{0},", "<|startoftext|>{0}"]
    for word in ["", *(shape.format(chr(c)) for c in range(0x400) for shape in shapes)]:
        assert words[word] == packed(library.encode(word, add_special_tokens=False).ids), ascii(word)


def test_token_files(spark, docs, tmp_path):
    text = tokenizer("word_bpe_49k.json")
    idfiles.write_ids(docs, str(tmp_path / "ids"), text)
    library, at = Tokenizer.from_str(text), 0
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    found = sorted(idfiles.read_ids(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert len(found) == len(rows)
    for want, got in zip(rows, found):
        ids = packed(library.encode(want.text or "", add_special_tokens=False).ids + [1])
        assert (got.key, got.start, bytes(got.ids)) == (want.doc_id, at, ids)
        at += len(ids) // 4


def test_word_model(docs):
    rows = ngrams.score_documents(docs, F.col("doc_id") % 4 != 1).collect()
    tokens = lambda t: [*(t or "").encode().lower().split(), b"\n"]
    learned = Counter(w for r in docs.collect() if r.doc_id is not None and r.doc_id % 4 != 1 for w in tokens(r.text))
    size, known = sum(learned.values()), len(learned)
    want = sorted((len(ws := tokens(r.text)), sum(learned[w] > 0 for w in ws), round(sum(math.log10((learned[w] + 0.5) / (size + 0.5 * (known + 1))) for w in ws), 6)) for r in docs.collect())
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in rows) == want
    assert all(r.train_tokens == size and r.score < 0 for r in rows)
    scores = {r.key: r.score / r.n_tokens for r in rows}
    assert scores[9] > scores[13]


def test_exact_neighbours(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-40, 40, (300, 6))
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None]), (None, [1] * 6)]
    got = neighbours.nearest(spark.createDataFrame(rows, "id long, vector array<long>"), F.col("id") % 10 == 0, k=7).collect()
    want = set()
    for q in range(0, 300, 10):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:7]
        want |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)}
    assert {tuple(r) for r in got} == want


def test_operators_take_empty_tables(spark, docs, tmp_path):
    none = docs.filter("false")
    assert ngrams.score_documents(none, F.lit(True)).count() == 0
    assert neighbours.nearest(none.select(F.col("doc_id").alias("id"), F.array("doc_id").alias("vector")), F.lit(True)).count() == 0
    idfiles.write_ids(none, str(tmp_path / "ids"), tokenizer("word_bpe_49k.json"))
    assert idfiles.read_ids(spark, str(tmp_path / "ids")).count() == 0
    archive.write_archive(none, str(tmp_path / "warc"), "doc_id", "source", "text")
    assert archive.read_archive(spark, str(tmp_path / "warc")).count() == 0
    assert webtext.extract(none, "source", "text").count() == 0
