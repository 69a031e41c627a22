"""Operators on texts and pages; all texts, pages and credentials are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import random
import subprocess
import sys
import time
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import decontamination, language_id, license_scan, main_text, minhash, secret_scan, similar_sets, warc
from tests.llm.test_similar_sets import brute_force, near_copies

RANDOM_TOKEN = "q7Zt0LxW3mVb9RkPf2HsYd8NcJ5gUa1E"
HEX = "24be64439e3e49cf46b2d7c90f3602a3"


def documents(spark, texts, extra="spans"):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], f"doc_id long, text string, {extra} string")


def test_secrets_in_known_forms_and_random_tokens(spark):
    texts = [f'é Token = "{HEX}" ok', "password: token =\"abcdefgh\"", "AKIA" + "A" * 15, "AKIA" + "A" * 16, None, "", f"see {RANDOM_TOKEN} here"]
    got = secret_scan.find_secrets(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_assign, r.n_access, r.n_hex) for r in got] == [(1, 0, 1), (0, 0, 0), (0, 0, 0), (0, 1, 0), (0, 0, 0), (0, 0, 0), (0, 0, 0)]
    assert got[0].spans == "assign:2:43,hex:11:43"
    assert got[0].base_sha256 == hashlib.sha256(got[0].spans.encode()).hexdigest()
    assert got[6].spans == f"random:4:{4 + len(RANDOM_TOKEN)}"
    redacted = [r.text for r in secret_scan.redact_secrets(documents(spark, texts)).orderBy("doc_id").collect()]
    assert redacted == ['é [secret]" ok', texts[1], texts[2], "[secret]", None, "", "see [secret] here"]


def test_tokens_that_touch_known_forms_are_left_out():
    """Against a comparison with every known span, on made-up credentials."""
    rng = random.Random(3)
    for _ in range(40):
        pieces = ["token=abcdefgh", "AKIA" + "B" * 18, HEX, RANDOM_TOKEN, "x" * 21, "secret: ", " ", " ", "/", "é"]
        text = "".join(rng.choices(pieces, k=25))
        known = secret_scan.base_spans(text)
        free = [m.span() for m in secret_scan.TOKEN.finditer(text) if not any(a < m.end() and m.start() < b for a, _, b in known)]
        assert [(a, b) for a, b, _ in secret_scan.random_tokens(text, known)] == free


def test_ordinary_long_words_are_not_random():
    for word in ("internationalization_of_words", "abcdefghijklmnopqrstuvwxyz", "0" * 30):
        assert secret_scan.randomness(word) > 0.05
    assert secret_scan.randomness(RANDOM_TOKEN) < 1e-6


def test_licences_by_name_and_notice(spark):
    texts = [
        "Released under the MIT License. MIT license",
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under the GNU General Public License, version 3.",
        "Apache, License",
        "license mit general public",
        None,
    ]
    got = license_scan.scan_licenses(documents(spark, texts, "labels")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got] == [
        (7, 2, 3, 5, "mit"), (7, 0, None, None, ""), (12, 1, 7, 7, "gpl"), (2, 1, 0, 0, "apache"), (4, 0, None, None, ""), (0, 0, None, None, ""),
    ]
    assert [r.labels for r in got] == ["mit", "cc-by-nc", "gpl,gpl-3.0", "apache", "", ""]
    assert all(0 <= r.score <= 1 for r in got) and got[5].score == 0
    assert license_scan.scan_licenses(documents(spark, [])).count() == 0


def test_a_long_notice_hides_no_other_licence(spark):
    granted = next(text for _, text, _ in license_scan.NOTICES if text.startswith("permission is hereby"))
    other = "Licensed under CC BY-NC 4.0."
    got = license_scan.scan_licenses(documents(spark, [f"{granted}. {other}", other, other], "labels")).orderBy("doc_id").collect()
    assert [r.labels for r in got] == ["cc-by-nc,mit", "cc-by-nc", "cc-by-nc"]


def test_key_phrases_must_be_complete(spark):
    texts = ["Permission was hereby granted free from charge to nobody", "either version 3 or the license", "either version 3 of a license", "4 0 by cc"]
    phrases = [phrase for _, _, phrase in license_scan.NOTICES]
    cut = [" ".join(p.split()[:-1]) for p in phrases]
    got = license_scan.scan_licenses(documents(spark, texts + cut + phrases)).orderBy("doc_id").collect()
    own = lambda r: set(r.labels.split(",")) - set(r.base_labels.split(","))
    assert [own(r) for r in got[:4]] == [set()] * 4
    expected = lambda text: {label for label, _, phrase in license_scan.NOTICES if f" {phrase} " in f" {text} "}
    for r, text in zip(got[4:], cut + phrases, strict=True):
        assert set(r.labels.split(",")) - {""} == expected(text) | (set(r.base_labels.split(",")) - {""})


def test_archives_are_read_by_ranges_of_any_size(spark, tmp_out):
    same = "<p>équal</p>" * 200
    pages = [(1, "u", same, 0), (2, "u v", "small", 0), (3, None, same, 0), (4, "u", None, 0), (5, "u", "small", 0), (None, "u", same, 0)]
    pages += [(10 + i, "u", str(random.Random(i).random()) * 99, 0) for i in range(20)]
    files = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string, size int"), f"{tmp_out}/w")
    payload = {p[0]: (p[2] or "").encode() for p in pages}
    for size in (97, 1000, 10**9):
        got = warc.read_archives(files, size).collect()
        assert sorted(r.page_id or 0 for r in got) == sorted(p[0] or 0 for p in pages)
        for r in got:
            assert (r.payload_bytes, r.payload_digest) == (len(payload[r.page_id]), hashlib.sha1(payload[r.page_id]).hexdigest())
            assert (r.record_type, r.refers_to) == (("revisit", 3) if r.page_id == 1 else ("response", None))


def test_archives_of_other_writers_are_read(spark, tmp_out):
    """An archive made up for the test: every record type, digests in both notations or none."""
    page = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>text</p>"
    sha1 = hashlib.sha1(b"<p>text</p>").hexdigest()
    records = [
        ("warcinfo", "application/warc-fields", b"software: x\r\n\r\nmore: y", ""),
        ("request", "application/http; msgtype=request", b"GET / HTTP/1.1\r\nHost: x\r\n\r\n", ""),
        ("response", "application/http; msgtype=response", page, f"WARC-Payload-Digest: sha1:{sha1}\r\n"),
        ("response", "text/dns", b"a 1.2.3.4", "WARC-Payload-Digest: md5:00\r\n"),
        ("revisit", "application/http", b"HTTP/1.1 304 Not Modified\r\n\r\n", f"WARC-Payload-Digest: sha1:{sha1}\r\n"),
        ("metadata", "text/plain", b"", ""),
    ]
    data = b""
    for kind, content, block, digest in records:
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:1-{kind}>\r\nContent-Type: {content}\r\n{digest}"
        data += gzip.compress(f"{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n")
    with open(f"{tmp_out}/a.warc.gz", "wb") as out:
        out.write(data)
    files = spark.createDataFrame([(f"{tmp_out}/a.warc.gz", len(data))], "path string, size long")
    got = warc.read_archives(files, 100)
    assert got.rdd.getNumPartitions() == -(-len(data) // 100)
    rows = {(r.record_type, r.payload_bytes, r.payload_digest) for r in got.collect()}
    assert rows == {
        ("warcinfo", len(records[0][2]), hashlib.sha1(records[0][2]).hexdigest()), ("request", 0, hashlib.sha1().hexdigest()), ("response", 11, sha1),
        ("response", 9, hashlib.sha1(b"a 1.2.3.4").hexdigest()), ("revisit", None, sha1), ("metadata", 0, hashlib.sha1().hexdigest()),
    }
    assert {(r.page_id, r.refers_to) for r in got.collect()} == {(None, None)}


def test_benchmark_passages_survive_replaced_words(spark):
    rng = random.Random(7)
    word = lambda: f"w{rng.randrange(10**6)}"
    item = [word() for _ in range(30)]
    changed = [w if i % 8 != 5 else "other" for i, w in enumerate(item)]
    fill = [word() for _ in range(40)]
    texts = [" ".join(fill + item), " ".join(fill[:7] + changed + fill), " ".join(fill), None, "", " ".join(item[:8]), " ".join(item).upper()]
    benchmark = spark.createDataFrame([(3, " ".join(item)), (4, None), (5, "too short")], "item_id long, text string")
    got = decontamination.benchmark_overlaps(documents(spark, texts, "item_id"), benchmark).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id, r.first_word) for r in got] == [(0, 3, 40), (1, 3, 7), (6, 3, 0)]
    kept = decontamination.without_benchmark_passages(documents(spark, texts), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5]
    assert decontamination.benchmark_overlaps(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_short_and_unspaced_benchmark_items_are_found(spark):
    items = [(1, "Who was first?"), (2, "水の沸点は何度ですか？"), (3, "เมืองหลวงอยู่ที่ไหน"), (4, "..."), (5, "why")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [
        "They asked: who was first? Who was first!", "who was the first", "問題：水の沸点は何度ですか。百度です", "水の沸点は百度です", "ถามว่าเมืองหลวงอยู่ที่ไหนครับ", "whys, why", "...",
    ]
    got = decontamination.benchmark_overlaps(documents(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(0, 1, 2, 3, 3), (2, 2, 2, 10, 10), (4, 3, 6, 19, 19), (5, 5, 1, 1, 1)]
    assert {r.doc_id for r in decontamination.without_benchmark_passages(documents(spark, texts), benchmark).collect()} == {1, 3, 5, 6}


def test_benchmark_items_without_an_id_are_searched_for(spark):
    item = " ".join(f"w{i}" for i in range(15))
    benchmark = spark.createDataFrame([(None, item), (4, "other words here"), (None, None), (None, "short one")], "item_id long, text string")
    table = documents(spark, [f"see {item} end", "clean text", "short one", None], "passages")
    assert [(r.doc_id, r.item_id) for r in decontamination.benchmark_overlaps(table, benchmark).orderBy("doc_id").collect()] == [(0, None), (2, None)]
    kept = decontamination.without_benchmark_passages(table, benchmark)
    assert kept.columns == table.columns and sorted((r.doc_id, r.passages) for r in kept.collect()) == [(1, "x"), (3, "x")]


def test_held_out_languages_are_recognised(spark):
    rng = random.Random(9)
    sounds = {"aa": ["bra", "ko", "lu", "ti"], "bb": ["ße", "gru", "näch", "po"], "cc": ["ñi", "vez", "qua", "do"]}
    rows = []
    for i in range(300):
        lang = sorted(sounds)[i % 3]
        words = ["".join(rng.choices(sounds[lang], k=3)) for _ in range(12)]
        rows.append((i, " ".join(words), lang))
    table = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 %", "aa"), (902, "braa", None)], "doc_id long, text string, lang string")
    predict = language_id.language_model(table.where("doc_id % 4 != 2"))
    got = {r.doc_id: r.p for r in table.select("doc_id", predict.alias("p")).collect()}
    test = [r for r in rows if r[0] % 4 == 2]
    assert sum(got[i].lang_pred == lang for i, _, lang in test) >= 0.97 * len(test)
    assert got[900] == got[901] == ("und", 0.0)
    unlearned = table.limit(2).select(language_id.language_model(table.limit(0)).alias("p")).collect()
    assert [r.p.lang_pred for r in unlearned] == ["und", "und"]


def test_null_and_repeated_ids_do_not_enlarge_the_sample(spark, monkeypatch):
    learned, fit = [], language_id.fit
    monkeypatch.setattr(language_id, "fit", lambda rows, labels: learned.extend(labels) or fit(rows, labels))
    word = lambda i: "".join("abcdefghij"[int(c)] for c in str(i))
    rows = [(None, word(i), "aa") for i in range(1500)] + [(7, word(i), "bb") for i in range(1500)]
    rows += [(8, "same", "cc")] * 1500 + [(i, word(i), "cc") for i in range(100, 120)]
    language_id.language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [learned.count(x) for x in ("aa", "bb", "cc")] == [language_id.SAMPLE, language_id.SAMPLE, 21]


def test_fingerprints_meet_the_next_document(spark):
    texts = ["one two three four five six seven", None, "x" * 9, "", "One two, three four five six seven"]
    got = minhash.fingerprint_documents(documents(spark, texts).repartition(4)).orderBy("doc_id").collect()
    plain = [t or "" for t in texts]
    edited = [minhash.edit(t, after) for t, after in zip(plain, plain[1:] + plain[:1], strict=True)]
    assert [r.edited_sha256 for r in got] == [hashlib.sha256(t.encode()).hexdigest() for t in edited]
    assert [r.n_chars for r in got] == list(map(len, plain))
    assert got[0].fingerprint == got[4].fingerprint and got[4].near_next == 1 and got[1].fingerprint == got[3].fingerprint
    assert minhash.fingerprint_documents(documents(spark, [])).count() == 0


def test_fingerprints_lead_to_the_most_alike_document(spark):
    rng = random.Random(8)
    words = [f"w{rng.randrange(10**6)}" for _ in range(300)]
    near = [*words[:150], "other", *words[151:]]
    texts = [" ".join(words), "short", " ".join(near), " ".join(words), None, "", " ".join(words).upper(), " ".join(reversed(words))]
    table = documents(spark, texts, "like_id").union(spark.createDataFrame([(None, texts[0], "x"), (3, texts[0], "x")], "a long, b string, c string"))
    got = minhash.with_likeness(minhash.fingerprint_documents(table), table)
    rows = {r.doc_id: (r.like_id, r.similarity) for r in got.collect()}
    assert got.count() == len(texts) + 2
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in (words, near)]
    expected = len(sets[0] & sets[1]) / len(sets[0] | sets[1])
    assert rows.pop(2) == (0, pytest.approx(expected))
    assert rows == {0: (None, None), 1: (None, None), 3: (0, 1.0), 4: (None, None), 5: (4, 1.0), 6: (0, 1.0), 7: (None, None), None: (None, None)}


def test_fingerprints_come_with_all_near_duplicates(spark):
    """Compared with every pair of texts; most of them share bands with several others."""
    rows = near_copies()
    expected, sets = brute_force(rows, 80, 5), {}
    for doc_id, text, _ in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    table = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    got = {r.doc_id: r for r in minhash.with_likeness(minhash.fingerprint_documents(table), table).collect()}
    assert {i: (r.component_id, r.n_links) for i, r in got.items()} == {i: x[1:] for i, x in expected.items()}
    for i in (i for i in sets if sets[i]):
        alike = {j: len(sets[i] & sets[j]) / len(sets[i] | sets[j]) for j in sets if j < i and sets[j]}
        best = max(alike.values(), default=0)
        like = min(j for j in alike if alike[j] == best) if best >= 0.8 else None
        assert (got[i].like_id, got[i].similarity) == (like, pytest.approx(best) if best >= 0.8 else None)


def test_signed_fingerprints_save_hashing_texts_again(spark, tmp_path, monkeypatch):
    rows = [r[:2] for r in near_copies()] + [(None, "a b c d e f"), (1, "twice"), (10**6, None), (10**6 + 1, " ?! "), (10**6 + 2, " ?! ")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    plain = minhash.with_likeness(minhash.fingerprint_documents(table), table)
    expected = Counter(map(tuple, plain.collect()))
    table.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(similar_sets, "_sign", None)
    got = minhash.document_fingerprints(spark, str(tmp_path))
    assert got.columns == plain.columns and Counter(map(tuple, got.collect())) == expected


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p><p>no";</script></head><body class="post">
<nav><ul><li><a href="/">Home</a><li>News</ul></nav><div class="cookie-notice">We use cookies on this site to improve it for you.</div>
<article><h1>Head &amp; line</h1><p>First <b>para</b>graph<p>a&nbsp;&lt; b.<br>Next</article>
<section id="comments"><p>A long comment by a reader who has much to say about all of it, and says so.</p></section>
<form>Search</form><footer>&copy; me</footer><!-- open comment"""


def test_main_text_leaves_boilerplate_out():
    assert main_text.main_text(PAGE) == "Head & line First paragraph a < b. Next"
    for page in (None, "", "<p", "<", "<!--", "<script>x", "</div></div>"):
        assert main_text.main_text(page) == ""
    assert main_text.main_text("<div><p>" + "plain words of a page without names " * 9) != ""


@pytest.mark.parametrize(
    "wrapper",
    [
        'article class="post category-legal"', 'main class="content has-sidebar"', 'article class="post comments-open"',
        'article class="legal"', 'div class="has-sidebar"', 'div role="main" id="promo"', 'div class="content-sidebar-wrap"',
    ],
)
def test_names_that_mention_boilerplate_cost_no_text(wrapper):
    paragraphs = "<p>First paragraph of the page's own text.</p><p>Short one.</p>"
    page = f"<body><{wrapper}>{paragraphs}</{wrapper.split()[0]}><footer>Imprint</footer></body>"
    assert main_text.main_text(page) == "First paragraph of the page's own text. Short one."


@pytest.mark.parametrize("name", ["site-footer", "cookie-consent", "comment-list", "sidebar_left", "related-posts", "main-nav", "ad-300x250", "widget-area"])
def test_compound_boilerplate_names_are_known(name):
    text = "Words that stand beside the article and are long enough to look like it."
    assert main_text.main_text(f'<article><p>Own text of the page.</p></article><div class="{name}"><p>{text}</p></div>') == "Own text of the page."
    inner = f'<div class="{name}"><article class="comment-body"><p>{text}</p></article></div>'
    assert main_text.main_text(f"<article><p>Own text of the page.</p></article>{inner}") == "Own text of the page."


@pytest.mark.parametrize("seed", range(30))
def test_minimum_cut_matches_all_labellings(seed):
    rng = random.Random(seed)
    n = rng.randrange(1, 9)
    leans = [rng.uniform(-3, 3) for _ in range(n)]
    edges = [(i, j, rng.uniform(0, 2)) for j in range(n) for i in range(j) if rng.random() < 0.5]
    cost = lambda side: sum(max(0, -x) if s else max(0, x) for x, s in zip(leans, side, strict=True)) + sum(
        c for i, j, c in edges if side[i] != side[j]
    )
    best = min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(1 << n))
    assert cost(main_text.minimum_cut(leans, edges)) == pytest.approx(best)


@pytest.mark.parametrize("piece", ["<div>x", "<div>", "<b>x<p>y", "<ul><li>x", "<body><head>x", "<a href=x>x", "</p>x<div>"])
def test_a_long_page_of_unclosed_tags_takes_little_time(piece):
    start = time.process_time()
    main_text.main_text(piece * (600_000 // len(piece)))
    assert time.process_time() - start < 20


def test_distances_in_the_document_tree():
    first, second, third = main_text.blocks_of("<div><section><p>a</p></section><p>b<p>c</div>")
    apart = lambda x, y: main_text.steps_apart(x.inside, y.inside)
    assert (apart(first, first), apart(first, second), apart(second, third), apart(third, first)) == (0, 3, 2, 3)
    assert main_text.steps_apart(None, first.inside) == 3


def test_page_column_keeps_other_columns(spark):
    pages = spark.createDataFrame([(1, PAGE, "mine")], "page_id long, html string, text string")
    assert pages.select("text", F.length(main_text.main_text_column())).first()[0] == "mine"


def test_secret_scans_hold_few_texts_at_a_time():
    texts = pa.array(["plain words " * 400] * 1000)
    tracemalloc.start()
    assert secret_scan._steps(texts).to_pylist() == [[]] * 1000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < texts.nbytes / 2


def test_redacting_copies_no_batch_without_secrets():
    plain = pa.array(["plain words " * 400, None, ""] * 300)
    kept = secret_scan.redact_texts(plain, 10**6, "[secret]")
    assert kept.equals(plain) and kept.buffers()[2].address == plain.buffers()[2].address
    mixed = pa.array(["a", None, 'password: "abcdefgh" b', ""])
    assert secret_scan.redact_texts(mixed, 10**6, "[secret]").to_pylist() == ["a", None, '[secret]" b', ""]


def test_memory_of_encoded_texts_is_given_back():
    script = """if True:
        import random, re
        import pyarrow as pa
        from quarry.llm.encoding import text_encoder, tokenizer_path
        held = lambda: int(re.search(r"Pss_Anon:\\s+(\\d+)", open("/proc/self/smaps_rollup").read())[1]) / 1024
        encoder = text_encoder(open(tokenizer_path("byte_bpe_50k.json")).read())
        words = ["".join(random.choices("abcdefgh", k=6)) for _ in range(3000)]
        texts = pa.array([" ".join(random.choices(words, k=600)) for _ in range(4000)])
        list(encoder.encode(texts[:10]))
        before = held()
        for ids in encoder.encode(texts):
            pass
        print(held() - before)
    """
    grown = float(subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, check=True).stdout)
    assert grown < 20
