"""The training-data operators against brute-force versions, on small rows made up for the tests."""

import base64
import gzip
import hashlib
import io
import os
import re
import zlib
from collections import Counter
from urllib.parse import quote

import numpy as np
import pytest

from shoplens.llm import credentials, licenses, mixing, near_duplicates, neighbours, packing, quality, repeats, token_counts, warc
from shoplens.llm.components import components

DOC = "doc_id long, text string, lang string, source string, extra string"
RNG = np.random.default_rng(5)
VOCABULARY = ["".join(RNG.choice(list("abcdeghinorstuw"), RNG.integers(2, 9))) for _ in range(3000)]


def prose(n: int) -> str:
    return " ".join(RNG.choice(VOCABULARY, n)) + "."


@pytest.fixture(scope="module")
def rows():
    long = prose(260)
    words = long.split()
    near = " ".join(words[:100] + ["changed"] + words[101:])
    out = [long, long, near, None, "", " \t\n", "one two", "ONE Two", "the same line\n" * 30, prose(6000), long[:900] + prose(60), "x" * 500, "é" * 300, "İ. İstanbul, It's U.S. don't", "\u0958. ΑΣ, ǅ! x²!! 12.5$$$ a1! ß. 's. a\x1cb ##"]
    return [(i, t, "en" if i % 2 else None, "a", "e") for i, t in enumerate(out + [prose(80) for _ in range(12)])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOC).repartition(3).cache()


def test_quality_counts(docs, rows):
    got = {r.doc_id: r for r in quality.judged(docs).collect()}
    for i, text, *_ in rows:
        words, seen = re.findall(r"[^\x20\x09-\x0D]+", text or ""), {}
        for k in range(len(words) - 4):
            seen.setdefault(tuple(words[k:k + 5]), []).append(k)
        repeated = {j for at in seen.values() if len(at) > 1 for k in at for j in range(k, k + 5)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    assert got[0].kept and not got[8].kept and not got[3].kept


def test_quality_limits_follow_the_source(spark):
    plain = [(i, prose(50), "en", "plain", "") for i in range(300)]
    table = [(1000 + i, prose(50).replace(" ", " | "), "en", "tables", "") for i in range(300)]
    odd = [(5000, prose(50).replace(" ", "### "), "en", "plain", "")]
    kept = {r.doc_id for r in quality.keep_good(spark.createDataFrame(plain + table + odd, DOC)).collect()}
    assert 5000 not in kept and len(kept) == 600


def test_quality_limits_reject_by_each_signal(spark):
    plain = [(i, prose(60), "en", "plain", "") for i in range(300)]
    words = prose(60).split()
    odd = {"symbol_share": " ".join(w + "#" for w in words), "repeat_share": " ".join(words[:50] + words[:5]), "word_length": " ".join(w + "abcdefgh" for w in words),
           "dup_line_share": "\n".join(line for k in range(0, 60, 6) for line in (" ".join(words[k:k + 6]), "Next"))}
    rows = plain + [(1000 + i, t, "en", "plain", "") for i, t in enumerate(odd.values())]
    counted = quality.text_counts(spark.createDataFrame(rows, DOC)).cache()
    joined = counted.join(quality.thresholds(counted), ["lang", "source"]).where("doc_id >= 1000 and not " + "(n_words < 10 or 100 * n_repeat_words > 20 * n_words)")
    beyond = {r.doc_id: [n for n in odd if not r[f"{n}_low"] <= r[f"_{n}"] <= r[f"{n}_high"]]
              for r in joined.select("*", *[c.alias(f"_{n}") for n, c in quality._signals().items()]).collect()}
    assert beyond == {1000 + i: [n] for i, n in enumerate(odd)}


def test_near_duplicates(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[k:k + 4]) for k in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} if w else set()
    name = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    name[a] = name[b] = min(name[a], name[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, 4, 85).collect()}
    assert got == {i: (len(s), name[i]) for i, s in sets.items()}
    assert name[2] == 0 and name[7] == 6


def test_rows_without_a_clear_id_stay(spark):
    a, b, c, d = (prose(50) for _ in range(4))
    rows = [(1, a), (1, a), (2, b), (2, c), (3, a), (None, c), (None, d)]
    left = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, left)) == Counter([(1, a), (2, b), (2, c), (None, c), (None, d)])


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 101)]
    got = {r.node: r.component for r in components(spark.createDataFrame(chain, "u long, v long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 103: 100}


def test_repeats(docs, rows):
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    count = Counter(t[k:k + 200] for t in texts.values() for k in range(len(t) - 199))
    got = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for i, t in texts.items():
        gone = {j for k in range(len(t) - 199) if count[t[k:k + 200]] > 1 for j in range(k, k + 200)}
        assert bytes(got[i].kept) == bytes(b for j, b in enumerate(t) if j not in gone)
        assert got[i].n_spans == sum(j - 1 not in gone for j in gone)


def test_repeats_counted_string_by_string(docs, rows, monkeypatch):
    sorted_runs = {r.doc_id: (r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    monkeypatch.setattr(repeats, "MOST_TOGETHER", 0)
    assert {r.doc_id: (r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()} == sorted_runs


def test_repeats_in_rows_without_a_clear_id(spark):
    a, b, c = (prose(150)[:800] for _ in range(3))
    rows = [(1, a), (1, b), (None, a + "."), (None, c), (2, c), (3, prose(60))]
    got = Counter((r.doc_id, len(r.kept)) for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == Counter([(1, 0), (1, 800), (None, 1), (None, 0), (2, 0), (3, len(rows[5][1]))])


def test_ids_beside_missing_ones(spark):
    large = (1 << 53) + 1
    docs = spark.createDataFrame([(large, "Licensed under CC BY-NC 4.0."), (None, "Licensed under CC BY-NC 4.0.")], "doc_id long, text string").coalesce(1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for found in (packing.pack(docs, path, 2), licenses.find_notices(docs)):
        assert {r.doc_id for r in found.collect()} == {large, None}
    pages = [(large, "http://a", "x"), (None, "http://b", "y"), (large + 1, "http://c", "x")]
    from shoplens.llm.staging import shared_folder

    folder = shared_folder(spark, "warc")
    made = warc.write_archives(warc.mark_revisits(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)), folder)
    got = {r.record_id: r.refers_to for r in warc.read_archives(made, folder).collect()}
    assert got.pop(f"urn:page:{large}") is None and got.pop(f"urn:page:{large + 1}") == f"urn:page:{large}"
    assert [(k[:9], v) for k, v in got.items()] == [("urn:uuid:", None)]


def test_common_lines_make_small_groups():
    line = prose(30)[:100]
    groups = Counter(p for _ in range(200) for p in set(repeats.pieces(f"{prose(60)}\n{line}\n{prose(60)}".encode())[2].tolist()))
    assert max(groups.values()) == 1


def test_packing_keeps_every_token(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path, end_id=2).collect()
    for i, text, *_ in rows:
        ids = b"".join(bytes(p.ids) for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start))
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids + [2]
    for s in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == s), key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert sum(p.length for p in own) <= packing.SIZE


def test_cuts_are_the_cheapest():
    points = [(int(p), int(c)) for p, c in zip(np.cumsum(RNG.integers(5, 60, 60)), RNG.integers(0, 20, 60))]
    price = {0: 0}
    for pos, penalty in points:
        price[pos] = min(price[p] + (128 - pos + p) for p in price if pos - p <= 128) + penalty + packing.PER_SEQUENCE
    cuts, at, total = packing.choose_cuts(points, 128), 0, 0
    for c in cuts:
        total += 128 - (c - at) + dict(points)[c] + packing.PER_SEQUENCE
        at = c
    assert total == price[points[-1][0]]


def test_secrets_in_layers():
    # invented credentials
    plain = 'password = "abcdefgh12345678"'
    packed = base64.b64encode(gzip.compress(plain.encode())).decode()
    nested = quote(base64.b64encode(plain.encode()).decode())
    escaped = "".join(f"\\u{ord(c):04x}" for c in plain)
    for hidden in (packed, nested, escaped, quote(quote(plain))):
        text = f"Some words before {hidden} and after."
        spans = credentials.spans_of(text)
        assert spans and all(text.index(hidden) <= a < b <= text.index(hidden) + len(hidden) for a, b, *_ in spans)
        assert not any(base for *_, base in spans)
    assert credentials.redact_text(f"x {plain} y") == 'x [assign]" y'
    assert credentials.spans_of(None) == [] and credentials.redact_text(None) is None
    assert credentials.spans_of("token: secret: abcdefgh12") == []


def test_secrets_in_any_data(monkeypatch):
    # invented credentials
    plain = "password = abcdefgh12345678"
    zipped = gzip.compress(b"words " * 9) + gzip.compress(plain.encode())
    for data in (plain.encode("utf-16"), plain.encode("utf-16-be"), b"\xff\x00\x01" + plain.encode("utf-16-le"), f"\u3000\ufeff{plain}\u00a0é".encode(),
                 b"\x00\xff" + plain.encode(), zipped, gzip.compress(b"\x00" * 512 + plain.encode())):
        hidden = base64.b64encode(data).decode()
        assert (5, 5 + len(hidden.rstrip("=")), "assign") in {(a, min(b, 5 + len(hidden.rstrip("="))), k) for a, b, k, _ in credentials.spans_of(f"See: {hidden} .")}, data
    monkeypatch.setattr(credentials, "CHUNK", 1 << 17)
    large = base64.b64encode(gzip.compress(b"some words " * 40_000 + plain.encode() + b" and more" * 40_000)).decode()
    assert [s[2] for s in credentials.spans_of(large)] == ["assign"]


@pytest.mark.parametrize("size", [3_000, 60_000, 600_000])
def test_secrets_across_windows(monkeypatch, size):
    # an invented credential in a compressed passage that lies at, before or across the border of a window
    monkeypatch.setattr(credentials, "CHUNK", 1 << 17)
    monkeypatch.setattr(credentials, "OVERLAP", 1 << 10)
    noise = RNG.integers(0, 256, size, dtype=np.uint8).tobytes()
    passage = base64.b64encode(gzip.compress(noise[size // 2:] + b" password = abcdefgh12345678 " + noise[:size // 2]))
    for before in (1000, (1 << 17) - 100, (1 << 17) - 2000, (1 << 18) - 50, (1 << 17) + 5000):
        data = (b"some words " * (before // 11 + 1))[:before] + b" " + passage + b" " + b"and more " * 30_000
        hidden = base64.b64encode(gzip.compress(data)).decode()
        assert (0, len(hidden.rstrip("=")), "assign") in {(a, min(b, len(hidden.rstrip("="))), k) for a, b, k, _ in credentials.spans_of(hidden)}, before


def test_secrets_between_layers():
    # an invented password
    text = "password%3D" + base64.b64encode(b"my cat & dog").decode()
    assert credentials.spans_of(text) == [(0, len(text), "assign", False)]


def test_archives(spark):
    pages = [(1, "http://a/ b", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "http://c", None), (4, "http://d", ""), (5, "http://e", "é" * 200_000)]
    from shoplens.llm.staging import shared_folder

    folder = shared_folder(spark, "warc")
    made = warc.write_archives(warc.mark_revisits(spark.createDataFrame(pages, "page_id long, url string, html string")), folder)
    got = {int(r.record_id.rpartition(":")[2]): r for r in warc.read_archives(made, folder).collect()}
    for i, _, html in pages:
        data = (html or "").encode()
        assert got[i].intact and got[i].payload_bytes == len(data)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got[i].payload is None or bytes(got[i].payload) == data
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {2: "urn:page:1", 4: "urn:page:3"}


def test_broken_archive():
    good = warc.record("urn:page:1", "http://a", b"text", "2026-01-01T00:00:00Z")
    with pytest.raises(EOFError):
        list(warc.read_records(io.BytesIO(good[:-20])))
    changed = zlib.compressobj(6, zlib.DEFLATED, 31)
    data = changed.compress(gzip.decompress(good).replace(b"text\r\n\r\n", b"tEXt\r\n\r\n")) + changed.flush()
    assert [ok for *_, ok in warc.read_records(io.BytesIO(good + data))] == [True, False]


def test_neighbours(spark):
    x = RNG.normal(size=(400, 16))
    x[7] = x[3]
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(x)] + [(900, None), (950, [0.0] * 16), (1000, [float("nan")] * 16)]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 50 = 0", 5).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 400, 50):
        close = unit @ unit[q]
        close[q] = -2
        hits += len({r.vec_id for r in got if r.query_id == q} & set(np.argsort(-close)[:5].tolist()))
    assert len(got) == 40 and hits >= 36


def test_token_counts(docs, rows):
    from tokenizers import Tokenizer, models, pre_tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = token_counts.load_vocabulary(path)
    whole = Tokenizer(models.Unigram([("<unk>", 0.0)] + [(f"<0x{i:02X}>", -1e9) for i in range(256)] + list(pieces.items()), 0, True))
    whole.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()}
    assert got == {i: len(whole.encode(t or "").ids) for i, t, *_ in rows}


def test_licenses():
    finder = licenses.NoticeFinder(licenses.NOTICES)
    text = "Some words.\nLicensed under CC BY-NC 4.0.\nThis work is licensed under the GNU General Public License, version 2.\nA license is a word."
    assert [(x[0], text[x[1]:x[2]]) for x in finder.find(text)] == [
        ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"), ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2")]
    assert list(finder.find(None)) == []


def test_licenses_side_by_side():
    finder = licenses.NoticeFinder(licenses.NOTICES)
    wordings = [licenses.NOTICES[k] for k in (16, 3, 1, 6, 10, 16, 12)]
    assert [x[0] for x in finder.find(" ".join(t for _, t in wordings))] == [n for n, _ in wordings]


def test_mixing(spark):
    texts = [(i, prose(40) + (" nasty rude" if i % 5 == 0 else ""), None, None, None) for i in range(400)]
    docs = spark.createDataFrame(texts, DOC)
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)] + [(9999, None, 1)], "doc_id long, quality int, toxic int")
    left = {r.doc_id for r in mixing.drop_surplus(docs, labels, mixing.TARGETS, keep=0.5).collect()}
    assert {i for i in range(400) if i % 5} <= left and len([i for i in left if i % 5 == 0]) < 30


def test_mix_meets_its_targets(spark):
    chances = RNG.dirichlet([0.6, 0.2, 0.1], 500)
    scored = spark.createDataFrame([(i, int(n), p.tolist()) for i, (n, p) in enumerate(zip(RNG.integers(0, 900, 500), chances))], "doc_id long, tokens long, p array<double>")
    for targets in (mixing.TARGETS, {"good": 0.6, "poor": 0.1, "toxic": 0.3}):
        rows = mixing.fit_rates(scored, targets).collect()
        totals = sum(r.rate * r.tokens * np.array(r.p) for r in rows)
        assert min(r.rate for r in rows) >= 0
        assert totals / totals.sum() == pytest.approx(list(targets.values()), abs=0.002)


def test_mixing_drops_unwanted_domains(spark):
    p = [[0.9, 0.05, 0.05]] * 50 + [[0.31, 0.0, 0.69], [0.4, 0.35, 0.25]]
    scored = spark.createDataFrame([(i, 100, x) for i, x in enumerate(p)], "doc_id long, tokens long, p array<double>")
    fitted = mixing.fit_rates(scored, {**mixing.TARGETS, "toxic": 0.0}, keep=0.3, most=1.0)
    assert {r.doc_id: r.rate for r in fitted.collect()} == {i: float(i != 50) for i in range(52)}


def test_long_texts_are_no_more_toxic(spark):
    texts = [(i, prose(40) + (" nasty rude" if i % 5 == 0 else "")) for i in range(200)] + [(200, " ".join(f"word{i}" for i in range(150_000)))]
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    p = mixing.score(spark.createDataFrame(texts, "doc_id long, text string"), labels).where("doc_id = 200").first().p
    assert p[0] > 0.5 > p[2]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOC)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for found in (quality.keep_good(docs), near_duplicates.keep_one_of_each(docs), repeats.remove_repeats(docs), credentials.redact(docs),
                  mixing.drop_surplus(docs, labels, mixing.TARGETS, 0.5), packing.pack(docs, path, 2), licenses.find_notices(docs)):
        assert found.count() == 0
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true", 5).count() == 0
