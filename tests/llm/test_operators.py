"""The training-data operators against plain versions, on small tables that
include null and empty texts, ties, copies and columns with clashing names."""

import json
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from ratewise.llm import language, minhash, mixing, naming, packing, quality, repeats, vafile, warc, wavelet
from ratewise.llm.tokens import TokenEncoder, tokenizer_file
from ratewise.session import new_path

SCHEMA = "doc_id long, text string, source string, lang string, kept boolean, block string, name long"


@pytest.fixture(scope="module")
def texts():
    """Invented texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 40, 200]))) for _ in range(60)]
    near = [t.replace(" a", " b", 1) + " end" for t in texts[:20]]
    return [None, "", " \n", "X", "x", *texts, *near, texts[7].upper(), texts[7], "na " * 3000, texts[9] * 40, "\x00 é  !"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "b", "a"][i % 3], None, True, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r[0]: r for r in df.collect()}


def test_token_encoder_equals_plain_encoding(texts):
    encoder = TokenEncoder(tokenizer_file(), max_pieces=50)
    for _ in range(2):
        for text, ids in zip(texts, encoder.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_wavelet_matrix_answers_from_planes():
    ids = np.random.default_rng(0).integers(0, 37, 3000).astype(np.uint16)
    matrix = wavelet.WaveletMatrix.build(ids, 6)
    assert (matrix.decode() == ids).all()
    assert [matrix.access(i) for i in (0, 511, 512, 2999)] == ids[[0, 511, 512, 2999]].tolist()
    assert matrix.rank(5, 1700) == (ids[:1700] == 5).sum()
    assert matrix.locate(5) == np.flatnonzero(ids == 5).tolist() and matrix.locate(60) == matrix.locate(99) == []


def test_stored_tokens_round_trip(spark, docs, empty, texts):
    path = wavelet.write_tokens(docs, new_path(spark, "test"), tokenizer_file(), shard_tokens=500)
    ids = [x + bytes(4) for x in TokenEncoder(tokenizer_file()).encode(texts)]
    found = by_id(wavelet.read_documents(spark, path))
    assert [bytes(found[i].ids) for i in range(len(texts))] == ids
    assert [found[i].start for i in range(len(texts))] == [sum(map(len, ids[:i])) // 4 for i in range(len(texts))]
    assert wavelet.count_token(spark, path, 0) == wavelet.locate_token(spark, path, 0).count() >= len(texts)
    none = wavelet.write_tokens(empty, new_path(spark, "test"), tokenizer_file())
    assert wavelet.read_documents(spark, none).count() == 0


def test_packing_covers_every_token_once(spark, docs, empty, texts):
    pieces = packing.pack(docs, new_path(spark, "test"), tokenizer_file(), capacity=256).collect()
    ids = [x + b"\1\0\0\0" for x in TokenEncoder(tokenizer_file()).encode(texts)]
    for i, want in enumerate(ids):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in own) == want and all(p.doc_tokens == len(want) // 4 for p in own)
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert sequences.get(p.sequence_id, 0) == p.offset
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 256
    assert sum(sequences.values()) > 0.95 * 256 * (len(sequences) - 1)
    assert packing.pack(empty, new_path(spark, "test"), tokenizer_file()).count() == 0


def test_repeats_equal_plain_search(spark, docs, empty, texts):
    want = repeats.removed_by_search([(t or "").encode() for t in texts])
    found = by_id(repeats.remove_repeats(docs, new_path(spark, "test")))
    assert [bytes(found[i].kept) for i in range(len(texts))] == want
    assert repeats.remove_repeats(empty, new_path(spark, "test")).count() == 0


def test_repeated_windows_of_many_small_alphabets():
    rng = random.Random(1)
    for _ in range(40):
        pool = [bytes(rng.choices(b"ab", k=rng.randint(1, 60))) for _ in range(4)]
        texts, length, seen = [b"".join(rng.choices(pool, k=rng.randint(1, 5))) for _ in range(6)], rng.choice([3, 9, 30]), set()
        for text, flags in zip(texts, repeats.repeated_windows(texts, length)):
            for i in range(len(text)):
                part = text[i : i + length]
                assert flags[i] == (len(part) == length and part in seen)
                if len(part) == length:
                    seen.add(part)


def test_near_duplicates_equal_all_pairs(spark, docs, empty, texts):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = by_id(minhash.near_duplicates(docs, new_path(spark, "test")))
    assert [(found[i].n_shingles, found[i].component_id, found[i].kept) for i in range(len(texts))] == [
        (len(s), group[i], group[i] == i) for i, s in enumerate(sets)]
    assert minhash.near_duplicates(empty, new_path(spark, "test")).count() == 0


def test_near_duplicates_find_the_one_link_into_a_group(spark):
    """Invented texts, cut from one long line of words at these places: the first
    is near enough to the second only, and just not to the next two."""
    rows = [(100 * line + i, " ".join(f"w{line}x{k}" for k in range(at, at + 104)))
            for line in range(60) for i, at in enumerate([0, 11, 12, 13, 18, 19, 20, 21, 22])]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), new_path(spark, "test")).collect()
    assert [r.doc_id for r in found if r.component_id != r.doc_id // 100 * 100] == []


def test_exact_duplicates_by_small_blocks(docs, empty, texts):
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    plain = [(t or "").translate(upper) for t in texts]
    found = by_id(naming.exact_duplicates(docs, block_bytes=16))
    for i, t in enumerate(plain):
        last = max(j for j, x in enumerate(plain) if x == t)
        assert tuple(found[i]) == (i, last, plain.count(t), last == i)
    assert naming.exact_duplicates(empty).count() == 0


def test_mix_meets_targets(docs, empty, texts):
    rows = mixing.taken_words(docs, block_words=64).collect()
    assert len(rows) == len(texts) and all(0 <= r.taken <= 2 * r.size for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[texts and [None, "b", "a"][r.doc_id % 3]] += r.taken
        target[[None, "b", "a"][r.doc_id % 3]] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(r.size for r in rows)) < 1
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    mixed = mixed.collect()
    assert all(r.text == texts[r.doc_id] for r in mixed)
    assert Counter(r.doc_id for r in mixed) == {r.doc_id: -(-r.taken // r.size) for r in rows if r.taken}
    assert mixing.taken_words(empty).count() == 0


def test_mixed_documents_come_evenly_interleaved(spark):
    """Invented texts of three sources."""
    df = spark.createDataFrame([(i, "w " * 64, "abc"[i % 3]) for i in range(900)], "doc_id long, text string, source string")
    found = [r.source for r in mixing.mixed_documents(df, block_words=64).collect()]
    for source in "abc":
        share = found.count(source) / len(found)
        assert all(abs(found[:n].count(source) - share * n) < 5 for n in range(len(found)))


def test_vector_search_equals_full_scan(spark):
    rng = np.random.default_rng(2)
    vectors = np.floor(rng.normal(size=(300, 8)) * 5)
    vectors[50:60] = vectors[40]
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, [])]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "id long, vector array<double>")
    found = vafile.top_k(df.where("id % 20 = 0"), df, 7, block_rows=64).collect()
    for q in range(0, 300, 20):
        scores = vectors @ vectors[q]
        want = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:7]
        assert [r.id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)] == want


def test_learned_operators_on_separable_texts(spark, empty):
    """Two invented languages, and a clean and a noisy kind of text."""
    rng = random.Random(4)
    rows = []
    for i in range(200):
        letters = "aeilnr" if i % 2 else "okuzwt"
        words = ["".join(rng.choices(letters, k=5)) for _ in range(30)]
        rows.append((i, " ".join(w + "!!" if i % 4 > 1 else w for w in words), str(i % 2), int(i % 4 < 2)))
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    odd = spark.createDataFrame([(900, None), (901, ""), (902, "12 !")], "doc_id long, text string")
    learned, other = df.where("doc_id < 120"), df.where("doc_id >= 120")
    prototypes = language.fit_prototypes(learned)
    assert all(r.lang_pred == str(r.doc_id % 2) and 0 < r.score <= 1 for r in language.identify(other, prototypes).collect())
    assert {r.lang_pred for r in language.identify(odd, prototypes).collect()} == {"und"}
    assert {r.lang_pred for r in language.identify(other, language.fit_prototypes(empty)).collect()} == {"und"}
    model = quality.fit(learned)
    assert all((r.score >= 0.7) == (r.doc_id % 4 < 2) for r in quality.score(other, model).collect())
    assert all(0 <= r.score <= 1 for r in quality.score(odd, model).collect())
    assert {r.score for r in quality.score(odd, quality.fit(learned.where("false"))).collect()} == {0.5}


def test_language_vectors_do_not_depend_on_slices(monkeypatch):
    """Invented texts over a large alphabet."""
    rng = random.Random(8)
    texts = ["".join(map(chr, rng.choices(range(0x4E00, 0x5200), k=400))) for _ in range(5)] + [None, "", "ab cd"]
    whole = language.text_vectors(texts)
    monkeypatch.setattr(language, "GRAMS_AT_ONCE", 100)
    assert np.allclose(language.text_vectors(texts), whole, atol=1e-6) and not whole[5:7].any() and whole[7].any()


def test_rare_languages_keep_a_prototype(spark):
    """Invented texts, three of them in a language of their own."""
    df = spark.createDataFrame([(i, "abc def", "rare" if i < 3 else "common") for i in range(5000)],
                               "doc_id long, text string, lang string")
    assert set(language.fit_prototypes(df, sample_rows=50)) == {"common", "rare"}


def page(html, kind="text/html"):
    about, text = (r[-1] for r in warc.derive({"record_id": "r", "target_uri": None, "date": None, "payload": html,
                                               "headers": f"HTTP/1.1 200 OK\r\nContent-Type: {kind}"}))
    return json.loads(about), text


def test_odd_pages_keep_their_text():
    """Made-up pages with unusable charsets and unclosed or meaningless markup."""
    for charset in ("undefined", "idna", "punycode", "hex", "nonsense", "utf-8", "é"):
        assert page("<p>Añb".encode(), f"text/html; charset={charset}")[1].startswith("A")
    assert page(b"<p>One<![foo bar[x]]><p>two")[1].split() == ["One", "two"]
    about, text = page(b"<title>Name<body><p>One <title>two<p>three")
    assert about["title"] == "Name" and text == "One two\nthree"
    assert page(b"<p>One<template><p>two")[1].split() == ["One", "two"]
    assert page(b"<p>One<template><p>two</template>three")[1].split() == ["One", "three"]


def test_random_markup_gives_records():
    rng = random.Random(6)
    parts = [b"<", b">", b"<!", b"<![", b"]]>", b"<title>", b"<template", b"<p ", b"a='", b"&#", b"&#x110000;", b"-->", b"<?", b"</", b"\xff\0", b"x "]
    for _ in range(3000):
        page(b"".join(rng.choices(parts, k=rng.randrange(12))), rng.choice(["text/html", "text/html; charset=utf-16"]))


def test_long_words_are_different_terms():
    one, other = map(quality.term_counts, ["?!" * 30 + "a", "?!" * 30 + "1"])
    assert (one != other).any()


def test_warc_records_refer_to_their_response(spark):
    """Made-up responses: a page, an image, and one without anything."""
    page = "<title>A &amp; B</title><script>x</script><p>One<p>two <a href='/z'>three</a>".encode()
    head = "HTTP/1.1 200 OK\r\nContent-Type: %s\r\nX-A: 1\r\nX-A: 2"
    df = spark.createDataFrame([("r1", "http://a", "2024", head % "text/html", page), ("r2", None, None, head % "image/png", b"\xff"),
                                ("r3", None, None, None, None)],
                               "record_id string, target_uri string, date string, headers string, payload binary")
    records = {(r.refers_to, r.record_type): r for r in warc.derivatives(df).collect()}
    assert set(records) == {("r1", "metadata"), ("r1", "conversion"), ("r2", "metadata"), ("r3", "metadata"), ("r3", "conversion")}
    text, about = records["r1", "conversion"], records["r1", "metadata"]
    assert text.block == "One\ntwo three" and text.source_digest == about.source_digest == warc.digest(page)
    assert '"X-A": "1, 2"' in about.block and '"title": "A & B"' in about.block and '"/z"' in about.block
    path = warc.write_warc(warc.derivatives(df).coalesce(1), new_path(spark, "test"))
    data = b"".join(zlib.decompress(bytes(r.content), 31) for r in spark.read.format("binaryFile").load(path).collect())
    for _ in range(5):
        fields, _, rest = data.partition(b"\r\n\r\n")
        size = int(fields.rpartition(b"Content-Length: ")[2])
        assert fields.startswith(b"WARC/1.1\r\n") and rest[size : size + 4] == b"\r\n\r\n"
        data = rest[size + 4 :]
    assert not data
