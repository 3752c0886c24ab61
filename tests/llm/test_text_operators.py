"""Text operators on small rows, against plain Python and the libraries themselves.

All texts, credentials and benchmark items here are made up for the tests.
"""

import collections
import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cellframe.llm import (
    components,
    credentials,
    decontamination,
    language,
    near_duplicates,
    packing,
    quality,
    shingle_weights,
    text_arrays,
    token_counts,
    token_files,
    top_k,
)
from cellframe.llm.tokens import tokenizer_path

WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")
TOKENIZER = tokenizer_path("word_bpe_49k.json")
ODD_TEXTS = [None, "", " \n ", "…", "İstanbul It's é,a <|endoftext|> x̌ 12a", "a" * 3000, "one two", "one two"]


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(n)]


def frame(spark, texts, ids=None):
    """Documents with more columns than the operators need, some named as their results are."""
    rows = [(i, t, "x", 1.5) for i, t in zip(ids or range(len(texts)), texts, strict=True)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_tokens double").repartition(3)


def ids_of(text):
    return Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def odd(spark):
    return frame(spark, [*ODD_TEXTS, " ".join(prose(1, 9000))])


def test_token_counts_are_the_librarys(odd):
    texts = {r.doc_id: r.text for r in odd.collect()}
    for r in token_counts.count_tokens(odd, TOKENIZER).collect():
        assert (r.n_tokens, r.n_bytes) == (len(ids_of(texts[r.doc_id])), len((texts[r.doc_id] or "").encode()))
        assert r.over_limit == (r.n_tokens > 2048)


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_long_texts_are_cut_where_no_token_reaches_across(spark, name):
    text = " ".join(prose(2, 30_000))
    found = token_counts.count_tokens(frame(spark, [text]), tokenizer_path(name)).first().n_tokens
    if name.endswith(".json"):
        assert found == len(Tokenizer.from_file(tokenizer_path(name)).encode(text).ids)
    else:
        from sentencepiece import SentencePieceProcessor

        assert found == len(SentencePieceProcessor(model_file=tokenizer_path(name)).encode(text))


def test_packing_places_every_token_once(odd):
    ids = {r.doc_id: [*ids_of(r.text), 2] for r in odd.collect()}
    pieces = packing.pack_documents(odd, TOKENIZER).collect()
    for doc, own in itertools.groupby(sorted(pieces, key=lambda r: (r.doc_id, r.start)), key=lambda r: r.doc_id):
        at = 0
        for r in own:
            assert r.start == at and r.doc_tokens == len(ids[doc]) and r.ids_crc32 == crc(ids[doc][at : at + r.length])
            at += r.length
        assert at == len(ids[doc])
    for _, own in itertools.groupby(sorted(pieces, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        at = 0
        for r in own:
            assert r.offset == at
            at += r.length
        assert at <= packing.WINDOW


def test_cuts_are_the_cheapest():
    rng = random.Random(3)
    for _ in range(200):
        places = sorted(rng.sample(range(1, 40), 8))
        places = np.array(sorted({*places, 10, 20, 30, 40}))
        prices = np.array([rng.choice([0, 2, 5]) for _ in places])
        price = dict(zip(places.tolist(), prices.tolist(), strict=True))

        def cost(cuts, price=price):
            sizes = np.diff([0, *cuts])
            return sum(12 - s for s in sizes) + sum(price[c] for c in cuts) if max(sizes) <= 12 else np.inf

        every = (sorted({*c, 40}) for n in range(len(places)) for c in itertools.combinations(places[:-1].tolist(), n))
        assert cost(packing.choose_cuts(places, prices, 12)) == min(map(cost, every))


def test_token_files_give_back_every_document(odd, tmp_path):
    ids = {r.doc_id: [*ids_of(r.text), 1] for r in odd.collect()}
    files = token_files.write_token_files(odd, TOKENIZER, f"file://{tmp_path}/tokens")
    start = 0
    for r in sorted(token_files.token_file_digests(files).collect()):
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids[r.doc_id]), crc(ids[r.doc_id]))
        start += r.n_tokens
    assert {r.doc_id: r.ids for r in token_files.read_token_files(files, [4, 8, 99]).collect()} == {4: ids[4], 8: ids[8]}


def test_damaged_token_file_is_an_error(tmp_path):
    from pyarrow import fs

    path = tmp_path / "ids"
    with path.open("wb") as out:
        writer = token_files.TokenFileWriter(out, 4)
        writer.write(np.array([7, 8]), np.arange(70_005), np.array([70_000, 5]))
        writer.finish()
    path.write_bytes(b"\x00" + path.read_bytes()[1:])  # made-up damage to the first frame
    reader = token_files.TokenFileReader(fs.LocalFileSystem().open_input_file(str(path)))
    assert [ids.tolist() for _, ids in reader.read(np.array([1]))] == [[*range(70_000, 70_005)]]
    with pytest.raises(ValueError, match="damaged"):
        list(reader.read())


def test_contamination_matches_brute_force(spark):
    items = [" ".join(prose(4, 30)), "Short item, here", " ".join(prose(5, 13)), None, "...", "Short item, here"]
    texts = [*ODD_TEXTS, "say SHORT-item here and short item here", items[0][:150] + " " + items[2], " ".join(prose(6, 400)) + " " + items[0], " ".join(prose(7, 50))]
    windows = {}
    for i, item in enumerate(items):
        words = WORD.findall((item or "").lower())
        for k in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[k : k + 13]), set()).add(str(i))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.with_contamination(frame(spark, texts), benchmark, "found").withColumn("n_hit", decontamination.hit_words("found"))
    for r in found.collect():
        words = WORD.findall((r.text or "").lower())
        hit, names = set(), set()
        for window, own in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    names |= own
        assert (r.found.n_words, r.n_hit, r.found["items"]) == (len(words), len(hit), sorted(names))
    kept = {r.doc_id for r in decontamination.remove_contaminated(frame(spark, texts), benchmark).collect()}
    assert kept == {*range(len(texts))} - {8, 9, 10}


def test_items_in_several_blocks_give_the_same(spark, monkeypatch):
    items = spark.createDataFrame([(i, " ".join(prose(i, 20))) for i in range(12)], "item_id long, text string")
    docs = frame(spark, [" ".join(prose(i, 20) + prose(i + 1, 20)) for i in range(11)])
    whole = sorted(map(str, decontamination.with_contamination(docs, items, "found").collect()))
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 500)
    assert sorted(map(str, decontamination.with_contamination(docs, items, "found").collect())) == whole


def jaccard(a, b):
    one, two = ({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in (a, b))
    return len(one & two) / len(one | two)


def test_near_duplicates_match_brute_force(spark):
    texts = []
    for group in range(12):
        words = prose(100 + group, 120)
        for copy in range(group):
            changed = list(words)
            if copy % 3:
                changed[(copy * 17) % 120] = f"changed{copy}"
            texts.append(" ".join(changed))
    texts += [None, "", "!!", "one two", "One, two!"]
    words = [WORD.findall((t or "").lower()) for t in texts]
    parent = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if words[i] and words[j] and jaccard(words[i], words[j]) >= 0.8:
            parent = [min(parent[i], parent[j]) if p in (parent[i], parent[j]) else p for p in parent]
    docs = frame(spark, texts)
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == dict(enumerate(parent))
    assert {r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()} == set(parent)


def test_texts_on_a_shared_template_are_told_apart_by_their_own_words(spark):
    """Rare shingles weigh more, even if only one text in 25 has the common ones."""
    template, own = prose(300, 100), [prose(301 + i, 10) for i in range(12)]
    texts = [" ".join(template + words) for words in own] + [" ".join(prose(400 + i, 30)) for i in range(300)]
    words = [WORD.findall(t) for t in texts[:2]]
    assert jaccard(*words) > 0.82
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(frame(spark, texts)).collect()}
    assert found == {i: i for i in range(len(texts))}


def test_shingles_weigh_by_how_many_documents_have_them(spark, monkeypatch):
    """However the documents are cut into runs and the shingles into buckets."""
    monkeypatch.setattr(shingle_weights, "RUN_BYTES", 300)
    monkeypatch.setattr(shingle_weights, "LEAST_BITS", 3)
    texts = [" ".join(prose(k, 12) * (1 + k % 2) + prose(9, 6)) for k in (1, 2, 3, 3, 4)] + [None, "", "one two"]
    shingles = [collections.Counter(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))) if w else {} for w in (WORD.findall(t or "") for t in texts)]
    have = collections.Counter(s for own in shingles for s in own)
    n = sum(t is not None for t in texts)
    expected = {i: sorted((1 + math.log(k)) * (1 + math.log((1 + n) / (1 + have[s]))) / (1 + math.log((1 + n) / 2)) for s, k in own.items()) for i, own in enumerate(shingles) if own}
    found = {r.doc_id: sorted(np.frombuffer(r.shingles, near_duplicates.STORED)["weight"].tolist()) for r in near_duplicates.signatures(frame(spark, texts)).collect()}
    assert found.keys() == expected.keys()
    assert all(found[i] == pytest.approx(expected[i], rel=1e-3) for i in found)


def test_only_rows_that_may_have_a_partner_are_joined(spark):
    rows = spark.range(2000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    ids = spark.range(0, 2000, 100).selectExpr("id AS doc_id")
    some, rest = near_duplicates.split_by_ids(rows, "doc_id", ids)
    some, rest = ({r.doc_id for r in part.collect()} for part in (some, rest))
    assert some >= set(range(0, 2000, 100)) and len(some) < 30
    assert some | rest == set(range(2000)) and not some & rest


def test_near_duplicates_reach_along_a_chain(spark):
    """Texts cut from one long text at small steps are similar to their neighbours only."""
    texts = [" ".join(words[i : i + 200]) for words in (prose(7, 1400), prose(8, 1000)) for i in range(0, len(words) - 199, 10)]
    docs = frame(spark, texts)
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {i: 0 if i < 121 else 121 for i in range(len(texts))}


def test_similar_texts_match_comparing_pairs():
    rng = random.Random(3)
    base = prose(9, 60)
    texts = ["", *(" ".join(w if rng.random() > 0.02 * k else "other" for w in base) for k in range(4) for _ in range(5)), "one two"]
    common = near_duplicates.Common(np.zeros(0, np.uint64), np.zeros(0))
    shingles = near_duplicates.weighted_shingles(text_arrays.words_of(*text_arrays.text_column(pa.array(texts))), common)
    found = {(i, int(j)) for i, others in near_duplicates.similar_texts(shingles, shingles) for j in others}
    pairs = list(itertools.product(range(len(texts)), repeat=2))
    similar = near_duplicates.similarities(*(pa.array([texts[p[k]] for p in pairs]) for k in (0, 1)), common) >= near_duplicates.SIMILARITY
    assert found == {p for p, s in zip(pairs, similar, strict=True) if s}
    assert 30 < len(found) < 400


def test_weighted_samples_agree_as_often_as_texts_are_similar():
    rng = np.random.default_rng(0)
    same, a, b = (rng.integers(0, 1 << 62, n).astype(np.uint64) for n in (600, 200, 200))
    hashes = np.concatenate([np.sort(np.concatenate([same, x])) for x in (a, b)])
    shingles = near_duplicates.Shingles(hashes, np.log(1 + (hashes % np.uint64(3)).astype(float)), np.array([0, 800, 1600]))
    weights = np.exp(shingles.log_weight)
    shared = weights[:800][np.isin(hashes[:800], same)].sum()
    expected = shared / (weights.sum() - shared)
    seeds = rng.integers(0, 1 << 62, 2000).astype(np.uint64)
    agree = np.mean([np.equal(*near_duplicates.samples(shingles, s)) for s in seeds])
    assert abs(agree - expected) < 0.04


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(1000, i) for i in range(1001, 1050)]
    edges = spark.createDataFrame(chain + star + [(5, 5), (2000, 1999)], "a long, b long")
    found = {r.id: r.component for r in components.connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{i: 1000 for i in range(1000, 1050)}, 1999: 1999, 2000: 1999}
    assert components.connected_components(edges.limit(0)).count() == 0


# Made-up credentials.
KEY = "AKIA" + "QWERTYUIOP123456"
MIXED = "abCD12efGH34ijKL56mn"


def test_strong_credentials_have_exact_places(spark):
    texts = ["é😀 password: hunter22 and token='abc' x", f"{KEY} " + "0af1" * 6, "password=token:hunter22", None, f'API_KEY = "{"0af1" * 6}"']
    found = {r.doc_id: r.parts for r in credentials.find_credentials(frame(spark, texts)).collect()}
    assert [[(p.kind, p.start, p.end) for p in found[i]] for i in range(5)] == [
        [("assign", 3, 21)],
        [("access", 0, 20), ("hex", 21, 45)],
        [],
        [],
        [("assign", 0, 35), ("hex", 11, 35)],
    ]


def test_weak_parts_need_complements_within_the_scope(spark):
    far = " word" * 60
    texts = [f"see {MIXED} there", f"user: someone {MIXED}", f"user: someone{far} {MIXED}", f"https://db.example.com/x {MIXED}", f"https://db.example.com/x user=me1 {MIXED}", "user: someone https://db.example.com/x"]
    found = {r.doc_id: sorted(p.kind for p in r.parts) for r in credentials.find_credentials(frame(spark, texts)).collect()}
    assert found == {0: [], 1: ["mixed", "user"], 2: [], 3: ["mixed"], 4: ["endpoint", "mixed", "user"], 5: []}


def test_long_secrets_are_blanked_out_whole(spark):
    texts = [f"{KEY} {MIXED * n} end" for n in (10, 11, 15, 5000)]
    assert {r.text for r in credentials.redact_credentials(frame(spark, texts)).collect()} == {"[credential] [credential] end"}


def test_redaction_keeps_the_rest_of_the_text(spark):
    docs = frame(spark, [f"é user: someone {MIXED} end", "clean", None, f"token = '{'0af1' * 6}' rest", f"see {MIXED}"], [1, 1, 2, 2, 3])
    clean = credentials.redact_credentials(docs)
    assert clean.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in clean.collect()) == [(1, "clean"), (1, "é [credential] [credential] end"), (2, ""), (2, "[credential]' rest"), (3, f"see {MIXED}")]


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-9, 9, (300, 6))
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(900, None, "x"), (901, [1, None], "x"), (902, [3], "x")]
    frame_of = spark.createDataFrame(rows, "vec_id long, vector array<long>, score string")
    found = top_k.top_k(frame_of, frame_of.filter("vec_id % 20 = 0 or vec_id = 902"), 7).collect()
    whole = {i: np.array([*v, 0, 0, 0, 0, 0][:6]) for i, v, _ in rows if v and None not in v}
    expected = set()
    for q in [i for i in whole if i % 20 == 0 or i == 902]:
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert set(map(tuple, found)) == expected and len(found) == len(expected)


def test_lists_are_read_until_few_vectors_are_left():
    vectors = np.floor(np.random.default_rng(4).normal(size=(2000, 64)) * 8)
    ids = np.arange(2000)
    able = top_k.able_vectors(ids[:50], vectors[:50], ids, vectors, 20)
    for query, places in enumerate(able):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        assert len(places) <= 100
        assert set(np.flatnonzero(scores >= np.sort(scores)[-20])) <= set(places.tolist())


def test_languages_of_unseen_texts(spark):
    # Made-up languages: words of different letters.
    words = {"xx": "abcdefé", "yy": "defghij", "zz": "klmnopß"}
    rng = random.Random(6)
    text = lambda lang, n: " ".join("".join(rng.choices(words[lang], k=5)) for _ in range(n))
    rows = [(i, text(lang, 60), lang) for i in range(40) for lang in words]
    rows = [(k, t, lang) for k, (_, t, lang) in enumerate(rows)] + [(500, None, "xx"), (501, "abc", None)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [text(lang, 80).upper() if k % 2 else text(lang, 80) for k in range(5) for lang in words]
    found = {r.doc_id: r.found for r in language.with_language(frame(spark, [*asked, None, "", "12 !?"]), model, "found").collect()}
    assert [found[i].lang for i in range(18)] == [*words] * 5 + ["und"] * 3
    assert all(0 <= f.score <= 1 for f in found.values())
    nothing = language.with_language(frame(spark, ["abc"]), language.LanguageModel(()), "found").first().found
    assert tuple(nothing) == ("und", 0.0)


def test_quality_of_unseen_texts(spark):
    good = lambda seed: " ".join(prose(seed, 80)) + "."
    bad = lambda seed: " ".join(f"{w}$$$" for w in prose(seed, 80))
    docs = frame(spark, [(good if i % 4 else bad)(i) for i in range(300)])
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)] + [(201, None), (None, 1)], "doc_id long, quality int")
    model = quality.learn_quality(docs, labels)
    found = {r.doc_id: r.quality for r in quality.with_quality(docs, model, "quality").collect()}
    assert np.mean([(found[i] >= 0.5) == (i % 4 > 0) for i in range(200, 300)]) > 0.95
    assert quality.keep_good(docs, model).columns == docs.columns
    unknown = quality.learn_quality(docs, labels.limit(0))
    assert {r.quality for r in quality.with_quality(frame(spark, ODD_TEXTS), unknown, "quality").collect()} == {0.5}


def test_empty_table_gives_no_token_files(spark, tmp_path):
    files = token_files.write_token_files(frame(spark, ["x"]).limit(0), TOKENIZER, f"file://{tmp_path}/tokens")
    assert token_files.token_file_digests(files).count() == 0
    assert os.environ["TOKENIZER_DIR"]
