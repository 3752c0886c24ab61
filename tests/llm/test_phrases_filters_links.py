"""Collocations, the filter audit and shingle links against plain Python, on made-up texts."""

import itertools
import random
import re
from collections import Counter

import pytest

from cellframe.llm import filter_audit, phrases, shingle_links

ODD = [None, "", " ", "...", "Été　été a", "one", "one two", "one two", "A" * 200, "x " * 300, "#1 A B", "Zoë\tZOË\x0bzoË"]


def shuffled_docs(spark, rows, columns="doc_id long, text string, lang string"):
    return spark.createDataFrame(rows, columns).repartition(3)


def plain_collocations(rows, least, top):
    counts, words_of = Counter(), Counter()
    for _, text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            words_of[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    out = []
    for (lang, phrase), a in found.items():
        inside = [b for (other, longer), b in found.items() if other == lang and len(longer) > len(phrase) and phrase in (longer[:2], longer[1:])]
        if any(100 * b >= 50 * a for b in inside):
            continue
        cuts = [(1_000_000 * a * a // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k) for k in range(1, len(phrase))]
        score, k = min(cuts)
        out.append((lang, -score, -a, " ".join(phrase).encode(), counts[lang, phrase[:k]], counts[lang, phrase[k:]]))
    ranked = []
    for lang, group in itertools.groupby(sorted(out), key=lambda r: r[0]):
        ranked += [(lang, i, p.decode(), -a, left, right, words_of[lang], -s) for i, (_, s, a, p, left, right) in enumerate(itertools.islice(group, top), 1)]
    return ranked


def test_collocations_match_plain_counting(spark):
    rng = random.Random(4)
    vocabulary = ["The", "the", "new", "york", "city", "é", "of", "and", "x"]
    texts = ["".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "."]) for _ in range(rng.randint(0, 120))) for _ in range(80)]
    rows = [(i, t, rng.choice(["en", "de", None])) for i, t in enumerate([*texts, *ODD])]
    expected = plain_collocations(rows, 10, 60)
    found = phrases.collocations(shuffled_docs(spark, rows), top=60)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert len(expected) > 60


@pytest.mark.parametrize("longest", [2, 4])
def test_phrases_of_other_lengths(spark, longest):
    rng = random.Random(longest)
    texts = [" ".join(rng.choices("abc", k=40)) for _ in range(12)]
    counts = Counter(tuple(w[i : i + k]) for w in map(str.split, texts) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
    expected = {" ".join(p): n for p, n in counts.items() if n >= 3} | {"": 480}
    found = phrases.phrase_counts(spark.createDataFrame([(t, "en") for t in texts], "text string, lang string").repartition(2), longest, 3)
    assert {r.phrase: r.n for r in found.collect()} == expected


def test_no_texts_have_no_collocations(spark):
    assert phrases.collocations(shuffled_docs(spark, [])).collect() == []
    assert phrases.collocations(shuffled_docs(spark, [(1, None, None), (2, "", "en")])).collect() == []


def plain_audit(rows, labels):
    firsts, docs = {}, []
    for doc_id, text, _ in rows:
        firsts[text or ""] = min(doc_id, firsts.get(text or "", doc_id))
    for doc_id, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^ \t-\r]+", text)
        fails = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": doc_id > firsts[text]}
        docs.append((lang or "", {k for k, v in fails.items() if v}, *labels.get(doc_id, (None, None))))
    out, shapley = [], Counter()
    for part in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == part]
        for order in map("".join, itertools.permutations("ABCDE")):
            for step, name in enumerate(order, 1):
                before = set(order[: step - 1])
                removed = [d for d in own if name in d[1] and not d[1] & before]
                shapley[part, name] += len(removed)
                out.append((part, order, step, sum(not d[1] & (before | {name}) for d in own), len(removed), sum(name in d[1] and bool(d[1] & before) for d in own),
                            sum(d[1] == {name} for d in own), sum(d[2] == 1 for d in removed), sum(d[3] == 1 for d in removed)))
    return sorted((*r, shapley[r[0], r[1][r[2] - 1]]) for r in out)


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_filter_audit_in_any_batches(spark, tmp_path, files_per_batch):
    rng = random.Random(7)
    texts = [" ".join(rng.choices(["Ab", "cd", "e", "#", "fgh", "ij"] + [str(i) for i in range(k)], k=rng.choice([20, 150]))) for k in (5, 50, 900, 900)]
    rows = [(i, rng.choice([*texts, *ODD]), rng.choice(["en", "de", None])) for i in rng.sample(range(1 << 60, (1 << 60) + 500), 90)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i, _, _ in rows[::2]}
    for k in range(3):  # several files, so that smaller ids arrive late
        spark.createDataFrame(rows[k::3], "doc_id long, text string, lang string").coalesce(1).write.mode("append").parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = filter_audit.audit_document_filters(spark, str(tmp_path), files_per_batch)
    assert sorted(map(tuple, found.collect())) == plain_audit(rows, labels)


def test_filter_audit_of_rows_without_or_with_equal_ids(spark, tmp_path):
    rows = [(None, "a", "en"), (None, "a", "en"), (3, "a", "en"), (3, "a", "de"), (4, "a", "en"), (4, "b", "en")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(3, 1, 0), (3, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = filter_audit.audit_document_filters(spark, str(tmp_path)).filter("filter_order = 'EABCD' and step = 1")
    assert {(r.part, r.kept, r.removed) for r in found.collect()} == {("en", 4, 1), ("de", 1, 0)}


def test_filter_audit_of_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert filter_audit.audit_document_filters(spark, str(tmp_path)).collect() == []


def shingle_set(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))}


def plain_links(rows):
    sets, parent = {i: shingle_set(t) for i, t in rows}, {i: i for i, _ in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (a, x), (b, y) in itertools.combinations(sets.items(), 2):
        if x and y and 100 * len(x & y) >= 90 * len(x | y):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return sorted((i, len(s), root(i)) for i, s in sets.items())


@pytest.mark.parametrize("group_shingles", [1 << 16, 300])
def test_links_match_all_pairs(spark, monkeypatch, group_shingles):
    monkeypatch.setattr(shingle_links, "GROUP_SHINGLES", group_shingles)
    rng = random.Random(9)
    texts = list(ODD)
    for n in (11, 12, 13, 20, 31, 60, 150, 400):
        base = [rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randint(0, 99)) for _ in range(n)]
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, n // 40))):
                at = rng.randrange(len(copy))
                copy[at : at + rng.randint(0, 1)] = rng.choice([[], ["new"], [f"w{rng.random()}"]])
            texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    found = shingle_links.link_documents(shuffled_docs(spark, rows, "key long, body string"), "key", "body")
    expected = plain_links(rows)
    assert sorted(map(tuple, found.collect())) == expected
    assert 20 < len({c for _, _, c in expected}) < len(rows) - 40


def test_links_of_repeated_and_missing_ids(spark):
    a, b = (" ".join(f"{k}{i}" for i in range(40)) for k in "ab")
    rows = [(1, a), (2, a), (2, b), (3, b), (3, b), (None, a), (5, None)]
    found = shingle_links.link_documents(shuffled_docs(spark, rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.fillna(-1).collect())) == [(-1, 38, -1), (1, 38, 1), (2, 38, 1), (2, 38, 1), (3, 38, 1), (3, 38, 1), (5, 0, 5)]
    assert shingle_links.link_documents(shuffled_docs(spark, [], "doc_id long, text string")).collect() == []


def test_every_similar_pair_shares_a_part():
    rng = random.Random(2)
    import numpy as np

    for _ in range(400):
        n = rng.randint(9, 80)
        x = {rng.getrandbits(64) for _ in range(n)}
        y = set(x)
        while True:
            z = set(y)
            z.discard(rng.choice(sorted(z))) if rng.random() < 0.5 else z.add(rng.getrandbits(64))
            if 10 * len(x & z) < 9 * len(x | z):
                break
            y = z
        hashes = np.array(sorted(x) + sorted(y), np.uint64)
        keys, owners = shingle_links.part_keys(hashes, np.array([0, len(x), len(x) + len(y)]))
        assert set(keys[owners == 0].tolist()) & set(keys[owners == 1].tolist())
