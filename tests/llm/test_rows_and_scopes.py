"""Near-duplicates row by row and in large families, and credentials against plain Python.

All texts and credentials here are made up for the tests.
"""

from __future__ import annotations

import random
import re

from cellframe.llm import credentials, near_duplicates


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(n)]


def test_one_row_of_each_class_stays_whatever_ids_rows_share(spark):
    same, other = " ".join(prose(1, 60)), " ".join(prose(2, 60))
    rows = [(5, same, "a"), (3, same.upper(), "b"), (3, other, "c"), (7, "alone here", "d"), (7, "alone here", "d"), (None, same, "e"), (None, None, "f"), (8, "", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_number string").repartition(3)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.row_number for r in kept.collect()) == ["b", "c", "d", "f", "g"]


def test_families_of_several_blocks_form_the_same_classes(spark, monkeypatch):
    """Two groups of near copies that share half of their text, in blocks of a few texts each, among other texts."""
    base, half = prose(3, 200), prose(4, 100)
    texts = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(0, 200, 5)]
    texts += [" ".join([*base[:100], *half[:i], "changed", *half[i + 1 :]]) for i in range(0, 100, 5)]
    texts += [" ".join(prose(10 + i, 12)) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 4000)
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == whole
    assert whole == {i: 0 if i < 40 else 40 if i < 60 else i for i in range(260)}


def spans_by_hand(text: str) -> set[tuple[str, int, int]]:
    """Reported parts, comparing every part with every other."""
    found = []
    for kind, part in credentials.PARTS.items():
        for m in re.finditer(part.pattern, text):
            if len(m[part.value]) >= part.length:
                found.append((kind, part, *m.span()))
    addresses = [(a, b) for kind, _, a, b in found if kind == "endpoint"]
    found = [x for x in found if x[0] != "mixed" or not any(a <= x[2] < b for a, b in addresses)]
    reported = set()
    for kind, part, start, stop in found:
        near = {p.role for _, p, a, b in found if 0 <= a - stop <= credentials.SCOPE or 0 <= start - b <= credentials.SCOPE}
        linked = {"identifier": "secret" in near, "secret": bool(near & {"identifier", "endpoint"}), "endpoint": {"identifier", "secret"} <= near}
        if part.strong or linked[part.role]:
            reported.add((kind, start, stop))
    return reported


def test_credentials_match_comparing_all_parts(spark):
    rng = random.Random(5)
    pieces = ["user: alice", "https://en.example.org/wiki/History_of_Rome_1920", "Zx81Qw22Er33Ty44Ui55Op66", "client_id=Ab12Cd34Ef56Gh78Ij90Kl12", "password = hunter22",
              "AKIA" + "A1B2" * 4, "0123456789abcdef" * 2, "plain words", "x" * 90, "é" * 120, "\n"]
    texts = [" ".join(rng.choices(pieces, k=rng.randint(0, 9))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: {(p.kind, p.start, p.end) for p in r.parts} for r in credentials.find_credentials(docs).collect()}
    assert found == {i: spans_by_hand(t) for i, t in enumerate(texts)}


def test_web_addresses_stay_as_they_are(spark):
    text = "see https://en.example.org/wiki/History_of_Rome_1920 and https://en.example.org/wiki/History_of_Gaul_1921"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert credentials.redact_credentials(docs).first().text == text


def test_texts_on_a_shared_template_all_stay(spark):
    """They have 83% of their shingles in common, but rarer ones weigh more."""
    template = prose(300, 100)
    texts = [" ".join(template + prose(301 + i, 10)) for i in range(12)] + [" ".join(prose(400 + i, 30)) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert near_duplicates.drop_near_duplicates(docs).count() == len(texts)
