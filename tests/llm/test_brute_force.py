"""Corpus jobs against plain statements of their rules, on random texts.

All texts are made up for the test: few words, so that passages repeat and are shared,
with odd spaces, symbols, letters beyond ASCII and things that look like contact data.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm import jobs, preference_ranking

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
PIECES = ["Alpha", "beta", "É", "gamma|", "#", "x-y", "ann@mail.example.org", "10.0.0.255", "1.2.3.456", "+44 20 7946 0000", "4111 1111 1111 1111", "4111-1111-1111-1112", "İ", "z9"]


def _text(draw: random.Random, words: int) -> str:
    return "".join(draw.choice(PIECES) + draw.choice([" ", " ", "  ", "\n", "\t", "\x0b", " "]) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark, scratch):
    """A folder with documents, benchmark items and labels, and their texts."""
    draw = random.Random(7)
    texts = [None, "", " \n", "one", *(_text(draw, draw.randrange(1, 90)) for _ in range(120))]
    for _ in range(60):  # copies with a few words changed
        words = re.split(r"(?<=\s)", draw.choice(texts[4:]))
        for _ in range(draw.randrange(3)):
            words[draw.randrange(len(words))] = "new "
        texts.append("".join(words))
    items = [None, "", "Alpha", "beta É", *(_text(draw, 20) for _ in range(5)), *(t[len(t) // 3 :] for t in texts[40:50])]
    docs = {3 * i + 1: text for i, text in enumerate(texts)}
    folder = f"{scratch}/random-corpus"
    spark.createDataFrame([(i, t, f"host{i % 4}") for i, t in docs.items()], "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(f"q{i}", t) for i, t in enumerate(items)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs, {f"q{i}": t or "" for i, t in enumerate(items)}


def _windows(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def test_near_duplicates(spark, corpus):
    folder, docs, _ = corpus
    sets = {}
    for i, text in docs.items():
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = set(_windows(words, min(5, len(words)))) if words else set()
    group = {i: i for i in docs}
    for a in docs:
        for b in docs:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jobs.near_duplicate_groups(spark, folder).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in docs}
    assert len(set(group.values())) < len(docs) - 20


def test_benchmark_passages(spark, corpus):
    folder, docs, items = corpus
    wanted = {}
    for name, text in items.items():
        words = ITEM_WORD.findall(text.translate(LOWER))
        wanted[name] = set(_windows(words, min(13, len(words)))) if words else set()
    expected = {}
    for i, text in docs.items():
        words, hit, names = ITEM_WORD.findall((text or "").translate(LOWER)), set(), []
        for name, spans in wanted.items():
            size = len(next(iter(spans), ()))
            at = [k for k, window in enumerate(_windows(words, size)) if window in spans] if size else []
            hit.update(k + j for k in at for j in range(size))
            names += [name] if at else []
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        expected[i] = (len(words), len(hit), len(names), digest, len(hit) > 0 and 20 * len(hit) >= len(words))
    assert {r[0]: tuple(r)[1:6] for r in jobs.benchmark_passages(spark, folder).collect()} == expected


def test_quality_counts(spark, corpus):
    folder, docs, _ = corpus
    expected = {}
    for i, text in docs.items():
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = _windows(words, 5)
        often = Counter(windows)
        repeated = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        expected[i] = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed)
    found = jobs.host_quality_rules(spark, folder).collect()
    assert {r[0]: tuple(r)[1:7] for r in found} == expected
    assert not any(r["kept"] and r["base_failed"] for r in found)


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_contact_data(spark, corpus):
    folder, docs, _ = corpus
    digits = lambda x: re.sub("[^0-9]", "", x)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(part) <= 255 for part in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 16 <= len(digits(x)) <= 19 and _luhn(digits(x))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 8 <= len(digits(x)) <= 15),
    }
    expected = {}
    for i, text in docs.items():
        spans = {kind: [m.span() for m in re.finditer(pattern, text or "") if holds(m[0])] for kind, (pattern, holds) in rules.items()}
        listed = ",".join(f"{kind}:{a}:{b}" for kind, found in spans.items() for a, b in found)
        expected[i] = (*map(len, spans.values()), hashlib.sha256(listed.encode()).hexdigest())
    found = jobs.personal_data_spans(spark, folder).collect()
    assert {r["doc_id"]: (r["n_email"], r["n_ip"], r["n_card"], r["n_phone"], r["base_sha256"]) for r in found} == expected


def test_word_frequencies_of_the_language_model(spark, corpus):
    folder, docs, _ = corpus
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in docs}
    tokens = {i: [*WORD.findall((text or "").translate(LOWER)), None] for i, text in docs.items()}
    counts = Counter(t for i in docs if not held_out[i] for t in tokens[i])
    total = counts.total()
    found = {r["doc_id"]: r for r in jobs.text_likelihoods(spark, folder).collect()}
    assert found.keys() == docs.keys()
    for i, own in tokens.items():
        row = found[i]
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (held_out[i], len(own), sum(t in counts for t in own), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))
        assert row["score"] < 0


def test_quality_scores_of_documents_held_out(spark, scratch):
    """Varied sentences are good, strings of symbols and repeats bad."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdefghijklmnoprstuvw", k=draw.randrange(2, 9))) for _ in range(400)]
    rows = []
    for i in range(400):
        good, length = i % 3 > 0, draw.randrange(30, 120)
        words = draw.choices(vocabulary, k=length) if good else draw.choices(["$$", "buy", "now", "||", *vocabulary[:3]], k=length)
        rows.append((i, " ".join(words), int(good)))
    rows += [(400, None, 0), (401, "", 0)]
    folder = f"{scratch}/labelled-corpus"
    spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    label = {i: y for i, _, y in rows}
    found = jobs.quality_scores(spark, folder).collect()
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in found)
    tested = [r for r in found if r["held_out"]]
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in found)
    assert sum(r["predicted"] == label[r["doc_id"]] for r in tested) >= 0.95 * len(tested) > 50


def test_quality_weights_come_from_all_pairs(spark):
    """Newton's method over the listed pairs of every good and every bad text."""
    draw = np.random.default_rng(5)
    x = draw.normal(size=(300, preference_ranking.WIDTH))
    good = x[:, 0] + x[:, 1] / 2 + draw.normal(size=300) > -0.5
    rows = spark.createDataFrame([(a.tolist(), bool(b)) for a, b in zip(x, good, strict=True)], "features array<double>, good boolean").coalesce(1)
    found = preference_ranking.fit(rows)
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    gap = (x[good][:, None] - x[~good]).reshape(-1, x.shape[1])
    weights = np.zeros(x.shape[1])
    for _ in range(20):
        lost = 1 / (1 + np.exp(gap @ weights))
        bend = (gap.T * (lost * (1 - lost))) @ gap / len(gap) + 1e-3 * np.eye(len(weights))
        weights += np.linalg.solve(bend, gap.T @ lost / len(gap) - 1e-3 * weights)
    assert np.allclose(found["weights"], weights, atol=0.01)
    assert (x @ found["weights"] < found["cut"]).sum() == (~good).sum()
