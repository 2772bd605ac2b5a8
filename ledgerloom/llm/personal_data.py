"""Personal data and credentials in texts, by rules and weak supervision.

E-mail addresses, IP addresses, payment cards and phone numbers follow fixed
rules.  Credentials have no fixed form.  For them, every other string with a
digit is a candidate on which five labelers vote: two patterns, a gazetteer of
names that stand before a value, and two that look at the context.  No labeler
is reliable, and no labels are given.  Expectation-maximisation estimates from
their agreement how far each can be trusted and how likely each candidate is a
credential.  With these likelihoods as labels, a logistic classifier over
features of the candidate is trained; it decides.

Votes and features are small codes, so the driver trains on counts of their
combinations (at most ``3**5 * 2**9``), taken over all documents.  All scans are
linear in the text's length.  A null text is empty.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
CREDENTIAL = "credential"
#: Names that announce a credential, and names that announce a public number.
SECRET_NAMES = {"token", "key", "apikey", "api_key", "secret", "password", "passwd", "pwd", "bearer", "auth", "credential"}
PUBLIC_NAMES = {"version", "license", "licence", "by", "nc", "isbn", "page", "chapter", "section", "figure", "id", "no"}

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_STRING = re.compile(r"[^\s\"'`|]*")
_NAMED = re.compile(r"([A-Za-z_]+)\s*([=:]?)\s*[\"'`]?$")
_EDGE = ".,;:!?()[]{}<>#*$%&"

SPAN = "struct<kind: string, start: long, end: long>"
FOUND = f"base array<{SPAN}>, candidates array<struct<start: long, end: long, votes: int, features: int>>"


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses, found from each ``@`` outwards."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        local = text[free:at][::-1]
        stop = _NOT_LOCAL.search(local)
        start = at - (stop.start() if stop else len(local))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            out.append((start, found.end()))
        free = found.end() if found else at + 1
        at = text.find("@", free)
    return out


def luhn(digits: str) -> bool:
    doubled = [int(x) * 2 for x in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(x - 9 * (x > 9) for x in doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four fixed kinds, by kind and then start."""
    out = [("email", a, b) for a, b in emails(text)]
    if _DIGIT.search(text):
        out += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x.lstrip("0") or 0) < 256 for x in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                out.append(("card", *m.span()))
        out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return out


def candidates(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[int, int, int, int]]:
    """Other strings with a digit: start, end, votes and features."""
    busy = sorted((a, b) for _, a, b in taken)
    out, free, k = [], 0, 0
    while found := _DIGIT.search(text, free):
        start = found.start()
        while start > free and text[start - 1] not in " \n\t\r\v\f\"'`|":
            start -= 1
        end = free = _STRING.match(text, found.start()).end()
        while k < len(busy) and busy[k][1] <= start:
            k += 1
        start, end = _trim(text, start, end)
        if k == len(busy) or busy[k][0] >= end:
            out.append((start, end, *describe(text, start, end)))
    return out


def _trim(text: str, start: int, end: int) -> tuple[int, int]:
    while text[start] in _EDGE:
        start += 1
    while text[end - 1] in _EDGE:
        end -= 1
    return start, end


def describe(text: str, start: int, end: int) -> tuple[int, int]:
    """Votes (base 3: 0 against, 1 none, 2 for) and features (bits)."""
    value, size = text[start:end], end - start
    before = text[max(0, start - 32) : start]
    named = _NAMED.search(before)
    name, sign = (named[1].lower(), named[2]) if named else ("", "")
    quoted = before[-1:] in ("'", '"', "`")
    digits = sum(c.isdigit() for c in value)
    letters = sum(c.isalpha() for c in value)
    turns = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:], strict=False))
    plain = value.isascii() and value.replace("-", "").replace("_", "").isalnum()
    hexadecimal = plain and not value.lower().strip("0123456789abcdef")
    votes = (
        2 if hexadecimal and size >= 32 and letters else 0 if not plain or size < 12 else 1,
        2 if turns >= 6 else 0 if turns <= 2 else 1,
        2 if name in SECRET_NAMES else 0 if name in PUBLIC_NAMES else 1,
        2 if sign else 0 if not quoted else 1,
        2 if quoted and text[end : end + 1] == before[-1:] else 0 if before[-1:] == " " else 1,
    )
    features = (size >= 12, size >= 24, size >= 36, letters > 0, plain, hexadecimal, 4 * digits >= size, turns >= 4, bool(sign))
    return sum(v * 3**i for i, v in enumerate(votes)), sum(1 << i for i, x in enumerate(features) if x)


def _find(texts: pa.Array) -> pa.Array:
    base, other = [], []
    for x in texts:
        text = x.as_py() or ""
        found = base_spans(text)
        base.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
        other.append([{"start": a, "end": b, "votes": v, "features": f} for a, b, v, f in candidates(text, found)])
    long, short = pa.int64(), pa.int32()
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", long), ("end", long)]))
    votes = pa.list_(pa.struct([("start", long), ("end", long), ("votes", short), ("features", short)]))
    return pa.StructArray.from_arrays([pa.array(base, spans), pa.array(other, votes)], names=["base", "candidates"])


def scan(text: str = "text") -> Column:
    """A struct of base spans and voted-on candidates for a text column."""
    return F.arrow_udf(_find, FOUND)(F.col(text))


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """How likely each vote pattern is a credential.

    ``votes``: a row of 0, 1 or 2 per pattern.  Labelers are taken to err
    independently; each starts out as right in most of its votes.
    """
    start = np.array([[0.7, 0.2, 0.1], [0.1, 0.2, 0.7]])
    table = np.repeat(start[:, None, :], votes.shape[1], axis=1)
    prior, places = np.array([0.5, 0.5]), np.arange(votes.shape[1])
    for _ in range(rounds):
        logs = np.log(prior)[:, None] + np.log(table[:, places, votes]).sum(axis=2)
        likely = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
        shares = np.stack([1 - likely, likely]) * counts
        prior = (shares.sum(axis=1) + 1) / (counts.sum() + 2)
        for v in range(3):
            table[:, :, v] = shares @ (votes == v) + 10 * start[:, v][:, None]
        table /= table.sum(axis=2, keepdims=True)
    return likely


def train(features: np.ndarray, likely: np.ndarray, counts: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Logistic weights (the last is the constant) by Newton's method."""
    x = np.c_[features, np.ones(len(features))]
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (counts * (likely - p)) - weights
        weights += np.linalg.solve((x.T * (counts * p * (1 - p))) @ x + np.eye(x.shape[1]), slope)
    return weights


def accepted_features(scanned: DataFrame, found: str = "found", threshold: float = 0.9) -> list[int]:
    """Feature codes that the trained classifier takes for credentials."""
    each = scanned.select(F.explode(f"{found}.candidates").alias("c")).groupBy("c.votes", "c.features").count().collect()
    if not each:
        return []
    votes = np.array([[r.votes // 3**i % 3 for i in range(5)] for r in each])
    bits = np.array([[r.features >> i & 1 for i in range(9)] for r in each])
    counts = np.array([r["count"] for r in each], float)
    weights = train(bits, reliabilities(votes, counts), counts)
    sure = 1 / (1 + np.exp(-np.c_[bits, np.ones(len(bits))] @ weights)) >= threshold
    return sorted({r.features for r, yes in zip(each, sure, strict=True) if yes})


def all_spans(accepted: list[int], found: str = "found") -> Column:
    """Base spans, then the candidates that the classifier accepts."""
    chosen = F.filter(f"{found}.candidates", lambda c: c["features"].isin(accepted)) if accepted else F.filter(f"{found}.candidates", lambda _: F.lit(False))
    new = F.transform(chosen, lambda c: F.struct(F.lit(CREDENTIAL).alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return F.concat(F.col(f"{found}.base"), new)


def number_of(kind: str, found: str = "found") -> Column:
    """How many base spans are of a kind."""
    return F.size(F.filter(f"{found}.base", lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column) -> Column:
    """``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
