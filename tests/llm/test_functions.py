"""The parts of the corpus operators that run inside tasks."""

from __future__ import annotations

import gzip
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerloom.llm import decontamination, mixing, personal_data, quality_rules, sharding, token_files, warc
from ledgerloom.llm.pitman_yor import seat


@pytest.mark.parametrize("ends", [[], [1], [1, 1, 1], [3, 9, 9, 700_000], list(range(1, 9000, 3))])
def test_boundaries_select_and_decode(ends):
    found = token_files.Boundaries.encode(np.array(ends, np.int64))
    assert found.ends().tolist() == ends
    assert [found.end(k) for k in range(0, len(ends), 7)] == ends[::7]


def test_token_file_round_trip():
    documents = [np.array([5, 6, 0], np.uint16), np.array([0], np.uint16)]
    ids, found, tokens = token_files.unpack(token_files.pack([4, 9], documents))
    assert (ids.tolist(), found.ends().tolist(), tokens.tolist()) == ([4, 9], [3, 4], [5, 6, 0, 0])


@pytest.mark.parametrize("text", ["", " ", "a b", "Foo.\nBar,  baz", "a \n\n\n b", "it's, ok.\n\n", "x\r\ny", "é, <|endoftext|>"])
def test_pieces_give_the_ids_of_the_whole_text(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert token_files.Encoder(path).encode([text], 0)[0].tolist() == [*whole, 0]


def test_every_source_stays_within_a_block_of_its_share():
    parts = {"a": 5, "b": 3, "c": 1}
    places = mixing.period(parts)
    assert sorted(x for p in places.values() for x in p) == list(range(9))
    for source, own in places.items():
        for t in range(10):
            assert abs(sum(x < t for x in own) - t * parts[source] / 9) < 1


def test_schedule_uses_all_blocks_once():
    blocks, parts = {"a": 40, "b": 3, "c": 11}, {"a": 2, "b": 5, "c": 3}
    used = []
    for _, first, end, at, length, places in mixing.schedule(blocks, parts):
        used += [at + k // len(places) * length + places[k % len(places)] for k in range(end - first)]
    assert sorted(used) == list(range(54))


def test_full_shards_pass_documents_on():
    counts = {0: 7, 4: 2, 9: 3}
    points = [(1, 0), (5, 1), (8, 2)]
    stretches = sharding.deal(counts, points, [4, 4, 4])
    assert sum(end - first for _, first, end, _, _ in stretches) == 12
    assert {s: sum(e - f for _, f, e, x, _ in stretches if x == s) for s in range(3)} == {0: 4, 1: 4, 2: 4}
    assert (0, 0, 4, 0, 0) in stretches


def test_personal_data_spans():
    # made-up contact data
    text = "x a.b@c.org, 10.0.0.256 1.2.3.4 or +1 (555) 010-9999 or 4111 1111 1111 1111 or a@b@c.de"
    found = [(kind, text[a:b]) for kind, a, b in personal_data.base_spans(text)]
    assert found == [("email", "a.b@c.org"), ("email", "b@c.de"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]


def test_scans_of_long_runs_are_linear():
    for text in ("a" * 300_000, "1" * 300_000, "@" * 300_000, "a@" * 100_000):
        assert len(personal_data.base_spans(text)) == 0


def test_repeated_words_and_lines():
    text = b"a b c d e x a b c d e\n\nsame line\nsame line"
    assert quality_rules.measure(text) == (15, 27, 0, 1, 10, 3)
    assert quality_rules.measure(b"") == (0, 0, 0, 0, 0, 0)


def test_passages_are_found_at_the_guaranteed_length():
    names = [f"w{i}" for i in range(40)]
    item = " ".join(names).encode()
    index = decontamination.Index([("7", decontamination.words(item)), ("8", decontamination.words(b"short one"))])
    for start in range(27):
        text = " ".join(["x", *names[start : start + 13], "y"]).encode()
        hit, items = index.hits(decontamination.words(text))
        assert (int(hit.sum()), items) == (13, {"7"})
        hit, items = index.hits(decontamination.words(" ".join(names[start : start + 12]).encode()))
        assert not hit.any() and not items
    assert index.hits(decontamination.words(b"a Short, one b"))[1] == {"8"}


def test_tables_never_outnumber_customers():
    counts = np.array([0, 1, 2, 50, 100_000])
    tables = seat(counts, np.full(5, 5), np.full(5, 50), np.full(5, 500), 0.7, np.arange(5, dtype=np.uint64))
    assert tables[:2].tolist() == [0, 1] and (tables <= counts).all() and (tables[2:] >= 1).all()


def test_archives_of_many_records_are_read_whole():
    payloads = [b"", b"\r\n\r\n", b"WARC/1.1\r\n", bytes(range(256)) * 2000, *(b"page %d" % k for k in range(3000))]
    rows = [{"id": k, "uri": "http://a.example/?q=1:2", "payload": p, "refers_to": None, "refers_uri": None} for k, p in enumerate(payloads)]
    archive = b"".join(gzip.compress(warc._record(row, "2024-01-01T00:00:00Z")) for row in rows)
    found = [(headers["warc-record-id"], block.split(b"\r\n\r\n", 1)[1]) for headers, block in warc.parse(archive)]
    assert found == [(f"<urn:page:{k}>", p) for k, p in enumerate(payloads)]


def test_customers_open_more_tables_for_words_with_tables_in_other_contexts():
    rare, common = (seat(np.array([1000]), np.array([n]), np.array([500]), np.array([10_000]), 0.7, np.array([1], np.uint64)) for n in (0, 5000))
    assert 1 <= rare[0] < common[0] <= 1000
