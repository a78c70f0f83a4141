"""Operators on vectors, pages, edits and tool calls, over made-up rows with odd ones among them."""

from __future__ import annotations

import gzip
import hashlib
import random
import time

import numpy as np
from tapline.llm import edits, lattice, toolcalls, warc


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(40, 64))
    near = [b + draw.normal(size=64) * s for b in base for s in (0.05, 0.2)]
    sound = [list(map(float, v)) for v in [*base, *near, base[0]]]
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [1.0, None], [float("inf")] * 3]
    rows = [(i, v, i) for i, v in enumerate([*sound, *odd])]
    found = {r.vec_id: r for r in lattice.near_duplicate_vectors(spark.createDataFrame([*rows, (None, sound[3], 0)], "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array(sound) / np.linalg.norm(sound, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert sum(found[i].n_links for i in range(len(sound))) >= 0.9 * links.sum()
    assert all(found[i].n_links <= n for i, n in enumerate(links))
    assert all(tuple(found[i])[1:] == (0, i, True) for i in range(len(sound), len(rows)))
    assert found[len(sound) - 1].component_id == 0
    assert lattice.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_archives_return_every_page(spark, tmp_path):
    rows = [(1, "u", "é" * 600), (2, "u\r\nx", "é" * 600), (3, None, None), (4, "v", "WARC/1.1\r\n\r\n\r\n"), (None, "w", "é" * 600), (5, "u", "a" * 999), (6, "u", "a" * 999)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"))
    found = warc.read_archives(spark, str(tmp_path / "a")).collect()
    assert sorted((r.payload_bytes, r.payload_digest, r.record_type) for r in found) == sorted(
        (len(h := (html or "").encode()), hashlib.sha1(h).hexdigest(), "revisit" if page == 1 else "response") for page, _, html in rows
    )
    assert [r.refers_to for r in found if r.record_type == "revisit"] == ["<urn:page:2>"]


def test_payloads_that_share_a_page_id_are_all_stored(spark, tmp_path):
    rows = [(1, "u", "a" * 2000), (1, "u", "b" * 2000), (2, "v", "a" * 2000)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"))
    found = warc.read_archives(spark, str(tmp_path / "a")).collect()
    assert sorted(r.payload[:1] for r in found if r.record_type == "response") == [b"a", b"b"]
    assert [r.refers_to for r in found if r.record_type == "revisit"] == ["<urn:page:2>"]


def test_damaged_archives_lose_only_the_damaged_records():
    """The damage is made up: a flipped byte, a record cut short, and junk between records."""
    records = [warc.record_bytes(i, "u", b"payload %d" % i * 30, None, "2026-01-01T00:00:00Z") for i in range(5)]
    for pack in (gzip.compress, bytes):
        parts = [pack(r) for r in records]
        broken = bytearray(parts[1])
        broken[-30] ^= 255
        data = b"".join([parts[0], bytes(broken), parts[2], b"junk", parts[3], parts[4][:-20]])
        found = list(warc.read_records(data))
        assert [f["warc-record-id"] for *_, f, _ in found if f] == ["<urn:page:0>", "<urn:page:2>", "<urn:page:3>"]
        assert [data[a:b] for a, b, problem, *_ in found if problem] == [bytes(broken), b"junk", parts[4][:-20]]
        assert found[0][0] == 0 and found[-1][1] == len(data) and all(a[1] == b[0] for a, b in zip(found, found[1:], strict=False))


def test_reading_time_grows_with_the_archive_alone():
    """Of 5 and 40 MB, each with a damaged record (made up) in every hundred."""
    draw = random.Random(7)
    packed = [gzip.compress(warc.record_bytes(i, "u", draw.randbytes(2500), None, "2026-01-01T00:00:00Z"), 1) for i in range(100)]
    packed[50] = packed[50][:-40]

    def seconds(times: int) -> float:
        data, start = b"".join(packed) * times, time.process_time()
        assert sum(problem is None for _, _, problem, *_ in warc.read_records(data)) == 99 * times
        return time.process_time() - start

    assert seconds(160) < 8 * 3 * seconds(20)


def test_edited_counts_equal_a_full_encoding(spark):
    with open(edits.rank_file(), "rb") as f:
        tokenizer = edits.encoding(f.read())
    draw = random.Random(3)
    for text in ["", " " * 2000, "one two\n three  four " * 200, "x" * 3000, "é\t\u0085 b c" * 300]:
        tree = edits.CountTree(text, tokenizer)
        for _ in range(25):
            at, removed, new = draw.randint(0, len(text) + 2), draw.choice([0, 1, 5, 700]), draw.choice(["", " ", "\n", "a b", "'s", "word " * 90])
            tree.edit(at, removed, new)
            text = text[:at] + new + text[at + removed :]
            assert (tree.text, tree.tokens) == (text, len(tokenizer.encode_ordinary(text)))
    rows = spark.createDataFrame([(1, "a b", [(0, 1, "c")]), (2, None, None), (None, "x", [None])], "doc_id long, text string, edits array<struct<at:int,removed:int,inserted:string>>")
    assert [r.tokens for r in edits.recounted(rows, edits.rank_file()).orderBy("chars").collect()] == [0, 1, 2]


def test_tool_calls_link_in_order(spark):
    """The calls and results are made up."""
    calls = [
        (1, 1, "a", "f", '{"x": 1, "b": "$b"}'), (1, 2, "b", "f", '{"x": 2.5}'), (1, 3, "c", "f", '{"x": 1, "b": "$d"}'), (1, 3, "d", "f", '{"b": "$c"}'),
        (1, 4, "e", "f", "nope"), (1, 5, None, "g", None), (None, None, "z", "f", '{"x": 1}'),
    ]
    results = [(1, 2, "a", "two"), (1, 2, "a", "one"), (1, 9, "q", "lost"), (1, 3, "b", 'r "q"')]
    tools = [("f", [("x", "integer", True), ("b", "string", None)])]
    found = toolcalls.linked_calls(
        spark.createDataFrame(calls, "conv_id long, turn int, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn int, call_id string, content string"),
        spark.createDataFrame(tools, "name string, parameters array<struct<name:string,type:string,required:boolean>>"),
    )
    by_id = {r.call_id: r for r in found.collect()}
    assert by_id["a"].message == '{"arguments":{"b":"$b","x":1},"id":"a","name":"f","result":"one"}'
    assert {k: (r.level, r.problems) for k, r in by_id.items()} == {
        "a": (1, []),
        "b": (0, ["wrong type x"]),
        "c": (None, ["no result", "circular use"]),
        "d": (None, ["missing x", "no result", "circular use"]),
        "e": (0, ["arguments are no JSON object", "no result"]),
        None: (0, ["unknown tool", "no result"]),
        "z": (0, ["no result"]),
        "q": (None, ["result without call"]),
    }


def test_references_are_whole_string_values(spark):
    """Made-up arguments: quoted text, keys and longer values that only look like references."""
    cases = {
        r'{"x": "he said \"$c1", "$c2": 1, "y": "a $c3", "z": ["$c4", {"w": "$c\"5"}], "v" : "\u0024c6"}': ["c4", 'c"5', "c6"],
        r'{"x": "\\", "y": "$c7"}': ["c7"],
        '{"x": "' + r"\n\"" * 50000 + '$c8"}': [],
    }
    found = spark.createDataFrame([(c,) for c in cases], "arguments string").select("arguments", toolcalls._references("arguments")).collect()
    assert dict(map(tuple, found)) == cases


def test_levels_of_long_chains_and_joins(spark):
    """Random uses of earlier calls, most of one, some of several, and a circle with a call after it; all made up."""
    draw = random.Random(5)
    used = {i: {i - 1} if i % 9 else set(draw.sample(range(i), min(i, 3))) for i in range(60)}
    level = {}
    for i, of in used.items():
        level[i] = max((level[j] + 1 for j in of), default=0)
    used |= {60: {62}, 61: {60}, 62: {61}, 63: {62}, 64: {63, 5}}
    calls = spark.createDataFrame([(1, str(i)) for i in used], "conv_id long, call_id string")
    uses = spark.createDataFrame([(1, str(i), str(j)) for i, of in used.items() for j in of], "conv_id long, call_id string, used string")
    toolcalls.ensure_checkpoint_dir(spark)
    assert {int(r.call_id): r.level for r in toolcalls._levels(calls, uses).collect()} == level
