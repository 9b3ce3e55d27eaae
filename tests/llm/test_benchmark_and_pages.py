"""Benchmark passages against plain alignment, and WARC records read back from files."""

from __future__ import annotations

import datetime as dt
import gzip
import random
import tracemalloc
from pathlib import Path

from pyspark.sql import functions as F

from quarry.llm.contamination import EDITS, WINDOW, _codes, _shorten_runs, build_index, contaminated, find_passages, occurs, plain
from quarry.llm.warc import derive_records, digest, plain_text, write_warc


def _edits(window: str, text: str) -> int:
    """Least edits between the window and any part of the text, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(window, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def _noisy(text: str, edits: int, rng: random.Random) -> str:
    out = list(text)
    for _ in range(edits):
        at = rng.randrange(len(out))
        out[at : at + 1] = rng.choice([[], ["#"], [out[at], "#"]])
    return "".join(out)


def test_alignment_and_filter_match_all_cells():
    rng = random.Random(7)
    words = ["then", "there", "other", "these", "an", "of", "ever", "more"]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    for length in (80, 40):
        item = say(30)[:length].strip()
        index, most = build_index([(3, item)]), int(EDITS * len(item))
        for edits in (0, 2, most, most + 1, most + 4, 30) * 4:
            text = plain(say(rng.randint(0, 40)) + " " + _noisy(item, edits, rng) + " " + say(rng.randint(0, 40)))
            near = _edits(plain(item), text) <= most
            assert occurs(plain(item), text, most) == near
            assert find_passages(text, index) == [3] * near


def test_passages_are_found_wherever_they_start():
    rng = random.Random(9)
    say = lambda n: " ".join("".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 8))) for _ in range(n))
    items = [(k, say(50)) for k in range(5)]
    index = build_index(items)
    for start in range(150):
        passage = plain(items[start % 5][1])[start : start + 80]
        for copy in (passage, _noisy(passage, 4, rng)):
            assert find_passages(f"{say(20)} {copy}{say(20)}", index) == [start % 5]
        assert find_passages(copy, index) == [start % 5]  # also with nothing around it
    windows = lambda text: (text[k : k + 80] for k in range(len(text) - 79))
    for edits in (6, 7, 8, 9, 10, 12) * 3:  # near the limit, every window counts
        start, text = rng.randrange(100), say(10)
        text = plain(f"{text} {_noisy(plain(items[0][1])[start : start + 90], edits, rng)}{say(10)}")
        near = any(_edits(w, text) <= int(EDITS * 80) for w in windows(plain(items[0][1])[max(start - 40, 0) : start + 130]))
        assert find_passages(text, index) == [0] * near


def test_short_items_are_found_unedited():
    items = ["7", "x=1", "X=1", "is it", "sixteen?", "fourteen chars", "fifteen letters", " ", "", "no"]
    index = build_index(list(enumerate(items)))
    for k, item in enumerate(items[:7]):
        equal = [1, 2] if k in (1, 2) else [k]
        assert find_passages(item, index) == equal
        assert find_passages(f"What\n{item.upper()}, then", index) == equal
    assert find_passages("17 ax=1 x=10 this it. sixteen! fourteen char fourteen  cars fifteen lettres nothing", index) == []
    assert find_passages("afourteen charsb", index) == [5]  # longer ones also inside words


def test_long_runs_of_one_character_take_bounded_memory():
    item = "-" * 200
    index = build_index([(1, item), (2, "=" * 60 + "-" * 60), (3, "-" * 70 + "+" * 70)])
    tracemalloc.start()
    found = find_passages("-" * 10**6 + " and " + "=" * 60 + "-" * 60 + "+-=" * 10**5, index)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [1, 2] and peak < 10**9


def test_shorter_runs_hold_the_same_strings():
    text = "ab" * 900 + "x" + "-" * 1001 + "abc" * 400 + "ab" + "| --" * 300 + "ends"
    short = "".join(map(chr, _shorten_runs(_codes(text)).tolist()))
    strings = lambda t: {t[k : k + 2 * WINDOW] for k in range(len(t) - 2 * WINDOW + 1)}
    assert len(short) < 1400 and strings(short) == strings(text)
    assert _shorten_runs(_codes("aa")).tolist() == [97, 97] and not len(_shorten_runs(_codes("")))


def test_parts_of_a_text_find_what_the_whole_does(monkeypatch):
    rng = random.Random(5)
    say = lambda n: " ".join("".join(rng.choice("aei") for _ in range(rng.randint(2, 4))) for _ in range(n))
    items = [(k, say(60)) for k in range(40)]
    texts = [say(200) + " ".join(_noisy(items[rng.randrange(40)][1][20:130], rng.randint(0, 9), rng) + say(30) for _ in range(6)) for _ in range(10)]
    index = build_index(items)
    whole = [find_passages(text, index) for text in texts]
    monkeypatch.setattr("quarry.llm.contamination.MATCHES", 50)
    assert [find_passages(text, index) for text in texts] == whole and any(whole)


def test_documents_with_passages(spark):
    rng = random.Random(8)
    say = lambda n: " ".join("".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 8))) for _ in range(n))
    items = [(k, say(40)) for k in range(30)] + [(30, None), (31, ""), (32, "short"), (None, say(30))]
    texts = [None, "", say(3000), items[4][1].upper().replace(" ", "\n"), say(50) + items[5][1][60:200] + say(50), say(900) + _noisy(items[6][1], 5, rng) + items[7][1]]
    docs = spark.createDataFrame([(k, t, -1) for k, t in enumerate(texts)], "doc_id long, text string, item long")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for part_chars in (10**6, 2000):
        assert sorted(map(tuple, contaminated(docs, bench, part_chars=part_chars).collect())) == [(3, 4), (4, 5), (5, 6), (5, 7)]
    assert contaminated(docs, bench.limit(0)).count() == 0
    assert contaminated(docs.limit(0), bench).count() == 0


# A made-up page with an unclosed tag, entities and hidden parts.
PAGE = (
    '<!DOCTYPE html><html lang="de"><head><title>A &amp; B</title><style>p{}</style><script>"</p>"</script></head>'
    '<body><!-- no <a href="x"> --><h1>Head</h1><p>One <b>two</b>&nbsp;3 &lt; 4<br>caf&eacute;<a href="/l?a=1&amp;b=2">link</a> a < b<p'
)


def test_page_text():
    assert plain_text(PAGE) == "Head\nOne two 3 < 4\ncafélink a < b<p"
    assert plain_text("") == plain_text("<script>never closed") == ""
    assert plain_text("<" * 50_000) == "<" * 50_000


def test_records_keep_source_and_round_trip(spark, out_dir):
    rows = [(1, "http://a.example/", PAGE, "<urn:uuid:1>", {"Content-Type": "text/html"}, "sha1:X", 9), (2, None, None, None, None, None, 9), (3, "http://b.example/", "", None, {}, None, 9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, rid string, headers map<string,string>, sum string, id int")
    records = derive_records(pages, record_id_col="rid", headers_col="headers", digest_col="sum")
    got = {(r.page_id, r.warc_type): r for r in records.collect()}
    assert len(got) == 6 and len({r.record_id for r in got.values()}) == 6
    meta, text = got[1, "metadata"], got[1, "conversion"]
    assert meta.refers_to == text.refers_to == "<urn:uuid:1>" and text.source_digest == "sha1:X"
    assert meta.block.split("\r\n")[:-1] == ["source-content-type: text/html", "source-payload-digest: sha1:X", "title: A & B", "language: de", "outlink: /l?a=1&b=2"]
    assert got[2, "conversion"].block == "" and got[2, "conversion"].source_digest == digest(b"")
    assert got[2, "conversion"].refers_to == got[2, "metadata"].refers_to

    write_warc(records, f"{out_dir}/warc", F.lit(dt.datetime(2025, 1, 2)))
    found = set()
    for path in Path(out_dir, "warc").glob("*.gz"):
        data = gzip.decompress(path.read_bytes())
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            version, *lines = head.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            size = int(fields["Content-Length"])
            assert version == "WARC/1.1" and digest(rest[:size]) == fields["WARC-Block-Digest"] and rest[size : size + 4] == b"\r\n\r\n"
            found.add(fields["WARC-Record-ID"])
            data = rest[size + 4 :]
    assert found == {r.record_id for r in got.values()}
    assert derive_records(pages.limit(0)).count() == 0
