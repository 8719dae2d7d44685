"""Each operator against a plain version of its rule, on small tables built here. All texts are invented."""

import base64
import hashlib
import os
import random
import re
from collections import Counter
from types import SimpleNamespace

import pytest
from tokenizers import Tokenizer

from feedlens.llm import warc
from feedlens.llm.contamination import find_benchmark_copies
from feedlens.llm.fingerprints import PrefixHashes, edited, fingerprint_documents, likeness
from feedlens.llm.html_text import extract_main_text
from feedlens.llm.mixing import fit_budget, mix_sources, source_targets
from feedlens.llm.near_duplicates import near_duplicate_classes
from feedlens.llm.passages import _repeating_windows, remove_repeated_passages
from feedlens.llm.surrogates import replace_personal_data
from feedlens.llm.token_counts import count_tokens
from feedlens.llm.toxicity import NEIGHBOURS, TEXTS, WIDTH, BlockMaxIndex, find_neighbours, score_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
DOCS = "doc_id long, text string, source string, size string, task string"


def words(n, seed):
    r = random.Random(seed)
    return ["".join(r.choices("abcdefghij", k=5)) for _ in range(n)]


def odd_texts():
    """Null, empty, blank, one-word, very long, repeated and shared texts."""
    shared, long = words(70, 1), words(30_000, 2)
    return [
        None, "", " \n\t ", "one", "ONE", " ".join(words(20, 3) + shared), "\n".join(shared + words(9, 4)), " ".join(shared),
        " ".join(shared), "é " * 60 + "ß x", " ".join(long), " ".join(long[:29_000] + words(900, 5)), "w" * 300_000, "same " * 200,
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "x", "y") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def odd_ids(docs, spark):
    """The same texts with null and repeated ids, and whole rows repeated."""
    return docs.selectExpr("IF(doc_id % 4 = 0, NULL, doc_id DIV 2) AS doc_id", "text", "source", "size", "task").unionByName(docs.limit(5))


def test_repeated_passages(docs, odd_ids):
    rows, first, expected = docs.select("doc_id", "text").collect(), {}, {}
    for d, t in sorted((r.doc_id, WORD.findall(r.text or "")) for r in rows):
        covered = [False] * len(t)
        for i in range(len(t) - 49):
            if first.setdefault(tuple(t[i : i + 50]), d) < d:
                covered[i : i + 50] = [True] * 50
        expected[d] = (len(t), sum(covered), " ".join(w for w, c in zip(t, covered) if not c))
    assert sum(n for _, n, _ in expected.values()) > 29_000
    assert {r[0]: tuple(r[1:]) for r in remove_repeated_passages(docs, sketch_bits=20).collect()} == expected
    assert remove_repeated_passages(odd_ids, sketch_bits=20).count() == odd_ids.count()


def test_copies_of_a_passage_are_dealt_by_document():
    import numpy as np
    import pyarrow as pa

    texts = [" ".join(words(100, 1))] * 400
    batch = pa.RecordBatch.from_pydict({"id": range(400), "row_key": [i * 7919 for i in range(400)], "text": texts})
    full = SimpleNamespace(value=np.full((2, (1 << 20) // 8), 255, np.uint8))  # every window counts as repeating
    sizes = Counter()
    for found in _repeating_windows(50, 20, full, 12)(iter([batch])):
        for part, ids in zip(found.column("part").to_pylist(), found.column("ids").to_pylist()):
            sizes[part] += len(ids) // 8
    assert sum(sizes.values()) == 400 * 51 and max(sizes.values()) <= 400


def test_near_duplicates(spark, docs, odd_ids):
    base = words(100, 6)
    near = [" ".join(words(1, 50 + i) + base[:p] + words(k, 90 + i) + base[p + k :]) for i, (p, k) in enumerate([(5, 1), (9, 4), (30, 9), (50, 12), (0, 20)] * 3)]
    rows = [(r.doc_id, r.text) for r in docs.collect()] + [(100 + i, t) for i, t in enumerate(near)]
    sets = {}
    for d, t in rows:
        w = WORD.findall((t or "").lower())
        sets[d] = {tuple(w[i : i + 2]) for i in range(len(w) - 1)} if len(w) > 1 else {tuple(w)} - {()}
    label = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {d: new if x == old else x for d, x in label.items()}
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for blocks in ({}, {"block_members": 3, "block_shingles": 300}):
        got = near_duplicate_classes(table, shingle_words=2, **blocks).collect()
        assert {r[0]: (r[1], r[2]) for r in got} == {d: (len(s), label[d]) for d, s in sets.items()}
    assert near_duplicate_classes(odd_ids).count() == odd_ids.count()


def test_main_text(spark):
    page = (
        '<html><head><title>No</title></head><body><header>Top</header><nav><a href="/">Home</a></nav><div class="ad">Buy</div>'
        "<article class=post-{n}><h1>Head &amp; {n}</h1><p>A  long\n text, <b>bold</b>ly told{n}.<p>Next<br>line &lt;p&gt; of the text."
        '<!-- <p>hidden --><div class="comments"><p>Reader says</div></article><aside>Side</aside><footer>Foot</footer><script>x="<p>"</script></body></html>'
    )
    rows = [(i, "http://host.example/a", page.replace("{n}", str(i))) for i in range(5)]
    odd = [(8, None, None), (None, "no address", ""), (9, "http://host.example/b", "plain &eacute; text"), (9, "x", "<p " + '"' * 5001)]
    got = {r[0]: (r[2], r[3]) for r in extract_main_text(spark.createDataFrame(rows + odd[:3], "page_id long, url string, html string")).collect()}
    for i in range(5):
        text = f"Head & {i}\n\nA long text, boldly told{i}.\n\nNext line <p> of the text."
        assert got[i] == (text, len(text))
    assert (got[8], got[None], got[9]) == (("", 0), ("", 0), ("plain é text", 12))
    assert extract_main_text(spark.createDataFrame(odd, "page_id long, url string, html string")).count() == 4


def test_whole_article(spark):
    """Articles in parts keep them all, and names of page furniture on a wrapper don't drop the article inside."""
    body = "<p>" + "The body is told at length. " * 9 + "</p>"
    text, more = " ".join(["The body is told at length."] * 9), "<p>Some more of it.</p>"
    menu, comments = '<nav><a href="/">Home</a></nav>', f'<div class="comments">{body * 3}</div>'
    pages = {
        "nested": (f"<article><h1>Head</h1><p>Lead</p><div class=body>{body}</div></article><p>Other", f"Head\n\nLead\n\n{text}"),
        "beside": (f"{menu}<div class=story>{body}</div><div class=b>{more}</div><div class=legal>{more}</div>", text),
        "sections": (f"{menu}<div class=all><div class=a>{body}</div><div class=b>{body}</div><div class=c>{body}</div></div>", "\n\n".join([text] * 3)),
        "icon": (f'<article><h1>Head</h1><svg class="i"/>{more}<svg><title>no</title></svg></article>', "Head\n\nSome more of it."),
        "element": (f"<template-view><article>{more}</article></template-view><template><p>{text}</p></template>", "Some more of it."),
        "wrapper": (f'<div class="content has-sidebar">{menu}<article>{body}</article>{comments}</div>', text),
        "form": (f"<form>{menu}<div class=x>{body}</div></form>", text),
        "teasers": (f'<article>{more}</article><div class="related"><p>{text}</p></div>', "Some more of it."),
    }
    table = spark.createDataFrame([(i, f"http://{k}.example/", h) for i, (k, (h, _)) in enumerate(pages.items())], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_main_text(table).collect()} == {i: t for i, (_, t) in enumerate(pages.values())}


def test_pages_of_a_host_decide_together(spark):
    """The longest part of one page is a notice; on the others it is the story, so that wins on all."""
    part = lambda name, n: f"<div class={name}><p>{' '.join([name + ' is told.'] * n)}</p></div>"
    pages = [part("story", 20) + part("terms", 3)] * 4 + [part("story", 5) + part("terms", 9)]
    table = spark.createDataFrame([(i, "http://host.example/", h) for i, h in enumerate(pages)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(table).collect()}
    assert got[4] == " ".join(["story is told."] * 5) and all("terms" not in text for text in got.values())


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer files")
def test_token_counts(spark, docs):
    special = ["a<|endoftext|> b՘x  \n\n z", "日本語 テスト 123 ١٢٣", "\x1c\x85  x  y ²½", "don't DON'T we'll 12ab", None]
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(100 + i, t) for i, t in enumerate(special)], "doc_id long, text string"))
    rows, tokenizer = table.collect(), Tokenizer.from_file(TOKENIZER)
    expected = {r.doc_id: (len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)) for r in rows}
    assert {r[0]: (r[1], r[2]) for r in count_tokens(table, TOKENIZER).collect()} == expected


def test_toxicity(spark, docs):
    r = random.Random(4)
    rows = [(1000 + i, " ".join(words(40, i) + ["zounds" + r.choice(["", "es", "ing"])] * (i % 5 == 0)), int(i % 5 == 0)) for i in range(1500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = {r.doc_id: r for r in score_toxicity(table.unionByName(docs.selectExpr("doc_id", "text", "0 AS toxic")), table.filter("doc_id < 2000")).collect()}
    held = [(got[d].predicted, t) for d, _, t in rows if d >= 2000]
    assert sum(a == b for a, b in held) >= 0.98 * len(held)
    assert len(got) == len(rows) + docs.count() and all(0 <= x.score <= 1 for x in got.values()) and got[0].predicted == 0
    assert {r.score for r in score_toxicity(docs, table.limit(0)).collect()} == {0.0}


def test_rare_toxic_wording(spark):
    """Wording of few toxic examples, whose stem others also hold now and then, beside many in other wording."""
    rows, common = [], words(80, 3)
    for i in range(1500):
        rare, chance = i % 50 == 1, i % 50 in (2, 3)
        endings = random.Random(i).sample(["", "es", "ing", "ado", "lich"], 3)
        extra = ["zounds"] * 3 * (i % 5 == 0) + [f"grumf{e}" for e in endings[: 3 * rare + chance]]
        rows.append((i, " ".join(random.Random(i).choices(common, k=40) + extra), int(rare or i % 5 == 0), rare))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, rare boolean")
    got = {r.doc_id: r.predicted for r in score_toxicity(table, table.filter("doc_id < 1000")).collect()}
    assert sum(got[d] for d, *_, rare in rows[1000:] if rare) >= 9
    assert sum(got[d] for d, _, toxic, _ in rows[1000:] if not toxic) <= 4


def test_nearest_examples_are_exact():
    """The block-max search against all products, with repeated examples, texts without terms, and few examples."""
    import numpy as np

    r = np.random.default_rng(1)
    for size in (1, 5, 20 * WIDTH - 7):
        vectors = r.random((size, 300)) * (r.random((size, 300)) < np.linspace(0.003, 0.3, 300))
        vectors[size // 2 :] = vectors[: size - size // 2]
        rows, terms = np.nonzero(vectors)
        index = BlockMaxIndex(rows, terms, vectors[rows, terms], 300, size)
        texts = r.random((TEXTS + 9, 300)) * (r.random((TEXTS + 9, 300)) < 0.03)
        texts[3] = 0
        rows, terms = np.nonzero(texts)
        similar, numbers = find_neighbours(index, rows, terms, texts[rows, terms], len(texts))
        products = np.rint(texts @ vectors.T * 1e5) / 1e5
        best = -np.sort(-products, axis=1)[:, :NEIGHBOURS]
        assert np.allclose(similar, best, atol=2e-5)
        assert np.allclose(np.take_along_axis(products, numbers, 1), best, atol=2e-5)
        assert all(len(set(x)) == len(x) for x in numbers.tolist())


def test_toxicity_evidence(spark):
    """Each score comes with the examples nearest to the text, a copy of it first."""
    rows = [(f"d{i}", " ".join(random.Random(i).choices(words(60, 8), k=30) + ["zounds"] * 2 * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame([*rows, ("copy", rows[8][1], None), ("none", None, None)], "doc_id string, text string, toxic int")
    got = {r.doc_id: r for r in score_toxicity(table, table).collect()}
    near = got["copy"].neighbours
    assert len(near) == NEIGHBOURS and all(x.toxic == int(int(x.id[1:]) % 4 == 0) for x in near)
    assert [x.similarity for x in near] == sorted((x.similarity for x in near), reverse=True)
    indexed = {x.id for r in got.values() for x in r.neighbours}
    assert all(got[d].neighbours[0].id == d for d in indexed) and got["none"].neighbours == []


def test_source_mix(spark, docs, odd_ids):
    assert source_targets({"b": 100, None: 10, "a": 50}, (1, 2, 3), 3) == pytest.approx({"a": 130 / 3, "b": 260 / 3, None: 30})
    r = random.Random(2)
    for _ in range(100):
        counts, budget = {r.randint(1, 12): r.randint(1, 4) for _ in range(4)}, r.randint(1, 60)
        sums = {0}
        for length in Counter(counts).elements():
            sums |= {s + length for s in sums}
        chosen = fit_budget(counts, budget)
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= budget)
        assert all(n <= counts[k] for k, n in chosen.items())
    table = spark.createDataFrame([(i, " ".join("w" * (i % 37)), f"s{i % 4}") for i in range(4000)], "doc_id long, text string, source string")
    rows = mix_sources(table).collect()
    for source in ("s0", "s1", "s2", "s3"):
        own = [x for x in rows if x.source == source]
        assert abs(sum(x.size * x.copies for x in own) - own[0].target) <= 1
    assert sorted(rows) == sorted(mix_sources(table.repartition(5)).collect())
    mixed = mix_sources(odd_ids)
    assert mixed.count() == odd_ids.count() and mixed.columns == ["doc_id", "text", "source", "task", "size", "source_size", "target", "copies"]


def test_benchmark_copies(spark, docs, odd_ids):
    item, other = words(40, 8), words(30, 9)
    changed = [w if i % 6 else "new" for i, w in enumerate(item)]
    texts = [words(50, 10) + item + words(5, 11), changed + words(20, 12), words(80, 13) + item[:8], other + changed, None]
    table = spark.createDataFrame([(i, t and " ".join(t).upper()) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, "\n".join(other)), (3, None), (4, "not there"), (None, "")], "item_id long, text string")
    got = {(r[0], r[1]): r[2] for r in find_benchmark_copies(table, items).collect()}
    assert set(got) == {(0, 1), (1, 1), (3, 1), (3, 2)} and got[0, 1] == 1 and 0.5 < got[1, 1] < 0.9
    assert got == {(r[0], r[1]): r[2] for r in find_benchmark_copies(table, items, block_words=1).collect()}
    assert find_benchmark_copies(odd_ids, items.limit(0)).count() == 0


def test_short_and_unspaced_benchmark_items(spark):
    items = [(1, "forty two"), (2, "水の温度は摂氏百度で沸騰する"), (3, "Ozymandias"), (4, "น้ำเดือดที่ร้อยองศา")]
    texts = ["It is Forty Two .", "forty and two", "つまり水の温度は摂氏百度で沸騰するのだ。", "王様 ozymandias", "水と温度", "ก่อนน้ำเดือดที่ร้อยองศาเสมอ"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = find_benchmark_copies(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0), (5, 4, 1.0)]


def plain_alignment(item, passage):
    """Smith-Waterman over all cells: a match adds 2, a mismatch or gap takes 1."""
    above, best = [0] * (len(passage) + 1), 0
    for a in item:
        row = [0]
        for j, b in enumerate(passage):
            row.append(max(0, above[j] + (2 if a == b else -1), above[j + 1] - 1, row[j] - 1))
        above, best = row, max(best, *row)
    return best


def test_benchmark_copies_equal_plain_alignment(spark):
    r = random.Random(6)
    items = [words(r.randint(12, 40), 300 + i) for i in range(12)]
    texts = []
    for i in range(60):
        copy = [w if r.random() > 0.08 * (i % 4) else "changed" for w in r.choice(items)]
        texts.append(words(r.randint(0, 60), 500 + i) + copy[: r.choice([8, 99, 99])] + words(r.randint(0, 60), 700 + i))
    expected = {}
    for d, text in enumerate(texts):
        for n, item in enumerate(items):
            share = plain_alignment(item, text) / (2 * len(item))
            if share >= 0.5:
                expected[d, n] = share
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = find_benchmark_copies(table, spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")).collect()
    assert {(r[0], r[1]): r[2] for r in got} == pytest.approx(expected) and len(expected) > 30


def test_web_archive_round_trip(spark, scratch):
    magic = warc.MAGIC
    fake = f"x {magic}WARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n{magic}Content-Length: 5\r\n\r\nhello\r\n\r\n{magic}{magic}é"
    rows = [(i, "http://a/é\r\nb", fake + str(i % 3) if i % 2 else None) for i in range(12)] + [(50, None, ""), (51, "u", "\r\n\r\n" + magic), (None, "u", "n")]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2), f"{scratch}/warc")
    first = {}
    for i, _, h in rows:
        first.setdefault(h or "", i)
    expected = {i: (len((h or "").encode()), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(), None if first[h or ""] == i else first[h or ""]) for i, _, h in rows}
    records = warc.archived_pages(warc.read_archive(spark, f"{scratch}/warc")).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.refers_to) for r in records} == expected and len(records) == len(rows)
    assert {bytes(r.payload).decode() for r in records} == {h or "" for *_, h in rows}


def test_fingerprints(spark, docs, odd_ids):
    a, b = "abcabc" + "x" * 50 + "é", "zabc" + "x" * 50 + "e"
    left, right = PrefixHashes(a), PrefixHashes(b)
    for i in range(8):
        for j in range(5):
            common = len(os.path.commonprefix([a[i:], b[j:]]))
            assert left.common_extension(i, right, j) == common
    rows = sorted((r.doc_id, r.text or "") for r in docs.collect())
    following = [t for _, t in rows[1:]] + [rows[0][1]]
    expected = {d: (len(t), hashlib.sha256(edited(t, n).encode()).hexdigest()) for (d, t), n in zip(rows, following)}
    got = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    assert {d: (r.n_chars, r.edited_sha256) for d, r in got.items()} == expected
    assert got[7].fingerprint == got[8].fingerprint and got[7].near_next == 1 and likeness(got[5].fingerprint, got[9].fingerprint) == 0
    assert fingerprint_documents(odd_ids).count() == odd_ids.count()


def test_surrogates(spark, docs, odd_ids):
    texts = [
        "Mail Anna.B12@Mail.example.com or anna.b12@mail.example.com", "+1 (017) 555-7713 and (017) 555.7713", "7536784127813050 7536-7841-2781-3050",
        "at 97.51.17.173. v1.2 and 12 345", "Mrs. Anna Smith met Mr. Smith; Г-жа Анна Иванова", *(f"10.0.{i % 250}.{i // 250}" for i in range(3000)),
    ]
    got = {r.doc_id: r.text for r in replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").collect()}
    mail = re.fullmatch(r"Mail ([A-Z][a-z]{3}\.[A-Z]\d\d@[A-Z][a-z]{3}\.[a-z]{7}\.com) or (\S+)", got[0])
    assert mail and mail[1].lower() == mail[2] and "anna" not in got[0].lower()
    phone = re.fullmatch(r"\+1 \((\d{3})\) (\d{3})-(\d{4}) and \((\d{3})\) (\d{3})\.(\d{4})", got[1])
    assert phone and phone.groups()[:3] == phone.groups()[3:] != ("017", "555", "7713")
    card = got[2].split()
    assert card[0] == card[1].replace("-", "") != "7536784127813050" and got[3].endswith(". v1.2 and 12 345")
    names = re.fullmatch(r"Mrs\. (\w+a) (\w+) met Mr\. (\w+); Г-жа ([а-яА-Я]+а) [а-яА-Я]+", got[4])
    assert names and names[2] == names[3] != "Smith"
    assert len({got[i] for i in range(5, 3005)}) == 3000
    plain = replace_personal_data(odd_ids, "key", count_col="size")
    assert sorted(map(str, plain.select("doc_id", "text").collect())) == sorted(map(str, odd_ids.select("doc_id", "text").collect()))


def test_names_again_and_more_formats(spark):
    """Later mentions of a name, and numbers in further formats. All persons and numbers are made up for the test."""
    texts = [
        "Mrs. Anna Smith called. Smith said so, and Anna agreed with Smithson.", "Call 555 123 4567 or 030 12345678.",
        "Card 3782 822463 10005, account DE89 3704 0044 0532 0130 00 or DE89370400440532013000.", "From fe80::1ff:2 and 2001:0db8:0:0:1:2:3:4 at 12:30:45.",
        "Smith and Anna, without a title, at 10:20, std::abs.",
    ]
    rows = replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()
    name = re.fullmatch(r"Mrs\. (\w+) (\w+) called\. (\w+) said so, and (\w+) agreed with Smithson\.", rows[0].text)
    assert name[1] == name[4] != "Anna" and name[2] == name[3] != "Smith"
    assert re.fullmatch(r"Call \d{3} \d{3} \d{4} or \d{3} \d{8}\.", rows[1].text)
    account = re.fullmatch(r"Card \d{4} \d{6} \d{5}, account (DE\d\d(?: \d{4}){4} \d\d) or (DE\d{20})\.", rows[2].text)
    assert account[1].replace(" ", "") == account[2]
    assert re.fullmatch(r"From [a-f]{2}\d\d::\d[a-f]{2}:\d and \d{4}:\d[a-f]{2}\d:\d:\d:\d:\d:\d:\d at 12:30:45\.", rows[3].text)
    for old in ("555 123 4567", "030 12345678", "3782 822463 10005", "3704 0044", "fe80::1ff:2", "2001:0db8"):
        assert not any(old in r.text for r in rows)
    assert rows[4].text == texts[4] and [r.n_replaced for r in rows] == [3, 2, 3, 2, 0]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    results = [
        remove_repeated_passages(none, sketch_bits=20), near_duplicate_classes(none), mix_sources(none), fingerprint_documents(none),
        replace_personal_data(none, "key"), extract_main_text(none, "doc_id", "source", "text"),
        score_toxicity(none, none.selectExpr("doc_id", "1 AS toxic")),
        find_benchmark_copies(none, spark.createDataFrame([(1, " ".join(words(9, 1)))], "item_id long, text string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
