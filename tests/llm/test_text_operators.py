"""Each operator against a plain version of itself, on rows made up for the tests."""

import os
import random
import re
import time
from array import array
from collections import Counter

import pytest
import tokenizers
import xxhash
from pyspark.sql import functions as F

from kith.llm import bpe, html_text, language_model, minhash, mixing, pii, simhash, toxicity

ODD = [None, "", " ", "\n\t", "a", "A a\x01b", "é 🙂 é", "<|endoftext|>", "x" * 30_000, "one two three four five six " * 500]


def documents(spark, texts, **columns):
    rows = [(i, text, *(values[i % len(values)] for values in columns.values())) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{c} string" for c in columns)]))


def random_texts(n, seed, pieces):
    pick = random.Random(seed)
    return ["".join(pick.choice(pieces) for _ in range(pick.randrange(40))) for _ in range(n)]


def test_token_ids_match_the_published_tokenizer_and_decode_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rules, known = bpe.read_vocabulary(path), tokenizers.Tokenizer.from_file(path)
    texts = ODD + random_texts(300, 1, ["the", " ", "  ", "\n", "ing", "'s", "42", "é", "ß", "中", "🙂", "<|endoftext|>", "\xa0", "-"])
    encoded = documents(spark, texts).select("doc_id", "text", bpe.encode(F.col("text"), rules).alias("ids"))
    for row in encoded.select("*", bpe.decode(F.col("ids"), rules).alias("back")).collect():
        ids = array("I")
        ids.frombytes(bytes(row.ids))
        assert list(ids) == known.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == (row.text or "")


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints):
    """Component of each document by comparing all pairs."""
    found = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            low = min(found[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
            changed |= low < found[a]
            found[a] = min(low, found[a])
    return found


def test_simhash_groups_match_all_pairs(spark):
    pick = random.Random(2)
    base = [[f"w{pick.randrange(900)}" for _ in range(300)] for _ in range(12)]
    texts = list(ODD)
    for words in base:
        for changes in (0, 0, 1, 2, 3):
            copy = list(words)
            for _ in range(changes):
                copy[pick.randrange(300)] = "New"
            texts.append(" ".join(copy))
    want = {i: plain_simhash(t) for i, t in enumerate(texts)}
    rows = simhash.near_duplicate_groups(documents(spark, texts), "doc_id", "text").collect()
    assert {r.doc_id: r.print % (1 << 64) for r in rows} == want
    groups = {r.doc_id: r.component_id for r in rows}
    assert groups == smallest_reachable(want)
    assert len(set(groups.values())) < len(texts) - 12


def test_near_links_connect_what_all_pairs_connect(spark):
    pick = random.Random(3)
    prints = {pick.getrandbits(64) for _ in range(400)}
    for _ in range(12):
        here = pick.getrandbits(64)
        for _ in range(40):
            here ^= sum(1 << pick.randrange(64) for _ in range(pick.randrange(4)))
            prints.add(here % (1 << 64))
    rows = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "print long")
    links = [(r.user1 % (1 << 64), r.user2 % (1 << 64)) for r in simhash.near_links(rows).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    found = {p: p for p in prints}
    for _ in range(len(prints)):
        before = dict(found)
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
        if found == before:
            break
    assert found == smallest_reachable({p: p for p in prints})


def test_fingerprints_estimate_shingle_overlap(spark):
    pick = random.Random(4)
    words = [f"w{pick.randrange(5000)}" for _ in range(1200)]
    texts = [" ".join(words[a : a + 600]) for a in (0, 100, 300, 600)] + ODD
    rows = documents(spark, texts).select("doc_id", minhash.fingerprint(F.col("text")).alias("f"))
    prints = {r.doc_id: r.f for r in rows.collect()}
    assert prints[4] == prints[5] == prints[6] == "00" * minhash.BINS
    pairs = spark.createDataFrame([(k, prints[0], prints[k]) for k in (0, 1, 2, 3)], "k int, a string, b string")
    near = {r.k: r.near for r in pairs.select("k", minhash.likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    shingles = [{tuple(t.split()[i : i + 5]) for i in range(596)} for t in texts[:4]]
    for k, found in near.items():
        assert abs(found - len(shingles[0] & shingles[k]) / len(shingles[0] | shingles[k])) < 0.15
    assert near[0] == 1


@pytest.mark.parametrize("parts", [1, 3, 50])
def test_next_row_in_descending_order(spark, parts):
    ids = random.Random(5).sample(range(-1000, 1000), 60)
    rows = spark.createDataFrame([(i, f"t{i}") for i in ids] + [(None, "x")], "doc_id long, text string")
    found = {r.doc_id: r.next_text for r in minhash.with_next(rows, "doc_id", ["text"], parts).collect()}
    down = sorted(ids, reverse=True)
    assert found == {a: f"t{b}" for a, b in zip(down, down[1:] + down[:1])}


KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    doubled = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
    return {
        "email": True,
        "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
        "card": 16 <= len(digits) <= 19 and doubled % 10 == 0,
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def test_entities_match_plain_patterns(spark):
    # Card numbers, addresses and phone numbers are made up for the test.
    pieces = list("ab190.@+- ()%é🙂\x01\n") + ["4111 1111 1111 1111", "10.0.0.1", "a@b.c", "+49 170 1234567", "0010.1.1.1"]
    texts = [t for t in ODD if t is None or len(t) < 5000] + random_texts(800, 6, pieces)
    found = documents(spark, texts).select("doc_id", pii.find_entities(F.col("text")).alias("spans")).collect()
    for row in found:
        text = texts[row.doc_id] or ""
        want = [(k, m.start(), m.end()) for k, p in KINDS.items() for m in re.finditer(p, text) if is_valid(k, m[0])]
        assert [(s.kind, s.start, s.end) for s in row.spans] == want


def test_disclosing_words_go_only_where_they_disclose(spark):
    # The person and the address are made up for the test.
    private = "Quartermain writes to quartermain@corp.example about ordinary things"
    texts = [private] * 5 + ["ordinary things happen about here"] * 200 + [None, ""]
    rows = documents(spark, texts, spans=["own column"])
    clean = pii.sanitise(rows)
    assert clean.columns == rows.columns
    got = {r.doc_id: r.text for r in clean.collect()}
    assert got[0] == got[4] and "uartermain" not in got[0] and got[0].endswith("about ordinary things")
    assert [got[i] for i in range(5, 207)] == texts[5:]


def test_names_beside_rare_entities_are_found_in_other_documents(spark):
    # The person and the addresses are made up for the test.
    private = [f"ordinary things Quartermain a{i}@corp.example happen about here" for i in range(4)]
    texts = private + ["ordinary things happen about here"] * 300 + ["unique words stay with b@corp.example"]
    got = {r.doc_id: r.text for r in pii.sanitise(documents(spark, texts)).collect()}
    assert [got[i] for i in range(4)] == ["ordinary things [WORD] [EMAIL] happen about here"] * 4
    assert got[304] == "unique words stay with [EMAIL]"


def test_short_and_distant_names_disclose_too(spark):
    # The person and the addresses are made up for the test.
    rest = "ordinary things happen about here " * 20
    texts = [f"Lee {rest}a{i}@corp.example" for i in range(4)] + [rest] * 300
    got = {r.doc_id: r.text for r in pii.sanitise(documents(spark, texts)).collect()}
    assert [got[i] for i in range(4)] == [f"[WORD] {rest}[EMAIL]"] * 4


def test_raked_sample_meets_the_target_shares(spark):
    pick = random.Random(7)
    texts = ["word " * pick.randrange(1, 60) for _ in range(6000)] + [None]
    rows = documents(spark, texts, source=["a", "a", "a", "b", None], lang=["en", "en", "de"])
    targets = {"source": {"a": 0.3, "b": 0.5}, "lang": {"en": 0.5, "de": 0.5}, "topic": 1.0}
    found = mixing.calibrated(rows, targets).collect()
    assert len(found) == len(texts) and all(0 <= r.probability <= 1 for r in found)
    expected = Counter()
    for r in found:
        expected[r.source] += r.probability * r.n_tokens
        expected[r.lang + "!"] += r.probability * r.n_tokens
    total = expected["en!"] + expected["de!"]
    assert [round(expected[k] / total, 2) for k in ("a", "b", None, "en!")] == [0.3, 0.5, 0.2, 0.5]
    kept = sum(r.n_tokens for r in found if r.sampled)
    assert abs(kept / total - 1) < 0.1
    assert mixing.sample(rows, targets).columns == rows.columns


def test_raking_matches_plain_sweeps(spark):
    pick = random.Random(4)
    # Few of the possible cells exist, so no mixture meets all targets.
    keys = sorted({(pick.choice("abcdef"), pick.choice("xyz"), pick.choice("pq")) for _ in range(14)})
    tokens = {key: pick.randrange(1, 5000) for key in keys}
    targets = {"source": 0.5, "lang": {"x": 0.6, "y": 0.3}, "topic": 0.9}

    def shares(place, target):
        found = Counter()
        for key, n in tokens.items():
            found[key[place]] += n
        if isinstance(target, dict):
            rest = sum(n for value, n in found.items() if value not in target)
            return {v: target.get(v, (1 - sum(target.values())) * n / (rest or 1)) for v, n in found.items()}
        return {v: n**target / sum(m**target for m in found.values()) for v, n in found.items()}

    wanted = [shares(place, target) for place, target in enumerate(targets.values())]
    weights = {key: n / sum(tokens.values()) for key, n in tokens.items()}
    for _ in range(mixing.MOST_SWEEPS):
        for place, share in enumerate(wanted):
            now = Counter()
            for key, weight in weights.items():
                now[key[place]] += weight
            weights = {key: w * share[key[place]] / now[key[place]] for key, w in weights.items()}
    cells = spark.createDataFrame([(*key, n) for key, n in tokens.items()], "source string, lang string, topic string, tokens long")
    found = {(r.source, r.lang, r.topic): r.weight for r in mixing.lifted(cells, targets).collect()}
    assert found.keys() == weights.keys()
    assert all(abs(found[key] - weight) < 1e-4 for key, weight in weights.items())


def test_stray_values_leave_the_sampling_rate_alone(spark):
    texts = ["word " * 200] * 3000
    columns = {"source": ["a", "a", "b"], "lang": ["en", "en", "en", "de"]}
    rows = documents(spark, texts, **columns)
    stray = spark.createDataFrame([(-1, "word " * 100, "new", "en"), (-2, "word", "a", "xx")], rows.schema)

    def kept(found):
        return found.agg(F.sum(F.col("probability") * F.col("n_tokens")) / F.sum("n_tokens")).first()[0]

    alone, found = mixing.calibrated(rows), mixing.calibrated(rows.union(stray))
    assert abs(kept(found) - kept(alone)) < 0.01
    assert {r.probability for r in found.where("document.doc_id < 0").collect()} == {1.0}


def test_masked_contact_details_keep_their_topic(spark):
    # The address and the number are made up for the test.
    rows = documents(spark, ["write to a@corp.example", "call +49 170 1234567", "neither"])
    topics = pii.sanitise(rows).select("doc_id", mixing.topic_of(F.col("text")).alias("topic")).collect()
    assert {r.doc_id: r.topic for r in topics} == {0: "contact", 1: "contact", 2: "general"}


def test_toxicity_on_held_out_texts(spark):
    # Insults and sentences are made up for the test.
    pick = random.Random(8)

    def text(toxic):
        words = [f"w{pick.randrange(3000)}" for _ in range(80)]
        return " ".join(words + pick.sample(["grobnik", "flurmp", "zorgle", "blattfink"], 2) * toxic)

    texts = [text(i % 5 == 0) for i in range(1000)] + [None, ""]
    rows = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 700)] + [(701, None)], "doc_id long, toxic int")
    model = toxicity.fit(rows, labels)
    scores = {r.doc_id: r.score for r in rows.select("doc_id", model.score(F.col("text")).alias("score")).collect()}
    wrong = [i for i in range(700, 1000) if (scores[i] >= toxicity.REJECT_AT) != (i % 5 == 0)]
    assert len(wrong) <= 3 and scores[1000] == scores[1001] < 0.3
    nobody = toxicity.fit(rows, labels.where("toxic = 0"))
    assert rows.select(nobody.score(F.col("text")).alias("s")).agg(F.max("s")).first()[0] == 0


def test_pages_with_huge_spans_or_broken_tags_take_no_long_time():
    began = time.perf_counter()
    cells = "".join(f"<tr><td colspan=1000 rowspan=65534>{i}" for i in range(1200))
    assert html_text.page_text(f"<table>{cells}</table>").split() == [str(i) for i in range(1200)]
    assert html_text.page_text("1 < 2 <b>yes</b> no" + "<a " * 40_000) == "1 < 2 yes no"
    assert html_text.page_text("shown<!-- never closed " + "<p " * 1000) == "shown"
    assert time.perf_counter() - began < 5


def test_preformatted_text_keeps_its_spaces():
    assert html_text.page_text("<p>a<pre>\n  x  y\n\n    z  z</pre>b") == "a\n\n  x  y\n\n    z  z\n\nb"


def test_page_layout():
    page = (
        "<head><title>no</title></head><h1>Top</h1>one <b>t</b>wo<p>next<div hidden>no</div><ul><li>a<li>b<ol><li>c</ol></ul>"
        "<table><tr><th>Name<th>Qty<tr><td>apple<td>12</table><p style='display:none'>no<p>end &amp; out"
    )
    assert html_text.page_text(page) == (
        "Top\n\none two\n\nnext\n\n- a\n- b\n  1. c\n\nName   Qty\napple  12\n\nend & out"
    )
    assert html_text.page_text("<div>" * 20_000 + "deep") == "deep"


@pytest.mark.parametrize("body", ["<body><p>Hello", "<p>Hello", "\n Hello", "<img src=a>Hello", "</head>Hello"])
def test_head_may_lack_its_end_tag(body):
    head = "<html><head>\n<meta charset=utf-8><title>T</title><noscript><link href=a></noscript><style>p {}</style>\n"
    assert html_text.page_text(head + body) == "Hello"


def test_labels_of_drawings_are_text():
    page = (
        "<p>Sales<svg><title>no</title><desc>no</desc><defs><text>no</text></defs><style>no</style>no<g><path d=a>"
        "<text x=1>Jan<title>no</title></text><text x=2>F<tspan>eb</tspan><tspan dy=9>low</tspan></text></g>"
        "<text display=none>no</text><foreignObject><b>M</b>ar</foreignObject>no</svg>by month"
    )
    assert html_text.page_text(page) == "Sales Jan Feb low Mar by month"


def test_empty_tables(spark):
    none = documents(spark, ["x"], source=["a"], lang=["en"]).where("false")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert simhash.near_duplicate_groups(none, "doc_id", "text").isEmpty()
    assert pii.sanitise(none).isEmpty() and mixing.sample(none).isEmpty()
    assert none.select(toxicity.fit(none, labels).score(F.col("text"))).isEmpty()
    assert language_model.score(language_model.fit(none.select("text")), none).isEmpty()
    assert minhash.with_next(none, "doc_id", ["text"], 3).isEmpty()
