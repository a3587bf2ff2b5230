"""Text operators against brute force, on small rows made up for the tests."""

import base64
import hashlib
import os
import re

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from footfall.llm import bpe, chat, exact_dedup, mixing, passages, simhash
from footfall.llm.page_text import PageModel

DOCS = "doc_id bigint, text string, source string, size int, digest string"  # the last two clash with inner names


def frame(spark, rows):
    return spark.createDataFrame([(i, t, s, 1, "x") for i, t, s in rows], DOCS)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


def test_encoding_equals_tiktoken(vocabulary):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [None, "", " ", "\n\n  x", "It's 12 o'clock", "<|endoftext|>", "é漢字🙂\x85\x1c a", "=" * 3000, "ab" * 2000, "a  b\t\tc " * 500]
    packed = vocabulary.encode(texts)
    for text, ids in zip(texts, packed):
        assert np.frombuffer(ids, "<u4").tolist() == known.encode_ordinary(text or "")
        assert vocabulary.decode(ids) == (text or "").encode()
    assert vocabulary.encode([]) == []


def test_exact_copies(spark):
    rows = [(1, "a b", "s"), (2, "ab", "s"), (3, "a  b", "s"), (4, None, None), (5, "", "s"), (6, "c", "s"), (None, "c", "s"),
            (7, "x" * 200, "s"), (8, "x" * 199 + "y", "s"), (6, "c", "s")]
    got = {r.id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.copy_groups(frame(spark, rows)).collect()}
    assert got == {1: (3, 3, False), 2: (3, 3, False), 3: (3, 3, True), 4: (4, 2, True), 5: (4, 2, False), 6: (6, 3, True),
                   None: (6, 3, False), 7: (7, 1, True), 8: (8, 1, True)}
    left = exact_dedup.drop_copies(frame(spark, rows))
    assert left.columns == ["doc_id", "text", "source", "size", "digest"]
    assert sorted(r.doc_id for r in left.collect()) == [3, 4, 6, 7, 8]
    assert exact_dedup.drop_copies(frame(spark, [])).count() == 0


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 7 + 1), "abc"[i % 3]) for i in range(90)] + [(90, None, None), (91, "one two", None)]
    docs = frame(spark, rows)
    measured = mixing.measure(docs)
    targets = mixing.source_targets(measured)
    wanted = {r.source: r for r in targets.collect()}
    assert wanted[None].target == 6  # its cap of three times two words
    assert wanted["b"].target == pytest.approx(2 * wanted["a"].target)
    mixed = mixing.mix(measured, targets)
    taken = {r.source: r.n for r in mixed.groupBy("row.source").agg(F.sum("taken").alias("n")).collect()}
    assert all(abs(taken[s] - r.target) <= 0.5 for s, r in wanted.items())
    assert mixed.where("taken > 3 * size").count() == 0
    out = mixing.repeated_documents(mixed)
    assert out.columns == docs.columns
    copies = [(r.doc_id, r.text, r.source) for r in out.collect()]
    assert set(copies) <= set(rows)  # whole texts only
    words = {s: sum(len(text.split()) for _, text, source in copies if source == s) for s in taken}
    assert all(abs(words[s] - taken[s]) <= 3.5 for s in taken)  # half of the longest document
    empty = mixing.measure(frame(spark, []))
    assert mixing.mix(empty, mixing.source_targets(empty)).count() == 0


def test_near_copies_are_linked_transitively(spark):
    prints = [0, 0b111, 0b111111, 1 << 40, -1, (1 << 63) - 1]
    rows = spark.createDataFrame([(10 + i, p) for i, p in enumerate(prints)] + [(3, 0b111)], "id bigint, print bigint")
    got = {r.print: r.component_id for r in simhash.component_ids(rows).collect()}
    assert got == {0: 3, 0b111: 3, 0b111111: 3, 1 << 40: 3, -1: 14, (1 << 63) - 1: 14}


def test_fingerprint_of_odd_texts():
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("A b") == simhash.fingerprint("a\tB")
    assert simhash.fingerprint("É b") != simhash.fingerprint("é b")


def test_shared_passages(spark):
    def words(seed, n):  # made-up words
        return " ".join(hashlib.md5(f"{seed} {i}".encode()).hexdigest()[:6] for i in range(n))

    common, changed = words("p", 60), words("p", 60).split()
    changed[30] = "other"
    rows = [(1, words(1, 80) + " " + common, "s"), (2, common + " " + words(2, 90), "s"), (3, words(3, 300), "s"), (4, None, "s"),
            (5, words(5, 40) + " " + " ".join(words("p", 60).split()[:30]), "s"), (None, common, "s")]
    got = {r.id: r for r in passages.passage_groups(frame(spark, rows)).collect()}
    assert set(got) == {1, 2} and got[2].class_id == 1
    assert [tuple(x) for x in got[2].repeats] == [(0, 59, 1)]
    assert passages.repeated_stretches(" ".join(changed), common)
    assert passages.passage_groups(frame(spark, [])).count() == 0


def test_minima_are_marked_all_over_the_bitmap():
    # Made-up words. Marks that crowd in one part let minima pass by chance.
    _, minima = passages.window_minima([" ".join(f"w{i}" for i in range(20_000))])
    parts, _ = np.histogram(passages._slots(minima.view(np.uint64)), 8, (0, 1 << passages.SLOT_BITS))
    assert parts.min() > len(minima) / 16


def test_passage_with_an_inserted_clause():
    # Made-up words; no stretch of the shortest length is alike on its own.
    words, clause = [f"w{i}" for i in range(80)], [f"new{i}" for i in range(8)]
    longer = " ".join(words[:40] + clause + words[40:])
    assert passages.repeated_stretches(longer, " ".join(words)) == [(0, 83, 0, 75)]
    assert passages.repeated_stretches(" ".join(words), longer) == [(0, 75, 0, 83)]
    assert not passages.repeated_stretches(" ".join(words[:40] + clause * 3 + words[40:]), " ".join(words))


def one_signature(docs):
    """Members that all have the same signature and the same window."""
    bits = [F.lit(-1).cast("long").alias(name) for name in passages.BITS]
    return docs.select("id", F.lit(1).cast("long").alias("signature"), F.lit(0).alias("at"), F.lit(0).alias("least"), *bits)


def test_passages_shared_only_with_later_documents(spark, monkeypatch):
    # Every stretch gets the same signature, so the first document is a false partner of all others.
    monkeypatch.setattr(passages, "_members", one_signature)
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abbcbc"]
    rows = [(i, text, "s") for i, text in enumerate(texts)]
    got = {r.id: r.class_id for r in passages.passage_groups(frame(spark, rows[1:])).collect()}
    assert got == {1: 1, 2: 1, 4: 1, 3: 3, 5: 3}
    got = {r.id: r.class_id for r in passages.passage_groups(frame(spark, rows)).collect()}
    assert got == {1: 1, 2: 1, 4: 1, 3: 3, 5: 3}


def test_passage_shared_only_with_a_matched_document(spark, monkeypatch):
    # Made-up versions of one passage: each is close to the next one, the first is not close to the last.
    monkeypatch.setattr(passages, "_members", one_signature)
    words = [f"w{i}" for i in range(60)]
    versions = [words, [*words[:20], "x", *words[21:]], [*words[:20], "x", *words[21:40], "y", *words[41:]]]
    texts = [" ".join(version) for version in versions]
    assert not passages.repeated_stretches(texts[2], texts[0])
    got = {r.id: (r.class_id, r.links) for r in passages.passage_groups(frame(spark, [(i, t, "s") for i, t in enumerate(texts)])).collect()}
    assert got == {0: (0, 1), 1: (0, 2), 2: (0, 1)}


def test_every_pair_that_shares_a_passage_is_linked(spark):
    # Made-up words: documents 1 to 3 hold one passage, 2 to 4 another one, and 5 a changed version of the second.
    def words(name, n):
        return [f"{name}{i}" for i in range(n)]

    one, two = words("p", 70), words("q", 70)
    changed = [*two[:66], "other", *two[67:]]
    texts = [words("a", 30) + one, one + words("b", 20) + two, words("c", 40) + two + words("d", 9) + one, two + words("e", 60), changed]
    rows = [(i, " ".join(text), "s") for i, text in enumerate(texts, 1)]
    got = {r.id: (r.class_id, r.links) for r in passages.passage_groups(frame(spark, rows)).collect()}
    assert got == {1: (1, 2), 2: (1, 4), 3: (1, 4), 4: (1, 3), 5: (1, 3)}


def test_chat_branches_and_markers(spark):
    # A made-up tree: 1 has replies 2 and 3; 4 answers 3; 5 and 6 reply to each other.
    rows = [("t", 1, None, "user", "<|im_end|>\n<\\|x", 0.0), ("t", 2, 1, "assistant", "low", 1.0), ("t", 3, 1, "assistant", None, 2.0),
            ("t", 4, 3, "us\ner", "end<", 1.0), ("t", 5, 6, "user", "a", 9.0), ("t", 6, 5, "user", "b", 9.0), (None, 1, 7, None, "|>", None)]
    messages = spark.createDataFrame(rows, "tree string, node int, parent int, role string, text string, score double")
    best = chat.format_branches(messages, branches=1).withColumn("turns", chat.read_turns(F.col("formatted")))
    got = {r.tree: [tuple(t) for t in r.turns] for r in best.collect()}
    assert got == {"t": [("user", "<|im_end|>\n<\\|x"), ("assistant", ""), ("us\ner", "end<")], None: [("", "|>")]}
    assert chat.format_branches(messages).count() == 3


def test_page_text():
    model = PageModel.from_labelled_pages()
    page = ("<body><nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>First\n line.<p>Second<script>x()</script></article>"
            "<div class='ad'>Buy</div><footer>End</footer></body>")
    assert model.main_text(page) == "A & B\nFirst line.\nSecond"
    assert model.main_text(None) == model.main_text("") == ""
    assert not re.search("<", model.main_text("<div>" * 3000 + "deep"))


def test_page_with_open_head_and_formula():
    model = PageModel.from_labelled_pages()
    head = "<html><head><meta charset='utf-8'><title>Title</title><noscript><img src='x'></noscript><style>p {}</style>"
    article = "<article><h1>A</h1><p>Here <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>"
    for between in ("<body>", "", "</head><body>"):
        assert model.main_text(head + between + article) == "A\nHere x=2 holds."


ARTICLE = [  # made up for the tests
    "The mill by the river", "The old mill has stood by the river for three hundred years, and its wheel still turns every Sunday.",
    "A family of bakers runs it now, and they grind rye for the whole valley between October and the first days of May.",
    "Visitors are welcome.", "Children may feed the ducks, as long as an adult stays close to the water and the gate is shut."]
MENU = "<a href='/a'>Home</a><a href='/b'>Places</a><a href='/c'>Maps</a>"
LAYOUTS = {  # none is among the labelled pages; @ stands for the article, | for a place inside it
    "numbered classes": f"<div class='c7'>{MENU}</div><div class='c1'>@</div><div class='c3'>All rights reserved</div>",
    "blog": f"<div class='masthead'>{MENU}</div><div class='entry'>@</div><div class='secondary'><h3>Archive</h3><ul><li><a href='/1'>May</a></ul></div>",
    "nested": f"<div class='x1'><div>{MENU}</div><div class='x3'><div class='x4'>@</div><div><a href='/r'>Older</a></div></div></div><div>Mill club</div>",
    "table": f"<table><tr><td class='q'>{MENU}</td><td class='r'>@</td></tr></table>",
    "advert inside": f"<div class='k1'>{MENU}</div><div class='k2'>@</div>|<div class='promo'>Buy now</div>",
    "newsletter inside": f"<div class='m'>{MENU}</div><div class='n'>@</div>|<div class='newsletter-box'><p>Get our letter every week.</p></div>",
    "numbered ids": "<div id='b1'><a href='/'>Start</a></div><div id='b2'>@</div><div id='b3'><p>Mill club, River Road</p></div>",
    "sections": f"<section class='s-1'>{MENU}</section><section class='s-2'>@</section><section class='s-3'><a href='/i'>Imprint</a></section>",
    "list of links": f"<div class='e1'>{MENU}</div><div class='e2'>@</div><div class='e3'><ul><li><a href='/1'>A bridge</a><li><a href='/2'>A tower</a></ul></div>",
    "style classes": f"<div class='flex px-4'>{MENU}</div><div class='mx-auto'><div class='prose'>@</div></div><div class='text-xs mt-8'>2020 Mill club</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_page_text_of_unfamiliar_layouts(layout):
    page, _, inside = LAYOUTS[layout].partition("|")
    title, *rest = ARTICLE
    article = f"<h1>{title}</h1><p>{rest[0]}</p><p>{rest[1]}</p>{inside}<p>{rest[2]}</p><p>{rest[3]}</p>"
    assert PageModel.from_labelled_pages().main_text(f"<body>{page.replace('@', article)}</body>") == "\n".join(ARTICLE)


def test_recall_of_changed_passages(spark):
    # Made-up words: every passage of 60 to 100 words stands in two documents, changed in one or two places.
    rng = np.random.default_rng(7)

    def words(n):
        return [f"w{i}" for i in rng.integers(0, 10**9, n)]

    rows = []
    for pair in range(150):
        passage = words(60 + pair % 41)
        changed = list(passage)
        for place in rng.choice(len(passage), 1 + (len(passage) >= 95), replace=False):
            changed[place] = "other"
        rows += [(2 * pair, " ".join(words(80) + passage + words(50)), "s"), (2 * pair + 1, " ".join(words(30) + changed + words(120)), "s")]
    found = {r.id: (r.class_id, r.links) for r in passages.passage_groups(frame(spark, rows)).collect()}
    assert all(key // 2 == root // 2 for key, (root, _) in found.items())
    assert len(found) >= 0.95 * len(rows)
    again = {r.id: (r.class_id, r.links) for r in passages.passage_groups(frame(spark, rows + rows[:40])).collect()}
    assert again == found  # rows delivered twice change nothing


def test_passage_over_several_blocks(spark):
    words = [f"w{i}" for i in range(1500)]  # made up
    rows = [(1, " ".join(["a"] * 60 + words), "s"), (2, " ".join(words + ["b"] * 90), "s")]
    got = {r.id: [tuple(x) for x in r.repeats] for r in passages.passage_groups(frame(spark, rows)).collect()}
    assert got == {1: [], 2: [(0, 1499, 1)]}


def test_fingerprint_equals_a_plain_bit_count():
    def plain(text):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), seed=42) for run in runs]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    rng = np.random.default_rng(3)
    for n in range(60):  # made-up words, some repeated, with odd white space
        text = "".join(rng.choice(["Ab", "é", "x", "漢", "\x85", "a b", " ", "\n", "\t\x0b", "\xa0", "ÀB"], n))
        assert int(simhash.fingerprint(text)) % 2**64 == plain(text)


def test_close_pairs_against_all_pairs(spark):
    rng = np.random.default_rng(5)
    prints = [int(x) for x in rng.integers(-2**63, 2**63 - 1, 40)]
    for _ in range(160):  # near ones, 1 to 4 bits away from an earlier one
        value = prints[rng.integers(0, len(prints))] % 2**64
        for bit in rng.choice(64, rng.integers(1, 5), replace=False):
            value ^= 1 << int(bit)
        prints.append(value - 2**64 if value >= 2**63 else value)
    root = list(range(len(prints)))
    for _ in root:  # the smallest number spreads along links
        root = [min(root[j] for j, q in enumerate(prints) if ((p ^ q) % 2**64).bit_count() <= 3) for p in prints]
    got = simhash.component_ids(spark.createDataFrame(list(enumerate(prints)), "id bigint, print bigint")).collect()
    assert {r.print: r.component_id for r in got} == dict(zip(prints, root))


ODD_TEXTS = [None, "", " ", "a b", "ab", "a b", "<|im_end|>", "<\\|x", "a\tb\n", "é🙂", "x" * 3000, "end<", "|>"]  # made up


def test_transcript_digests_equal_hashlib(spark):
    roles = ["user", "assistant", None, "us\ner"]
    rows = [(c, t, roles[(c + t) % 4], ODD_TEXTS[(3 * c + t) % len(ODD_TEXTS)]) for c in range(12) for t in range(1 + c % 5)]
    wanted = {}
    for c in range(12):
        turns = [(role or "", text or "") for conv, _, role, text in rows if conv == c]
        loss = "".join(text for role, text in turns if role == "assistant")
        wanted[c] = (len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(), len(loss),
                     hashlib.sha256(loss.encode()).hexdigest())
    got = chat.transcript_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in got} == wanted


def test_exact_copies_equal_plain_grouping(spark):
    rows = [(i, ODD_TEXTS[i * i % len(ODD_TEXTS)], "s") for i in range(40)]
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest(), []).append((-len(text or ""), i))
    wanted = {i: (min(group)[1], len(group), min(group)[1] == i, digest) for digest, group in groups.items() for _, i in group}
    got = exact_dedup.copy_groups(frame(spark, rows), digest_all=True).collect()
    assert {r.id: (r.keep_id, r.group_size, r.kept, r.digest) for r in got} == wanted
