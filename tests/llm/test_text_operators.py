"""Text operations against brute force, exact counts and held-out rows, odd rows included."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetape.llm.byte_model import score_texts
from pricetape.llm.components import components
from pricetape.llm.fingerprints import fingerprints, within_radius
from pricetape.llm.jaccard_join import similar_texts, without_near_copies
from pricetape.llm.language_id import identify_language, language_prototypes
from pricetape.llm.mixing import WEIGHTS, hypergeometric, mix_sources, mixed_documents, source_targets, split_quotas
from pricetape.llm.nearest_codes import binary_codes, nearest_codes
from pricetape.llm.packing import pack_documents, pack_lengths
from pricetape.llm.page_text import extract_text, induce_wrapper, main_text
from pricetape.llm.passages import repeated_passages, without_passages
from pricetape.llm.toxicity import score_toxicity, train_chain, without_toxic
from tests.llm.conftest import ODD, SCHEMA
from tests.llm.test_words import plain_words


def edited(text, changes, rng):
    own = text.split()
    for _ in range(changes):
        own[rng.randrange(len(own))] = f"changed{rng.randrange(10**6)}"
    return " ".join(own)


# --- languages

def test_languages_are_told_apart_on_new_texts(spark, make_docs):
    rng = random.Random(1)
    kinds = {"xx": ["tha", "ing", "wor", "she"], "yy": ["ção", "lho", "que", "nha"], "zz": ["при", "вет", "ость", "ние"]}
    rows = [(" ".join("".join(rng.choices(kinds[k], k=3)) for _ in range(20)), "s", k) for k in kinds for _ in range(30)]
    docs = make_docs(rows)
    prototypes = language_prototypes(docs.where("doc_id % 3 <> 0"))
    found = identify_language(docs.where("doc_id % 3 = 0"), prototypes, keep=("doc_id", "lang")).collect()
    assert len(found) == 30 and all(r["lang"] == r["lang_pred"] and 0 < r["score"] <= 1 for r in found)


def test_texts_without_letters_have_no_language(make_docs):
    docs = make_docs([None, "", "12 34 !?", "plain words"])
    found = {r["doc_id"]: r for r in identify_language(docs, language_prototypes(docs)).collect()}
    assert [found[i]["lang_pred"] for i in range(4)] == ["und", "und", "und", "en"] and found[0]["score"] == 0
    assert {r["lang_pred"] for r in identify_language(docs, {}).collect()} == {"und"}


# --- pages

def test_the_article_is_kept_and_what_is_around_it_is_not():
    page = ('<body><header>Top</header><nav>Menu</nav><div class="side ads">Buy</div><article><header><h1>A &amp; b</h1></header>'
            '<p>One<br>two <i>three</i>\n four<p>five<script>var x = "</p>"</script><ul><li>six<li>seven</ul>'
            '<div id=comments>First!</div><form>Mail</form></article><footer>End')
    assert main_text(page) == "A & b\nOne two three four\nfive\nsix\nseven"
    assert main_text(None) == main_text("") == main_text("<p>") == ""


def test_articles_in_forms_deep_elements_and_odd_wrappers_are_kept():
    assert main_text("<body><form><nav>Menu</nav><p>One</p><p>two <input></p></form></body>") == "One\ntwo"
    assert main_text("<body><form>Name <input><button>Go</button></form></body>") == ""
    assert main_text('<body><div class="page has-sidebar"><p>Text</p><div class="sidebar">Side</div></div></body>') == "Text"
    deep = "<div>" * 5000 + "<p>Far in</p>" + "</div>" * 5000 + "<p>Out</p>"
    assert main_text(deep) == "Far in\nOut"
    assert induce_wrapper([deep.replace("Far", f"Far {i}") for i in range(4)]) is not None


def test_blocks_that_all_pages_of_a_host_have_are_template(spark):
    pages = [f"<body><div>Our site</div><div><p>Text {i} of a story {i * 7}</p><p>More {i * i}</p></div><div>All rights</div>" for i in range(8)]
    assert induce_wrapper(pages[:2]) is None and induce_wrapper(pages[:1] * 6) is None
    rows = [(i, f"http://h.example/{i}", p) for i, p in enumerate(pages)] + [(8, None, None), (9, "http://other.example/", pages[0])]
    found = {r["page_id"]: r for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3]["text"] == "Text 3 of a story 21\nMore 9" and found[3]["n_chars"] == 27
    assert found[8]["text"] == "" and found[9]["text"].startswith("Our site")


# --- fingerprints

def test_equal_texts_have_equal_fingerprints_and_edits_change_few_bits(spark, make_docs, invent):
    text = invent(300)
    docs = make_docs([text, text, edited(text, 5, random.Random(1)), invent(300), *ODD])
    bits = {r["doc_id"]: r["text_bits"] for r in fingerprints(docs, ["text"], ["doc_id"]).collect()}
    apart = lambda a, b: sum((x ^ y).bit_count() if x ^ y >= 0 else 64 - (~(x ^ y)).bit_count() for x, y in zip(bits[a], bits[b], strict=True))
    assert len(bits) == 4 + len(ODD) and apart(0, 1) == 0 and apart(0, 2) < 32 < 40 < apart(0, 3)
    assert bits[4] == bits[5] == [0, 0]


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_all_fingerprints_within_a_radius_are_found(spark, radius):
    rng = random.Random(radius)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    prints = [rng.getrandbits(128) for _ in range(20)]
    for p in prints[:20]:
        for _ in range(3):
            for bit in rng.sample(range(128), rng.randrange(8)):
                p ^= 1 << bit
            prints.append(p)
    split = lambda p: (signed(p & (1 << 64) - 1), signed(p >> 64))
    want = {tuple(sorted((split(a), split(b)))) for a in prints for b in prints if a != b and (a ^ b).bit_count() <= radius}
    rows = spark.createDataFrame([(list(split(p)),) for p in prints], "bits array<bigint>")
    got = [tuple(sorted((tuple(r["a"]), tuple(r["b"])))) for r in within_radius(rows, radius).collect()]
    assert len(got) == len(set(got)) and set(got) == want


# --- likelihoods

def test_word_scores_are_exact_and_the_byte_model_learns(make_docs, invent):
    docs = make_docs([*ODD, *(" ".join(random.Random(i).choices(["alpha", "beta", "gamma"], k=60)) for i in range(60)), invent(60)])
    rows = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") % 4 != 1).collect()}
    own = {r["doc_id"]: [*plain_words(r["text"]), None] for r in docs.collect()}
    counts = Counter(w for i, ws in own.items() if i % 4 != 1 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for i, ws in own.items():
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert math.isclose(rows[i]["base_score"], sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in ws), rel_tol=1e-9)
        assert rows[i]["score"] < 0
    known, new = 13, len(own) - 1
    assert known % 4 == 1 and rows[known]["score"] > 5 * rows[new]["score"] / 6


def test_every_next_byte_chances_sum_to_one():
    from pricetape.llm import byte_model as model
    rng = np.random.default_rng(0)
    context = np.array([[1, 2, 3, 4, 5], [1, 2, 3, 4, 6], [1, 2, 9, 9, 9]])
    key = np.unique([int.from_bytes(bytes([*c, b]), "big") for c in context for b in range(256)])
    count = rng.integers(0, 5, len(key)) * (rng.random(len(key)) < 0.1)
    chance, _, _ = model.mix_depths(key, count.astype(float), 2)
    known = ~np.isnan(chance).any(axis=1)
    # Bytes whose first bits were seen and later ones not are left to shorter contexts; the first bit always splits one.
    for c in np.unique(key >> 8):
        own = chance[(key >> 8) == c]
        assert math.isclose(own[0, 0] + own[-1, 0], 1)
    assert known.any()


# --- codes

def test_nearest_codes_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.normal(size=(150, 20)), np.repeat(rng.normal(size=(1, 20)), 30, axis=0)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [0.0] * 20), (500, None), (501, [])]
    codes = binary_codes(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "embedding", "vec_id").cache()
    bits = {r["id"]: int.from_bytes(r["code"], "big") for r in codes.collect()}
    assert len(bits) == 180
    got = defaultdict(list)
    for r in nearest_codes(codes, F.col("id") % 20 == 0, 7).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["distance"], r["neighbour_id"]))
    assert dict(got) == {q: sorted(((bits[q] ^ c).bit_count(), i) for i, c in bits.items())[:7] for q in bits if q % 20 == 0}


# --- toxicity

def test_the_chain_finds_marked_texts_it_has_not_seen(spark, make_docs, invent):
    # The insults are made up for the test.
    rng = random.Random(5)
    texts = [invent(40) + (" " + " ".join(rng.choices(["grobnik", "grobnaz", "vexlout"], k=3)) if i % 4 == 0 else "") for i in range(400)]
    docs = make_docs([*texts, None, ""]).withColumn("bad", F.when(F.col("doc_id") % 5 != 0, (F.col("doc_id") % 4 == 0).cast("int")))
    docs = docs.withColumn("odd", F.lit(None).cast("int"))
    chain = train_chain(docs, ("odd", "bad"))
    found = {r["doc_id"]: r["bad"] for r in score_toxicity(docs, chain).collect()}
    assert all((found[i] >= 0.5) == (i % 4 == 0) for i in range(400)) and found[400] < 0.5
    assert without_toxic(docs, chain).count() == 302


# --- near copies

def near_copies(invent):
    rng = random.Random(2)
    rows = list(ODD)
    for size in (5, 6, 9, 14, 30, 80, 200):
        base = invent(size)
        rows += [base, base.upper(), base + " more", *(edited(base, rng.randrange(1 + size // 12), rng) for _ in range(12))]
    return rows


def filled_templates(invent):
    """Texts from two templates: most are too different to be linked, and a few are filled in alike but for the end."""
    rng = random.Random(4)
    rows = []
    for size in (44, 60):
        words = invent(size).split()
        for i in range(150):
            words[10], words[25] = str(rng.randrange(10**9)), str(rng.randrange(10**9))
            rows += [" ".join(words)] + [" ".join(words[:-1]) + " end"] * (i % 10 == 0)
    return rows


@pytest.mark.parametrize("invented", [near_copies, filled_templates])
def test_groups_of_near_copies_equal_brute_force(spark, make_docs, invent, invented):
    rows = invented(invent)
    docs = make_docs(rows)
    sets = {}
    for i, text in enumerate(rows):
        own = plain_words(text)
        sets[i] = {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    home = {i: i for i in sets}

    def root(i):
        while home[i] != i:
            i = home[i]
        return i

    for i in sets:
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                home[b] = a
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_texts(docs).collect()}
    assert got == {i: (len(sets[i]), root(i)) for i in sets}
    assert {r["doc_id"] for r in without_near_copies(docs).collect()} == {root(i) for i in sets}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}}


# --- passages

def test_shared_passages_are_found_and_cut(make_docs, invent):
    passage = invent(70)
    changed = passage.split()
    changed[35] = "other"
    own = [invent(120) for _ in range(4)]
    docs = make_docs([f"{own[0]} {passage}", f"{passage} {own[1]}", f"{own[2]} {' '.join(changed)}", own[3], passage, invent(30), *ODD])
    got = {(r["doc_id"], r["first_word"], r["end_word"], r["kept_in"]) for r in repeated_passages(docs).collect()}
    assert {(1, 0, 70, 0), (4, 0, 70, 0)} <= got and {g[0] for g in got} == {1, 2, 4} and (2, 120, 190, 0) in got
    left = {r["doc_id"]: r["text"] for r in without_passages(docs).collect()}
    assert left[1] == own[1] and left[2] == own[2] and left[0].endswith(passage) and 4 not in left and len(left) == 5 + len(ODD)


def test_passages_are_found_behind_earlier_edited_versions(make_docs, invent):
    rng = random.Random(4)
    rows, want = [], set()
    for _ in range(5):
        passage = invent(60)
        for _ in range(20):
            own = passage.split()
            for at in range(rng.randrange(15), 60, 15):
                own[at] = invent(1) + "x"
            rows.append(f"{invent(60)} {' '.join(own)} {invent(60)}")
        rows += [f"{invent(60)} {passage}", f"{passage} {invent(60)}"]
        want.add((len(rows) - 1, 0, 60, len(rows) - 2))
    assert {tuple(r) for r in repeated_passages(make_docs(rows)).collect()} == want


# --- mixing

def test_targets_stop_at_twice_the_source_and_the_rest_is_reshared(spark):
    sizes = {"a": 10, "b": 1000, "c": 1000, "d": 5, "é": 700, None: 0}
    got = {r["source"]: r["target"] for r in source_targets(spark.createDataFrame([*sizes.items()], "source string, source_size long")).collect()}
    left, open_, want = 1.5 * sum(sizes.values()), {s: WEIGHTS[i % 3] for i, s in enumerate(sizes)}, {}
    while open_:
        share = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        full = {s for s in open_ if share[s] >= 2 * sizes[s]} or set(open_)
        for s in full:
            want[s] = min(share[s], 2 * sizes[s])
            left -= want[s]
            del open_[s]
    assert got == pytest.approx(want)


def test_quotas_are_split_whole_and_by_chance(spark):
    quotas = {0: 1000, 1: 37, 2: 0, 3: 500}
    rows = split_quotas(spark.createDataFrame([*quotas.items()], "source_no int, blocks long"), 8).collect()
    for source, blocks in quotas.items():
        taken = sorted(b for r in rows if r["source_no"] == source for b in range(r["first"], r["first"] + r["blocks"]))
        assert taken == list(range(blocks))
    sums = Counter()
    for r in rows:
        sums[r["shard"]] += r["blocks"]
    assert len(sums) == 8 and max(sums.values()) - min(sums.values()) <= 1
    whole = lambda n: F.lit(n).cast("long")
    draws = spark.range(20_000).select(hypergeometric(whole(50), whole(20), whole(25), (F.col("id") + 0.5) / 20_000).alias("k"))
    for r in draws.groupBy("k").count().collect():
        exact = 20_000 * math.comb(20, r["k"]) * math.comb(30, 25 - r["k"]) / math.comb(50, 25)
        assert abs(r["count"] - exact) <= 1


def test_a_mix_takes_what_the_targets_say(make_docs, invent):
    rng = random.Random(9)
    docs = make_docs([(invent(rng.randrange(1, 80)), rng.choice("aaaabc")) for _ in range(120)] + [(None, "a"), ("", None), ("one", None)])
    rows = mix_sources(docs, keep=("doc_id", "source"), shard_words=1000).collect()
    assert len(rows) == 123 and all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    for source in ("a", "b", "c", None):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1 and own[0]["source_size"] == sum(r["size"] for r in own)
    words = Counter()
    for r in mixed_documents(docs).collect():
        words[r["doc_id"]] += len(plain_words(r["text"]))
    assert sum(words.values()) == sum(r["taken"] for r in mix_sources(docs, keep=tuple(docs.columns)).collect())


# --- packing

@pytest.mark.parametrize("capacity", [7, 100, 2048])
def test_pieces_fill_sequences_without_gaps(capacity):
    rng = random.Random(capacity)
    counts = Counter(rng.choices(range(1, capacity + 1), k=3000))
    inside, placed = defaultdict(list), Counter()
    for p in pack_lengths(counts, capacity):
        for rank in range(p.first, p.last):
            turn, slot = divmod(rank - p.first, p.each)
            inside[p.sequence + turn].append((p.offset + slot * p.length, p.length))
            placed[p.length] += 1
    assert placed == counts and len(inside) <= 1.02 * sum(k * n for k, n in counts.items()) / capacity + 1
    for own in inside.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity


def test_sequences_hold_exactly_the_tokens(make_docs, invent):
    from tokenizers import Tokenizer
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # The texts with an end mark inside are made up for the test.
    marked = ["one<|endoftext|>two", " <|endoftext|> <|endoftext|><|endoftext", "<|endoftext|>"]
    texts = [*ODD, *marked, *(invent(n) for n in (10, 900, 3000, 3000))]
    rows = pack_documents(make_docs(texts)).collect()
    own = defaultdict(list)
    for r in rows:
        own[r["doc_id"]].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*coder.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted(own[i], key=lambda r: r["piece"])
        assert [p["length"] for p in pieces[1:]] == [2048] * (len(pieces) - 1) and pieces[-1]["start"] + pieces[-1]["length"] == len(ids)
        assert all(p["ids_crc32"] == zlib.crc32(ids[p["start"]:p["start"] + p["length"]].tobytes()) for p in pieces)
        assert [token for p in pieces for token in p["ids"]] == ids.tolist()
    spans = sorted((r["sequence_id"], r["offset"], r["offset"] + r["length"]) for r in rows)
    assert all(b[1] == (a[2] if a[0] == b[0] else 0) and b[2] <= 2048 for a, b in zip(spans, spans[1:], strict=False))


# --- empty tables

def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert not language_prototypes(docs)
    for result in (identify_language(docs, {}), similar_texts(docs), without_near_copies(docs), repeated_passages(docs), without_passages(docs),
                   mix_sources(docs), pack_documents(docs), fingerprints(docs, ["text"], ["doc_id"]), score_texts(docs, F.lit(True)),
                   score_toxicity(docs, train_chain(docs.withColumn("bad", F.lit(1)), ("bad",)))):
        assert result.count() == 0
