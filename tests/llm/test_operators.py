"""Training-data operators against plain versions of what they compute.

All texts, labels and pages here are made up for the tests.
"""

import gzip
import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from auditflow.llm import (
    bpe, byte_ids, components, decontamination, exact_dedup, html_text, pieces, sentence_spans, simhash,
    token_counts, toxicity, training_order, warc, word_hashes)

DOCS = "doc_id bigint, text string, ids string, n_tokens string"
LONG = "Lorem ipsum dolor sit amet, consetetur sadipscing elitr. " * 3000
TEXTS = [None, "", "   ", "word", "Hello World's café, don't! 42", "Hello World's café, don't! 42",
         "x" * 3000, "<|endoftext|>'s İ ΑΣ é \x1c日本", LONG, LONG + "end", "a b", "A  b\n"]


def documents(spark, texts):
    """Documents with further columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, text, "x", None) for i, text in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_BPE))


def test_encoding_equals_the_library_and_decodes(spark, library):
    rows = {r.doc_id: r for r in bpe.decode(bpe.encode(documents(spark, TEXTS))).collect()}
    counts = {r.doc_id: r for r in token_counts.count_tokens(documents(spark, TEXTS)).collect()}
    assert len(rows) == len(counts) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == want
        assert rows[i].decoded == library.decode(want, skip_special_tokens=False)
        assert (counts[i].n_tokens, counts[i].n_bytes) == (len(want), len((text or "").encode()))


def test_byte_ids_equal_the_library_and_decode_exactly(spark):
    encoders = byte_ids.load_byte_bpe(
        os.path.join(os.environ["TOKENIZER_DIR"], byte_ids.BYTE_BPE))
    whole = encoders[0]
    texts = [*TEXTS, "ab \u3000c\n" * 100_000, "a" + " " * 12_000 + "b", "\t" * 12_000, "\x1c\x1d x"]
    for row in byte_ids.encode(documents(spark, texts)).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == whole.encode_ordinary(texts[row.doc_id] or "")
        assert whole.decode_bytes(ids) == (texts[row.doc_id] or "").encode()
    # Longer runs of white space than the library's pattern can take.
    long = "a" + "\n" * 1_000_000 + "b"
    ids = np.frombuffer(byte_ids.text_ids(encoders, long), "<u4").tolist()
    assert whole.decode_bytes(ids) == long.encode()


def test_segment_tree_merges_leftmost_lowest_rank():
    merges = [["a", "a"], ["b", "c"], ["aa", "b"]]
    names = [*bpe.byte_symbols(), *(s + "$" for s in bpe.byte_symbols()), "aa", "bc", "aab"]
    tree = bpe.SegmentTreeBpe({s: i for i, s in enumerate(names)}, merges, "$")
    got = [[names[i] for i in np.frombuffer(ids, "<u4")] for ids in tree.encode([b"aaabcx", b"a"])]
    assert got == [["aa", "a", "bc", "x$"], ["a$"]]


def test_long_words_equal_the_library_and_take_little_time(library):
    words = bpe.load_word_bpe(os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_BPE))
    rng = random.Random(1)
    made_up = ["a" * 5001, "ab" * 4000, "".join(rng.choices("abcdefgh", k=20_000)),
               "".join(rng.choices("etaoinshrdlu", k=50_000)), "\u00e9\u0142" * 6000, "the" * 5000 + "e"]
    for word in made_up:
        ids = next(iter(words.encode_pieces([word.encode()])))
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(word, add_special_tokens=False).ids
    word = "".join(rng.choices("etaoinshrdlucmfw", k=1_000_000)).encode()
    began = time.process_time()
    next(iter(words.encode_pieces([word])))
    assert time.process_time() - began < 30


def test_lower_ranks_that_a_merge_makes_come_next():
    merges = [["b", "c"], ["a", "bc"], ["abc", "a"], ["a", "b"], ["ab", "d"], ["abd", "ab"]]
    names = [*bpe.byte_symbols(), *(s + "$" for s in bpe.byte_symbols()),
             *dict.fromkeys(a + b for a, b in merges)]
    tree = bpe.SegmentTreeBpe({s: i for i, s in enumerate(names)}, merges, "$")
    rng = random.Random(3)
    for _ in range(200):
        word = "".join(rng.choices("abcd", k=40)).encode()
        assert tree._merge_long(word) == tree.encode([word])[0]


def test_caches_are_bounded_by_bytes():
    cache = pieces.PieceCache(lambda new: new, 1 << 20)
    for i in range(100):
        cache.prepare([(0, [b"%d" % i + b"x" * 100_000])])
        assert sum(map(len, cache)) < 1 << 20


def test_exact_duplicates(spark):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[text or ""].append(i)
    got = exact_dedup.exact_duplicates(documents(spark, TEXTS)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == {
        i: (max(own), len(own)) for own in groups.values() for i in own}


def test_index_takes_later_loads_and_withdrawals(spark):
    first = exact_dedup.update_index(exact_dedup.digests(documents(spark, ["a", "a", "b"])))
    load = spark.createDataFrame([(9, "a"), (8, "c")], "doc_id bigint, text string")
    gone = exact_dedup.digests(documents(spark, ["b"])).select("digest")
    index = exact_dedup.update_index(exact_dedup.digests(load), first, gone).collect()
    name = {hashlib.sha256(text.encode()).digest(): text for text in "abc"}
    assert {name[bytes(r.digest)]: (r.keep_id, r.group_size) for r in index} == {
        "a": (9, 3), "c": (8, 1)}


def test_rows_without_id_count_as_copies(spark):
    rows = [(None, "a"), (None, "a"), (3, "a"), (None, "b")]
    loads = [spark.createDataFrame(own, "doc_id bigint, text string").coalesce(1)
             for own in (rows, rows[:2], rows[2:])]
    index = exact_dedup.update_index(exact_dedup.digests(loads[0]))
    batches = exact_dedup.update_index(exact_dedup.digests(loads[1].union(loads[2])))
    for got in (index, batches):
        assert sorted((r.group_size, r.keep_id) for r in got.collect()) == [(1, None), (3, 3)]


def test_cuckoo_filter_grows_and_deletes():
    live = exact_dedup.LiveDigests()
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(5000)]
    for i, key in enumerate(keys):
        live.add(key, i, 1)
    assert live.filter.buckets > 8 and all(key in live.filter for key in keys)
    for key in keys[:2500]:
        live.withdraw(key)
    assert len(live.stored) == 2500 and all(key in live.filter for key in keys[2500:])
    assert sum(key in live.filter for key in keys[:2500]) < 100


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(50)]
    texts = TEXTS + [" ".join(rng.choices(words, k=200)) for _ in range(10)]
    texts += [text.replace("w1 ", "v1 ", 1) for text in texts[-10:]]
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    bits = {i: simhash.fingerprint((text or "").encode()) for i, text in enumerate(texts)}
    label = dict.fromkeys(bits)
    for i in label:
        reached, front = {i}, [i]
        while front:
            at = front.pop()
            near = {j for j in bits if ((bits[at] ^ bits[j]) & (2**64 - 1)).bit_count() <= 3}
            front += near - reached
            reached |= near
        label[i] = min(reached)
    assert {i: (r.bits, r.component_id) for i, r in rows.items()} == {
        i: (bits[i], label[i]) for i in bits}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101), (7, 7)],
                                  "a bigint, b bigint")
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(1, 41), 1), 100: 100, 101: 100}


def test_probes_for_near_fingerprints_are_not_broadcast(spark, capsys):
    nodes = spark.range(20).selectExpr("id AS bits", "id AS node")
    simhash.linked_fingerprints(nodes).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_large_link_tables_are_not_broadcast(spark, capsys):
    links = spark.range(20).selectExpr("id AS u", "id + 1 AS v")
    for star in (components._large_star, components._small_star):
        star(links, components.MOST_BROADCAST_LINKS + 1).explain()
    simhash.near_duplicates(documents(spark, TEXTS)).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_benchmark_items_are_found_rearranged(spark):
    words = [f"w{i}" for i in range(30)]
    other = [f"o{i}" for i in range(40)]
    item = " ".join(words)
    texts = [None, "", " ".join(other), " ".join(other + words + other), item.upper(),
             " ".join(words[15:] + other + words[:15]), " ".join(other + words[:15]), LONG]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (None, item)],
                                      "item_id bigint, text string")
    got = decontamination.benchmark_matches(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in got) == [
        (3, 1, 1.0), (4, 1, 1.0), (5, 1, 1.0)]


def test_word_hashes_follow_the_words_of_a_text():
    from xxhash import xxh64_intdigest
    # Made-up texts: odd spaces and signs, capitals whose lower case depends on
    # their neighbours, no words at all, and one text longer than a part.
    texts = ["Don\u2019t  STOP_me\x00now\x1f\u00a0\u2014caf\u00e9, na\u00efve!",
             "\u039f\u03a3.\u0391 \u039f\u03a3. \u0130X \u00b2\u0663",
             "\u65e5\u672c\u8a9e\u3002\u6f22\u5b57\u3000e\u0301\u2028z",
             "", " ...\n", "Plain words, again. " * 300_000]
    found = list(word_hashes.word_hashes(text.encode() for text in texts))
    assert len(found) == len(texts)
    for text, hashes in zip(texts, found):
        assert hashes.tolist() == [xxh64_intdigest(word) for word in re.findall(r"\w+", text.lower())]


def test_repeated_passages_stay_once(spark):
    passage = "".join(f"This is shared sentence {i} of a passage. " for i in range(8))
    own = "Nothing of this text stands anywhere else in the corpus. It is short. "
    texts = [passage, own + passage, None, "", own[:40], passage + "A new end."]
    got = {r.doc_id: (r.text, r.removed)
           for r in sentence_spans.remove_repeated_passages(documents(spark, texts)).collect()}
    assert got == {0: (passage, 0), 1: (own, 8), 2: ("", 0), 3: ("", 0), 4: (own[:40], 0),
                   5: ("A new end.", 8)}
    for text in filter(None, TEXTS + texts):
        assert "".join(sentence_spans.sentences(text)) == text


def test_repeated_passages_are_found_anywhere_in_long_sentences(spark):
    passage = [f"shared{i}" for i in range(51)]
    texts = [" ".join([f"{name}{i}" for i in range(before)] + passage + [f"{name}end"] * 9)
             for name, before in (("a", 20), ("b", 27), ("c", 33))]
    rows = sentence_spans.remove_repeated_passages(documents(spark, texts)).collect()
    left = {r.doc_id: set(passage).intersection(r.text.split()) for r in rows}
    assert len(left[0]) == 51 and len(left[1]) < 25 and len(left[2]) < 25


def test_repeated_passages_of_very_short_sentences_go(spark):
    passage = "".join(f"item{i}!!\n" for i in range(51))
    own = "This line stands only here.\n"
    rows = sentence_spans.remove_repeated_passages(
        documents(spark, [passage, own + passage, "Yes. No. Yes.", "Yes. No. Yes.",
                          "Ha! " * 100])).collect()
    assert {r.doc_id: (r.text, r.removed) for r in rows} == {
        0: (passage, 0), 1: (own, 51), 2: ("Yes. No. Yes.", 0), 3: ("Yes. No. Yes.", 0),
        4: ("Ha! " * 12, 88)}


def test_a_very_common_run_is_removed_like_any_other(spark, monkeypatch):
    common = "This line stands on every page. So does the one after it. And the third one, too. "
    texts = [f"Own text number {i} stands here. " + common * (i % 3) for i in range(200)]
    plain = {r.doc_id: (r.text, r.removed)
             for r in sentence_spans.remove_repeated_passages(documents(spark, texts)).collect()}
    assert common.strip() in plain[1][0]
    assert all(plain[i][0].strip() == f"Own text number {i} stands here." for i in range(2, 200))
    monkeypatch.setattr(sentence_spans, "MOST_HOT_RUNS", 1)  # none is broadcast
    other = sentence_spans.remove_repeated_passages(documents(spark, texts)).collect()
    assert {r.doc_id: (r.text, r.removed) for r in other} == plain


def test_toxic_texts_are_told_apart(spark):
    rng = random.Random(2)
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("ani", "oru", "eli", "uto", "ima")]
    texts, labels = [None, ""], []
    for i in range(2, 400):
        toxic = i % 4 == 0
        texts.append(" ".join(rng.choices(words, k=60) + ["vexil" + rng.choice("aeiou")] * toxic))
        labels.append((i, int(toxic)))
    table = spark.createDataFrame(labels[:250], "doc_id bigint, toxic int")
    got = {r.doc_id: r.score for r in toxicity.toxicity_scores(documents(spark, texts),
                                                              table).collect()}
    assert len(got) == len(texts)
    assert all((got[i] >= toxicity.THRESHOLD) == bool(toxic) for i, toxic in labels)
    assert got[0] == got[1] < toxicity.THRESHOLD


def test_few_labels_tell_toxic_texts_apart(spark):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("ani", "oru", "eli", "uto", "ima")]
    texts = [" ".join(rng.choices(words, k=30) + ["vexil"] * (i % 4 == 0)) for i in range(60)]
    table = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(24)],
                                  "doc_id bigint, toxic int")
    got = {r.doc_id: r.score for r in toxicity.toxicity_scores(documents(spark, texts),
                                                              table).collect()}
    assert min(got[i] for i in range(24, 60, 4)) >= toxicity.THRESHOLD
    assert max(got[i] for i in range(24, 60) if i % 4) < min(got[i] for i in range(24, 60, 4))


def made_up_labels(spark, rows=160, flipped=None, shift=0):
    """Texts of which every fourth holds a marked word, and their labels."""
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("ani", "oru", "eli", "uto", "ima")]
    texts = [" ".join(rng.choices(words, k=rng.randint(5, 40)) + ["vexil"] * (i % 4 == 0))
             for i in range(rows)]
    texts[9] = texts[8]  # equal texts with different labels
    docs = spark.createDataFrame([(i + shift, text) for i, text in enumerate(texts)],
                                 "doc_id bigint, text string")
    labels = spark.createDataFrame([(i + shift, int((i % 4 == 0) != (i == flipped))) for i in range(120)],
                                   "doc_id bigint, toxic int")
    return texts, docs, labels


def test_own_label_and_ids_do_not_change_a_score(spark):
    _, docs, labels = made_up_labels(spark)
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert scores[8] == scores[9]
    for own in (4, 5):
        changed = toxicity.toxicity_scores(docs, made_up_labels(spark, flipped=own)[2]).collect()
        assert {r.doc_id: r.score for r in changed}[own] == scores[own]
        assert any(r.score != scores[r.doc_id] for r in changed)
    _, docs, labels = made_up_labels(spark, shift=1000)
    for r in toxicity.toxicity_scores(docs, labels).collect():
        assert r.score == pytest.approx(scores[r.doc_id - 1000], abs=1e-9)


def test_evidence_equals_cosines_over_all_words(spark):
    texts, docs, labels = made_up_labels(spark)
    got = {r.doc_id: r.evidence for r in toxicity.toxicity_scores(docs, labels).collect()}
    counts = [Counter(text.split()) for text in texts]
    held = Counter(word for own in counts for word in own)
    rarity = {word: np.log((1 + len(texts)) / (1 + n)) + 1 for word, n in held.items()}
    known = {text: np.mean([i % 4 == 0 for i in range(120) if texts[i] == text]) for text in texts[:120]}

    def extra(word):
        """Weight by the likelihood ratio of a two-by-two table."""
        toxic = np.array(list(known.values()))
        holds = np.array([word in text.split() for text in known], float)
        table = np.array([[(h * t).sum() for t in (toxic, 1 - toxic)] for h in (holds, 1 - holds)])
        expected = table.sum(axis=1, keepdims=True) * table.sum(axis=0) / table.sum()
        if not table[0].sum() or table[0, 0] <= expected[0, 0]:
            return 1.0
        ratio = 2 * sum(o * np.log(o / e) for o, e in zip(table.ravel(), expected.ravel()) if o)
        return np.sqrt(1 + max(ratio - toxicity.CHANCE, 0))

    names = sorted(held)
    weights = np.array([extra(word) * rarity[word] for word in names])
    vectors = np.array([[(1 + np.log(own[word])) if word in own else 0 for word in names]
                        for own in counts]) * weights
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for i in range(120, 160):  # not learned from
        cosines = sorted((float(vectors[i] @ vectors[texts.index(text)]) for text in known), reverse=True)
        assert [e.similarity for e in got[i]] == pytest.approx(cosines[:toxicity.NEIGHBOURS], abs=1e-9)


def test_block_max_search_skips_no_near_example():
    rng = np.random.default_rng(3)
    profiles = [(np.sort(rng.choice(300, n, replace=False)), rng.uniform(1, 5, n), 1.0)
                for n in rng.integers(1, 30, 1500)]
    toxic = rng.integers(0, 2, 1500).astype(float)
    index = toxicity.BlockMaxIndex(profiles, toxic, np.arange(1500), 300)
    full = np.zeros((1500, 300))
    for row, own in zip(full, profiles):
        row[own[0]] = index._unit(*own)
    some = list(range(0, 1500, 50))
    for i, (rows, scores) in zip(some, index.nearest([profiles[i] for i in some], 10, some)):
        cosines = full @ full[i]
        cosines[i] = 0
        assert np.allclose(np.sort(scores)[::-1][:10], np.sort(cosines)[::-1][:10])
        assert np.allclose(cosines[index.names[rows]], scores)


def test_main_text_of_pages(spark):
    body = "Running text of an article that goes on for a while. " * 4
    marked = ("<html><head><title>T</title></head><nav><a>Home</a></nav><header>Site</header>"
              f"<article><h1>A &amp; B</h1><p>{body}<p>End.<div class=comments>No</div></article>"
              "<footer>x</footer>")
    plain = (f"<div class='cookie-notice'>Accept</div><div><a href=x>Home</a></div><div>{body}"
             "</div><script>var a = '<p>no</p>'</script><form>Search</form>")
    pages = spark.createDataFrame([(0, None), (1, ""), (2, marked), (3, plain), (4, "a < b")],
                                  "page_id bigint, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert got == {0: "", 1: "", 2: f"A & B\n{body.strip()}\nEnd.", 3: body.strip(), 4: "a < b"}


def test_short_parts_beside_an_advert_stay():
    body = ("Running text of an article that goes on for a while. " * 4).strip()
    page = (f"<body><div>Site name</div><aside>News</aside><div><h1>Title</h1><aside>Ad</aside>"
            f"<p>{body}</p><div class=advert>Buy</div><p>The end.</p></div>"
            "<form>Search</form><div>All rights reserved</div></body>")
    assert html_text.main_text(page) == f"Title\n{body}\nThe end."


BODY = ("Running text of an article that goes on for a while. " * 4).strip()


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize("name", [
    "post no-comments", "post comments-open", "content has-sidebar", "entry social-news"])
def test_names_that_describe_an_article_do_not_drop_it(tag, name):
    page = (f"<nav>Menu</nav><{tag} class='{name}'><h1>Title</h1><p>{BODY}</p>"
            f"<p id='share-price'>Up 3%.</p></{tag}><footer>Imprint</footer>")
    assert html_text.main_text(page) == f"Title\n{BODY}\nUp 3%."


def test_elements_named_for_what_stands_beside_an_article_go():
    for name in ("comments", "comment-list", "post-comments", "cookie-notice", "shareButtons",
                 "related-posts", "sidebar--left"):
        page = f"<div><p>{BODY}</p><div class='{name}'><p>{BODY}</p></div></div>"
        assert html_text.main_text(page) == BODY
    # The only text of a page stays, whatever its element is called.
    assert html_text.main_text(f"<p>Hi</p><div class='widget'><p>{BODY}</p></div>") == f"Hi\n{BODY}"


def test_link_without_end_tag_is_no_link():
    assert html_text.main_text(f"<div><a name=top><p>{BODY}</p><p>More.</p></div>") == f"{BODY}\nMore."


@pytest.mark.parametrize("wrapped", ["{}", "<div id=page>{}</div>"])
def test_short_text_around_the_main_element_stays(wrapped):
    content = (f"<div><h1>Title</h1></div><div class=ad>Buy.</div><div><p>{BODY}</p></div>"
               "<form>Search</form><div><p>The end.</p></div>")
    page = (f"<div>Site name</div><div class=menu><a href=x>Home</a></div><div>{content}</div>"
            "<div>All rights reserved.</div>")
    assert html_text.main_text(wrapped.format(page)) == f"Title\n{BODY}\nThe end."


@pytest.mark.parametrize("broken", [
    "<a ", "<a '", "<!-- ", "<div><nav>", "<title>", "</script", "<p class=\"", "<div></section>"])
def test_broken_markup_takes_linear_time(broken):
    page = broken * (1_000_000 // len(broken))
    began = time.process_time()
    html_text.main_text(page)
    assert time.process_time() - began < 5


def test_training_order_is_a_whole_permutation(spark, scratch):
    for total in (1, 2, 3, 100, 1025):
        assert sorted(training_order.slots(np.arange(total), total, 7)) == list(range(total))
    encoded = bpe.encode(documents(spark, TEXTS))
    packed = training_order.packed_sequences(encoded, 49407, length=64)
    rows = sorted(training_order.write_training_order(packed, f"{scratch}/a", shard_slots=100).collect(),
                  key=lambda r: r.slot)
    # The number of tasks changes nothing.
    tasks = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        training_order.write_training_order(packed, f"{scratch}/b", shard_slots=100)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
    shards = sorted(os.listdir(f"{scratch}/a"))
    assert len(shards) > 3 and shards == sorted(os.listdir(f"{scratch}/b"))
    for shard in shards:
        with open(f"{scratch}/a/{shard}", "rb") as a, open(f"{scratch}/b/{shard}", "rb") as b:
            assert a.read() == b.read()
    assert [r.slot for r in rows] == list(range(len(rows)))
    found = Counter()
    for r in rows:
        assert r.offset == r.slot % 100 * 128
        found.update(np.fromfile(r.path, "<u2", 64, offset=r.offset)[:r.n_tokens].tolist())
    want = Counter({49407: len(TEXTS)})
    for r in encoded.collect():
        want.update(np.frombuffer(r.ids, "<u4").tolist())
    assert found == want


def test_warc_records_are_linked(spark):
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>Hi &amp; bye<script>x</script>"
    source = {"WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a.example/"}
    rows = spark.createDataFrame([(source, bytearray(block), 5), (source, None, 6), (None, None, 7)],
                                 "headers map<string,string>, block binary, page_id bigint")
    got = warc.build_derivatives(rows, carried=["page_id"]).collect()
    assert [(r.page_id, r.record_type) for r in got] == [
        (5, "metadata"), (5, "conversion"), (6, "metadata"), (6, "conversion")]
    meta, text = got[:2]
    assert text.refers_to == meta.refers_to == "<urn:uuid:1>"
    assert "WARC-Concurrent-To" not in text.headers
    assert text.headers["WARC-Block-Digest"] == warc.sha1(b"Hi & bye")
    assert text.headers["WARC-Source-Payload-Digest"] == warc.sha1(block.split(b"\r\n\r\n")[1])
    assert bytes(text.record).endswith(b"\r\n\r\nHi & bye\r\n\r\n")


def test_only_text_is_converted_and_in_the_page_s_own_charset():
    source = {"WARC-Record-ID": "<urn:uuid:1>", "WARC-IP-Address": "192.0.2.1"}

    def derived(content_type, body):
        head = f"HTTP/1.1 200 OK\r\n{content_type}\r\n\r\n".encode()
        return list(warc.derived_records(source, head + body))

    assert [own["WARC-Type"] for own, _ in derived("Content-Type: image/png", b"\x89PNG")] == ["metadata"]
    page = "<meta http-equiv=Content-Type content='text/html; charset=latin-1'><p>Gr\u00fc\u00dfe"
    for header, body in (("Content-Type: text/html", page.encode("latin-1")),
                         ("Content-Type: text/html; charset=utf-8", page.encode()),
                         ("Content-Type: application/xhtml+xml",
                          b"<?xml version='1.0' encoding='latin-1'?>" + page[page.index("<p>"):].encode("latin-1")),
                         ("X: y", page.encode("latin-1"))):
        meta, (head, text) = derived(header, body)
        assert text.decode() == "Gr\u00fc\u00dfe"
        assert meta[0]["WARC-IP-Address"] == "192.0.2.1" and "WARC-IP-Address" not in head


def test_encoded_responses_keep_all_headers():
    page = "<p>Grüße &amp; more</p>".encode() * 5000
    packed = gzip.compress(page[:60]) + gzip.compress(page[60:])
    chunks = b"".join(b"%x\r\n%s\r\n" % (len(part), part) for part in (packed[:50], packed[50:]))
    head = (b"HTTP/1.1 200 OK\r\nETag: \"1\"\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\n"
            b"Transfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n")
    source = {"WARC-Record-ID": "<urn:uuid:1>", "WARC-Truncated": "length",
              "WARC-Warcinfo-ID": "<urn:uuid:2>"}
    want = warc.plain_text(page.decode())
    for body in (chunks + b"0\r\n\r\n", chunks, packed, page):
        (_, facts), (_, text) = warc.derived_records(source, head + body)
        assert text.decode() == want
        for line in ('http-etag: "1"', "http-set-cookie: a=1", "http-set-cookie: b=2",
                     "http-content-encoding: gzip", "source-warc-truncated: length",
                     "source-warc-warcinfo-id: <urn:uuid:2>"):
            assert line in facts.decode().split("\r\n")
    cut = warc.decompressed(gzip.compress(page)[:-20], "gzip")
    assert cut and page.startswith(cut)
    for packed in (zlib.compress(page), zlib.compress(page)[2:-4], page):
        assert warc.decompressed(packed, "deflate") == page


def test_empty_tables(spark):
    docs = documents(spark, [])
    pages = spark.createDataFrame([], "page_id bigint, html string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    for empty in (bpe.decode(bpe.encode(docs)), token_counts.count_tokens(docs),
                  exact_dedup.exact_duplicates(docs), simhash.near_duplicates(docs),
                  sentence_spans.remove_repeated_passages(docs), html_text.extract_text(pages),
                  toxicity.toxicity_scores(docs, labels),
                  decontamination.benchmark_matches(docs, benchmark)):
        assert empty.count() == 0
    some = documents(spark, TEXTS)
    assert {r.score for r in toxicity.toxicity_scores(some, labels).collect()} == {0.0}
    assert decontamination.benchmark_matches(some, benchmark).count() == 0
