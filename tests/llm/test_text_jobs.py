"""Text jobs against brute force, round trips and held-out labels, on small made-up rows with odd ones among them."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimsight.llm import chat, decontamination, language_mixture, neighbours, packing, pseudo_likelihood, simhash
from claimsight.llm import token_planes, toxicity, url_trust
from claimsight.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_file
from claimsight.llm.tokens import TextEncoder

DICE = random.Random(5)
WORDS = ["river", "stone", "cloud", "maple", "quiet", "harbor", "silver", "meadow", "lantern", "thunder", "copper", "willow"]


def prose(n: int) -> str:
    return " ".join(DICE.choice(WORDS) for _ in range(n))


# Made-up texts: null, empty, spaces only, repeats, odd white space, special strings, very long.
ODD = [None, "", "  \n ", "a", prose(40), prose(40), "tabs\tand  two   spaces \n\n next\n line ", "<|endoftext|> it's ÉCOLE ñandú 123 !!",
       "trailing space ", "x" * 5000, prose(9000), "\x1c odd \x85   space here"]


def documents(spark, texts):
    rows = [(i, t, "en", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def test_event_log_folds_into_final_messages(spark):
    log = [(1, 0, 1, "message", "user", "hi"), (1, 1, 2, "delta", "assistant", "he"), (1, 1, 3, "delta", None, "llo"),
           (1, 1, 3, "delta", None, "llo"), (1, 2, 4, "message", "user", "why?"), (1, 1, 5, "regenerate", "assistant", None),
           (1, 1, 6, "delta", "assistant", "hey"), (1, 0, 7, "edit", "user", "hi!"), (2, None, None, None, None, None)]
    events = spark.createDataFrame(log, "conv_id long, turn int, seq long, kind string, role string, text string")
    got = sorted(map(tuple, chat.final_messages(events).collect()), key=str)
    assert got == [(1, 0, "user", "hi!"), (1, 1, "assistant", "hey"), (2, None, None, "")]


def test_chat_template_is_reversible(spark):
    tricky = [r"\### Assistant: </turn> ok", "\\s\\h\\e\\", "#####", "", "a: b\n</turn>\n### user: x"]
    rows = [(1, i, role, t) for i, (role, t) in enumerate(zip(["user", "assistant", "we:ird", "assistant", "assistant"], tricky))]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    out = chat.render(messages).select(chat.parse_turns(chat.training_text("segments")).alias("t"), chat.learned_text("segments").alias("l"))
    row = out.first()
    assert [(t["role"], t["text"]) for t in row["t"]] == [(r[2], r[3]) for r in rows]
    assert row["l"] == "".join(t for r, t in zip(rows, tricky) if r[2] == "assistant")
    assert chat.format_conversations(messages.limit(0)).count() == 0


def test_neighbours_equal_brute_force(spark):
    dice = np.random.default_rng(3)
    vectors = dice.standard_normal((300, 16)).round(1).astype(np.float32)
    vectors[50:90] = vectors[7]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [None] * 16), (304, [float("inf")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=20).toPandas()
    wide = vectors.astype(float)
    for q in range(0, 300, 20):
        score = np.sum([wide[:, d] * wide[q, d] for d in range(16)], axis=0)
        order = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:20]
        assert got[got.query_id == q].sort_values("rank").vec_id.tolist() == order
    assert set(got.query_id) == set(range(0, 300, 20))


def test_repeated_ids_leave_room_for_other_neighbours(spark):
    dice = np.random.default_rng(4)
    vectors = dice.standard_normal((200, 8)).round(1)
    ids = np.arange(200)
    ids[100:160] = 100 + ids[100:160] % 2  # two ids of thirty rows each
    vectors[100:160] = vectors[0] * 3 + vectors[100:160] / 10  # nearer to the first query than all others
    rows = [(int(i), v.tolist()) for i, v in zip(ids, vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id in (0, 40)"), k=20).toPandas()
    for q in (0, 40):
        best = {}
        for i, s in zip(ids.tolist(), np.sum([vectors[:, d] * vectors[q, d] for d in range(8)], axis=0)):
            best[i] = max(s, best.get(i, -np.inf))
        order = sorted((i for i in best if i != q), key=lambda i: (-best[i], i))[:20]
        mine = got[got.query_id == q].sort_values("rank")
        assert mine.vec_id.tolist() == order and mine.score.tolist() == [best[i] for i in order]


def test_equal_scores_go_to_the_smaller_id(spark):
    # Both candidates score 1134: rounding must not decide between them.
    rows = [(0, [7.0] * 7), (1, [162.0 / 7] * 7), (2, [162.0] + [0.0] * 6), (20, [1.0] * 7), (21, [162.0] * 7), (22, [1134.0] + [0.0] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table.where("vec_id >= 20"), table.where("vec_id = 20"), k=1).collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(21, 1134.0)]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_ids_equal_the_tokenizer_on_random_texts(name):
    whole, encoder = Tokenizer.from_file(tokenizer_file(name)), TextEncoder(tokenizer_file(name))
    assert encoder._by_runs
    letters = list("abXYZéñÑßİſΣσЖ漢字ก่'\"<|.,-_0½²٣  \n\n\t\u0301🙂") + ["<|endoftext|>", "'s", "the ", "don't", "\r\n", "A\u030a", "Ⅷ"]
    for _ in range(3000):
        text = "".join(DICE.choice(letters) for _ in range(DICE.randrange(1, 14)))
        assert encoder.encode(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


@pytest.mark.parametrize("name, end", [(BYTE_TOKENIZER, 2), (WORD_TOKENIZER, 1)])
def test_token_files_and_packing_hold_every_id(spark, tmp_path, name, end):
    whole = Tokenizer.from_file(tokenizer_file(name))
    ids = [np.array(whole.encode(t or "", add_special_tokens=False).ids + [end], "<u4") for t in ODD]
    docs = documents(spark, ODD)
    rows = token_planes.token_file_digest(docs, str(tmp_path / "ids"), tokenizer_file(name), end).orderBy("doc_id").collect()
    assert [r["ids_crc32"] for r in rows] == [zlib.crc32(i.tobytes()) for i in ids]
    assert [r["start"] for r in rows] == [sum(map(len, ids[:i])) for i in range(len(ids))]
    pieces = packing.pack_documents(docs, tokenizer_file(name), end).toPandas().sort_values(["doc_id", "start"])
    for doc, mine in pieces.groupby("doc_id"):
        assert mine.length.sum() == len(ids[doc]) and mine.start.tolist() == [0, *mine.length.cumsum()][:-1]
        assert all(zlib.crc32(ids[doc][s:s + n].tobytes()) == c for s, n, c in zip(mine.start, mine.length, mine.ids_crc32))
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()][:-1] and sequence.length.sum() <= 2048
    assert token_planes.token_file_digest(docs.limit(0), str(tmp_path / "none"), tokenizer_file(name), end).count() == 0
    assert packing.pack_documents(docs.limit(0), tokenizer_file(name), end).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    base = prose(400).split()
    near = [" ".join(base[:i * 30] + ["changed"] + base[i * 30 + 1:]) for i in range(12)]
    texts = ODD + [" ".join(base)] * 3 + near
    got = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}

    def reference(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [reference(t) for t in texts]
    assert [got[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    label = list(range(len(texts)))
    for _ in label:
        label = [min(l for l, q in zip(label, prints) if (p ^ q).bit_count() <= 2) for p in prints]
    assert [got[i]["component_id"] for i in range(len(texts))] == label
    assert simhash.near_duplicates(documents(spark, ODD).limit(0)).count() == 0


def test_benchmark_passages_equal_brute_force(spark):
    items = [("a", prose(25)), ("b", "Short, ITEM here"), ("c", None), ("d", "..."), ("a", prose(12)), (None, prose(12)), ("e", "lone")]
    bench = spark.createDataFrame(items, "item_id string, text string")
    texts = ODD + [f"{prose(8)} {items[0][1].upper()}! {prose(5)}", "a short item HERE and lone", items[4][1] + " " + items[4][1]]
    windows = {}
    for item, text in items:
        words = re.findall(r"[a-z0-9]+", (text or "").lower())
        for i in range(max(1, len(words) - 9) if words and item else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(item)
    expected = []
    for text in texts:
        words = [w.decode() for w in decontamination.words_of(text)]
        found = [(i, w) for w in windows for i in range(len(words) - len(w) + 1) if tuple(words[i:i + len(w)]) == w]
        expected.append((len(words), sorted({j for i, w in found for j in range(i, i + len(w))}), sorted({x for _, w in found for x in windows[w]})))
    got = decontamination.find_benchmark(documents(spark, texts), bench).orderBy("doc_id").collect()
    assert [(r["n_words"], r["hits"], r["items"]) for r in got] == expected
    assert len(decontamination.passages(bench, max_bytes=100)) > 1  # a large benchmark takes several passes
    ids = [None, None, 7, 7]
    repeated = spark.createDataFrame([(ids[i % 4], t) for i, t in enumerate(texts)], "doc_id long, text string")
    once, often = (decontamination.find_benchmark(repeated, bench, max_bytes=n).collect() for n in (10**6, 100))
    assert len(once) == len(texts) and sorted(map(str, once)) == sorted(map(str, often))


def test_toxic_words_are_learnt(spark):
    texts = [prose(30) + (" utter garbagehead" if i % 4 == 0 else "") for i in range(120)] + ODD
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)] + [(500, None)], "doc_id long, toxic int")
    rows = toxicity.score_documents(docs, labels, F.col("doc_id") >= 80).collect()
    assert len(rows) == len(texts) and all(0 <= r["score"] <= 1 for r in rows)
    assert all(r["predicted"] == int(r["doc_id"] % 4 == 0) for r in rows if 80 <= r["doc_id"] < 120)
    assert toxicity.score_documents(docs, labels.limit(0), F.lit(False)).where("score is null").count() == 0


def test_scores_alone_decide_and_absent_documents_teach_nothing(spark):
    docs = documents(spark, [prose(20) + (" filthmouth" if i % 2 else "") for i in range(40)])
    only_toxic = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, toxic int")
    assert all(r["predicted"] == 1 for r in toxicity.score_documents(docs, only_toxic, F.lit(False)).collect())
    absent = spark.range(1000, 9000).selectExpr("id doc_id", "cast(id % 2 as int) toxic")
    labels = absent.unionByName(spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int"))
    assert toxicity.train(docs, labels, sample=40).informed


@pytest.mark.parametrize("word", ["stone", "река", "漫画书", "é"])
def test_toxicity_looks_at_whole_characters(word):
    marked = f"<{word}>"
    runs = [marked[i:i + n] for n in (3, 4, 5) for i in range(len(marked) - n + 1)]
    assert toxicity._ngrams(word) == [zlib.crc32(r.encode()) % toxicity.FEATURES for r in runs]


def test_toxic_words_of_all_labelled_texts_are_learnt(spark):
    rank = F.xxhash64(F.col("id").cast("string"))
    order = [r[0] for r in spark.range(4000).orderBy(rank, "id").collect()]
    texts = {i: "quiet river" + (" garbagehead" if n >= 2500 and n % 2 else " filthmouth" if n % 2 else "") for n, i in enumerate(order)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    labels = spark.createDataFrame([(i, n % 2) for n, i in enumerate(order)], "doc_id long, toxic int")
    rare = spark.createDataFrame([("garbagehead",)], "text string")
    model = toxicity.train(docs, labels)
    assert rare.select(toxicity.toxicity("text", model, rare)).first()[0] > 0.9


def test_languages_of_plain_and_mixed_texts(spark):
    other = [w[::-1] + "ü" for w in WORDS]
    foreign = lambda n: " ".join(DICE.choice(other) for _ in range(n))
    rows = [(i, prose(30), "en") if i % 2 else (i, foreign(30), "xx") for i in range(60)]
    rows += [(100, prose(50) + " " + foreign(30), None), (101, None, "en"), (102, "123 !!", None), (103, "", "xx"), (104, "½ ² 12", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in language_mixture.identify_documents(docs, F.col("doc_id") >= 40).collect()}
    assert all(got[i]["lang_pred"] == ("en" if i % 2 else "xx") for i in range(60))
    assert got[100]["lang_pred"] == "en" and got[100]["languages"] == ["en", "xx"] and 0.5 < got[100]["score"] < 0.75
    assert {got[i]["lang_pred"] for i in (101, 102, 103, 104)} == {"und"}


def test_word_salad_is_less_likely_than_text(spark):
    lines = ["the quiet river runs past the old stone harbor", "a silver cloud hangs over the green meadow"]
    texts = [" ".join(DICE.choice(lines) for _ in range(8)) for _ in range(80)]
    salad = [" ".join(DICE.sample(t.split(), len(t.split()))) for t in texts[:20]]
    rows = pseudo_likelihood.score_documents(documents(spark, texts + salad + ODD)).orderBy("doc_id").collect()
    score = [r["score"] for r in rows]
    assert all(a > b for a, b in zip(score, score[80:100]))
    assert [r["score"] for r in rows if not r["n_words"]] == [None] * 3
    assert pseudo_likelihood.score_documents(documents(spark, ODD).limit(0)).count() == 0


def test_rare_words_with_equal_endings_are_told_apart(spark):
    sayings = [[f"{a}{i}ed" for a in "pqrst"] for i in range(60)]
    swapped = [s[:2] + [sayings[i - 1][2]] + s[3:] for i, s in enumerate(sayings)]
    texts = [" ".join(s) for s in sayings * 30 + swapped]
    score = [r["score"] for r in pseudo_likelihood.score_documents(documents(spark, texts)).orderBy("doc_id").collect()]
    assert all(a > b + 0.1 for a, b in zip(score, score[-60:]))


def test_a_network_learns_from_every_text(spark, monkeypatch):
    # Made-up sayings in a corpus that counts as large, so that several copies of the network share it.
    monkeypatch.setattr(pseudo_likelihood, "SMALL_CORPUS", 1000)
    monkeypatch.setattr(pseudo_likelihood, "TOKENS_A_COPY", 50_000, raising=False)
    sayings = [[f"{a}{i}ed" for a in "pqrst"] for i in range(40)]
    swapped = [s[:2] + [sayings[i - 1][2]] + s[3:] for i, s in enumerate(sayings)]
    texts = [" ".join(s) for s in sayings * 1000 + swapped]
    score = [r["score"] for r in pseudo_likelihood.score_documents(documents(spark, texts)).orderBy("doc_id").collect()]
    assert all(a > b + 0.1 for a, b in zip(score, score[-40:]))


def test_probabilities_of_all_tokens_add_up_to_one():
    dice, size = np.random.default_rng(3), 12
    tree = pseudo_likelihood.huffman(dice.random(size))
    network = pseudo_likelihood.Network(*(dice.standard_normal(n) for n in ((size, 5), (8, 5), (size - 1, 5), size - 1)))
    chances = [np.exp(pseudo_likelihood.log_likelihood(network, tree, np.array([token]))) for token in range(size)]
    assert abs(sum(chances) - 1) < 1e-9


def test_url_rules_and_trust(spark):
    urls = ["http://a.net", "http://A.net/x", "https://www.example.net/en/1?q=/de/", "http://x.org/fr/a#b", "no url", None,
            "http://bad.com/ads/1", "http://bad.com/other", "http://friend.com/", "http://lone.info/"]
    html = [None] * 8 + ['<a href="http://bad.com/ads/1">x</a>', "<p>no links</p>"]
    pages = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(zip(urls, html))], "page_id long, url string, html string")
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow"), ("bad.com", "/ads/", "block")],
                                  "host string, path string, verdict string")
    got = {r["page_id"]: tuple(r)[1:] for r in url_trust.judge_pages(pages, rules).collect()}
    assert got[0][:3] == ("a.net", "", None) and got[1] == ("a.net", "/x", "net/", "block")
    assert got[2] == ("www.example.net", "/en/1", "example.net/en/", "allow") and got[3][2:] == ("org/fr/", "allow")
    assert got[4] == got[5] == ("", "", None, "allow") and got[6][2:] == ("bad.com/ads/", "block")
    assert got[7][3] == got[8][3] == "block"  # shares the host of blocked pages; links to them
    assert got[9][3] == "allow" and url_trust.judge_pages(pages.limit(0), rules).count() == 0
