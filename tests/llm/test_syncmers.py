"""Syncmer fingerprints against a brute-force choice of anchors, and edits of small made-up texts."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from claimsight.llm import syncmers

DICE = random.Random(11)


def prose(n: int) -> str:
    return " ".join(DICE.choice(["river", "stone", "cloud", "maple", "quiet", "harbor", "silver"]) for _ in range(n))


def test_chosen_kmers_have_their_least_pair_at_an_edge(spark):
    hashes = [DICE.randrange(12) for _ in range(200)]
    row = spark.createDataFrame([(hashes,)], "h array<long>").select(syncmers._starts(F.col("h"), 4)).first()[0]
    expected = []
    for i in range(len(hashes) - 3):
        window = hashes[i:i + 4]
        last_least = 3 - window[::-1].index(min(window))
        if last_least in (0, 3):
            expected.append(i)
    assert row == expected


def test_anchors_of_a_passage_do_not_depend_on_what_surrounds_it(spark):
    passage = prose(60)
    texts = [passage, prose(33) + " " + passage + " " + prose(21)]
    alone, inside = [set(r[0]) for r in spark.createDataFrame([(t,) for t in texts], "t string").select(syncmers.anchors("t")).collect()]
    # Only the last anchor differs: another one follows it now.
    assert len(alone) > 10 and len(alone - inside) <= 1


def test_edits_and_successors_of_odd_documents(spark):
    long_text = prose(4000)
    texts = {1: None, 2: "", 3: "a", 4: "x" * 900, 5: prose(50), 6: long_text, 7: long_text, 8: "漢字かな交じり文" * 20, 9: "\n \t", -4: "é🙂" * 7}
    rows = spark.createDataFrame([(i, t, "clash", 1) for i, t in texts.items()], "doc_id long, text string, place string, range int")
    got = {r["doc_id"]: r for r in syncmers.compare_edits(rows).collect()}
    ids = sorted(texts, reverse=True)
    for i, following in zip(ids, ids[1:] + ids[:1]):
        text, after = texts[i] or "", texts[following] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (got[i]["fingerprint"] == got[i]["edited_fingerprint"]) == (got[i]["near_edited"] == 1.0)
    assert got[7]["near_next"] == 1.0 and got[7]["near_edited"] > 0.4 and got[7]["fingerprint"] == got[6]["fingerprint"]
    assert got[6]["near_next"] < 0.1 and 0.3 < got[6]["near_edited"] < 0.7


def test_repeated_and_missing_ids_keep_their_rows(spark):
    rows = spark.createDataFrame([(1, "b"), (1, "b"), (None, "c"), (None, None), (5, "d e f")], "doc_id long, text string")
    assert syncmers.compare_edits(rows).count() == 5
    assert syncmers.compare_edits(rows.limit(0)).count() == 0
    one = syncmers.compare_edits(rows.where("doc_id = 5")).first()
    assert one["near_next"] == 1.0
