"""The corpus operators against plain Python versions on small documents."""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

from claimstar.llm import repeated_text
from claimstar.llm.benchmark_leaks import find_leaks
from claimstar.llm.language import identify_languages
from claimstar.llm.language_model import score_documents
from claimstar.llm.licences import SENTENCES, scan_licences
from claimstar.llm.mixing import mix_sources
from claimstar.llm.near_duplicates import near_duplicates
from claimstar.llm.phrases import compare_with_next
from claimstar.llm.piece_tokens import count_tokens
from claimstar.llm.repeated_text import remove_repeats
from claimstar.llm.sharding import balanced_shards

PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")

PER_ROW = {
    "phrases": compare_with_next,
    "language": identify_languages,
    "repeats": remove_repeats,
    "mix": mix_sources,
    "shards": balanced_shards,
    "language model": score_documents,
    "tokens": lambda docs: count_tokens(docs, PIECES),
    "near duplicates": near_duplicates,
    "licences": scan_licences,
}


@pytest.mark.parametrize("name", PER_ROW)
def test_one_result_per_row_whatever_the_rows_hold(make_docs, odd_rows, name):
    operator = PER_ROW[name]
    found = sorted((r["doc_id"] for r in operator(make_docs(odd_rows)).collect()), key=str)
    assert found == sorted((r[0] for r in odd_rows), key=str)
    assert operator(make_docs([])).collect() == []


def test_near_duplicates_link_from_three_quarters(make_docs, prose):
    words = prose(10, 104).split()
    near = words[:90] + prose(11, 14).split()  # 86 of 114 shingles are shared
    far = words[:89] + prose(12, 15).split()  # 85 of 115 are
    docs = make_docs([(7, " ".join(words), "a"), (5, " ".join(near).upper(), "a"), (9, " ".join(far), "a"), (3, "", "a"), (4, None, "a")])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()}
    shared = {(i, j): _jaccard(a, b) for i, a in ((7, words), (5, near)) for j, b in ((5, near), (9, far)) if i != j}
    assert shared[7, 5] >= 0.75 > shared[7, 9]
    assert found[7] == (100, 5, False) and found[5] == (100, 5, True)
    assert found[3] == (0, 3, True) and found[4] == (0, 4, True)
    assert found[9][1] == (5 if shared[5, 9] >= 0.75 else 9)


def test_large_group_of_near_copies_links_like_all_pairs(make_docs, prose):
    # Copies with one changed word mostly link only where the changes are close together.
    words = prose(13, 64).split()
    places = [*range(5, 25), *range(35, 59)]
    texts = {i: words[: places[i % 44]] + [f"new{i}"] + words[places[i % 44] + 1 :] for i in range(1, 180)}
    least = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and least[i] != least[j] and _jaccard(texts[i], texts[j]) >= 0.75:
                low, high = sorted((least[i], least[j]))
                least = {k: low if v == high else v for k, v in least.items()}
    assert len(set(least.values())) == 2
    found = near_duplicates(make_docs([(i, " ".join(t), "a") for i, t in texts.items()])).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == least


def _jaccard(a: list[str], b: list[str]) -> float:
    a, b = ({tuple(x[k : k + 5]) for k in range(len(x) - 4)} for x in (a, b))
    return len(a & b) / len(a | b)


def test_repeated_bytes_are_removed_everywhere(make_docs, prose):
    passage = prose(20, 80)[:450]
    texts = {1: "x" + prose(21, 90) + passage, 2: passage + "y", 3: passage[:399], 4: "ab" * 250}
    found = {r["doc_id"]: r for r in remove_repeats(make_docs([(i, t, "a") for i, t in texts.items()])).collect()}
    kept = {1: texts[1][:-450], 2: "y", 3: texts[3], 4: ""}
    for i, text in kept.items():
        assert found[i]["kept_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert found[i]["n_removed"] == len(texts[i]) - len(text)


def test_a_run_of_one_word_is_no_repeat_of_the_text_beside_it(make_docs, prose, monkeypatch):
    # Small shards split the surroundings of the anchors inside the runs.
    monkeypatch.setattr(repeated_text, "SHARD_ROWS", 20)
    texts = {i: f"{prose(40 + i, 90)} {'the ' * n}{prose(50 + i, 90)}".encode() for i, n in enumerate((60, 90, 130))}
    places = Counter(t[k : k + 400] for t in texts.values() for k in range(len(t) - 399))
    found = {r["doc_id"]: r for r in remove_repeats(make_docs([(i, t.decode(), "a") for i, t in texts.items()])).collect()}
    for i, text in texts.items():
        gone = {k + j for k in range(len(text) - 399) if places[text[k : k + 400]] > 1 for j in range(400)}
        assert found[i]["n_removed"] == len(gone)
        assert found[i]["kept_sha256"] == hashlib.sha256(bytes(c for k, c in enumerate(text) if k not in gone)).hexdigest()


def test_word_counts_and_a_model_that_beats_them(make_docs):
    # Made-up sentences in which each word decides the next.
    rows = [(i, " ".join(["red", "blue", "green", "grey"] * 60), "a") for i in range(200)] + [(900, "red Blue unseen", "a")]
    found = {r["doc_id"]: r for r in score_documents(make_docs(rows), F.col("doc_id") >= 190).collect()}
    counts = Counter({w: 190 * 60 for w in ("red", "blue", "green", "grey")} | {"\n": 190})
    total = sum(counts.values())
    base = sum(math.log10((counts[w] + 1) / (total + 6)) for w in ("red", "blue", "unseen", "\n"))
    assert found[900]["base_score"] == pytest.approx(base)
    assert (found[900]["n_tokens"], found[900]["n_known"], found[900]["train_tokens"]) == (4, 3, total)
    assert found[195]["score"] > 0.8 * found[195]["base_score"]


def test_token_counts_equal_the_tokenizer(make_docs, odd_rows):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    rows = [(i, t, "a") for i, (_, t, _) in enumerate(odd_rows)] + [(99, "<s> a  b\t</s>▁ \x00x", "a")]
    found = {r["doc_id"]: r["n_tokens"] for r in count_tokens(make_docs(rows), PIECES).collect()}
    assert found == {i: len(library.encode(t or "")) for i, t, _ in rows}


def test_shards_are_even_and_keep_equal_texts_together(make_docs, prose):
    rows = [(i, prose(i // 2, 5 + i % 2 * 0 + i // 2 % 40), "a") for i in range(800)]
    found = balanced_shards(make_docs(rows), 8).collect()
    sizes, shard_of = Counter(), {}
    for r in found:
        sizes[r["shard"]] += r["size"]
        assert shard_of.setdefault(r["text_crc32"], r["shard"]) == r["shard"]
    assert max(sizes.values()) <= 1.01 * min(sizes.values())
    for shard in sizes:
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in found)))


def test_mix_reaches_each_target(make_docs, prose):
    rows = [(i, prose(i, 10 + i % 7), "abc"[i % 3]) for i in range(600)]
    found = mix_sources(make_docs(rows)).collect()
    taken, target = Counter(), {}
    for r in found:
        taken[r["members"][0]] += r["taken"]
        target[r["members"][0]] = r["target"]
        assert r["taken"] <= 2 * r["size"]
    for source, words in target.items():
        assert taken[source] == pytest.approx(words, abs=20)


def test_mix_fills_a_share_beside_a_very_long_document(make_docs):
    rows = [(i, "word " * 300, "a") for i in range(2000)] + [(9007, "word " * 300_000, "a")]
    found = mix_sources(make_docs(rows)).collect()
    assert sum(r["taken"] for r in found) == pytest.approx(found[0]["target"], abs=300)


def test_every_known_licence_sentence_is_found(make_docs):
    names = list(SENTENCES)
    docs = make_docs([(i, f"Some text before. {SENTENCES[n]}\nSome text after.", "a") for i, n in enumerate(names)])
    assert {names[r["doc_id"]]: r["sentences"] for r in scan_licences(docs).collect()} == {n: [n] for n in names}


def test_standard_file_headers_name_their_licence(make_docs):
    gpl = """
 * This program is free software{0} you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation{1} either version {2} of the License, or
 * (at your option) any later version.
 *"""
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""
    docs = make_docs([(2, gpl.format(";", ";", 2), "a"), (3, gpl.format(":", ",", 3), "a"), (4, mpl, "a")])
    assert {r["doc_id"]: r["licences"] for r in scan_licences(docs).collect()} == {2: ["GPL-2.0"], 3: ["GPL-3.0"], 4: ["MPL-2.0"]}


def test_licence_texts_under_a_copyright_line(make_docs):
    bsd = f"""Copyright (c) 2001, The Regents
{SENTENCES["bsd-use"]}
  1. {SENTENCES["bsd-source"]}
  2. {SENTENCES["bsd-binary"]}
"""
    commented = "\n".join(f"# {line}" for line in [
        "Copyright (c) 2020 A. Body", "", *SENTENCES["mit-grant"].split(", "), "", SENTENCES["mit-keep"]])
    texts = [
        bsd + "  3. Neither the name of the University nor the names of its contributors may be used to endorse or\n"
              "     promote products derived from this software without specific prior written permission.",
        bsd,
        commented,
        "// Copyright 2020 A. Body\n// " + SENTENCES["isc-grant"].replace("provided that", "provided that\n//"),
        " * This library is free software; you can redistribute it and/or\n * modify it under the terms of the GNU Lesser General Public\n"
        " * License as published by the Free Software Foundation; either\n * version 2.1 of the License, or (at your option) any later version.",
        "        GNU GENERAL PUBLIC LICENSE\n           Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc.",
        "They asked neither the name of the town nor the names of its contributors.",
    ]
    found = {r["doc_id"]: r["licences"] for r in scan_licences(make_docs([(i, t, "a") for i, t in enumerate(texts)])).collect()}
    assert found == {0: ["BSD-3-Clause"], 1: ["BSD-2-Clause"], 2: ["MIT"], 3: ["ISC"], 4: ["LGPL-2.1"], 5: ["GPL-3.0"], 6: []}


def test_licence_rules(make_docs):
    texts = ["Intro. Licensed under CC BY 4.0. More text.", "This project is licensed under the MIT License.", "No licence here.", None]
    found = {r["doc_id"]: r["licences"] for r in scan_licences(make_docs([(i, t, "a") for i, t in enumerate(texts)])).collect()}
    assert len(found[0]) == 1 and found[1] == ["MIT"] and found[2] == [] and found[3] == []


def test_benchmark_items_are_found_whole_and_nearly_whole(spark, make_docs, prose):
    item = prose(30, 40).split()
    changed = [*item[:39], "other"]
    docs = make_docs([(1, f"{prose(31, 50)} {' '.join(item)} {prose(32, 9)}", "a"), (2, f"{prose(33, 70)} {' '.join(changed)}", "a"),
                      (3, prose(34, 200), "a"), (4, None, "a")])
    items = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (r["start"], r["words"], r["similarity"]) for r in find_leaks(docs, items).collect()}
    assert set(found) == {(1, 5), (2, 5)}
    assert found[1, 5] == (50, 40, 1.0) and found[2, 5][2] >= 0.75
    assert find_leaks(docs, items.limit(0)).collect() == [] and find_leaks(docs.limit(0), items).collect() == []


def test_edited_benchmark_items_are_found_down_to_three_quarters(spark, make_docs, prose):
    items, rows, expected = {}, [], {}
    for i in range(300):
        item = prose(1000 + i, 60).split()
        edited, at = list(item), 5 + i % 40
        edited[at], edited[at + 1 + i % 5] = "new", "other"
        text = prose(2000 + i, 20).split() + edited + prose(3000 + i, 20).split()
        items[i] = " ".join(item)
        rows.append((i, " ".join(text), "a"))
        whole = {tuple(item[k : k + 5]) for k in range(56)}
        shared = max(len(whole & {tuple(text[s + k : s + k + 5]) for k in range(56)}) for s in range(41))
        if shared / (112 - shared) >= 0.75:
            expected[i, i] = shared / (112 - shared)
    assert len(expected) > 150
    found = find_leaks(make_docs(rows), spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]): r["similarity"] for r in found} == pytest.approx(expected)
