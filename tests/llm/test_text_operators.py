"""The text operators on small made-up rows, against plain Python and the tokenizers library."""

import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from switchyard.llm import (bpe, chat, decontaminate, language_model, licences, lines, passages, quality,
                            similar, toxicity)

WORDS = [f"w{k}" for k in range(400)]
LONG = " ".join(WORDS[:60])
# Made-up texts: null, empty, blank, repeated, near copies, odd characters and one very long.
ODD = [(1, None, "en"), (2, "", "en"), (3, " \n\t ", None), (4, LONG, "en"), (4, LONG, "en"), (5, LONG, None),
       (6, LONG.replace("w59", "other"), "de"), (None, "a lone text", "en"), (7, "ΑΣ İx 'S é́ <|endoftext|> 🙂!", "en"),
       (8, " ".join(WORDS * 60), "en"), (9, "x y " + LONG[4:] + " z", "en")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*r, "s", -1) for r in ODD], "doc_id long, text string, lang string, source string, n_words int")


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tokens_equal_the_tokenizers_library_and_decode_back(odd, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    encoded = bpe.encode(odd, tokenizer_file).select("text", "ids").collect()
    assert len(encoded) == len(ODD)
    for text, ids in encoded:
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
    for ids, decoded in bpe.decode(bpe.encode(odd, tokenizer_file), tokenizer_file).select("ids", "decoded").collect():
        assert decoded == library.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)


def test_encoding_many_different_words_keeps_little_in_memory(tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = bpe.Vocabulary(f.read())
    pick = random.Random(5)
    # made-up words, some of which no token ends, some longer than most
    words = ["".join(pick.choices("abcdeinorstuxzAÉ😂'7!", k=pick.choice((3, 8, 12, 400)))) for _ in range(3_000)]
    vocabulary.encode_words([b"first"])  # what every task needs, whatever its words
    tracemalloc.start()
    flat, bounds = vocabulary.encode_words([w.encode() for w in words])
    for first in range(0, 40_000, 10_000):
        vocabulary.encode_words([b"%x" % (k * 0x9E3779B97F) for k in range(first, first + 10_000)])
    kept = tracemalloc.get_traced_memory()[0] - flat.nbytes - bounds.nbytes
    tracemalloc.stop()
    assert kept < 2_000_000
    for k in range(0, len(words), 7):
        assert flat[bounds[k]:bounds[k + 1]].tolist() == library.encode(words[k], add_special_tokens=False).ids


def test_benchmark_windows_are_found_and_cut(spark, odd):
    items = spark.createDataFrame([(1, " ".join(WORDS[10:25])), (2, "a lone text"), (3, None), (1, " ".join(WORDS[10:25]))],
                                  "item_id long, text string")
    found = {(r.doc_id, r.n_words, r.n_hit, tuple(r.leaked_items)) for r in decontaminate.find_items(odd, items).collect()}
    assert {(1, 0, 0, ()), (4, 60, 15, ("1",)), (None, 3, 3, ("2",)), (8, 24000, 900, ("1",))} <= found
    left = {r.doc_id: r.text for r in decontaminate.remove_items(odd, items).collect()}
    assert None not in left and "w10 " not in left[4] and "w25" in left[4] and left[2] == "" and left[1] is None


def test_no_items_leave_texts_alone(spark, odd):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_items(odd, none).where("n_hit > 0").count() == 0


def test_classes_links_and_copies(odd):
    rows = {(r.doc_id, r.class_id, r.n_links, r.n_copies) for r in similar.similar_texts(odd).collect()}
    assert {(4, 4, 2, 3), (5, 4, 2, 3), (6, 4, 2, 1), (9, 4, 2, 1), (1, 1, 0, 2), (2, 1, 0, 2), (3, 3, 0, 1)} <= rows
    assert sorted(str(r.doc_id) for r in similar.keep_one_of_each(odd).collect()) == ["1", "3", "4", "7", "8", "None"]


def test_unlike_texts_stay_under_null_and_repeated_ids(spark):
    # made-up rows: near copies under a null id and under id 7, besides texts of their own
    near = LONG.replace("w59", "other")
    rows = [(None, "one clean text"), (None, "another clean text"), (7, "a third"), (7, "a fourth"), (7, "a fourth"),
            (None, LONG), (None, near), (7, " ".join(WORDS[100:160])), (8, " ".join(WORDS[100:159]))]
    kept = [tuple(r) for r in similar.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert len(kept) == 6 and len({(None, LONG), (None, near)} & set(kept)) == 1
    assert {*rows[:4], rows[7]} <= set(kept)


def test_repeated_runs_of_lines_go(spark):
    rows = [(1, "a\nb\nc"), (2, "x\na\n\nb\ny"), (3, None), (4, ""), (5, "a\nz"), (6, "L" * 70), (7, "q\n" + "L" * 70)]
    got = {r.doc_id: (r.text, r.n_lines_removed) for r in lines.remove_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("a\nb\nc", 0), 2: ("x\n\ny", 2), 3: (None, 0), 4: ("", 0), 5: ("a\nz", 0), 6: ("L" * 70, 0), 7: ("q", 1)}


def test_quality_counts_and_verdicts(odd):
    measured = quality.measure(odd)
    got = {r.doc_id: r for r in quality.judge(measured, quality.fit(measured)).collect()}
    assert (got[1].n_words, got[4].n_words, got[4].n_repeat_words, got[8].n_repeat_words) == (0, 60, 0, 24000)
    assert got[8].base_failed and not got[8].kept and got[4].kept and not got[1].kept


def test_passages_that_repeat_are_found_inside_texts(odd):
    got = passages.repeated_passages(odd).collect()
    assert {r.doc_id for r in got} == {4, 5, 6, 8, 9} and {r.doc_id for r in got if not r.removed} == {4}


def test_language_model_knows_learned_texts(spark):
    rows = [(k, "the cat sat on the mat", k % 5 == 0) for k in range(40)] + [(99, None, True), (98, "zebra", True)]
    got = {r.doc_id: r for r in language_model.score_texts(
        spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    assert len(got) == 42 and got[0].train_tokens == 32 * 7 and got[0].score > got[0].base_score
    assert (got[99].n_tokens, got[99].n_known, got[98].n_known) == (1, 1, 1)


def test_held_out_texts_do_not_shape_the_model(spark):
    learned = [(k, " ".join(WORDS[k % 7:k % 7 + 9]), False) for k in range(30)]
    others = [(100 + k, "w3 w1 w2 w9 w4 " * 5, True) for k in range(20)]

    def score(rows):
        scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"))
        return scored.where("doc_id = 99").first().score

    one = (99, "w1 w2 w3 w8 unknown", True)
    assert score([*learned, one]) == pytest.approx(score([*learned, *others, one]), abs=1e-9)


def test_toxic_words_are_learned_from_labels(spark, odd):
    # made-up labelled texts: the toxic ones hold a word that the others lack
    draw = np.random.default_rng(1)
    texts = [" ".join(draw.choice(WORDS, 40)) for _ in range(200)]
    toxic = [int(k % 4 < 2) for k in range(200)]
    model = toxicity.fit([t.replace(" ", " grumbleface ", 1) if y else t for t, y in zip(texts, toxic)], toxic)
    rows = spark.createDataFrame([(1, texts[2]), (2, texts[2] + " Grumbleface"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in toxicity.score(rows, model).collect()}
    assert got[1] < 0.5 < got[2] and got[3] < 0.5


def test_licence_notices(spark):
    rows = [(1, "x " * 50 + "Released under the MIT license." + " y" * 9), (2, None), (3, "under the license"), (4, "Licensed under CC BY-NC 4.0.")]
    got = {r.doc_id: [x.licence for x in r.licences] for r in licences.find_licences(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["MIT"], 2: [], 3: [], 4: ["CC-BY-NC-4.0"]}


def test_licences_are_told_apart_by_version_and_variant(spark):
    header = ("under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the "
              "License, or (at your option) any later version. You should have received a copy of the GNU General Public License")
    texts = {
        "Licensed under the MIT License": ["MIT"],
        "Licensed under the GNU General Public License, version 3": ["GPL-3.0"],
        "This work is licensed under the GNU General Public License, version 2": ["GPL-2.0"],
        "released under the GPL": ["GPL"], "It is licensed under GPLv3.": ["GPL-3.0"],
        header.format("General Public License", "2"): ["GPL-2.0"],
        header.format("Lesser General Public License", "3"): ["LGPL-3.0"],
        header.format("Affero General Public License", "3"): ["AGPL-3.0"],
        "distributed under the LGPL version 2.1": ["LGPL-2.1"],
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": ["CC-BY-SA-4.0"],
        "under a Creative Commons Attribution-NonCommercial 4.0 International License": ["CC-BY-NC-4.0"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": ["ISC"],
        "To the extent possible under law, we waive nothing. Released under CC0 1.0": ["CC0-1.0"],
        "the license of the general public under version 3": [],
    }
    rows = [(f"{'x ' * 20}{t} {'y ' * 20}",) for t in texts]
    got = {r.text: [x.licence for x in r.licences] for r in licences.find_licences(
        spark.createDataFrame(rows, "text string")).collect()}
    assert [got[text] for text, in rows] == list(texts.values())


def test_short_notices_and_rarer_licences(spark):
    """Notices as they stand in source files and read-me texts, and texts that name no licence."""
    wanted = {
        "// SPDX-License-Identifier: MIT": ["MIT"], "Licensed under MIT.": ["MIT"], "The MIT License (MIT)": ["MIT"],
        "This project is MIT licensed": ["MIT"], "SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
        "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
        "This code is released under the zlib License": ["Zlib"], "SPDX-License-Identifier: Artistic-2.0": ["Artistic-2.0"],
        "Licensed under the EUPL, version 1.2": ["EUPL-1.2"],
        "She studied at MIT and worked under the artistic director": [], "published under MIT Press": []}
    docs = spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")
    found = {r["text"]: [x["licence"] for x in r["licences"]] for r in licences.find_licences(docs).collect()}
    assert found == wanted


def test_only_whole_conversations_are_rendered(spark):
    # made-up chat turns: 1 begins 2, 3 equals 2, 4 stands alone
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "yo <|im_end|>"), (3, 0, "user", "hi"),
             (3, 1, "assistant", "yo <|im_end|>"), (4, 0, None, None), (2, 0, "user", "hi")]
    got = {r.conv_id: (r.n_turns, r.text) for r in chat.render_conversations(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {2, 4} and got[2][0] == 2 and len(re.findall(re.escape("<|im_end|>"), got[2][1])) == 2


def test_empty_tables(odd, tokenizer_file):
    none = odd.where("false")
    assert bpe.encode(none, tokenizer_file).count() == similar.similar_texts(none).count() == 0
    assert lines.remove_repeated_lines(none).count() == passages.repeated_passages(none).count() == 0
    assert quality.judge(quality.measure(none), quality.fit(quality.measure(none))).count() == 0
    assert language_model.score_texts(none.withColumn("held_out", F.lit(False))).count() == 0
