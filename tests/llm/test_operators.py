"""The text operators against brute force, exact round trips and known answers.

All texts are made up for these tests.
"""

import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickguard.llm import components, fingerprints, jaccard, language, licenses, membership, mixing, packing, preferences, quality, token_files, vectors
from clickguard.llm.tokens import TextEncoder, read_definition
from clickguard.storage import work_folder

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "su") for b in ("nar", "tol", "vim", "pex", "", "dor")]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


ODD_TEXTS = [None, "", " \n\t", "one", "One,  two.\n three", "é ü 漢字 \U0001f600", "x" * 70_000 + " end", prose(1, 5000)]


def tokenizer(name: str) -> str:
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, None if i % 3 else "s", 7) for i, t in enumerate(ODD_TEXTS + ODD_TEXTS[3:5])]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score int")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_ids_equal_those_of_whole_texts(name):
    encoder = TextEncoder(tokenizer(name))
    texts = ODD_TEXTS + ["a  b \n c. d,e 'tis it's 12.5", "end.  x", "A. B, c"]
    texts += ["<|endoftext|>", "so <|endoftext|> on<|endoftext|>. And\n<|startoftext|>  x", "<|endoftext |>"]
    whole = Tokenizer.from_str(tokenizer(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [list(x) for x in encoder.encode(texts)] == [e.ids for e in whole]


def test_an_encoder_that_remembers_few_words_gives_the_same_ids_in_less_memory():
    texts = [" ".join(f"{a}{b}" for b in range(i, i + 500)) for a in ("ba", "ke") for i in range(0, 30_000, 500)]
    ids, taken = {}, {}
    for words in (2_000, 1_000_000):
        encoder = TextEncoder(tokenizer("byte_bpe_50k.json"), words)
        tracemalloc.start()
        ids[words] = [x.tobytes() for x in encoder.encode(texts)]
        held = sum(map(len, ids[words]))
        taken[words] = tracemalloc.get_traced_memory()[0] - held
        tracemalloc.stop()
    assert ids[2_000] == ids[1_000_000]
    assert taken[2_000] * 5 < taken[1_000_000]


def test_packing_places_every_token_once(odd_docs):
    rows = packing.pack(odd_docs, "doc_id", "text", tokenizer("byte_bpe_50k.json"), end_id=1, size=256).collect()
    encoder = TextEncoder(tokenizer("byte_bpe_50k.json"))
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    for doc, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(p.ids for p in pieces), "<u4")
        assert list(ids) == [*next(encoder.encode([text])), 1]
        assert [p.start for p in pieces] == list(np.cumsum([0] + [p.length for p in pieces])[:-1])
    for seq in {r.sequence_id for r in rows}:
        placed = sorted((r.offset, r.length) for r in rows if r.sequence_id == seq)
        assert [o for o, _ in placed] == list(np.cumsum([0] + [n for _, n in placed])[:-1])
        total = sum(n for _, n in placed)
        assert total <= 256 and total & (total - 1) == 0


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_bit_packing_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1001, dtype=np.uint64).astype("<u4")
    data = token_files.pack_bits(ids, width)
    assert len(data) == -(-1001 * width // 8)
    assert (token_files.unpack_bits(data, width, 1001) == ids).all()


def test_token_files_hold_all_documents_in_order(spark, odd_docs):
    folder = work_folder(spark, "token-files-test")
    token_files.write(odd_docs, "doc_id", "text", tokenizer("word_bpe_49k.json"), 2, folder)
    rows = token_files.read(spark, folder).orderBy("start").collect()
    encoder = TextEncoder(tokenizer("word_bpe_49k.json"))
    assert [r.key for r in rows] == list(range(len(rows)))
    at = 0
    for r, d in zip(rows, odd_docs.orderBy("doc_id").collect(), strict=True):
        assert list(np.frombuffer(r.ids, "<u4")) == [*next(encoder.encode([d.text])), 2]
        assert r.start == at
        at += r.n_tokens


def test_mix_meets_its_targets(spark):
    sizes = [(i, f"s{i % 4}" if i % 5 else None, (i * 37) % 900) for i in range(400)]
    docs = spark.createDataFrame(sizes, "key long, source string, size long")
    sources = mixing.source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")))
    target = {r.source: r for r in sources.collect()}
    assert sum(r.target for r in target.values()) == pytest.approx(sum(s for *_, s in sizes))
    assert all(r.target <= 3 * r.source_size + 1e-6 for r in target.values())
    taken = mixing.mix(docs, sources, block_words=100).groupBy("key").agg(F.sum("length").alias("n")).collect()
    taken = {r.key: r.n for r in taken}
    assert all(taken.get(k, 0) <= 3 * n for k, _, n in sizes)
    for source, r in target.items():
        assert abs(sum(taken.get(k, 0) for k, s, _ in sizes if s == source) - r.target) <= 1


def test_near_duplicates_match_brute_force(spark):
    texts = [*ODD_TEXTS, "one two", "one two", "ONE\ttwo"]
    for base in range(12):
        words = prose(base, 60 + 5 * base).split()
        for copy in range(8):
            edited = list(words)
            for i in range(copy // 2):
                edited[(7 * i + copy) % len(edited)] = f"new{base}{copy}{i}"
            texts.append(" ".join(edited))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets, least = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in range(10):
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                    least[i] = least[j] = min(least[i], least[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs, "doc_id", "text").collect()}
    assert found == {i: (len(s), least[i]) for i, s in enumerate(sets)}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 90), (90, 95), (5, 5)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 95: 90, 100: 90}


def test_near_vectors_match_brute_force(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(40, 16))
    x = np.concatenate([x, x[:20] + draw.normal(size=(20, 16)) * 0.15, x[:5] * 3])
    rows = [(i, [float(c) for c in v], i % 2) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, [1.0], 1)]
    found = vectors.near_vectors(spark.createDataFrame(rows + odd, "id long, v array<double>, label int"), "id", "v", "label").collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.arange(65)[:, None] % 2 == np.arange(65) % 2) & ~np.eye(65, dtype=bool)
    expected = {i: int(n) for i, n in enumerate(linked.sum(1))} | {r[0]: 0 for r in odd}
    assert {r.id: r.n_links for r in found} == expected
    reached = linked | np.eye(65, dtype=bool)
    for _ in range(7):
        reached = reached @ reached
    groups = {i: int(g) for i, g in enumerate(reached.argmax(1))} | {r[0]: r[0] for r in odd}
    assert {r.id: r.component_id for r in found} == groups


def test_near_vectors_search_few_lists(spark):
    draw = np.random.default_rng(8)
    x = draw.normal(size=(6000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside = draw.normal(size=x.shape)
    aside -= (aside * x).sum(1, keepdims=True) * x
    partners = 0.94 * x + np.sqrt(1 - 0.94**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    x = np.concatenate([x, partners])

    index = vectors.Quantiser.fit(x, 30, 0, 0.93)
    squares = vectors._squares(x, index.centres)
    assert (squares <= squares.min(1, keepdims=True) + index.margin).sum(1).mean() < 10

    table = spark.createDataFrame([(i, v.tolist(), "a") for i, v in enumerate(x)], "id long, v array<double>, label string")
    found = {r.id: r.n_links for r in vectors.near_vectors(table, "id", "v", "label").collect()}
    links = np.concatenate([(x[i : i + 2000] @ x.T >= 0.93).sum(1) - 1 for i in range(0, len(x), 2000)])
    assert all(found[i] <= n for i, n in enumerate(links)) and sum(found.values()) >= 0.995 * links.sum()
    # Both ends of a link count it.
    assert sum(found[i] != found[i + 6000] for i in range(6000) if links[i] == links[i + 6000] == 1) == 0


def test_no_vectors(spark):
    assert vectors.near_vectors(spark.createDataFrame([], "id long, v array<double>, label string"), "id", "v", "label").isEmpty()


def test_near_vectors_of_several_lengths(spark):
    draw = np.random.default_rng(6)
    rows = []
    for length, n in ((16, 30), (24, 20), (1, 2)):
        x = draw.normal(size=(n, length))
        rows += [[float(c) for c in v] for v in np.concatenate([x, x * 2 + draw.normal(size=x.shape) * 0.1, x[:1]])]
    unit = [np.array(v) / np.linalg.norm(v) for v in rows]
    expected = {i: sum(i != j and len(a) == len(b) and a @ b >= 0.93 for j, b in enumerate(unit)) for i, a in enumerate(unit)}
    table = spark.createDataFrame([(i, v, "a") for i, v in enumerate(rows)], "id long, v array<double>, label string")
    assert {r.id: r.n_links for r in vectors.near_vectors(table, "id", "v", "label").collect()} == expected


def test_fingerprints(spark, odd_docs):
    rows = fingerprints.with_sketch(odd_docs, "text", "sketch").withColumn("print", fingerprints.as_text(F.col("sketch"))).collect()
    by_text = {}
    for r in rows:
        assert by_text.setdefault(r.text, r["print"]) == r["print"]
        assert bool(r["print"]) == bool((r.text or "").strip())
    following = fingerprints.with_next(odd_docs, "doc_id", ["doc_id"]).collect()
    n = len(rows)
    assert {r.doc_id: r.next_doc_id for r in following} == {i: (i - 1) % n for i in range(n)}


def test_preferences_share_one_prompt(spark):
    # Made-up chat turns.
    turns = [(1, c, t, r, x) for c in (True, False) for t, r, x in ((0, "user", "hi"), (1, "assistant", "good" if c else "bad"))]
    turns += [(2, True, 0, None, None), (2, False, 0, None, None)]
    table = spark.createDataFrame(turns, "pair long, chosen boolean, turn long, role string, text string")
    rows = {r.pair: r for r in preferences.joined(preferences.format_pairs(table)).collect()}
    assert rows[1].prompt == "<|user|>\nhi<|end|>\n"
    assert rows[1].chosen == "<|assistant|>\ngood<|end|>\n" and rows[1].rejected == "<|assistant|>\nbad<|end|>\n"
    assert [(s.start, s.length) for s in rows[1].chosen_spans] == [(0, len(rows[1].chosen))]
    assert rows[2].chosen == rows[2].rejected == "" and rows[2].prompt


def test_licenses_come_from_the_nearest_directory(spark):
    files = [
        ("LICENSE", "Released under the MIT License."),
        ("a/LICENSE", "Licensed under the Apache License, Version 2.0."),
        ("a/b/c.py", prose(3, 30)),
        ("d/e.py", None),
        ("a/own.py", "code\nLicensed under CC BY-NC 4.0.\ncode"),
        (None, ""),
    ]
    found = {r.path: r.license for r in licenses.scan(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"LICENSE": "MIT", "a/LICENSE": "Apache-2.0", "a/b/c.py": "Apache-2.0", "d/e.py": "MIT", "a/own.py": "CC-BY-NC-4.0", None: None}


MIT_FILE = """The MIT License (MIT)

Copyright (c) 2019 The Example Authors

Permission is hereby granted, free of charge, to any person obtaining a copy of
this software and associated documentation files (the "Software"), to deal in
the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of
the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS
FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

GPL_HEADER = """# This file is part of Example.
#
# Example is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
import os
"""


def test_real_license_files_headers_and_tags(spark):
    """The made-up files hold real licence texts, with a made-up copyright holder."""
    files = [("LICENSE", MIT_FILE, "MIT"), ("a.py", prose(4, 300), "MIT"), ("b.py", GPL_HEADER + prose(5, 50), "GPL-3.0")]
    files += [("c.c", "// SPDX-License-Identifier: BSD-2-Clause\nint x;", "BSD-2-Clause")]
    files += [("d.c", "/* SPDX-License-Identifier: GPL-2.0-only OR MIT */", "GPL-2.0-only OR MIT")]
    for name, text in licenses.TEXTS.items():
        files += [(f"{name}/COPYING", f"Copyright (c) 2019 The Example Authors\n\n{text}", name), (f"{name}/src/e.py", prose(6, 20), name)]
    scanned = licenses.scan(spark.createDataFrame([f[:2] for f in files], "path string, text string"))
    assert {r.path: r.license for r in scanned.collect()} == {path: name for path, _, name in files}


def test_classifiers_on_held_out_documents(spark):
    rows = []
    for i in range(400):
        text = prose(i, 60) if i % 2 else " ".join(w[::-1] for w in prose(i, 60).split())
        rows.append((i, text if i % 8 else text.upper().replace(" ", "!! "), "xx" if i % 2 else "yy", int(i % 8 > 0)))
    docs = spark.createDataFrame(rows + [(900, None, "xx", None), (901, "12 34", None, None), (902, "½ ² Ⅷ ①", None, None)], "doc_id long, text string, lang string, good int")
    train = docs.filter("doc_id % 5 > 0")
    model = language.fit(train, "text", "lang", "doc_id")
    guess = language.predict(docs.filter("doc_id % 5 = 0 OR doc_id > 800"), "text", model).collect()
    assert np.mean([r.lang_pred == r.lang for r in guess if r.doc_id < 800]) > 0.95
    assert {r.lang_pred for r in guess if r.doc_id >= 900} == {"und"}
    weights = quality.fit(train, "text", "doc_id", train.filter("good = 1").select("doc_id"))
    scored = [r for r in quality.score(docs, "text", weights).collect() if r.doc_id % 5 == 0 and r.good is not None]
    assert np.mean([(r.score >= quality.ACCEPT) == bool(r.good) for r in scored]) > 0.9


def test_empty_tables(spark, odd_docs):
    none = odd_docs.filter("doc_id < 0")
    assert packing.pack(none, "doc_id", "text", tokenizer("byte_bpe_50k.json"), 1).count() == 0
    assert jaccard.near_duplicates(none, "doc_id", "text").count() == 0
    assert language.fit(none, "text", "source", "doc_id").languages == []
    assert quality.fit(none, "text", "doc_id", odd_docs.select("doc_id")) is None
    assert mixing.repeated_documents(none, "doc_id", "text", "source").count() == 0


def test_repeated_and_missing_keys_in_a_mix(spark):
    rows = [(i // 2 if i >= 5 else None, f"s{i % 2}", prose(i, 50), 3) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, times int")
    sized = docs.select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"))
    targets = {r.source: r.target for r in mixing.source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))).collect()}
    mixed = mixing.repeated_documents(docs, "doc_id", "text", "source")
    assert mixed.columns == docs.columns
    words = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixing.count_words(F.col("text"))).alias("n")).collect()}
    assert all(abs(words[s] - targets[s]) <= 250 for s in targets)
    assert mixed.filter("doc_id IS NULL").count() > 0


def test_near_duplicates_of_repeated_keys(spark):
    a, b, c = (prose(i, 80) for i in range(3))
    docs = spark.createDataFrame([(5, a), (5, b), (3, a), (9, b + " new"), (7, c), (7, c), (None, a)], "doc_id long, text string")
    found = jaccard.near_duplicates(docs, "doc_id", "text").collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(3, 3), (5, 3), (5, 3), (7, 7), (7, 7), (9, 3)]


def test_cut_sets_settle_all_but_close_pairs():
    draw = np.random.default_rng(4)
    unsettled = 0
    for n in (1, 3, 40, 500, 9000):
        for share in (0.0, 0.5, 0.85, 0.88, 0.89, 0.9, 0.95, 1.0):
            x = draw.integers(0, 1 << 64, n, dtype=np.uint64)
            y = np.concatenate([x[: round(n * share)], draw.integers(0, 1 << 64, n - round(n * share), dtype=np.uint64)])
            x, y = np.unique(x), np.unique(y)
            found, exact = jaccard.judged(jaccard.cut_set(x), jaccard.cut_set(y)), jaccard.linked(x.tobytes(), y.tobytes())
            assert jaccard.most_shared(jaccard.cut_set(x), jaccard.cut_set(y))[:2] == (n, n)
            assert found in (None, exact)
            unsettled += found is None and n >= 500
    assert unsettled <= 4


def test_a_large_group_and_others_that_share_its_passage(spark):
    base, passage = prose(1, 60).split(), prose(2, 12)
    group = [(i, " ".join([*base[: i % 50], f"v{i}", *base[i % 50 :]]) + " " + passage) for i in range(60)]
    others = [(100 + i, prose(50 + i, 60) + " " + passage) for i in range(10)]
    found = jaccard.near_duplicates(spark.createDataFrame(group + others, "doc_id long, text string"), "doc_id", "text").collect()
    assert {r.doc_id: r.component_id for r in found} == {**{i: 0 for i in range(60)}, **{100 + i: 100 + i for i in range(10)}}


def test_long_text_of_license_words_takes_little_memory():
    draw = random.Random(2)
    words = sorted({w for _, text in licenses.NOTICES for w in licenses._words(text)})
    filler = "\n".join(" ".join(draw.choices(words, k=9)) for _ in range(30_000))
    matcher = licenses.Matcher(licenses.NOTICES, 1000, {}, licenses.LEAST_COSINE)
    tracemalloc.start()
    try:
        assert matcher.best(filler, True)[0] < licenses.LEAST_COSINE
        found = matcher.best(f"{filler}\n{licenses.TEXTS['MPL-2.0']}\n{filler}", True)
        assert tracemalloc.get_traced_memory()[1] < 20 * len(filler)
    finally:
        tracemalloc.stop()
    assert found[1] == "MPL-2.0" and found[0] > 0.9


def test_no_files(spark):
    assert licenses.scan(spark.createDataFrame([], "path string, text string")).isEmpty()


def test_membership_filter_holds_every_number(spark):
    numbers = membership.build(spark.range(0, 60000, 3))
    assert membership.may_contain(numbers, np.arange(0, 60000, 3)).all()
    assert membership.may_contain(numbers, np.arange(1, 60000, 3)).mean() < 0.1
