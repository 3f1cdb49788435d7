"""Corpus operators on small made-up rows, against brute force, round trips or held-out labels."""

import collections
import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollcall.llm import (
    decontamination,
    exact_copies,
    language,
    licenses,
    near_copies,
    packing,
    personal_data,
    repeated_passages,
    toxicity,
    transcripts,
)
from rollcall.llm.common import in_pieces, split_words
from rollcall.llm.components import connected_components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
KIND = "doc_id long, text string, kept string, score int, leaks string"


def words(seed, n):
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n)]


def frame(spark, texts):
    """Rows with further columns that bear names of the operators' results."""
    return spark.createDataFrame([(k, t, "x", 7, None) for k, t in texts], KIND)


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts: copies, near copies, shared passages, blanks, nulls and a very long text."""
    base, shared = words(1, 120), words(2, 50)
    near = [*base[:60], "changed", *base[61:]]
    long = words(3, 30_000)
    texts = [
        (1, " ".join(base)), (2, "  ".join(base) + "\n"), (3, " ".join(near)), (4, " ".join(words(4, 40) + shared)),
        (5, " ".join(shared + words(5, 10))), (6, None), (7, ""), (8, " \t"), (9, "one two"), (10, "one two"), (11, " ".join(long)),
        (12, "É x y Z"), (13, " ".join(words(6, 20) * 4)), (None, "no id at all"), (14, " ".join(base)), (14, " ".join(base)),
    ]
    return frame(spark, texts), texts


def test_components_reach_the_smallest_node(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(50, 60), (60, 55), (7, 7), (80, 80)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys((50, 55, 60), 50)}


def test_near_copies_match_all_pairs(spark, corpus):
    docs, texts = corpus
    sets = []
    for key, text in texts:
        w = WORDS.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
        sets.append((key, {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()))
    root = {key: key for key, _ in sets}
    for _ in sets:
        for a, x in sets:
            for b, y in sets:
                if a and b and x and y and 100 * len(x & y) >= 85 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_copies.near_copy_groups(docs, block=2).collect()
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got), key=key) == sorted(((k, len(s), root[k]) for k, s in sets), key=key)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0
    assert near_copies.drop_near_copies(docs).columns == docs.columns


def test_near_copies_are_dropped_from_80_percent_on(spark):
    """Two changed words leave 106 of 126 runs in common (84 %), three leave 101 of 131 (77 %)."""
    base, apart = words(1, 120), words(2, 120)
    changed = [w if k not in (40, 80) else "changed" for k, w in enumerate(base)]
    further = [w if k not in (30, 60, 90) else "changed" for k, w in enumerate(apart)]
    docs = frame(spark, [(k, " ".join(x)) for k, x in enumerate([base, changed, apart, further])])
    assert near_copies.near_copy_groups(docs).where("kept").count() == 4
    assert sorted(r["doc_id"] for r in near_copies.drop_near_copies(docs).collect()) == [0, 2, 3]


def test_words_do_not_depend_on_how_a_batch_is_cut():
    texts = pa.array([None, "One TWO", " É\tÜber ALLES ", "", "x Y" * 9, "Last"] * 3)
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    for lower in (False, True):
        found = []
        for piece in in_pieces([batch], most_bytes=12):
            starts, codes, vocabulary = split_words(piece["text"], lower)
            found += [[vocabulary[int(k)].as_py() for k in codes[a:b]] for a, b in zip(starts[:-1], starts[1:], strict=True)]
        plain = lambda text: re.sub("[A-Z]", lambda x: x[0].lower(), text) if lower else text
        assert found == [WORDS.findall(plain(t or "")) for t in texts.to_pylist()]


def test_near_copies_in_a_batch_of_many_megabytes(spark):
    """Long texts stand between the copies, so the batch is cut several times."""
    texts = []
    for k in range(12):
        texts += [(3 * k, " ".join(words(1000 + k, 200)).upper()), (3 * k + 1, " ".join(map(str, range(k * 250_000, k * 250_000 + 250_000)))), (3 * k + 2, " ".join(words(1000 + k, 200)))]
    found = near_copies.near_copy_groups(frame(spark, texts).coalesce(1)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {k: k - 2 if k % 3 == 2 else k for k in range(36)}
    assert {r["n_shingles"] for r in found if r["doc_id"] % 3 != 1} == {196}


def test_exact_copies_keep_the_longest_then_the_first(spark, corpus):
    docs, texts = corpus
    groups = {}
    for key, text in texts:
        digest = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()
        groups.setdefault(digest, []).append((-len(text or ""), key is None, key))
    want = sorted((str(k), str(min(g)[2]), len(g), d) for d, g in groups.items() for *_, k in g)
    got = exact_copies.exact_copy_groups(docs).collect()
    assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"], r["text_sha256"]) for r in got) == want
    assert exact_copies.exact_copy_groups(docs.limit(0)).count() == 0
    left = exact_copies.drop_exact_copies(docs)
    assert left.columns == docs.columns and left.where("doc_id in (1, 14)").count() == 0 and left.count() == len(groups)


def test_exact_copy_state_outlives_a_run(spark, tmp_path):
    out, state, landed = str(tmp_path / "out"), str(tmp_path / "state"), str(tmp_path / "landed")
    for k, text in ((5, "a b"), (2, "a  b"), (9, "ab")):
        exact_copies.landed_digests(frame(spark, [(k, text)])).write.mode("append").parquet(landed)
        stream = spark.readStream.schema(spark.read.parquet(landed).schema).parquet(landed)
        exact_copies.follow_copies(stream, out, state)
    assert [(r["keep_id"], r["group_size"]) for r in exact_copies.copy_groups(spark, out).collect()] == [(2, 3)]


def test_repeated_passages_match_brute_force(spark, corpus):
    docs, texts = corpus
    split = [(k, WORDS.findall(t or "")) for k, t in texts]
    starts = [tuple(w[i : i + 35]) for _, w in split for i in range(len(w) - 34)]
    seen, again = set(), set()
    for x in starts:
        (again if x in seen else seen).add(x)
    want = []
    for key, w in split:
        under = {j for i in range(len(w) - 34) if tuple(w[i : i + 35]) in again for j in range(i, i + 35)}
        want.append((str(key), len(w), len(under), " ".join(x for j, x in enumerate(w) if j not in under)))
    got = repeated_passages.remove_repeated_passages(docs).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == sorted(want)
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_packing_returns_every_token_once(spark, corpus):
    from tokenizers import Tokenizer

    docs, texts = corpus
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(docs, packing.default_ranks(), tokens=256).orderBy("sequence_id", "offset").collect()
    place = 0
    for r in pieces:
        assert r["sequence_id"] * 256 + r["offset"] == place and r["offset"] + r["length"] <= 256
        place += r["length"]
    by_doc = {}
    for r in pieces:
        by_doc.setdefault(r["doc_id"], []).extend(r["ids"])
    for key, text in texts:
        if key != 14:
            assert by_doc[key] == [*known.encode(text or "", add_special_tokens=False).ids, 1]
    assert packing.pack(docs.limit(0), packing.default_ranks()).count() == 0


def test_benchmark_items_are_found_with_some_words_changed(spark):
    items = [(k, " ".join(words(100 + k, 20 + 15 * k))) for k in range(5)] + [(9, None), (10, "")]
    changed = items[3][1].split()
    changed[5:60:9] = ["other"] * len(changed[5:60:9])
    texts = [(1, " ".join([*words(7, 90), items[0][1].upper(), *words(8, 30)])), (2, " ".join([*words(9, 41), *changed])),
             (3, " ".join(words(10, 300))), (4, None), (5, ""), (6, items[4][1]), (6, items[4][1])]
    docs, benchmark = frame(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_leaks(docs, benchmark).select("doc_id", F.inline("leaks")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 0), (2, 3), (6, 4), (6, 4)]
    assert decontamination.drop_leaking(docs, benchmark).columns == docs.columns
    assert decontamination.drop_leaking(docs, benchmark.limit(0)).count() == len(texts)
    assert decontamination.drop_leaking(docs.limit(0), benchmark).count() == 0


def test_benchmark_items_are_found_beside_each_other(spark):
    """A made-up list of short questions, one after another."""
    items = [(k, " ".join(words(300 + k, 10))) for k in range(60)]
    docs = frame(spark, [(1, "\n".join(t for _, t in items)), *((k, " ".join(words(400 + k, 200))) for k in range(2, 30))])
    found = decontamination.benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.select("doc_id", F.inline("leaks")).collect()) == [(1, k) for k in range(60)]


def test_part_of_a_long_benchmark_item_is_found(spark):
    """Half of a long item, and one of two texts that share an id."""
    long, one, two = words(500, 200), words(501, 40), words(502, 41)
    items = [(1, " ".join(long)), (2, " ".join(one)), (2, " ".join(two))]
    texts = [(1, [*words(503, 60), *long[50:150], *words(504, 60)]), (2, [*words(505, 30), *one]), (3, one + two), (4, words(506, 300))]
    docs = frame(spark, [(k, " ".join(x)) for k, x in texts])
    found = decontamination.benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.select("doc_id", F.inline("leaks")).collect()) == [(1, 1), (2, 2), (3, 2)]


def test_longest_common_subsequence():
    assert decontamination.common_subsequence(np.array([1, 2, 3, 2, 4]), np.array([2, 9, 3, 4, 4])) == 3


def test_toxic_words_are_learnt_and_located(spark):
    """Invented insults stand in for toxic words."""
    texts = [(k, " ".join([*words(k, 40), *(["grumblefoo", *words(700 + k, 3), "vexbarian"] if k % 3 == 0 else []), *words(900 + k, 10)])) for k in range(240)]
    docs, labels = frame(spark, [*texts, (500, None), (501, "")]), spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(240)] + [(3, None)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit(docs, labels)).collect()
    for r in scored:
        toxic = r["doc_id"] < 240 and r["doc_id"] % 3 == 0
        assert (r["toxicity"] >= toxicity.THRESHOLD) == toxic
        assert bool(r["toxic_spans"]) == toxic
    span, text = next((r["toxic_spans"][0], r["text"]) for r in scored if r["doc_id"] == 3)
    assert text[span["start"] : span["end"]] in ("grumblefoo", "vexbarian")
    assert toxicity.fit(docs, labels.limit(0)) is None
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == docs.count()


def test_language_needs_fewest_phrases(spark):
    samples = {"aa": " ".join(words(1, 900)), "bb": " ".join("".join(reversed(w)).translate(str.maketrans("abcd", "éstu")) for w in words(2, 900))}
    texts = frame(spark, [(1, "bad cafe face"), (2, "sés tué"), (3, None), (4, "12 !"), (5, "a" * 50_000)])
    got = {r["doc_id"]: r for r in language.identify_language(texts, samples).collect()}
    assert [got[k]["lang_pred"] for k in range(1, 6)] == ["aa", "bb", "und", "und", "aa"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert {r["lang_pred"] for r in language.identify_language(texts, {}).collect()} == {"und"}


def test_languages_of_one_large_script_are_told_apart(spark):
    """Two made-up languages use the same 2,000 letters in other orders; passages start anywhere in the labelled texts."""
    rng = np.random.default_rng(7)
    letters = np.array([chr(0x4E00 + k) for k in range(2000)])
    vocabulary = {lang: ["".join(rng.choice(letters, 3)) for _ in range(700)] for lang in ("one", "two")}
    texts = [(k, " ".join(rng.choice(vocabulary[lang], 150)), lang) for k in range(240) for lang in [("one", "two")[k % 2]]]
    docs = spark.createDataFrame([*texts, (999, "", "one"), (998, None, "two"), (None, "x", "two")], "doc_id long, text string, lang string")
    samples = language.labelled_samples(docs)
    assert set(samples) == {"one", "two"} and all(len(x) <= language.SAMPLE_DOCS * (language.SAMPLE_CHARS + 1) for x in samples.values())
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify_language(docs, samples).collect()}
    assert all(got[k] == lang for k, _, lang in texts)


def test_phrases_are_counted_as_by_plain_search():
    samples = ("abra cadabra ébène", "lorem ipsum dolor")
    for text in ("cadabra", "ébène dolor", "zzz abra", "a"):
        for found, sample in zip(language.phrase_counts([text], samples)[0][0], samples, strict=True):
            inside, phrase, ended = sample.encode(), b"", 0
            for k in range(len(text.encode())):
                letter = text.encode()[k : k + 1]
                if phrase + letter in inside:
                    phrase += letter
                else:
                    ended, phrase = ended + 1, letter if letter in inside else b""
            assert found == ended


def test_suffix_automaton_knows_exactly_the_substrings():
    text = np.array([0, 1, 0, 0, 1, 2, 0, 1, 0])
    table = language.suffix_automaton(text, 3)

    def known(word):
        state = 0
        for letter in word:
            state = table[state, letter]
            if not state:
                return False
        return True

    inside = {tuple(text[a:b]) for a in range(9) for b in range(a + 1, 10)}
    assert all(known(w) == (w in inside) for n in (1, 2, 3, 4) for w in np.ndindex(*[3] * n))


def test_strict_patterns_match_plain_regular_expressions(spark):
    """All addresses and numbers are made up for the test."""
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    texts = [None, "", "a@b.c_d@e.f x.y@z.q.r@s.t a@@b.c", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.004", "4" * 50_000,
             "é🙂 +1 (389) 555-5010, 4111 1111 1111 1111; 4111 1111 1111 1112", "+49 30 1234567 b." * 3]

    def valid(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        doubled = [d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))]
        return {"email": True, "ip": kind == "ip" and all(int(x) < 256 for x in value.split(".")), "card": 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]

    docs = frame(spark, list(enumerate(texts)))
    for r in personal_data.with_base_spans(docs).collect():
        want = sorted((m.start(), k, m.end()) for k, (kind, p) in enumerate(plain.items()) for m in re.finditer(p, texts[r["doc_id"]] or "") if valid(kind, m[0]))
        assert [(x["start"], x["order"], x["end"]) for x in r["base"]] == want
    assert personal_data.personal_data(docs.limit(0)).count() == 0


def test_trees_find_numbers_that_the_strict_patterns_miss(spark):
    """All numbers and addresses are made up for the test."""
    rng = np.random.default_rng(3)

    def number():
        return "".join(map(str, rng.integers(1, 10, 10)))

    learnt = [(k, f"{' '.join(words(k, 12))} +1 ({n[:3]}) {n[3:6]}-{n[6:]} and version {k % 7}.{k % 10}.{k % 13} of 2023-0{k % 9 + 1}-1{k % 10} x{k}@mail.example.com") for k in range(600) for n in [number()]]
    phones = [(1000 + k, f"call {n[:3]}-{n[3:6]}-{n[6:]} now") for k in range(60) for n in [number()]]
    others = [(2000 + k, f"see version {k % 9}.{k}.{k % 4} of 2021-0{k % 9 + 1}-2{k % 10}, price {k}.{k % 10}5") for k in range(60)]
    found = {r["doc_id"]: r for r in personal_data.personal_data(frame(spark, [*learnt, *phones, *others, (3000, None), (3001, ""), (3002, "call ab555-123-4567 or 555-123-4567cd"), (3003, "1 " * 60_000)])).collect()}
    assert sum([x["value"] for x in found[k]["added"]] == [text[5:17]] for k, text in phones) >= 54
    assert not any(found[k]["added"] for k, _ in others)
    assert all(len(found[k]["base"]) == 2 and not found[k]["added"] for k, _ in learnt)
    assert found[3000]["added"] == found[3001]["added"] == found[3002]["added"] == []
    assert len(found) == 724


def test_trees_learn_from_every_text(spark):
    """Long texts and any number of them take part. The number and address are made up for the test."""
    text = "call +1 (212) 333-4455 or write to x@mail.example.com, version 1.22.333.4"
    weight = lambda texts: personal_data.counted_cases(frame(spark, [*enumerate(texts)])).groupBy().sum("weight").first()[0]
    one = weight(["word " * 5000 + text])
    assert one > 20
    assert weight([text] * 4100) == 4100 * one


def test_licences_are_stated_or_inherited(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c.py", "x = 1"), ("a/b/d.py", "# Licensed under the Apache License, Version 2.0"),
             ("e/f.py", None), ("COPYING", "GNU General Public License, version 3"), (None, "MIT License"), ("a/b/c.py", "x = 1")]
    found = {r["path"]: (r["license"], r["stated_in"]) for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c.py": ("MIT", "a/LICENSE"), "a/b/d.py": ("Apache-2.0", "a/b/d.py"),
                     "e/f.py": ("GPL-3.0", "COPYING"), "COPYING": ("GPL-3.0", "COPYING")}


def test_whole_licences_headers_and_identifiers_are_told_apart(spark):
    full = {path.stem: path.read_text() for path in licenses.TEXTS.glob("*.txt")}
    gnu = """/* tool.c - a made-up program
 *
 * Copyright (C) 2001 A. Writer
 *
 * This {kind} is free software; you can redistribute it and/or
 * modify it under the terms of the GNU {name} Public License
 * as published by the Free Software Foundation; either version {version}
 * of the License, or (at your option) any later version.
 *
 * This {kind} is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU {name} Public License for more details.
 */
int main() {{ return 0; }}
"""
    texts = {f"{name}/LICENSE": (name, "Copyright (c) 2001 A. Writer\n\n" + text) for name, text in full.items()}
    texts |= {f"{name}/top/COPYING": (name, "\n".join(full[name].split("\n")[:12])) for name in ("GPL-2.0", "GPL-3.0", "AGPL-3.0", "LGPL-2.1")}
    for license, name, version in (("GPL-2.0", "General", 2), ("GPL-3.0", "General", 3), ("LGPL-2.1", "Lesser General", 2.1), ("AGPL-3.0", "Affero General", 3)):
        texts[f"{license}.c"] = license, gnu.format(kind="program", name=name, version=version)
    for k, expression in enumerate(("GPL-2.0-only", "MIT", "(MIT OR Apache-2.0)", "GPL-2.0-or-later WITH Classpath-exception-2.0")):
        texts[f"{k}.h"] = expression, f"/* SPDX-License-Identifier: {expression} */\nint x;"
    files = [(path, text) for path, (_, text) in texts.items()] + [("ISC/below/x.js", "let x = 1")]
    found = {r["path"]: r["license"] for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {path: license for path, (license, _) in texts.items()} | {"ISC/below/x.js": "ISC"}


def test_similarity_to_licence_texts_is_the_cosine_of_plain_vectors(spark):
    """A made-up file that holds half of one licence and a line of another, and program text that no licence has."""
    def runs(text):
        terms = re.findall(r"[a-z]+(?:-[a-z]+)*|[0-9]+(?:[.][0-9]+)*", text.lower())
        return set(zip(terms, terms[1:], terms[2:], strict=False))

    forms = [(license, runs(text)) for license, text in licenses.license_forms()]
    squares = {run: np.log((len(forms) + 1) / n) ** 2 for run, n in collections.Counter(x for _, form in forms for x in form).items()}

    def size(some):
        return sum(squares[x] for x in some)

    full = (licenses.TEXTS / "MIT.txt").read_text()
    text = full[: len(full) * 2 // 3] + "\nGNU General Public License Version 2\nlet x be the sum of all other values"
    held = runs(text) & set(squares)
    want = max((size(held & form) / np.sqrt(size(held) * size(form)), license) for license, form in forms)
    files = spark.createDataFrame([("a", text), ("a", text), ("b", ""), ("c", None), ("d", "license")], "path string, text string")
    found = licenses.match_texts(files).collect()
    assert [(r["path"], r["license"]) for r in found] == [("a", want[1])]
    assert abs(found[0]["similarity"] - want[0]) < 1e-6


def test_unmarked_turns_take_their_role_from_their_neighbours(spark):
    """The chats are made up for the test."""
    chats = [(k, f"User: question {k}?\n\nAssistant: first line\nsecond line\n\n{'User: ' * (k % 2)}more", ["+user", "+assistant", "assistant", "+user"]) for k in range(40)]
    labelled = spark.createDataFrame(chats, "id long, text string, line_roles array<string>")
    odd = spark.createDataFrame([(1, "Human: hi\n\nwell\nhello\n\nwhat?"), (2, None), (3, " ")], "id long, text string")
    got = {r["id"]: r for r in transcripts.recover_turns(odd, transcripts.fit_roles(labelled)).collect()}
    assert [(t["role"], t["text"]) for t in got[1]["turns"]] == [("user", "hi"), ("assistant", "well\nhello"), ("user", "what?")]
    assert got[2]["turns"] == got[3]["turns"] == [] and got[2]["rendered"] == ""


def test_turns_keep_all_words_and_blank_lines(spark):
    """A made-up chat whose turns hold code, an empty line and words that look like speaker markers."""
    chats = [(k, f"User: question {k}?\n\nAssistant: first\n\n    second\nAnswer: {k}\n\nUser: more?", ["+user", "+assistant", "assistant", "assistant", "+user"]) for k in range(40)]
    labelled = spark.createDataFrame(chats, "id long, text string, line_roles array<string>")
    turns = [("user", "sum?\n"), ("assistant", "  def f():\n\n\n        return 42\nAnswer: 42\nA"), ("user", "  thanks?")]
    text = "User: sum?\n\nAssistant:" + turns[1][1] + "\n\nUser:" + turns[2][1] + "\n" + " " * 100_000
    found = transcripts.recover_turns(spark.createDataFrame([(1, text)], "id long, text string"), transcripts.fit_roles(labelled)).first()["turns"]
    assert [t["role"] for t in found] == ["user", "assistant", "user"]
    assert [t["text"].split() for t in found] == [t.split() for _, t in turns]
    assert "\n\n\n        return" in found[1]["text"]


@pytest.mark.parametrize("drop", ["toxic", "exact", "near", "leaking"])
def test_kept_documents_are_unchanged(spark, drop):
    """Columns that bear names of the operators' own results keep their values."""
    kind = "doc_id long, text string, toxicity double, leaks string, row string, _id long, text_sha256 string, component_id int, kept boolean"
    docs = spark.createDataFrame([(k, " ".join(words(k, 40)), 0.25, "own", "r", 5, "sha", 3, False) for k in range(30)] + [(40, None, None, None, None, None, None, None, None)], kind)
    labels = spark.createDataFrame([(k, k % 2) for k in range(30)], "doc_id long, toxic int")
    items = spark.createDataFrame([(1, " ".join(words(99, 30)))], "item_id long, text string")
    kept = {
        "toxic": lambda: toxicity.drop_toxic(docs, labels, threshold=1.1),
        "exact": lambda: exact_copies.drop_exact_copies(docs),
        "near": lambda: near_copies.drop_near_copies(docs),
        "leaking": lambda: decontamination.drop_leaking(docs, items),
    }[drop]()
    assert kept.schema == docs.schema
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, docs.collect()))


def test_very_long_blanks_are_packed(spark):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a" + blank * n + tail for blank in (" ", "\n", "\t ") for n, tail in ((11_000, "b"), (11_000, ""), (10_000, "\u00a0x"))]
    rows = packing.pack(frame(spark, enumerate(texts)), packing.default_ranks()).orderBy("doc_id", "start").collect()
    for key, text in enumerate(texts):
        assert [i for r in rows if r["doc_id"] == key for i in r["ids"]] == [*known.encode(text, add_special_tokens=False).ids, 1]
    long = packing.pack(frame(spark, [(1, "a" + " " * 2_000_000 + "b")]), packing.default_ranks())
    assert long.agg(F.sum("length") == F.max("doc_tokens")).first()[0]


def test_toxic_chain_runs_over_the_whole_text():
    """The probabilities of a long chain equal those summed over all ways to label it."""
    emission, moves = np.random.default_rng(2).normal(0, 1, (2, 9)), np.array([[0.3, -1.0], [0.2, 0.9]])
    full = np.array([[True] * 9, [True] * 6 + [False] * 3])
    got = toxicity._marginals(np.where(full, emission, 0), full, moves)
    for row, n in ((0, 9), (1, 6)):
        ways = np.array(list(np.ndindex(*[2] * n)))
        weight = np.exp((ways * emission[row, :n]).sum(1) + moves[ways[:, :-1], ways[:, 1:]].sum(1))
        assert np.allclose(got[row, :n], (weight[:, None] * ways).sum(0) / weight.sum())
