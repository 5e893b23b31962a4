"""Corpus operators against brute-force versions, on made-up documents with odd rows."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from vigil.llm.languages import fit_language_filters, predict_languages
from vigil.llm.licences import TELLING, compiled, licence_notices, standard_templates
from vigil.llm.line_runs import remove_repeated_lines
from vigil.llm.near_duplicates import BANDS, ROWS, minima, near_duplicate_groups, shingle_hashes
from vigil.llm.packing import packed_sequences, packing_plan
from vigil.llm.phrase_index import build_index, contamination, passage_matches
from vigil.llm.quality import quality_rules
from vigil.llm.repeated_passages import remove_repeated_passages
from vigil.llm.surrogates import replace_personal_data
from vigil.llm.toxicity import fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bits long, row string, `n` long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _texts():
    """Made-up texts: prose, exact and near copies, shared passages and lines, repeats, odd and long ones."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefgäéñ", k=rng.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared, line = prose(45), prose(9)
    texts = ["\n".join(prose(rng.randint(3, 30)) for _ in range(rng.randint(1, 9))) for _ in range(60)]
    texts += texts[:5] + [shared + " " + prose(30), prose(12) + "\n" + shared + "\t " + prose(3), f"{shared}  {shared}"]
    for t in texts[5:12]:  # near copies with one or two words changed
        words = t.split(" ")
        for _ in range(rng.randint(1, 2)):
            words[rng.randrange(len(words))] = "Changed"
        texts.append(" ".join(words))
    texts += [line + "\n" + prose(25) + "\n\n" + line, "\n\n" + line, "a b\nc d\ne f g\n" + prose(9), "x\na b\nc d\ne f g"]
    return texts + [None, "", " \t\r\n", "one", "one", "no no " * 40, "€ 漢字 ß x", prose(6000), "a\x1cb \x0bc", "a ~ b~c ~~ ~5",
                    line + "\nles\n \nx", "q\n" + line + "\nles\n \nx\nz", "a b c\nd\ne f g\ny", "z\na b c\nd\ne f g\nx"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", len(t or ""), 1, "x", 2) for i, t in texts.items()]
    return spark.createDataFrame(rows + rows[:2] + [(None, "a text without an id", None, None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df, *columns):
    """One entry per id; repeated rows must agree."""
    found = {}
    for r in df.collect():
        value = tuple(r[c] for c in columns)
        assert found.setdefault(r["doc_id"], value) == value
    return found


@pytest.mark.parametrize("block", [4000, 3])
def test_near_duplicates_match_all_pairs(monkeypatch, docs, texts, none, block):
    monkeypatch.setattr("vigil.llm.near_duplicates.BLOCK", block)  # small ones spread a family over several tasks
    sets = {}
    for i, t in texts.items():
        w = WORD.findall((t or "").translate(LOWER))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    got = _by_id(near_duplicate_groups(docs), "n_shingles", "component_id", "kept")
    assert got.pop(None) == (1, None, True)
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert len(set(root.values())) <= len(sets) - 8
    assert near_duplicate_groups(none).count() == 0


def test_near_copies_meet_behind_other_texts(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefgh", k=8))
    least = lambda text: minima(next(shingle_hashes(pa.array([text]))))
    words = [word() for _ in range(100)]
    text = " ".join(words)
    parts = [" ".join(words[k:k + 5]) for k in range(96)]
    holders = np.array([least(p) for p in parts]).argmin(axis=0)
    texts = []
    for band in range(BANDS):  # a made-up text with a smaller id that shares this band and little else
        places, other = slice(band * ROWS, (band + 1) * ROWS), ""
        while not other or (least(other)[places] != least(text)[places]).any():
            other = " ".join(f"{parts[k]} {word()}" for k in sorted(set(holders[places]), key=lambda _: rng.random()))
        texts.append(other)
    rows = list(enumerate([*texts, text, text + " end"]))
    got = _by_id(near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent=85), "component_id")
    assert got == {i: (min(i, BANDS),) for i, _ in rows}


def test_repeated_passages_match_a_scan_in_order(docs, texts, none):
    want, seen = {}, set()
    for i, t in texts.items():
        w = WORD.findall(t or "")
        gone = [False] * len(w)
        for s in range(len(w) - 19):
            window = tuple(w[s:s + 20])
            if window in seen:
                gone[s:s + 20] = [True] * 20
            seen.add(window)
        want[i] = (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
    got = _by_id(remove_repeated_passages(docs), "n_words", "n_removed", "text")
    assert got.pop(None)[1] == 0 and got == want and sum(n for _, n, _ in want.values()) > 200
    assert remove_repeated_passages(none).count() == 0


def test_repeated_rows_in_other_partitions_are_no_earlier_copies(spark):
    text = " ".join(f"w{k}" for k in range(50))
    rows = spark.createDataFrame([(1, text)], "doc_id long, text string")
    apart = rows.union(rows).union(spark.createDataFrame([(2, text)], "doc_id long, text string"))
    assert sorted((r.doc_id, r.n_removed) for r in remove_repeated_passages(apart).collect()) == [(1, 0), (1, 0), (2, 50)]


def test_repeated_lines_match_a_scan_in_order(docs, texts, none):
    want, seen = {}, set()
    for i, t in texts.items():
        parts = re.findall(r"[^\n]+\n*", t or "")
        lines, gone = [p.rstrip("\n") for p in parts], [False] * len(parts)
        for a in range(len(lines)):
            words = 0
            for b in range(a, len(lines)):
                words += len(WORD.findall(lines[b]))
                if words >= 6:
                    run = tuple(lines[a:b + 1])
                    if run in seen:
                        gone[a:b + 1] = [True] * len(run)
                    seen.add(run)
        want[i] = (len(lines), sum(gone), "".join(p for p, g in zip(parts, gone) if not g) if any(gone) else t)
    out = remove_repeated_lines(docs)
    got = _by_id(out.select("row.doc_id", "n_lines", "n_removed", "text"), "n_lines", "n_removed", "text")
    got.pop(None)
    assert got == want and sum(n for _, n, _ in want.values()) > 10
    assert out.select("row.row", "row.n").where("row = 'x'").count() == len(texts) + 2
    assert remove_repeated_lines(none).count() == 0


@pytest.mark.parametrize("few", [10_000, 0])
def test_quality_counts_match_and_odd_ones_out_are_rejected(monkeypatch, spark, docs, texts, none, few):
    monkeypatch.setattr("vigil.llm.quality.FEW_GROUPS", few)  # with 0, documents are shuffled to their group's estimate
    want = {}
    for i, t in texts.items():
        w = WORD.findall(t or "")
        windows = [tuple(w[k:k + 8]) for k in range(len(w) - 7)]
        uses, inside = Counter(windows), set()
        for k, window in enumerate(windows):
            if uses[window] > 1:
                inside |= set(range(k, k + 8))
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        want[i] = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(inside),
                   len(w) < 20 or 100 * len(inside) > 30 * len(w))
    got = _by_id(quality_rules(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    got.pop(None)
    assert got == want
    assert quality_rules(none).count() == 0
    rng = random.Random(1)
    prose = lambda: " ".join("".join(rng.choices("etaoinshr", k=rng.randint(2, 9))) for _ in range(150))
    rows = [(i, prose() if i % 20 else prose().replace(" ", "$$ % "), "en", "s", 0, 0, "", 0) for i in range(400)]
    kept = _by_id(quality_rules(spark.createDataFrame(rows, SCHEMA)), "kept")
    assert {i for i, (k,) in kept.items() if not k} == set(range(0, 400, 20))


def test_packing_round_trip(spark, docs, texts, none):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packed_sequences(docs, path, with_ids=True).collect()
    tokenizer, pieces, sequences = Tokenizer.from_file(path), {}, {}
    for r in rows:
        assert len(r.ids) == r.length <= 2048
        pieces.setdefault(r.doc_id, {})[r.piece] = r.ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, t in texts.items():
        ids = [x for k in sorted(pieces[i]) for x in pieces[i][k]]
        assert ids == tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert packed_sequences(none, path).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_packing_plan_places_every_piece_once(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 64, 100])
    counts = {n: rng.randint(0, 60) for n in rng.sample(range(1, capacity + 1), rng.randint(1, 10))}
    bins, placed = {}, Counter()
    for length, first, end, sequence, each, offset in packing_plan(counts, capacity):
        assert first == placed[length]
        placed[length] = end
        for k in range(end - first):
            bins.setdefault(sequence + k // each, []).append((offset + k % each * length, length))
    assert all(placed[n] == c for n, c in counts.items())
    for parts in bins.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    total = sum(n * c for n, c in counts.items())
    assert len(bins) <= max(1.5 * total / capacity + 1, sum(c for n, c in counts.items() if 2 * n > capacity) + total / capacity + 1)


def test_contamination_matches_a_scan(spark, docs, texts, none):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    items = {1: " ".join(texts[3].split()[:14]).upper(), 2: "one", 3: None, 4: "!?", 5: " ".join((texts[60] or "").split()[2:13]), 20: texts[7]}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    want = {}
    for i, t in texts.items():
        w, hit, found = split(t), set(), set()
        for item, text in items.items():
            q = split(text)
            for k in range(max(1, len(q) - 9)) if q else ():
                window = q[k:k + 10]
                for s in range(len(w) - len(window) + 1):
                    if w[s:s + len(window)] == window:
                        hit |= set(range(s, s + len(window)))
                        found.add(str(item))
        want[i] = (len(w), len(hit), sorted(found), bool(hit))
    got = {i: (*v[:2], list(v[2]), v[3]) for i, v in _by_id(contamination(docs, benchmark), "n_words", "n_hit", "items", "contaminated").items()}
    got.pop(None)
    assert got == want and sum(c for *_, c in want.values()) >= 5
    assert contamination(none, benchmark).count() == 0
    assert not contamination(docs, benchmark.limit(0)).where("contaminated").count()


def test_proximity_matches_ignore_order(spark):
    docs = spark.createDataFrame([(1, "alpha x beta y gamma"), (2, "gamma beta q q q q q q alpha"), (3, "gamma alpha beta")], "doc_id long, text string")
    query = spark.createDataFrame([(9, "alpha beta gamma")], "item_id long, text string")
    index = build_index(docs)
    assert {r.doc_id for r in passage_matches(index, query, distance=4).collect()} == {1, 3}
    assert not passage_matches(index, query).count()
    # The nearest "beta" of document 2 stands at the end of document 1.
    docs = spark.createDataFrame([(1, "x beta"), (2, "alpha x x beta"), (3, "beta beta")], "doc_id long, text string").coalesce(1)
    query = spark.createDataFrame([(9, "alpha beta")], "item_id long, text string")
    assert [r.doc_id for r in passage_matches(build_index(docs), query, distance=4).collect()] == [2]


def test_languages_and_toxicity_on_held_out_texts(spark, none):
    rng = random.Random(2)
    parts = {"aa": "ka lo mi tu re".split(), "bb": "sch ein ung ver keit".split(), "cc": "ñe ión aje rrí oso".split()}
    text = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))
    rows = []
    for i in range(900):  # made-up insults mark the toxic texts
        lang, toxic = rng.choice(list(parts)), int(i % 5 == 0)
        rows.append((i, text(lang, 40) + (" zork blat " + text(lang, 5) + " grum" if toxic else ""), lang, toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    odd = spark.createDataFrame([(1000, None), (1001, "12 !"), (1002, ""), (None, text("bb", 9))], "doc_id long, text string")
    test = table.where("doc_id >= 600").select("doc_id", "text").unionByName(odd)
    languages = {r.doc_id: (r.lang_pred, r.score) for r in predict_languages(test, fit_language_filters(table.where("doc_id < 600"))).collect()}
    assert all(languages[i][0] == rows[i][2] for i in range(600, 900)) and languages[None][0] == "bb"
    assert all(languages[i] == ("und", 0.0) for i in (1000, 1001, 1002)) and all(0 <= s <= 1 for _, s in languages.values())
    scores = {r.doc_id: r.score for r in score_toxicity(test, fit_toxicity(table.where("doc_id < 600"))).collect()}
    assert sum((scores[i] >= 0.5) == bool(rows[i][3]) for i in range(600, 900)) >= 290
    assert scores[1000] == scores[1002] < 0.5
    # A group of equal texts is drawn in proportion: both labels are in a sample of half the rows.
    same = spark.range(400).selectExpr("id as doc_id", "if(id % 2 = 0, 'zork', 'mild') as text", "int(id % 2 = 0) as toxic")
    for size in (100, 200):
        drawn = score_toxicity(same.where("doc_id < 2"), fit_toxicity(same, training_texts=size)).collect()
        assert {r.doc_id: r.score > 0.5 for r in drawn} == {0: True, 1: False}
    assert {r.lang_pred for r in predict_languages(test, fit_language_filters(none)).collect()} == {"und"}


def test_surrogates_keep_kind_format_and_identity(spark, none):
    # Made-up persons, numbers and secrets.
    texts = ["Write to Ann.Lee@mail.example or call +1 (212) 555-0100.", "ann.lee@mail.example, +1 (212) 555-0199", "Mrs. Ann Smith met Mr. Smith; 王芳女士",
             "card 4111 1111 1111 1111 and 4111111111111111, not 1234567890123456", 'password=3f9a8b7c6d from 10.1.2.3', None, "", "nothing here"]
    rows = {r.doc_id: r for r in replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").collect()}
    mail = re.search(r"(\S+@example\.org) or", rows[0].text)[1]
    assert rows[1].text.startswith(mail + ",")
    phones = [re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", rows[i].text)[0] for i in (0, 1)]
    assert len({*phones, "+1 (212) 555-0100", "+1 (212) 555-0199"}) == 4
    woman, man = re.fullmatch(r"Mrs\. (\w+na \w+) met Mr\. (\w+); [一-鿿]{2,}女士", rows[2].text).groups()
    assert woman.split()[1] == man != "Smith" and "王芳" not in rows[2].text
    spaced, plain = re.fullmatch(r"card ([\d ]{19}) and (\d{16}), not 1234567890123456", rows[3].text).groups()
    assert spaced.replace(" ", "") == plain != "4111111111111111"
    digits = [int(x) for x in reversed(plain)]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert re.fullmatch(r"password=[0-9a-f]{10} from (\d+\.){3}\d+", rows[4].text) and "3f9a8b7c6d" not in rows[4].text
    assert [rows[i].text for i in (5, 6, 7)] == texts[5:] and [rows[i].n_replaced for i in range(8)] == [2, 2, 3, 2, 2, 0, 0, 0]
    assert replace_personal_data(none, "k").count() == 0
    # Made-up numbers and secrets in other forms.
    forms = ["415-555-0132", "212.555.0100", "1 415 555 0133", "+14155550132", "+49 30 1234567", "+49 (0)30 7654321", "Password: hunter2hunter", "API_KEY=Zx81Zx82Zx83"]
    table = spark.createDataFrame([(i, f"see {t}, thanks") for i, t in enumerate(forms)], "doc_id long, text string")
    for r in replace_personal_data(table, "k").collect():
        value = re.split("[=:] ?", forms[r.doc_id])[-1]
        assert r.n_replaced == 1 and value not in r.text and len(r.text) == len(forms[r.doc_id]) + 12
        assert r.doc_id > 5 or re.sub(r"\d", "0", r.text) == re.sub(r"\d", "0", f"see {forms[r.doc_id]}, thanks")


def test_licences_are_found_by_their_wording(spark, docs, none):
    texts = ["Some prose.\nReleased under the MIT license", "licensed under the apache license version 2.0!\nMore text", "This mentions a license only.", None, "",
             "Intro.\n\nPermission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted,\nprovided that the above "
             "copyright notice and this permission notice appear in all copies.\n\nEnd."]
    rows = {r.doc_id: r for r in licence_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [rows[i].licences for i in range(6)] == [["MIT"], ["Apache-2.0"], [], [], [], ["ISC"]]
    assert rows[0].best == 1.0 and rows[2].best is None
    grant = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
             "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.\n")
    rest = "\nThis program is distributed in the hope that it will be useful,\nbut WITHOUT ANY WARRANTY; without even the implied warranty of\nMERCHANTABILITY."
    wrapped = ["# " + (grant + rest).replace("\n", "\n# "), "Some words come first, and they go on\nfor a while. " + grant + rest[1:] * 2]
    found = licence_notices(spark.createDataFrame(list(enumerate(wrapped)), "doc_id long, text string")).collect()
    assert [r.licences for r in found] == [["GPL-3.0"]] * 2
    assert licence_notices(docs).count() == docs.count() and licence_notices(none).count() == 0


def test_similar_licences_are_told_apart(spark):
    notice = ("This {} is free software; you can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation; "
              "either version {} of the License, or (at your option) any later version.")
    bsd = ("Copyright (c) 2020, A Holder\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following "
           "conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this\n   list of conditions and the following disclaimer.\n")
    third = ("\n3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products derived from\n"
             "   this software without specific prior written permission.\n")
    title = "                    GNU {}GENERAL PUBLIC LICENSE\n                       Version {}\n\n Copyright (C) 1989 Free Software Foundation, Inc.\n Everyone is permitted to copy"
    cases = {
        notice.format("program", "GNU General Public License", "2"): ["GPL-2.0"], notice.format("program", "GNU General Public License", "3"): ["GPL-3.0"],
        notice.format("library", "GNU Lesser General Public License", "2.1"): ["LGPL-2.1"], notice.format("library", "GNU Library General Public License", "2"): ["LGPL-2.0"],
        notice.format("program", "GNU Affero General Public License", "3"): ["AGPL-3.0"],
        bsd: ["BSD-2-Clause"], bsd + third: ["BSD-3-Clause"],
        "This work is licensed under the GNU Lesser General Public License, version 2.1.": ["LGPL-2.1"],
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.": ["CC-BY-3.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": ["CC-BY-NC-4.0"],
        "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"], "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
        "                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/\n\n"
        "   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION\n": ["Apache-2.0"],
        title.format("", "2, June 1991"): ["GPL-2.0"], title.format("", "3, 29 June 2007"): ["GPL-3.0"],
        title.format("LESSER ", "2.1, February 1999"): ["LGPL-2.1"], title.format("AFFERO ", "3, 19 November 2007"): ["AGPL-3.0"],
        "Licensed under the Apache License, Version 1.1.": [], "Released under the XYZ License.": [],
    }
    found = licence_notices(spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.licences for r in found} == dict(enumerate(cases.values()))


def test_licence_coefficients_match_brute_force(spark):
    rng = random.Random(12)
    known = compiled(standard_templates())
    texts = []
    for _, passage in rng.sample(standard_templates(), 150):  # passages with a word left out, doubled or replaced
        words = passage.split(" ")
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = rng.choice(["", "and", "licence", "3", "lesser", words[0]])
        texts.append(" ".join(words))
    found = {r.doc_id: {n.passage: (n.licence, n.dice) for n in r.notices} for r in licence_notices(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\W_]+", text.lower())
        grams = {f"{a} {b}" for a, b in zip(words, words[1:])}
        fits = [t for t in known if set(t["needs"]) <= set(words) and not set(t["bars"]) & set(words)]
        dice, name = min(((-2 * len(grams & set(t["grams"])) / (len(grams) + t["n"]), t["licence"]) for t in fits), default=(0, ""))
        want = (name, pytest.approx(-dice)) if -dice >= 0.8 and any(x in text.lower() for x in TELLING) else None
        assert found[i].get(text) == want, text
    assert sum(bool(f) for f in found.values()) > 50


def test_one_person_and_one_number_keep_one_surrogate_in_every_spelling(spark):
    # Made-up persons and numbers.
    texts = ["王芳女士", "感谢王芳女士。", "请联系王芳女士!", "张小明先生", "(415) 555-0132", "+1 (415) 555-0132", "1-415-555-0132", "+49 (0)30 7654321", "+49 30 7654321",
             "Dr. Smith", "Mr. Smith's car", "Mr. O'Brien", "Prof. O’Brien", "Mr. Smith-Jones", "Mr JOHN SMITH", "John Smith", "Dr. John Smith", "Ms. Kim Lee", "Dr. Kim Lee"]
    rows = replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").collect()
    new = {texts[r.doc_id]: r.text for r in rows}
    assert all(r.n_replaced == 1 for r in rows)
    woman = new["王芳女士"]
    assert new["感谢王芳女士。"] == f"感谢{woman}。" and new["请联系王芳女士!"] == f"请联系{woman}!" and len(woman) == 5 and "王芳" not in woman
    assert re.fullmatch("[一-鿿]{3}先生", new["张小明先生"])
    number = new["(415) 555-0132"]
    assert new["+1 (415) 555-0132"] == f"+1 {number}" and new["1-415-555-0132"] == "1-" + number.replace("(", "").replace(") ", "-") and number != "(415) 555-0132"
    assert new["+49 (0)30 7654321"].replace("(0)", "") == new["+49 30 7654321"] != "+49 30 7654321"
    smith, obrien = new["Dr. Smith"].removeprefix("Dr. "), new["Mr. O'Brien"].removeprefix("Mr. ")
    assert new["Mr. Smith's car"] == f"Mr. {smith}'s car" and new["Prof. O’Brien"] == f"Prof. {obrien}"
    assert len({smith, obrien, new["Mr. Smith-Jones"].removeprefix("Mr. "), "Smith", "O'Brien", "Smith-Jones"}) == 6 and "Jones" not in new["Mr. Smith-Jones"]
    john = new["John Smith"]
    assert john.endswith(f" {smith}") and new["Dr. John Smith"] == f"Dr. {john}" and new["Mr JOHN SMITH"] == f"Mr {john.upper()}"
    assert new["Ms. Kim Lee"].removeprefix("Ms. ") == new["Dr. Kim Lee"].removeprefix("Dr. ")
