"""Every corpus operator against a plain version of what it promises, on small odd tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
import time
from collections import Counter
from zlib import crc32

import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from shoplens.llm import exact, language, lines, mixture, personal, pieces, quality, rules, simhash, substrings

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, kept string"
WORDS = "river stone garden window morning letter table silver mountain paper cloud engine".split()


def prose(seed: int, n: int) -> str:
    """Made-up text of ``n`` words on lines of twelve."""
    draw = random.Random(seed)
    words = [draw.choice(WORDS) + draw.choice(["", "s", "ed", "ing"]) + str(draw.randint(0, 30)) for _ in range(n)]
    return "\n".join(" ".join(words[i:i + 12]) for i in range(0, n, 12))


LONG = prose(1, 400)
TEXTS = [LONG, LONG.replace("river", "River", 1), LONG, prose(2, 90) + "\n" + LONG[:600], None, "", "", " \n\t ",
         "a", "one two three", "é½ 日本語 ▁ x", prose(3, 120), prose(3, 120) + " end", prose(4, 3000),
         "x" * 700, "ab " * 300, "Mail a.b@c.example or +1 (415) 555-0100, 10.0.0.1, 4111 1111 1111 1111"]


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls in every column, repeated rows, and columns named like the operators' own."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, len(t or ""), "large", "no")
            for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], rows[11], (None, LONG, None, None, None, None, None),
                                  (None, None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def given(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_repeated_substrings(docs, nothing, given):
    bodies = [(i, t.encode()) for i, t in given]
    seen = Counter(b[k:k + 200] for _, b in bodies for k in range(len(b) - 199))
    want = []
    for doc_id, body in bodies:
        gone = {j for k in range(len(body) - 199) if seen[body[k:k + 200]] > 1 for j in range(k, k + 200)}
        spans = sum(j - 1 not in gone for j in gone)
        want.append((doc_id, len(body), len(gone), spans, bytes(c for j, c in enumerate(body) if j not in gone)))
    got = [(r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
           for r in substrings.remove_repeats(docs).collect()]
    assert Counter(got) == Counter(want)
    assert substrings.remove_repeats(nothing).count() == 0


def test_pieces_match_the_library_and_cover_the_text(docs, nothing, given):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    want = Counter()
    for doc_id, text in given:
        ids = library.encode(text, add_bos=True, add_eos=True)
        want[doc_id, struct.pack(f"<{len(ids)}I", *ids), hashlib.sha256(library.decode(ids).encode()).hexdigest()] += 1
    rows = pieces.encode_documents(docs, path).collect()
    assert Counter((r["doc_id"], bytes(r["ids"]), r["decoded_sha256"]) for r in rows) == want
    assert pieces.encode_documents(nothing, path).count() == 0


def test_a_task_codes_texts_with_one_worker(docs):
    """A second worker would hold the model and its pieces in memory once more."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    plan = pieces.encode_documents(docs, path)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_piece_spans_with_character_rules():
    """With a character map and trimming, ids and spans are those the library gives."""
    proto = pieces.model_format.ModelProto.FromString(
        pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    folded = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    spec = pieces.model_format.ModelProto.FromString(folded).normalizer_spec
    proto.normalizer_spec.precompiled_charsmap = spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = True
    coder = pieces.PieceCoder(proto.SerializeToString())
    for text in ["ﬁ ½  Å  x　y ", "  a  b", "①②", "plain words", "​", ""]:
        ids, ends = coder.encode([text])[0]
        found = coder.whole.encode(text, return_type="proto").pieces
        assert ids[1:-1].tolist() == [p.id for p in found]
        assert [int(e) for e, p in zip(ends[1:-1], found, strict=True) if "<0x" not in p.piece] == [
            p.end for p in found if "<0x" not in p.piece]


def test_mixture_reaches_its_targets(spark, nothing):
    rows = [(i, " ".join(["w"] * (1 + i % 37)), None, None if i % 7 == 0 else f"s{i % 3}", None, None, None)
            for i in range(900)]
    docs = spark.createDataFrame([*rows, (1000, None, None, "s0", None, None, None)], SCHEMA)
    taken = mixture.copies(mixture.sized(docs)).collect()
    assert len(taken) == 901 and max(r["copies"] for r in taken) <= 3
    total = Counter()
    for r in taken:
        total[r["source"]] += r["copies"] * r["size"]
    assert all(abs(total[r["source"]] - r["target"]) <= 0.01 * r["target"] for r in taken)
    size = sum(r["size"] for r in taken)
    assert abs(sum({r["source"]: r["target"] for r in taken}.values()) - size) < 1e-3
    assert taken == mixture.copies(mixture.sized(docs)).collect()
    assert mixture.repeat_documents(docs).count() == sum(r["copies"] for r in taken)
    assert mixture.repeat_documents(nothing).count() == 0


def test_near_lines_leave_one(spark, nothing):
    line = "the quick brown fox jumps over the lazy dog while seven keen engineers watch the evening trains go by"
    line += " and wonder where all of these carriages may be heading at such a late hour of the day"
    docs = spark.createDataFrame(
        [(1, f"{line}\nshort", "a"), (2, f"own words that occur in no other place of the corpus at all\n{line}", "b"),
         (3, line.replace("seven", "eleven"), "c"), (4, None, None), (5, "short\n \nshorter", ""), (6, "\n \n", None)],
        "doc_id long, text string, id string")
    got = {r["doc_id"]: (r["text"], r["n_removed__"], r["id"]) for r in lines.drop_repeated_lines(docs).collect()}
    assert got == {1: (f"{line}\nshort", 0, "a"), 4: (None, 0, None), 5: (" \nshorter", 1, ""), 6: ("\n \n", 0, None), 3: ("", 1, "c"),
                   2: ("own words that occur in no other place of the corpus at all", 1, "b")}
    assert lines.drop_repeated_lines(nothing).count() == 0


def test_links_between_near_lines(spark):
    """Pairs of edited lines: at least 95 of 100 near ones end up in one group, and no others do."""
    draw = random.Random(11)
    texts = []
    for _ in range(300):
        line = prose(draw.randrange(10**6), 24).replace("\n", " ")
        texts.append(line)
        words = line.split()
        for i in draw.sample(range(24), draw.randrange(4)):
            words[i] = draw.choice(WORDS)
        texts.append(" ".join(words))
    sets = [{t[i:i + lines.SHINGLE] for i in range(len(t) - lines.SHINGLE + 1)} for t in texts]
    alike = lambda a, b: len(a & b) / len(a | b)
    near = {i for i in range(0, 600, 2) if alike(sets[i], sets[i + 1]) >= lines.SIMILARITY}
    assert 50 < len(near) < 290 and all(alike(sets[i], sets[j]) < 0.5 for i in range(0, 600, 2) for j in range(i))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    gone = {r["doc_id"] for r in lines.drop_repeated_lines(docs).filter("n_removed__ = 1").collect()}
    assert gone <= {i + 1 for i in near} and len(gone) >= 0.95 * len(near)


def test_unlike_lines_of_a_band_are_ruled_out(spark):
    """Of 100 edited copies of a line, made up for the test, only the two that are near remain as a pair."""
    base = prose(1, 60).split()
    texts = [" ".join(w if i % 4 else f"{k}x{i}y{k}z{k}" for i, w in enumerate(base)) for k in range(100)]
    texts.append(texts[0] + " end")
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, line string")
    members = lines.marked(rows).selectExpr("*", "1L as band", "id as root", "101L as size")
    assert [tuple(r) for r in lines.near_pairs(members).collect()] == [(0, 100)]
    sliced = members.selectExpr("* except (size)", f"{5 * lines.SLICE}L as size")
    assert [tuple(r) for r in lines.near_pairs(sliced).collect()] == [(0, 100)]


def test_long_lines_that_share_text_are_ruled_out(spark):
    """What long lines have in common doesn't hide by how much they differ."""
    draw = random.Random(12)
    part = lambda n: "".join(draw.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(n))
    shared = part(2000)
    texts = [shared + part(1000) for _ in range(20)]
    texts.append(texts[0][:-100] + part(100))
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, line string")
    members = lines.marked(rows).selectExpr("*", "1L as band", "id as root", "21L as size")
    assert [tuple(r) for r in lines.near_pairs(members).collect()] == [(0, 20)]


def test_near_lines_of_numbers(spark):
    """Lines that share their numbers but no word are near each other by all of their characters."""
    draw = random.Random(3)
    numbers = " ".join(str(draw.randint(100, 99999)) for _ in range(80))
    ends = ["these were extended hereafter, even between", "the seven trees need serene weather yet"]
    docs = spark.createDataFrame([(i, f"{numbers} {end}") for i, end in enumerate(ends)], "doc_id long, text string")
    assert {r["doc_id"]: r["n_removed__"] for r in lines.drop_repeated_lines(docs).collect()} == {0: 0, 1: 1}


def test_chains_of_near_lines(spark):
    """Of a line, an edit of it and an edit of the edit, one stays, though the first and the last aren't near."""
    draw = random.Random(8)
    rows = []
    for chain in range(40):
        text = "".join(draw.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(600))
        part = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
        steps = [text, part(45) + text[45:]]
        steps.append(steps[1][:-45] + part(45))
        rows += [(3 * chain + i, steps[k]) for i, k in enumerate(draw.sample(range(3), 3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"] for r in lines.drop_repeated_lines(docs).filter("n_removed__ = 0").collect()} == set(range(0, 120, 3))


def test_language_on_held_out_texts(spark, nothing):
    """Two made-up languages, told apart by their endings."""
    draw = random.Random(5)
    make = lambda end: " ".join(draw.choice("balkimtorensu") + draw.choice("aeiou") + draw.choice("lmnrst") + end for _ in range(60))
    known = spark.createDataFrame([(make(e), n) for _ in range(60) for e, n in (("ung", "x"), ("eau", "y"))], "text string, lang string")
    test = spark.createDataFrame([(i, make("ung" if i % 2 else "eau")) for i in range(40)] + [(97, "² ½ ①②"), (98, "12 !"), (99, None)],
                                 "doc_id long, text string")
    idf = language.inverse_frequencies(known)
    got = {r["doc_id"]: r for r in language.predict_language(test, idf, language.fit_centroids(known, idf)).collect()}
    assert all(got[i]["lang_pred"] == "yx"[i % 2] and 0 <= got[i]["score"] <= 1 for i in range(40))
    assert got[97]["lang_pred"] == got[98]["lang_pred"] == got[99]["lang_pred"] == "und"
    assert language.fit_centroids(nothing.filter("lang is not null"), idf) == []


@pytest.mark.parametrize("key_bits", [64, 2])
def test_exact_groups(docs, nothing, given, key_bits):
    """Also where nearly all keys collide, so that texts chain entries apart."""
    groups: dict[str, list] = {}
    for doc_id, text in given:
        groups.setdefault(re.sub("[A-Z]", lambda m: m[0].lower(), text), []).append(doc_id)
    want = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want.update((i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    assert Counter(map(tuple, exact.exact_groups(docs, key_bits, 2).collect())) == want
    assert exact.exact_groups(nothing).count() == 0


def test_quality_classifier_learns(spark, nothing):
    good = [(i, prose(i, 80), "en", "s", 500) for i in range(80)]
    bad = [(100 + i, "### $$$ BUY!!! " * 30 + str(i), "en", "s", 500) for i in range(80)]
    docs = spark.createDataFrame([*good, *bad, (999, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(i < 100)) for i in [*range(40), *range(100, 140)]], "doc_id long, quality int")
    got = {r["doc_id"]: r["kept"] for r in quality.score_quality(docs, labels).collect()}
    assert len(got) == 161 and all(got[i] for i in range(80)) and not any(got[i] for i in range(100, 180))
    assert {r["score"] for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert quality.score_quality(nothing, labels).count() == 0


def test_rule_counts_and_cutoffs(spark, docs, nothing, given):
    want = Counter()
    for doc_id, text in given:
        words = words_of(text)
        windows = list(zip(words, words[1:], words[2:], strict=False))
        twice = {w for w, n in Counter(windows).items() if n > 1}
        worded = [line for line in text.split("\n") if words_of(line)]
        want[doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(worded) - len(set(worded)),
             len({i + k for i, w in enumerate(windows) if w in twice for k in range(3)})] += 1
    got = rules.with_features(docs).select("doc_id", *(f"{rules.FEATURES}.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")))
    assert Counter(map(tuple, got.collect())) == want
    labels = spark.createDataFrame([(i, 1) for i in range(17)], "doc_id long, quality int")
    kept = rules.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} >= {0, 3, 11, 13}
    assert rules.keep_good_documents(nothing, labels).count() == 0


def test_cutoffs_from_few_labels(spark):
    """230 good documents in each of four languages prove all rules; one language without spaces keeps the others."""
    measured = lambda i, lang, chars: (i, lang, (100, chars, 0, 10, 0, 0))
    schema = (f"doc_id long, lang string, {rules.FEATURES} struct<n_words:long,word_chars:long,n_symbols:long,"
              "n_lines:long,n_dup_lines:long,n_repeat_words:long>")
    labels = spark.range(3000).selectExpr("id as doc_id", "1 as quality")
    few = spark.createDataFrame([measured(i, "abcd"[i % 4], 500) for i in range(920)], schema)
    got = rules.fit_cutoffs(few, labels).collect()
    assert sorted(map(tuple, got)) == [(lang, 0.01, 10, 0.05, 0.05) for lang in "abcd"]
    junk = spark.createDataFrame([(5000, "a", (100, 500, 30, 10, 0, 0)), measured(5001, "a", 500)], schema)
    assert {r["doc_id"]: r["kept__"] for r in rules.judged(junk, rules.fit_cutoffs(few, labels)).collect()} == {
        5000: False, 5001: True}
    unspaced = spark.createDataFrame([measured(i, "z", 9000) for i in range(3000)], schema)
    assert list(map(tuple, rules.fit_cutoffs(unspaced, labels).collect())) == [("z", 0.01, None, 0.05, 0.05)]


def test_binomial_tail(spark):
    from math import comb
    row = spark.createDataFrame([(40, 3), (1000, 0), (300, 20)], "n long, k long").select(
        "n", "k", rules.binomial_tail("n", "k", 0.05).alias("p"))
    for r in row.collect():
        assert r["p"] == pytest.approx(sum(comb(r["n"], j) * .05 ** j * .95 ** (r["n"] - j) for j in range(r["k"] + 1)))


def test_personal_data_and_learned_contexts(spark, docs, nothing):
    """Made-up numbers: what follows a word that announces phone numbers is found without its exact form."""
    sample = {r["doc_id"]: r for r in personal.find_personal_data(docs).collect()}[16]
    assert [sample[f"n_{k}"] for k in personal.KINDS] == [1, 1, 1, 1]
    rows = [(i, f"Call hotline: +1 (415) 555-01{i:02d} today") for i in range(30)] + [(99, "hotline: (415) 555-0199"), (98, "room (415) 555-0199")]
    got = {r["doc_id"]: r for r in personal.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[99]["spans"] == "phone:9:23" and got[98]["spans"] == "" and got[5]["n_found"] == 0
    assert personal.find_personal_data(nothing).count() == 0


def test_contexts_of_copied_pages(spark):
    """Made-up numbers: copies of a page don't hide its context, and other uses of a word still count."""
    page = "\n".join(f"Call hotline: +1 (415) 555-01{i:02d} today, room +1 (415) 555-02{i:02d}" for i in range(10))
    rows = [(i, page) for i in range(200)] + [(300 + i, f"The room {i} is free") for i in range(30)]
    rows += [(900, "hotline: (415) 555-0199"), (901, "room (415) 555-0199")]
    got = {r["doc_id"]: r["spans"] for r in personal.find_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[900] == "phone:9:23" and got[901] == ""


def test_secrets_after_learned_contexts(spark):
    """Made-up keys: a word that announces random-looking ones gives away others; the same strings elsewhere stay."""
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'some words\n{WORDS[i]} token = "{key(i)}" and more') for i in range(12)]
    rows += [(50, "token=abcdefabcdef12"), (51, f"commit {key(51)} of the token"), (52, "abcdefabcdef12")]
    got = {r["doc_id"]: r for r in personal.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i]["n_secret"] == 1 for i in range(12)) and got[50]["spans"] == "secret:6:20"
    assert got[51]["spans"] == got[52]["spans"] == ""


def test_exact_forms_and_time_on_long_runs():
    """Base spans are those of the plain expressions, and a run of any sign takes linear time."""
    forms = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
    digits = lambda t: re.sub("[^0-9]", "", t)
    right = (lambda t: True, lambda t: all(int(p) <= 255 for p in t.split(".")),
             lambda t: 12 <= len(digits(t)) <= 19 and personal.luhn(digits(t)), lambda t: 9 <= len(digits(t)) <= 15)
    draw = random.Random(2)
    for _ in range(20_000):
        text = "".join(draw.choices("a@.+-( )0127 \n", k=draw.randrange(40)))
        want = sorted((m.start(), k, m.end()) for k, form in enumerate(forms) for m in re.finditer(form, text) if right[k](m[0]))
        assert personal.exact_spans(text) == want
    for part in ("7", "(", "x", "1.", "a@", "+1(", "- ", "1:", "=", "é"):
        text = "q@r " + part * 300_000
        begun = time.process_time()
        contexts = personal.Contexts(text)
        for start, _, _ in personal.loose_spans(text, personal.exact_spans(text)):
            contexts.before(start)
        personal.announcements(text)
        assert time.process_time() - begun < 10, part


def test_simhash_groups(docs, nothing, given):
    def fingerprint(text: str) -> int:
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        parts = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for _, t in given]
    group = list(range(len(given)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    least = {g: min((given[i][0] for i, h in enumerate(group) if h == g and given[i][0] is not None), default=None) for g in group}
    want = Counter((i, p, least[g]) for (i, _), p, g in zip(given, prints, group, strict=True))
    got = simhash.simhash_groups(docs).select("doc_id", "fp", "component_id").collect()
    assert Counter((i, p % (1 << 64), c) for i, p, c in got) == want
    assert simhash.one_per_group(docs).count() == len(set(group))
    assert simhash.simhash_groups(nothing).count() == 0


def test_line_signatures(spark):
    """Lines hashed together have the minima that each has by itself, and need no row per run of characters."""
    # Made-up lines: characters of one and two units, and one line longer than are hashed together.
    texts = ["made up for the test, é and 😀 😀", "x" * 40_000 + "yz", "one more line, made up", "0123456789" * 3]
    given = spark.createDataFrame(list(enumerate(texts)), "id long, line string").coalesce(1)
    bands = lines.banded(given)
    assert "Generate explode(sequence" not in bands._jdf.queryExecution().toString()
    units = F.encode("line", "UTF-16BE")
    runs = given.select("id", F.explode(F.expr("sequence(0, length(encode(line, 'UTF-16BE')) div 2 - 10)")).alias("at"), units.alias("u"))
    hashes = runs.select("id", F.hash(F.substring("u", 2 * F.col("at").cast("int") + 1, F.lit(20))).alias("h"))
    flips = [crc32(bytes([k])) - (1 << 31) for k in range(3)]
    first = hashes.groupBy("id").agg(*(F.min(F.col("h").bitwiseXOR(F.lit(x))).alias(f"m{k}") for k, x in enumerate(flips)))
    expected = {tuple(r) for r in first.select("id", F.xxhash64(F.lit(0), "m0", "m1", "m2")).collect()}
    found = {tuple(r) for r in bands.collect()}
    assert len(found) == 7 * len(texts) and expected <= found


def test_lines_are_compared_by_column_expressions(spark):
    """Signatures and marks of lines need no Python worker beside the executor."""
    given = spark.createDataFrame([(0, "one more line, made up for the test")], "id long, line string")
    for table in (lines.banded(given), lines.marked(given)):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "Arrow" not in plan and "Python" not in plan
