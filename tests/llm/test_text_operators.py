"""Text operators against brute force, round trips and held-out accuracy."""

from __future__ import annotations

import collections
import math
import os
import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mediaseam.llm import (fingerprints, language_model, mixing, ngram_join, packing, personal_data, quality_classifier,
                           quality_rules, substring_dedup, toxicity)
from mediaseam.llm.frames import auc
from mediaseam.llm.personal_data_patterns import usual_forms
from mediaseam.llm.words import word_chunks
from tests.llm.rows import docs, empty, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def test_line_rules(spark):
    for r in quality_rules.clean_lines(docs(spark)).collect():
        w, q = words(r.text), r.quality
        threes = collections.Counter(zip(w, w[1:], w[2:]))
        covered = {i + k for i, t in enumerate(zip(w, w[1:], w[2:])) if threes[t] > 1 for k in range(3)}
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert q.base_failed == (len(w) < 50 or 2 * len(covered) > len(w))
    menu = "Home | News | Shop | Help\n" * 3 + "A sentence of prose stays.\nLicensed under some terms."
    assert quality_rules.clean_lines(docs(spark, [menu])).first().quality.clean_text == "A sentence of prose stays."
    assert quality_rules.clean_lines(empty(spark)).count() == 0


def test_scripts_without_case_are_not_shouting(spark):
    rng = random.Random(8)
    # Made-up words in Hebrew letters, with a Latin abbreviation in every line.
    hebrew = str.maketrans("abcdeilmnorst", "אבגדהוזחטיכלמ")
    clean = "\n".join(f"{sentence(rng, 12).translate(hebrew)} USB {sentence(rng, 3).translate(hebrew)}." for _ in range(6))
    q = quality_rules.clean_lines(docs(spark, [clean + "\nLA 1ª OFERTA TERMINA HOY, COMPRE YA."])).first().quality
    assert q.kept and q.clean_text == clean


def test_repeated_passages(spark):
    got = substring_dedup.remove_repeats(docs(spark)).collect()
    rows = sorted({(-1 if r.doc_id is None else r.doc_id, r.text or "") for r in got})
    first = {}
    for i, t in rows:
        w = words(t)
        for p in range(len(w) - 19):
            first.setdefault(tuple(w[p:p + 20]), (i, p))
    for r in got:
        i, w = -1 if r.doc_id is None else r.doc_id, words(r.text)
        gone = {p + k for p in range(len(w) - 19) if first[tuple(w[p:p + 20])] != (i, p) for k in range(20)}
        assert r.repeats.n_removed == len(gone)
        assert r.repeats.kept_text == " ".join(x for k, x in enumerate(w) if k not in gone)
    assert sum(r.repeats.n_removed for r in got) > 100
    assert substring_dedup.remove_repeats(empty(spark)).count() == 0


@pytest.mark.parametrize("options", [{}, {"block": 9, "tile": 5}], ids=["one tile", "many tiles"])
def test_near_duplicate_classes(spark, options):
    rng = random.Random(2)
    base = [sentence(rng, 200).split() for _ in range(6)]
    many = []
    for w in base:
        for _ in range(12):
            edited = list(w)
            for k in rng.sample(range(200), rng.randint(0, 5)):
                edited[k] = "changed"
            many.append(" ".join(edited))
    rng.shuffle(many)
    got = {r.doc_id: r.near for r in ngram_join.near_duplicates(docs(spark, many), **options).collect()}
    grams = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(words, many)]
    for i, a in enumerate(grams):
        similar = [j for j, b in enumerate(grams) if j != i and len(a & b) >= 0.8 * len(a | b)]
        assert got[i].n_links == len(similar) and all(got[i].class_id == got[j].class_id for j in similar)
    assert len({n.class_id for n in got.values()}) >= 6
    odd = docs(spark)
    kept = ngram_join.one_per_class(odd)
    assert kept.columns == odd.columns and 0 < kept.count() < odd.count()
    assert ngram_join.one_per_class(empty(spark)).count() == 0


def test_pairs_among_texts_with_a_common_template(spark):
    rng = random.Random(13)
    template, many = sentence(rng, 205), []
    for _ in range(250):                                    # each pair is similar, the template alone isn't enough
        shared = sentence(rng, 9)
        many += [f"{template} {shared} {sentence(rng, 26)}" for _ in range(2)]
    near = {r.doc_id: r.near for r in ngram_join.near_duplicates(docs(spark, many), block=64, tile=100).collect()}
    grams = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(words, many)]
    similar = lambda a, b: len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b])
    assert sum(similar(2 * k, 2 * k + 1) for k in range(250)) > 240 and not similar(0, 2)
    assert all(near[2 * k].class_id == near[2 * k + 1].class_id for k in range(250) if similar(2 * k, 2 * k + 1))


def test_links_of_repeated_rows(spark):
    text = sentence(random.Random(14), 100)
    given = docs(spark, [text, text + " more"])
    got = ngram_join.near_duplicates(given.union(given.where("doc_id = 0"))).collect()
    assert [r.near.n_links for r in got] == [2, 2, 2]


def test_toxic_spans_and_held_out_accuracy(spark):
    rng = random.Random(3)
    bad = ["grobnik", "vlutter", "snarfle"]                 # made-up insults
    make = lambda toxic: sentence(rng, 60) + (" " + " ".join(rng.choices(bad, k=3)) + " " + sentence(rng, 9)) * int(toxic)
    labels = np.array([i % 4 == 0 for i in range(800)])
    field = toxicity.fit_field([make(t) for t in labels], labels)
    rows = toxicity.score_toxicity(docs(spark, [make(t) for t in labels[:200]]), field).orderBy("doc_id").collect()
    assert auc(np.array([r.toxicity.score for r in rows]), labels[:200].astype(int)) > 0.99
    found = {w for r in rows for s in r.toxicity.spans for w in r.text[s.start:s.end].split()}
    assert set(bad) <= found
    assert all(0 <= r.toxicity.score <= 1 for r in toxicity.score_toxicity(docs(spark), field).collect())
    assert toxicity.score_toxicity(empty(spark), toxicity.fit_field([], np.zeros(0))).count() == 0


def test_quality_trees(spark):
    rng = random.Random(5)
    make = lambda good: sentence(rng, 80) if good else sentence(rng, 80).replace(" ", "### ").upper()
    labels = np.array([i % 3 > 0 for i in range(600)], float)
    trees = quality_classifier.fit_trees(quality_classifier.text_statistics([make(y) for y in labels]), labels)
    rows = quality_classifier.score_quality(docs(spark, [make(y) for y in labels[:150]]), trees).orderBy("doc_id").collect()
    assert auc(np.array([r.quality_score for r in rows]), labels[:150].astype(int)) > 0.99
    assert quality_classifier.score_quality(docs(spark), trees).where("quality_score between 0 and 1").count() == docs(spark).count()
    assert quality_classifier.score_quality(empty(spark), trees).count() == 0


def test_personal_data(spark):
    # Addresses and numbers are made up.
    phone, card, mail, ip = "+1 (555) 555-0123", "4111111111111111", "some.one@mail.example.com", "10.20.30.40"
    rng = random.Random(6)
    given = [f"{sentence(rng, 9)} {rng.choice([phone, card, mail, ip])} {sentence(rng, 9)}" for _ in range(300)]
    tagger = personal_data.fit_tagger(given)
    row = personal_data.find_personal_data(docs(spark, [f"call {phone} or write {mail} now"]), tagger, redact=True).first()
    assert row.text == "call [phone] or write [email] now" and [s.kind for s in row.personal.usual] == ["phone", "email"]
    odd = personal_data.find_personal_data(docs(spark), tagger, redact=True)
    assert odd.drop("personal").exceptAll(docs(spark)).count() == 0
    assert personal_data.find_personal_data(empty(spark), personal_data.fit_tagger([])).count() == 0


def plain_forms(text: str) -> list[tuple[int, int, int]]:
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()]
        if 14 <= len(d) <= 19 and sum(x if k % 2 == 0 else sum(divmod(2 * x, 10)) for k, x in enumerate(d[::-1])) % 10 == 0:
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_usual_forms_against_plain_expressions():
    rng = random.Random(11)
    pieces = ["4111111111111111", "10.20.30.40", "+1 555 555 0123", "a.b@c.de", "@", ".", "-", " ", "+", "0", "00", "255", "256", "x", "(", "é"]
    for _ in range(20_000):                                 # made-up numbers and addresses, run together
        text = "".join(rng.choices(pieces, k=rng.randint(1, 12)))
        assert usual_forms(text) == plain_forms(text), text


def test_long_runs_of_digits():
    assert usual_forms("0" * 5000 + ".0.0.0") == [(0, 1, 5006)]
    start = time.perf_counter()
    assert usual_forms("7" * 2_000_000 + " 1.2.3.4")[0][1] == 1
    assert time.perf_counter() - start < 20                 # trying every digit as a start would take hours


def test_paths_of_many_texts_take_little_memory():
    rng = random.Random(2)
    batch = pa.RecordBatch.from_pydict({"text": [sentence(rng, 300) for _ in range(4000)]})
    tracemalloc.start()
    for _, part in word_chunks(batch):
        keys, first, _ = ngram_join.coded(part, 5)
        ngram_join.chosen_paths(keys, first, 0.8, 10, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 120 << 20, f"{peak >> 20} MB for {batch.nbytes >> 20} MB of text"


def test_fingerprints_of_equal_texts(spark):
    rows = docs(spark).select("doc_id", "text", F.xxhash64("text").alias("_twin"))
    found = fingerprints.fingerprints(rows, ["doc_id", "_twin"], fingerprints.lexicon(rows, least=0.0, most=1.0)).collect()
    text = {(r.doc_id, r._twin): r.text for r in rows.collect()}
    prints = collections.defaultdict(set)
    for r in found:
        prints[text[r.doc_id, r._twin]].add(r.fingerprint)
    assert all(len(p) == 1 for p in prints.values()) and len(set().union(*prints.values())) > 40


def test_fingerprint_without_known_terms(spark):
    given = docs(spark, ["one two three", "three one two one", "four five", None, ""]).select("doc_id", "text")
    found = fingerprints.fingerprints(given, ["doc_id"], fingerprints.lexicon(given, least=2.0, most=3.0))
    a, b, c, d, e = (r.fingerprint for r in found.orderBy("doc_id").collect())
    assert a == b != c and d == e == "0" * len(a) and c != d
    row = spark.createDataFrame([(a, c)], "a string, c string").select(fingerprints.likeness(F.col("a"), F.col("c"))).first()
    assert row[0] < 0.2


def test_fingerprint_of_a_text_with_many_terms(spark):
    given = docs(spark, [" ".join(f"w{i}" for i in range(60_000))]).select("doc_id", "text")
    words = fingerprints.lexicon(given.limit(0))
    start = time.perf_counter()
    assert set(fingerprints.fingerprints(given, ["doc_id"], words).first().fingerprint) != {"0"}
    assert time.perf_counter() - start < 20                 # combining all terms once for each of them would take minutes, or all memory


def test_a_far_id_leaves_ranges_even(spark):
    rows = docs(spark, [str(i) for i in range(2000)]).select(
        F.when(F.col("doc_id") == 7, F.lit(1 << 60)).otherwise(F.col("doc_id")).alias("doc_id"), "text", F.xxhash64("text").alias("_twin"))
    got = fingerprints.with_next(rows, "text", "next").orderBy(F.desc("doc_id")).collect()
    assert [r.next for r in got] == [r.text for r in got[1:] + got[:1]]


def test_next_document(spark):
    rows = docs(spark).select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("_twin"))
    got = fingerprints.with_next(rows, "text", "next").where("doc_id is not null").orderBy(F.desc("doc_id"), "_twin").collect()
    assert all(a.next == b.text for a, b in zip(got, got[1:]))
    assert fingerprints.with_next(rows.limit(0), "text", "next").count() == 0


def test_mix_meets_targets(spark):
    rows = mixing.mix_sources(docs(spark), mixing.word_count(F.col("text"))).collect()
    taken, target, largest = collections.Counter(), {}, collections.Counter()
    for r in rows:
        taken[r.source] += r.mix["size"] * r.mix.copies
        target[r.source], largest[r.source] = r.mix.target, max(largest[r.source], r.mix["size"])
        assert r.mix.copies <= 2
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in target)
    assert math.isclose(sum(target.values()), 1.5 * sum(r.mix["size"] for r in rows))
    assert mixing.mixed_documents(empty(spark)).count() == 0


def test_targets_against_resharing_step_by_step(spark):
    rng = random.Random(12)
    sizes = {f"s{i:02}": rng.choice([1, 5, 50, 400, 3000]) * rng.randint(1, 9) for i in range(17)} | {None: 700}
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sizes)}
    target, free, left = dict.fromkeys(sizes, 0.0), set(sizes), 1.5 * sum(sizes.values())
    while free and left > 1e-9:
        share, left = left / sum(weight[s] for s in free), 0.0
        for s in list(free):
            target[s] += share * weight[s]
            if target[s] >= 2 * sizes[s]:
                left += target[s] - 2 * sizes[s]
                target[s] = 2.0 * sizes[s]
                free.remove(s)
    given = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    for r in mixing.source_targets(given, mixing.WEIGHTS, mixing.SHARE, mixing.MAX_COPIES).collect():
        assert math.isclose(r.target, target[r.source], rel_tol=1e-9)


def test_long_documents_are_repeated_less(spark):
    rows = docs(spark, ["w " * (40 if i % 2 else 4000) for i in range(600)]).withColumn("source", F.lit("one"))
    drawn = collections.Counter(len(r.text) for r in mixing.mixed_documents(rows).collect())
    short, long = drawn[80] - 300, drawn[8000] - 300          # all are taken once for sure
    assert short > 1.5 * long > 0


def test_language_model_baseline_and_order(spark):
    rows = docs(spark).select("doc_id", "text")
    got = language_model.score_texts(rows, rows).collect()
    tokens = {r.doc_id: [w.lower() for w in words(r.text)] + [None] for r in rows.collect()}
    counts = collections.Counter(t for r in rows.collect() for t in tokens[r.doc_id])
    total, different = sum(counts.values()), len(counts)
    for r in got:
        want = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (different + 1))) for t in tokens[r.doc_id])
        assert math.isclose(r.base_score, want, rel_tol=1e-9) and r.n_known == r.n_tokens and r.score < 0


def test_language_model_reads_over_blanks(spark):
    given = ["one two three four five six"] * 20
    scored = docs(spark, ["one two three four five six", "six four two five three one"]).select("doc_id", "text")
    ordered, shuffled = (r.score for r in language_model.score_texts(scored, docs(spark, given)).orderBy("doc_id").collect())
    assert ordered > shuffled + 3


@pytest.mark.parametrize("branch", [1 << 20, 30], ids=["whole branches", "split branches"])
def test_language_model_counts_every_context_by_itself(spark, monkeypatch, branch):
    monkeypatch.setattr(language_model, "BRANCH_GRAMS", branch)
    monkeypatch.setattr(language_model, "TASK_GRAMS", branch)
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, 20 if branch < 100 else before)
    rng = random.Random(9)
    given = [sentence(rng, 150) for _ in range(12)]
    nodes = collections.defaultdict(lambda: [0, 0])
    children = collections.defaultdict(set)

    def steps(text):
        data = bytes(5) + " ".join([*words(text), ""]).encode()
        for i in range(5, len(data)):
            bits = f"{data[i]:08b}"
            for k in range(8):
                yield [(data[i - d:i], bits[:k]) for d in range(6)], int(bits[k])

    for text in given[:10]:
        for path, one in steps(text):
            for above, node in zip([None, *path], path):
                nodes[node][one] += 1
                children[above].add(node)
    own = lambda n: math.lgamma(n[0] + 0.5) + math.lgamma(n[1] + 0.5) - math.lgamma(sum(n) + 1) - math.log(math.pi)
    both, weight = {}, {}
    for node in sorted(nodes, key=lambda n: -len(n[0])):
        mine, below = own(nodes[node]), sum(both[c] for c in children[node])
        both[node] = np.logaddexp(mine, below) - math.log(2) if children[node] else mine
        weight[node] = math.exp(mine - math.log(2) - both[node]) if children[node] else 1
    n_words = sum(len(words(t)) for t in given[:10])
    end = 10.5 / (11 + n_words)
    monkeypatch.setattr(language_model, "FREQUENT_GRAMS", 2000)   # the other contexts are looked up by a join
    rows = docs(spark, given).select("doc_id", "text")
    for r in language_model.score_texts(rows, rows.where("doc_id < 10")).collect():
        want = len(words(given[r.doc_id])) * math.log10(1 - end) + math.log10(end)
        for path, one in steps(given[r.doc_id]):
            chance = None
            for node in reversed([p for p in path if p in nodes]):
                mine = (nodes[node][1] + 0.5) / (sum(nodes[node]) + 1)
                chance = mine if chance is None else weight[node] * mine + (1 - weight[node]) * chance
            chance = 0.5 if chance is None else chance
            want += math.log10(chance if one else 1 - chance)
        assert math.isclose(r.score, want, rel_tol=1e-5)
    spark.conf.set(batch, before)


@pytest.mark.parametrize("seed", range(4))
def test_fillings_use_every_piece_once(seed):
    rng = random.Random(seed)
    counts = collections.Counter(rng.randint(1, 100) for _ in range(500))
    packed = packing.pack_lengths(counts, 100)
    used = collections.Counter()
    for filling, times in packed:
        assert sum(filling) <= 100
        for s in filling:
            used[s] += times
    assert used == counts
    assert sum(t for _, t in packed) <= 1.05 * math.ceil(sum(s * n for s, n in counts.items()) / 100)


def test_packed_ids_round_trip(spark):
    folder = os.environ["TOKENIZER_DIR"]
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(folder, packing.VOCABULARY))
    more = ["hello <|endoftext|> x<|endoftext|>", " " * 1_000_000 + "x", "\n \t" * 5000 + "<|endoftext|> y", "7" * 30_000]
    from tests.llm.rows import texts
    given = docs(spark, [*texts(), *more])
    rows = packing.packed_sequences(given, folder).collect()
    whole = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: r.start):
        whole[r.doc_id].append(r)
    given = {r.doc_id: r.text for r in given.collect()}
    assert len(whole) == len(given)
    for i, pieces in whole.items():
        ids = [k for p in {p.piece: p for p in pieces}.values() for k in p.ids]
        assert ids == tokenizer.encode(given[i] or "", add_special_tokens=False).ids + [packing.END_ID]
    places = collections.defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for p in places.values():
        assert [o for o, _ in sorted(p)] == list(np.cumsum([0, *[n for _, n in sorted(p)]])[:-1]) and sum(n for _, n in p) <= 1024
    assert packing.packed_sequences(empty(spark), folder).count() == 0
