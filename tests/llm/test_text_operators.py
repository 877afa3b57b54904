"""Operators on training text against brute-force versions and exact round trips. All texts are made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import known_language
from tarmac.llm import near_duplicates
from tarmac.llm.ans import SEGMENT, Coder, scaled_frequencies
from tarmac.llm.chat import rotate_perspectives
from tarmac.llm.components import connected_components
from tarmac.llm.contamination import find_passages
from tarmac.llm.language import identify_language, learn_languages
from tarmac.llm.mixing import mix_documents, weighted_targets
from tarmac.llm.near_duplicates import keep_one_of_each, ngram_jaccard_join
from tarmac.llm.quality import judge_quality
from tarmac.llm.repeated_lines import remove_repeated_passages, without_lines
from tarmac.llm.subwords import learn
from tarmac.llm.token_files import read_tokens, write_tokens
from tarmac.llm.tokens import TextEncoder
from tarmac.llm.toxicity import learn_toxicity, score_toxicity
from tarmac.llm.url_filters import RULES, judge_pages, page_links
from tarmac.session import configure, fresh_location

SCHEMA = "doc_id long, text string, lang string, source string, size string, component string"
VOCABULARY = [a + b for a in "ba ce di fo gu".split() for b in "lan mer nos pit rux".split()]


def words(random_, count):
    return [random_.choice(VOCABULARY) + str(random_.randrange(9)) for _ in range(count)]


def table(spark, texts):
    """Documents with clashing extra columns; odd rows (null, empty, blank, short, repeated) come with them."""
    odd = [None, "", " \n\t", "one", "One", "two words", "two words", "!" * 40]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, "x", None) for i, t in enumerate([*texts, *odd])]
    return spark.createDataFrame([*rows, rows[0], (None, "no number at all", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def varied(spark):
    r, texts = random.Random(5), []
    for _ in range(12):
        base = words(r, r.choice([12, 60, 300]))
        for _ in range(8):
            copy = [w if r.random() > 0.012 else "changed" + str(r.randrange(99)) for w in base]
            texts.append(" ".join(copy).replace("lan1", "lan1\n").capitalize())
    return table(spark, texts).cache()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_components(rows, size, percent):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set())
    root = list(range(len(rows)))

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min((x for x in (least.get(find(i)), doc) if x is not None), default=None)
    return sorted(((doc, len(sets[i]), least[find(i)]) for i, (doc, _) in enumerate(rows)), key=str)


@pytest.mark.parametrize("size, percent, block", [(3, 90, 1024), (5, 80, 1024), (3, 90, 3), (5, 80, 3)])
def test_jaccard_join_equals_brute_force(varied, monkeypatch, size, percent, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rows = [tuple(r) for r in varied.select("doc_id", "text").collect()]
    got = sorted((tuple(r) for r in ngram_jaccard_join(varied, size, percent).collect()), key=str)
    assert got == brute_components(rows, size, percent)


def test_half_similar_sets_of_unlike_sizes_are_linked(spark):
    text = [f"w{i}" for i in range(100)]
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(text[:51])), (3, " ".join(text[:49]) + " x y")], "doc_id long, text string")
    rows = [tuple(r) for r in docs.collect()]
    assert sorted(map(tuple, ngram_jaccard_join(docs, 1, 50).collect())) == brute_components(rows, 1, 50)


@pytest.mark.parametrize("paired", [2, 4])
def test_frequent_parts_lose_no_link(varied, monkeypatch, paired):
    monkeypatch.setattr(near_duplicates, "PAIRED", paired)
    rows = [tuple(r) for r in varied.select("doc_id", "text").collect()]
    got = sorted((tuple(r) for r in ngram_jaccard_join(varied, 3, 80).collect()), key=str)
    assert got == brute_components(rows, 3, 80)


def test_texts_that_share_a_passage_with_the_next_are_no_candidates(spark):
    passages = [" ".join(f"p{i}w{k}" for k in range(50)) for i in range(41)]
    chain = [f"{passages[i]} {' '.join(f'd{i}w{k}' for k in range(100))} {passages[i + 1]}" for i in range(40)]
    rows = spark.createDataFrame([(t,) for t in [*chain, chain[0] + " more"]], "text string")
    assert near_duplicates._sharing_a_part(rows, 5, 80).count() == 1


def test_one_of_each_component_stays(varied):
    rows = [tuple(r) for r in varied.select("doc_id", "text").collect()]
    components = brute_components(rows, 5, 80)
    kept = keep_one_of_each(varied)
    assert kept.columns == varied.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted({c for _, _, c in components if c is not None})


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 3), (500, 501), (501, 500)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    groups = {}
    for r in got:
        groups.setdefault(r.component, set()).add(r.node)
    assert sorted(map(len, groups.values())) == [2, 30, 41]


def test_benchmark_passages_equal_brute_force(spark, varied):
    r = random.Random(9)
    texts = [t for (t,) in varied.select("text").collect() if t and len(t.split()) > 20]
    items = [(f"q{i}", " ".join(t.split()[3 : 3 + r.choice([4, 10, 15])])) for i, t in enumerate(texts[:9])]
    items += [("short", "two words"), ("none", None), ("blank", " ?"), ("q0", items[0][1]), (None, texts[0])]
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    expected = []
    for doc, text in varied.select("doc_id", "text").collect():
        w, hit, found = find(text), set(), set()
        for item, passage in items:
            p = find(passage)
            for k in range(max(1, len(p) - 9) if p and item else 0):
                window = p[k : k + 10]
                for i in range(len(w) - len(window) + 1):
                    if w[i : i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        found.add(item)
        expected.append((doc, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()))
    got = find_passages(varied, spark.createDataFrame(items, "item_id string, text string"))
    assert sorted(map(tuple, got.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256").collect()), key=str) == sorted(expected, key=str)
    assert sum(e[2] > 0 for e in expected) > 5


def test_coder_round_trip_and_damage():
    r = np.random.default_rng(3)
    for n in (0, 1, SEGMENT + 5):
        ids = np.minimum(r.zipf(1.4, n), 999).astype(np.uint32)
        coder = Coder(scaled_frequencies(np.bincount(ids, minlength=1000), 16))
        block = coder.encode(ids)
        assert (coder.decode(block) == ids).all()
        if n > SEGMENT:
            assert (coder.decode(block, 1) == ids[SEGMENT:]).all()
            with pytest.raises(ValueError):
                coder.decode(block[:-1] + bytes([block[-1] ^ 1]))


def test_token_files_hold_the_ids_of_whole_texts(spark, varied):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, folder, start = Tokenizer.from_file(path), fresh_location(spark, "tokens"), 0
    write_tokens(varied, folder, path, 2)
    for r in sorted(read_tokens(spark, folder).collect(), key=lambda r: r.start):
        texts = [t for (t,) in varied.where(F.col("doc_id").eqNullSafe(r.doc_id)).select("text").collect()]
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids in [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
        assert (r.start, r.n_tokens) == (start, len(ids))
        start += len(ids)


def test_quality_counts(spark, varied):
    phrase = "the same eight words come twice in it . "
    docs = varied.select("doc_id", "text").union(spark.createDataFrame([(999, phrase * 2 + "a\na\n# b")], "doc_id long, text string"))
    for r in judge_quality(docs).collect():
        w, hit, seen = re.findall(r"[^\x20\x09-\x0D]+", r.text or ""), set(), {}
        for i in range(len(w) - 7):
            seen.setdefault(tuple(w[i : i + 8]), []).append(i)
        for places in seen.values():
            hit.update(*(range(i, i + 8) for i in places if len(places) > 1))
        assert (r.n_words, r.n_repeat_words, r.word_chars) == (len(w), len(hit), sum(map(len, w)))
        assert r.base_failed == (len(w) < 20 or 100 * len(hit) > 30 * len(w))


def test_mix_reaches_targets(varied):
    mixed = mix_documents(varied).collect()
    assert len(mixed) == varied.count() and max(r.copies for r in mixed) <= 2
    for source in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 0.03 * own[0].target + 5
    assert sorted(map(str, mix_documents(varied).collect())) == sorted(map(str, mixed))


def test_targets_stop_at_twice_the_size(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 100)], "source string, source_size long")
    got = {r.source: r.target for r in weighted_targets(sizes).collect()}
    assert got == {"a": 200.0, "b": 1400.0, None: 200.0}


def test_redirects_carry_blocks_and_allows_win(spark):
    pages = [("http://A.com/x", '<link href="https://bad.net/q" rel="canonical">'), ("https://a.com/y#z", "<p>"), (None, None),
             ("http://c.com/1", '<meta http-equiv="refresh" content="0; url=/2">'), ("http://c.com/2", '<link rel=canonical href=http://x.net/>'),
             ("http://c.com/3", '<link rel="canonical" href="http://c.com/2"><meta http-equiv=refresh content="0;url=http://example.net/en/">')]
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = judge_pages(spark.createDataFrame(pages, "url string, html string"), rules).collect()
    assert {r.url: r.verdict for r in got} == {
        "http://A.com/x": "block", "https://a.com/y#z": "allow", None: "allow",
        "http://c.com/1": "allow", "http://c.com/2": "allow", "http://c.com/3": "allow"}


def test_relative_links_start_from_the_page(spark):
    link = '<link rel="canonical" href="{}">'.format
    pages = [("http://a.com/x/y.html?q", link(t)) for t in (
        "next.html", "../z/./n", "?p=2", "..", "/k/../m?u=http://b.com/", "//c.com/", "https://d.com/e", "#top", "mailto:me", "../../../up")]
    pages += [("http://a.com", link("n")), ("http://a.com/x", '<base href="/b/">' + link("n")), ("http://a.com/x", "<p>"), (None, link("n"))]
    got = page_links(spark.createDataFrame(pages, "url string, html string")).where("url is not null").collect()
    assert [r.target for r in got] == [
        "http://a.com/x/next.html", "http://a.com/z/n", "http://a.com/x/y.html?p=2", "http://a.com/", "http://a.com/m?u=http://b.com/",
        "http://c.com/", "https://d.com/e", "http://a.com/up", "http://a.com/n", "http://a.com/b/n"]


def test_repeated_passages_stay_once(spark):
    r = random.Random(2)
    passage = "\n".join(" ".join(words(r, 60)) for _ in range(2))
    own = [" ".join(words(r, 30)) for _ in range(4)]
    docs = spark.createDataFrame([(i, f"{t}\n{passage}\n{t} end" if i else f"{t}\n{passage}") for i, t in enumerate(own)] + [(9, own[0] + " x"), (10, None)],
                                 "doc_id long, text string")
    got = {r.doc_id: r.text for r in remove_repeated_passages(docs).collect()}
    assert got == {0: f"{own[0]}\n{passage}", **{i: f"{own[i]}\n{own[i]} end" for i in (1, 2, 3)}, 9: own[0] + " x", 10: None}


@pytest.mark.parametrize("lines", [2, 3, 5])
def test_passages_of_short_lines_go_whole(spark, lines):
    r = random.Random(lines)
    passage = "\n".join(" ".join(words(r, 55 // lines)) for _ in range(lines))
    own = [[" ".join(words(r, 12)) for _ in range(2)] for _ in range(40)]
    docs = spark.createDataFrame([(i, f"{a}\n{passage}\n\n{b}") for i, (a, b) in enumerate(own)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in remove_repeated_passages(docs).collect()}
    assert got == {i: f"{a}\n{passage}\n\n{b}" if i == 0 else f"{a}\n{b}" for i, (a, b) in enumerate(own)}


def test_lines_of_different_passages_stay(spark):
    """Document 3 has one line of document 1 and one of document 2 in a row, a passage that no other document holds."""
    r = random.Random(8)
    one, two, a, b = (" ".join(words(r, n)) for n in (20, 25, 9, 9))
    docs = spark.createDataFrame([(1, f"{a}\n{one}\n{b}"), (2, f"{b}\n{two}"), (3, f"{one}\n{two}")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_passages(docs).collect()} == dict(map(tuple, docs.collect()))


def test_repeated_passages_equal_brute_force(spark):
    r = random.Random(3)
    lines = [" ".join(words(r, r.choice([1, 3, 8, 15, 30, 45, 70]))) for _ in range(14)] + ["", "  "]
    texts = []
    for _ in range(60):
        start = r.randrange(10)
        texts.append("\n".join(r.choices(lines, k=r.randrange(5)) + lines[start : start + r.randrange(6)] + [f"own line {r.random()}"] * r.randrange(2)))
    texts += [None, "", texts[3], lines[4]]
    full = [[(k, x) for k, x in enumerate((t or "").split("\n")) if x.strip()] for t in texts]
    expected = {}
    for i, own in enumerate(full):
        gone = set()
        for a in range(len(own)):
            for b in range(a, len(own)):
                run = [x for _, x in own[a : b + 1]]
                if sum(len(x.split()) for x in run) >= 40 and any(
                        run == [x for _, x in other[k : k + len(run)]] for other in full[:i] for k in range(len(other))):
                    gone.update(k for k, _ in own[a : b + 1])
        expected[i] = without_lines(texts[i], gone) if texts[i] else texts[i]
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[3])], "doc_id long, text string")
    got = remove_repeated_passages(docs).collect()
    assert len(got) == len(texts) + 1 and {x.doc_id: x.text for x in got} == expected
    assert sum(expected[i] != t for i, t in enumerate(texts)) > 20


def test_every_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", None), (1, 3, "ann", "Bye"), (1, 3, "ann", "Bye"), (2, 0, "system", "x")]
    got = {r.participant: r for r in rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    assert set(got) == {"ann", "bob"}
    assert [got["ann"].text[s:e] for s, e in got["ann"].trained] == ["Hi < |im_end|><|im_end|>", "Bye<|im_end|>"]
    assert "user name=ann\nBye" in got["bob"].text and got["bob"].n_turns == 4


def test_models_on_held_out_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    languages = identify_language(docs.where(held), learn_languages(docs.where(~held)))
    assert languages.where("lang_pred <> lang").count() <= 0.02 * languages.count()
    labelled = docs.join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id")
    scored = score_toxicity(labelled.where(held), learn_toxicity(labelled.where(~held))).groupBy("toxic").agg(F.avg("score")).collect()
    assert dict(map(tuple, scored))[1] > 5 * dict(map(tuple, scored))[0]


def test_copies_leave_room_for_other_texts_to_learn_from(spark):
    r = random.Random(4)
    texts = [(" ".join(words(r, 9)), "a") for _ in range(200)]
    copies = spark.range(40_000).select(F.lit("the same text over and over").alias("text"), F.lit("a").alias("lang"))
    rows = spark.createDataFrame([*texts, ("another label", "b")], "text string, lang string").union(copies)
    sizes = learn(rows, F.col("lang"), 100, 0, lambda texts, labels: {x: labels.count(x) for x in labels})
    assert 60 < sizes["a"] < 140 and sizes["b"] == 1


def test_texts_stay_if_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "\u4f60", None), (3, "12 !", None), (4, None, None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in known_language(spark, docs, "").collect()) == [1, 2]


def test_empty_tables(spark, varied):
    none = varied.limit(0)
    results = [ngram_jaccard_join(none), keep_one_of_each(none), judge_quality(none), remove_repeated_passages(none), mix_documents(none),
               find_passages(none, spark.createDataFrame([], "item_id string, text string")),
               identify_language(none, learn_languages(none)), score_toxicity(none, None)]
    assert [r.count() for r in results] == [0] * len(results)
    folder = fresh_location(spark, "tokens")
    write_tokens(none, folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2)
    assert read_tokens(spark, folder).count() == 0


def test_words_are_encoded_as_in_whole_texts():
    r, encoder = random.Random(1), TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    odd = "İıßŉǰΐẞſफ़́‍\u0085　한" * 9 + ".,'^ \n\t\r" * 20
    pool = [*map(chr, range(32, 0x250)), *map(chr, range(0x250, 0xD7FF, 53)), *odd]
    texts = ["".join(r.choice(pool) for _ in range(r.randrange(14))) for _ in range(20_000)]
    for text, ids in zip(texts, encoder.encode(pa.array(texts)), strict=True):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_words_of_letters_are_encoded_once_in_any_case_and_with_any_stop():
    encoder, seen = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), []
    tokenizer = encoder.tokenizer

    class Watched:
        def encode_batch_fast(self, texts, **options):
            seen.extend(word for text in texts for word in text.split())
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer, text = Watched(), "The river, the River. THE RIVER the école École,"
    assert [i.tolist() for i in encoder.encode(pa.array([text, None, text]))] == [
        tokenizer.encode(t, add_special_tokens=False).ids for t in (text, "", text)]
    assert sorted(w for w in seen if w.isalpha()) == ["river", "the", "école"]


def test_long_texts_reach_python_in_small_batches(spark):
    configure(spark)
    docs = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("word "), F.lit(20_000) + F.col("id").cast("int")).alias("text"))
    sizes = docs.mapInArrow(lambda batches: (pa.record_batch({"size": [b.nbytes]}) for b in batches), "size long").collect()
    assert sum(r.size for r in sizes) > 30_000_000 and max(r.size for r in sizes) < 5_000_000


INTERNAL_NAMES = ("unit of row_key row node component candidate block head left room before more last range rounding place keeper final "
                  "hash digest line words chunks first best tilt turn weight level full low high __rn copy lang_known url").split()


def test_extra_columns_come_back_unchanged(spark, varied):
    docs = varied.select("doc_id", "text", "lang", "source")
    docs = docs.withColumns({name: F.concat(F.lit(name + " "), F.coalesce(F.col("doc_id"), F.lit(-1))) for name in INTERNAL_NAMES})
    benchmark = spark.createDataFrame([("q", "some words of a benchmark item that no document has in it")], "item_id string, text string")
    whole = {"mix": mix_documents(docs), "passages": remove_repeated_passages(docs), "quality": judge_quality(docs), "benchmark": find_passages(docs, benchmark),
             "language": identify_language(docs, learn_languages(docs)), "toxicity": score_toxicity(docs, None)}
    for name, result in {**whole, "near duplicates": keep_one_of_each(docs)}.items():
        for row in result.select("doc_id", *INTERNAL_NAMES).collect():
            assert all(row[c] == f"{c} {-1 if row.doc_id is None else row.doc_id}" for c in INTERNAL_NAMES), name
    assert {name: result.count() for name, result in whole.items()} == dict.fromkeys(whole, docs.count())


def test_very_long_texts(spark):
    r = random.Random(6)
    long = [" ".join(words(r, 200_000)) for _ in range(2)]
    docs = spark.createDataFrame([(1, long[0], "en", "a"), (2, long[0] + " end", "en", "a"), (3, long[1].replace(" ", "\n"), "en", "b"), (4, "x" * 3_000_000, "en", "b")],
                                 "doc_id long, text string, lang string, source string")
    assert {r.doc_id: r.component_id for r in ngram_jaccard_join(docs).collect()} == {1: 1, 2: 1, 3: 3, 4: 4}
    found = find_passages(docs, spark.createDataFrame([("q", " ".join(long[0].split()[150_000:150_012]))], "item_id string, text string"))
    assert {r.doc_id: r.n_hit for r in found.select("doc_id", "n_hit").collect()} == {1: 12, 2: 12, 3: 0, 4: 0}
    assert {r.doc_id: r.n_words for r in judge_quality(docs.where("doc_id = 4")).collect()} == {4: 1}
    assert remove_repeated_passages(docs).where("n_removed_lines > 0").count() == 0
    assert {r["size"] for r in mix_documents(docs).collect()} == {200_000, 200_001, 1}
