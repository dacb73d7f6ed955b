"""Corpus operators against brute force on small, made-up rows, odd ones included."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwheel.llm import mixing, near_duplicates, packing, quality, repeated_text, token_counts, top_matches, url_rules
from cartwheel.llm.suffix_array import sorted_suffixes, suffix_array

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, anchor string, node long, bands int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, a shared passage, nulls, odd white space and a very long text."""
    base = _words(1, 300)
    passage = " ".join(_words(2, 60))
    near = [*base[:100], "changed", *base[101:]]
    rows = [(i, " ".join(_words(10 + i, 80))) for i in range(12)]
    rows += [(20, " ".join(base)), (21, " ".join(base)), (22, " ".join(near)), (23, " ".join(near[5:]))]
    rows += [(30, f"Start of one. {passage} End."), (31, f"{passage} and more {passage}")]
    rows += [(40, None), (41, ""), (42, " \t\n"), (43, "one"), (44, "ONE"), (45, "a b"), (46, "x y x y x y x y")]
    rows += [(47, "  é\n\n### $$ ###\n### $$ ###\n"), (48, " ".join(_words(3, 20_000))), (48, None), (None, "no id here")]
    rows += [(49, "\u0130stanbul, D\u0130YARBAKIR. \u0130 \u0130zmir")]
    return [*rows, rows[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if n % 5 == 0 else "en", f"s{n % 3}" if n % 7 else None, 1, "x", 1, 1) for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _counted(frame, *columns) -> collections.Counter:
    return collections.Counter(tuple(r) for r in frame.select(*columns).collect())


def test_text_measures_match_brute_force(docs, texts):
    expected = collections.Counter()
    for doc_id, text in texts:
        words = WORD.findall(text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        expected[doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)] += 1
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert _counted(quality.with_text_measures(docs), *columns) == expected


def test_quality_rejects_outliers_of_their_own_group(spark, nothing):
    good = [(i, " ".join(_words(i, 90)), "en" if i % 2 else None, "a") for i in range(60)]
    junk = [(100 + i, " ".join(f"{w}%%%" for w in _words(i, 90)), "en", "a") for i in range(9)]
    short = [(200, "too short", "en", "a"), (201, None, None, None)]
    rows = spark.createDataFrame(good + junk + short, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality.keep_good(rows).collect()} == set(range(60))
    names = ["n_words", "n_lines", "limits", "kept", "document", "_words", "own", "quality_rule_kept"]
    wide = rows.withColumns({name: F.lit(7) for name in names})
    kept = quality.keep_good(wide)
    assert kept.columns == wide.columns and {(r.doc_id, r.limits) for r in kept.collect()} == {(i, 7) for i in range(60)}
    assert quality.keep_good(nothing).columns == nothing.columns and quality.keep_good(nothing).count() == 0


def test_quality_counts_duplicate_lines_among_lines(spark):
    def text(seed: int, every: int) -> str:
        found = _words(seed, 120)
        lines = [" ".join(found[i : i + 5]) for i in range(0, 120, 5)]
        return "\n".join(x + "\nMore" * (i % every == 0) for i, x in enumerate(lines))

    rows = [(i, text(i, 1 if i == 7 else 8), "en", "a") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == set(range(40)) - {7}


def test_quality_limits_change_gradually_with_the_size_of_a_group(spark):
    counts = {f"n_{k}": F.lit(0) for k in ("symbols", "lines", "dup_lines", "repeat_words", "capitals")}

    def limit(size: int) -> float:
        rows = spark.range(1000 + size).select(F.when(F.col("id") < size, "a").otherwise("b").alias("source"), F.lit("en").alias("lang"))
        chars = F.when(F.col("source") == "a", 400).otherwise(1000)
        found = quality.thresholds(rows.withColumns({"n_words": F.lit(100), "word_chars": chars, **counts}))
        return found.where("source = 'a'").first().limits.chars_per_word

    few, below, above, many = map(limit, (1, 99, 101, 9000))
    assert few > below > above > many and below - above < 0.1
    assert few == pytest.approx(15, abs=0.1) and many == pytest.approx(9, abs=0.1)


def test_near_duplicates_match_all_pairs(docs, texts, nothing):
    sets = {}
    for doc_id, text in texts:
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = WORD.findall(words)
        size = min(2, len(words))
        sets[doc_id, text] = {tuple(words[i : i + 2]) for i in range(len(words) - size + 1)} if words else set()
    parent = {k: k for k in sets}

    def root(key):
        while parent[key] != key:
            key = parent[key]
        return key

    keys = [k for k in sets if k[0] is not None]
    for a in keys:
        for b in keys:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root(a) != root(b):
                parent[root(a)] = root(b)
    smallest = {}
    for key in keys:
        smallest[root(key)] = min(smallest.get(root(key), key[0]), key[0])
    expected = collections.Counter(
        (k[0], len(sets[k]), smallest[root(k)] if k[0] is not None else None, k[0] is None or smallest[root(k)] == k[0])
        for k in texts
    )
    found = near_duplicates.near_duplicates(docs, width=2)
    assert _counted(found, "doc_id", "n_shingles", "component_id", "kept") == expected
    kept = near_duplicates.keep_one_per_group(docs, width=2)
    assert kept.columns == docs.columns
    assert kept.where("doc_id in (20, 21, 22, 23)").count() == 1
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_texts_that_share_an_id_are_judged_each(spark):
    one, two = _words(1, 200), _words(2, 200)
    near = " ".join([*two[:100], "changed", *two[101:]])
    rows = [(7, " ".join(one), "a"), (7, " ".join(two), "b"), (9, near, "c"), (7, " ".join(one), "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    found = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {7: (7, True), 9: (7, False)}
    kept = near_duplicates.keep_one_per_group(docs).collect()
    assert sorted(r.text for r in kept) == sorted([" ".join(one), " ".join(two)])


def test_near_duplicates_of_a_large_group_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    base = _words(5, 200)
    rows = [(i, " ".join([*base[:i], f"new{i}", *base[i + 1 :]])) for i in range(40)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_suffix_array_sorts_all_suffixes():
    draw = np.random.default_rng(0)
    for size in range(120):
        text = np.r_[draw.integers(1, 2 + size % 5, size % 40), 0].astype(np.uint16)
        plain = text.tolist()
        assert suffix_array(text).tolist() == sorted(range(len(plain)), key=lambda i: plain[i:])


def test_suffixes_are_sorted_to_a_depth():
    draw = np.random.default_rng(1)
    for size in range(1, 90):
        text, depth = draw.integers(0, 3, size).astype(np.uint16), 1 + size % 11
        heads = [text[i : i + depth].tolist() for i in range(size)]
        order, new = sorted_suffixes(text, depth)
        assert order.tolist() == sorted(range(size), key=heads.__getitem__)
        assert new.tolist() == [i == 0 or heads[order[i]] != heads[order[i - 1]] for i in range(size)]


def _without_repeats(texts: list[tuple]) -> dict[tuple, tuple[bytes, int, int]]:
    """What is left of each text without its repeated 200-byte strings, and the bytes and runs removed."""
    bodies = {key: (key[1] or "").encode() for key in texts}
    seen = collections.Counter(b[i : i + 200] for b in map(bodies.get, texts) for i in range(len(b) - 199))
    left = {}
    for key, body in bodies.items():
        gone = bytearray(len(body))
        for i in range(len(body) - 199):
            if seen[body[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(x for x, cut in zip(body, gone) if not cut)
        left[key] = kept, sum(gone), len(re.findall(b"\1+", gone))
    return left


def test_repeated_strings_match_brute_force(docs, texts, nothing):
    expected = _without_repeats(texts)
    left = repeated_text.remove_repeats(docs)
    assert left.columns == docs.columns
    kept = collections.Counter((key[0], expected[key][0].decode("utf-8", "ignore")) for key in texts)
    assert _counted(left, "doc_id", F.coalesce("text", F.lit(""))) == kept
    assert left.where("text is null").count() == sum(t is None for _, t in texts)
    assert repeated_text.remove_repeats(nothing).count() == 0


def test_copies_of_whole_texts_need_no_suffix_array(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "repeated_starts", None)
    rows = [(i, " ".join(_words(i % 6, 200))) for i in range(9)]
    left = repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in left.collect()} == {i: text if i in (3, 4, 5) else "" for i, text in rows}


def test_uniform_and_periodic_texts_match_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(repeated_text, "SHARD", 700)
    line = " ".join(_words(4, 30)) + "\n"
    bodies = ["x" * 3000, "ab" * 900, line * 12, "x" * 199, "x" * 201 + "y", "start " + line * 2 + " end", "z" * 200, "q" * 201]
    texts = [(i, f"{' '.join(_words(i, 40))} {body} {' '.join(_words(50 + i, 300))}") for i, body in enumerate(bodies)]
    texts += [(20 + i, body) for i, body in enumerate(bodies)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    expected = {key[0]: value for key, value in _without_repeats(texts).items()}
    for r in repeated_text.document_repeats(spark, str(tmp_path)).collect():
        kept, removed, runs = expected[r.doc_id]
        assert (r.n_removed, r.n_spans, r.kept_sha256) == (removed, runs, hashlib.sha256(kept).hexdigest())


def test_token_counts_equal_the_library(docs, texts, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    # Made up: spacing, contractions and special strings that are easy to cut wrongly.
    odd = ["a<|endoftext|>b  c\n\n d", "  x   ", "I'll can't 's ''s", "  　x  y", "<|endoftext|>" * 2, "a\n  b \n c "]
    count = token_counts.token_counter(library.to_str(), token_counts.whole_tokens(library))
    assert [count(t) for t in odd] == [len(library.encode(t, add_special_tokens=False).ids) for t in odd]
    expected = collections.Counter(
        (i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in texts
    )
    assert _counted(token_counts.with_token_counts(docs, path), "doc_id", "n_bytes", "n_tokens") == expected
    assert token_counts.with_token_counts(nothing, path).count() == 0


def test_packed_pieces_hold_the_library_ids_without_gaps(docs, texts, nothing):
    library = Tokenizer.from_file(packing.standard_tokenizer())
    expected = collections.Counter()
    for doc_id, text in texts:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for start in range(0, len(ids), 2048):
            part = ids[start : start + 2048]
            expected[doc_id, start // 2048, start, len(part), zlib.crc32(part.tobytes())] += 1
    rows = packing.pack_documents(docs, packing.standard_tokenizer()).collect()
    assert collections.Counter((r.doc_id, r.piece, r.start, r.length, zlib.crc32(r.ids)) for r in rows) == expected
    ends = collections.defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048
    assert packing.pack_documents(nothing, packing.standard_tokenizer()).count() == 0


def test_bin_completion_reaches_the_bound():
    draw = np.random.default_rng(1)
    counts = collections.Counter(np.minimum(2048, draw.lognormal(5.8, 1, 5000).astype(int) + 1).tolist())
    filled = packing.fill_sequences(counts, 2048)
    used = collections.Counter()
    for filling, times in filled:
        assert sum(length * uses for length, uses in filling.items()) <= 2048
        used.update({length: uses * times for length, uses in filling.items()})
    assert used == counts
    assert sum(times for _, times in filled) <= -(-sum(k * v for k, v in counts.items()) // 2048) + 1


def test_mix_meets_targets(spark, nothing):
    assert mixing.fill_targets([10, 100, 100], [5, 2, 1]) == [30.0, 120.0, 60.0]
    rows = [(i, "w " * (i % 50), ["a", "b", None][i % 3]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized = docs.select("source", F.size(F.split("text", " ")).alias("size"))
    assert sized.count() == 3000
    taken = mixing.mix_documents(docs).groupBy("source").agg(F.sum(F.length("text") / 2).alias("words")).collect()
    total = sum(i % 50 for i in range(3000))
    words = {r.source: r.words for r in taken}
    for source, weight in (("a", 5), ("b", 2), (None, 1)):
        assert words[source] == pytest.approx(total * weight / 8, rel=0.01)
    assert mixing.mix_documents(nothing).count() == 0


def test_vector_search_equals_full_scoring(spark):
    draw = np.random.default_rng(2)
    vectors = [(i, draw.normal(size=40).tolist()) for i in range(300)]
    odd = [(300, None), (301, [None] * 40), (302, [float("nan")] * 40), (303, [float("inf")] * 40), (304, []), vectors[7]]
    frame = spark.createDataFrame(vectors + odd + [(400, vectors[0][1])], "vec_id long, embedding array<float>")
    whole = {i: np.floor(1024 * np.array(v, np.float32).astype(float)) for i, v in [*vectors, (400, vectors[0][1])]}
    expected = set()
    for query in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:10]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    found = top_matches.top_matches(frame, F.col("vec_id") % 50 == 0).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert top_matches.top_matches(frame.limit(0), F.lit(True)).count() == 0


def test_url_rules_reach_aliases_unless_allowed(spark):
    link = '<link rel="canonical" href="{}">'.format
    rows = [
        (1, "http://Shop.Example.com/de/a?x#y", None),
        (2, "https://other.org/page", link("http://shop.example.com/de/a?x")),
        (3, "https://third.org/page", '<meta http-equiv=refresh content="0; url=https://other.org/page/">'),
        (4, "https://fr.org/fr/x", link("https://other.org/page")),
        (5, "http://a.net", ""),
        (6, "http://a.net/", ""),
        (7, "http://b.example.net/en/1", ""),
        (8, "no address", None),
        (9, None, None),
        (10, "https://alone.org/x", "<p>"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, url_rules.RULES).collect()}
    assert found[1] == ("shop.example.com", "/de/a", "example.com/de/", "block")
    assert found[2][2:] == (None, "allow")  # an alias is explicitly allowed
    assert found[4][2:] == ("org/fr/", "allow")
    assert found[5] == ("a.net", "", None, "block")  # alias of the next one
    assert found[6][2:] == ("net/", "block")
    assert found[7][2:] == ("example.net/en/", "allow")
    assert found[8] == found[9] == ("", "", None, "allow")
    without = url_rules.judge_urls(pages.where("page_id <> 4"), url_rules.RULES).where("page_id in (2, 3)")
    assert {r.verdict for r in without.collect()} == {"block"}
    assert url_rules.judge_urls(pages.limit(0), url_rules.RULES).count() == 0


def test_url_rules_judge_addresses_that_are_only_linked_to(spark):
    link = '<link rel="canonical" href="{}">'.format
    rows = [
        (1, "https://one.org/a", link("https://www.example.com/de/a")),
        (2, "https://two.org/a", '<meta http-equiv="refresh" content="0; url=https://one.org/a">'),
        (3, "https://three.org/a", link("https://example.com/de/b")),
        (4, "https://four.org/a", link("https://example.com/de/b")),
        (5, "https://four.org/a", link("https://three.org/fr/a")),
        (6, "https://five.org/a", link("https://example.com/en/a")),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = sorted((r.page_id, r.rule, r.verdict) for r in url_rules.judge_urls(pages, url_rules.RULES).collect())
    assert [v for *_, v in found] == ["block", "block", "allow", "allow", "allow", "allow"]
    assert {rule for _, rule, _ in found} == {None}


def test_url_rules_follow_relative_and_escaped_links(spark):
    link = '<link rel="canonical" href="{}">'.format
    rows = [
        (1, "https://example.com/de/x/page2.html?a=1&b=2", None),
        (2, "https://one.org/a", link("https://example.com/de/x/page2.html?a=1&amp;b=2")),
        (3, "https://example.com/en/page1.html", link("../de/x/page2.html?a=1&#38;b=2")),
        (4, "https://example.com/en/page1.html?id=4", link("?id=3")),
        (5, "https://example.com/en/page1.html?id=3", link("//example.com/de/")),
        (6, "https://example.com/en/old/", '<meta http-equiv="refresh" content="0; url=new.html">'),
        (7, "https://example.com/en/old/new.html", link("/de/")),
        (8, "https://two.org/b", '<base href="https://example.com/de/">' + link("c")),
        (9, "https://two.org/c", link("https://[broken/")),
        (10, "no address?a", link("b")),
        (11, None, link("/de/")),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in url_rules.judge_urls(pages, url_rules.RULES).collect()}
    assert found == {i: "block" if i < 9 else "allow" for i in range(1, 12)}


def test_digests_of_texts_do_not_depend_on_partitions(docs):
    first = _counted(repeated_text.remove_repeats(docs), "doc_id", "text")
    assert first == _counted(repeated_text.remove_repeats(docs.repartition(1)), "doc_id", "text")
    assert hashlib.md5(b"").hexdigest() == docs.select(F.md5(F.lit(""))).first()[0]
