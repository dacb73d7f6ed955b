"""Every query over the tables of a folder against brute force, and the whole pipeline. All rows are made up."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cartwheel.llm import chat, main_text, mixing, near_duplicates, packing, quality, repeated_text
from cartwheel.llm import token_counts, top_matches, url_rules, vector_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _text(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgé", k=draw.randint(1, 8))) for _ in range(count))


@pytest.fixture(scope="module")
def documents() -> dict[int, tuple[str | None, str | None]]:
    """Text and source by id: plain, copied, near-copied, junk, short, missing and long texts."""
    shared = _text(900, 70)
    rows = {i: (_text(i, 60 + i % 40), f"s{i % 3}") for i in range(60)}
    rows |= {60 + i: (rows[i][0] if i % 2 else f"{rows[i][0]} more", "copies") for i in range(10)}
    rows |= {80 + i: (f"{_text(500 + i, 50)}\n{shared}\n{_text(600 + i, 50)}", None) for i in range(4)}
    rows |= {90: (None, "s1"), 91: ("", None), 92: ("too short", "s2"), 93: ("a b c " * 40, "s0"), 94: (_text(7, 900), "s0")}
    return rows


@pytest.fixture(scope="module")
def root(spark, documents, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, "en", source, len(text or "")) for i, (text, source) in documents.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_quality_measures_and_verdicts(spark, root, documents):
    rows = {r.doc_id: r for r in quality.document_quality(spark, root).collect()}
    assert rows.keys() == documents.keys()
    for doc_id, (text, _) in documents.items():
        words, found = WORD.findall(text or ""), rows[doc_id]
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (found.n_words, found.n_repeat_words) == (len(words), len(repeated))
        assert found.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert found.kept == (not found.base_failed)  # no text is unusual for its source


def test_packed_sequences(spark, root, documents):
    library, expected, total = Tokenizer.from_file(packing.standard_tokenizer()), {}, 0
    for doc_id, (text, _) in documents.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        total += len(ids)
        for start in range(0, len(ids), 2048):
            part = ids[start : start + 2048]
            expected[doc_id, start // 2048] = (start, len(part), zlib.crc32(part.tobytes()))
    rows = packing.document_sequences(spark, root).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    ends: collections.Counter = collections.Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048 and len(ends) == -(-total // 2048)


def test_repeated_passages(spark, root, documents):
    bodies = {i: (text or "").encode() for i, (text, _) in documents.items()}
    seen = collections.Counter(b[i : i + 200] for b in bodies.values() for i in range(len(b) - 199))
    for r in repeated_text.document_repeats(spark, root).collect():
        body = bodies[r.doc_id]
        gone = bytearray(len(body))
        for i in range(len(body) - 199):
            if seen[body[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = hashlib.sha256(bytes(x for x, cut in zip(body, gone) if not cut)).hexdigest()
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(body), sum(gone), len(re.findall(b"\1+", gone)), kept)


def test_token_counts(spark, root, documents):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r in token_counts.document_tokens(spark, root).collect():
        text = documents[r.doc_id][0] or ""
        count = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), count, count > 512)


def test_near_duplicate_groups(spark, root, documents):
    sets = {}
    for doc_id, (text, _) in documents.items():
        words = WORD.findall(text or "")
        sets[doc_id] = {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()
    component = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if sets[a] and component[a] != component[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    found = {tuple(r) for r in near_duplicates.document_groups(spark, root).collect()}
    assert found == {(i, len(sets[i]), component[i], component[i] == i) for i in sets}


def test_source_mix(spark, root, documents):
    sizes = {i: len(WORD.findall(text or "")) for i, (text, _) in documents.items()}
    sources: collections.Counter = collections.Counter()
    for doc_id, (_, source) in documents.items():
        sources[source] += sizes[doc_id]
    names = sorted(sources, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target: dict = {}
    while len(target) < len(names):
        left = [s for s in names if s not in target]
        unit = (sum(sources.values()) - sum(target.values())) / sum(weight[s] for s in left)
        full = [s for s in left if unit * weight[s] > 3 * sources[s]]
        target |= {s: 3.0 * sources[s] for s in full} if full else {s: unit * weight[s] for s in left}
    rows, taken = mixing.document_mix(spark, root).collect(), collections.Counter()
    assert {r.doc_id for r in rows} == documents.keys()
    for r in rows:
        source = documents[r.doc_id][1]
        assert (r.size, r.source_size, r.target) == (sizes[r.doc_id], sources[source], pytest.approx(target[source]))
        assert r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
        taken[source] += r.taken
    smallest = {s: min(sizes[i] for i in documents if documents[i][1] == s and sizes[i]) for s in names}
    for source in names:
        assert abs(taken[source] - target[source]) <= max(0.05 * target[source], smallest[source])
    again = mixing.document_mix(spark, root).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in rows}


def test_main_texts_and_url_verdicts(spark, tmp_path):
    page = "<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><article><h1>{}</h1><p>Text &amp; more  of it.</p></article></body>"
    urls = ["https://A.net/x?y", "http://www.example.net/en/1#z", "https://shop.example.com/de/a", "https://b.org/fr/", "https://b.org/frx", "none", None]
    rows = [(i, url, page.format(f"Page {i}") if i else None) for i, url in enumerate(urls)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    texts = {r.page_id: (r.url, r.text, r.n_chars) for r in main_text.page_texts(spark, str(tmp_path)).collect()}
    kept = lambda i: f"Page {i}\nText & more of it." if i else ""
    assert texts == {i: (url, kept(i), len(kept(i))) for i, url in enumerate(urls)}
    verdicts = {tuple(r)[:5] for r in url_rules.page_verdicts(spark, str(tmp_path)).select("page_id", "host", "path", "rule", "verdict").collect()}
    assert verdicts == {
        (0, "a.net", "/x", "net/", "block"),
        (1, "www.example.net", "/en/1", "example.net/en/", "allow"),
        (2, "shop.example.com", "/de/a", "example.com/de/", "block"),
        (3, "b.org", "/fr/", "org/fr/", "allow"),
        (4, "b.org", "/frx", None, "allow"),
        (5, "", "", None, "allow"),
        (6, "", "", None, "allow"),
    }


def test_vector_queries(spark, tmp_path):
    draw = np.random.default_rng(1)
    vectors = draw.normal(0, 0.2, (450, 32)).astype(np.float32)
    vectors[400:] = vectors[100:150] * 1.01
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)] + [(500, None, 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = np.floor(1024 * vectors.astype(float)).astype(int)
    expected = set()
    for query in range(0, 450, 100):
        scores = sorted((-int(whole[query] @ whole[i]), i) for i in range(450) if i != query)
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:10], 1)}
    found = top_matches.nearest_vectors(spark, str(tmp_path)).select("query_id", "rank", "vec_id", "score")
    assert {tuple(r) for r in found.collect()} == expected
    groups = {r.vec_id: tuple(r)[1:] for r in vector_groups.vector_duplicates(spark, str(tmp_path)).collect()}
    pairs = {400 + i: 100 + i for i in range(50)}
    first = pairs | {v: v for v in pairs.values()}
    assert groups == {i: (int(i in first), first.get(i, i), first.get(i, i) == i) for i in [*range(450), 500]}


def test_conversation_digests(spark):
    rows = [(c, t, "assistant" if t % 2 else "user", [f"<|end|> {c} \\", None, "é\n"][(c + t) % 3]) for c in range(9) for t in range(c + 1)]
    frame = spark.createDataFrame(random.Random(2).sample(rows, len(rows)), "conv_id long, turn long, role string, text string")
    for r in chat.read_back(chat.format_conversations(frame)).collect():
        turns = [(role, text or "") for c, _, role, text in rows if c == r.conv_id]
        learned = "".join(text for role, text in turns if role == "assistant")
        told = "".join(f"{role}\n{text}\n" for role, text in turns)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (told, learned)]
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (len(turns), digests[0], len(learned), digests[1])


def test_pipeline_packs_what_its_stages_keep(spark, root, documents):
    rows = corpus_pipeline.run(spark, root).collect()
    lengths: collections.Counter = collections.Counter()
    for r in rows:
        assert len(r.ids) == 4 * r.length
        lengths[r.sequence_id] += r.length
    assert max(lengths.values()) <= 2048
    kept = {r.doc_id for r in rows}
    assert kept.isdisjoint((90, 91, 92, 93)) and not kept & set(range(60, 70))  # junk and copies are gone
    assert len(kept) > 20 and math.isfinite(sum(lengths.values()))
