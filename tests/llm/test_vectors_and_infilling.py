"""Fill-in-middle texts, vector codes and vector groups against brute force on small, made-up rows."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest

from cartwheel.llm import infilling, vector_codes, vector_groups

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [None, "", " \n", "one", " one", "one ", "a <P> b", "<M>", "äö ü　x  y\n\nz\t", "a < b > c <", "same", "same"]


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _expected_example(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    units = UNITS.findall(text)
    told = _sha256(f"42:{doc_id}")
    one, two, chosen, order = (int(told[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or chosen % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    first, second = sorted(draw % (len(units) + 1) for draw in (one, two))
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if order % 100 < 80:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_match_their_definition_and_restore_every_text(spark, tmp_path):
    draw = random.Random(5)
    texts = [*TEXTS, "long " * 200_000, *("".join(draw.choices("aé \n<PSM>", k=draw.randint(1, 60))) for _ in range(300))]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, output string, form int").repartition(4)
    made = infilling.restore_texts(infilling.fill_in_middle(docs)).collect()
    assert len(made) == len(rows) + 1
    found = {r.doc_id: r for r in made}
    for doc_id, text, *_ in rows:
        assert tuple(found[doc_id])[:6] == _expected_example(doc_id, text)
        assert found[doc_id].restored == (text or "")
    assert {r.form for r in made} == {"plain", "psm", "spm"}

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for r in infilling.document_examples(spark, str(tmp_path)).collect():
        assert r.output_sha256 == _sha256(found[r.doc_id].output)
        assert r.restored_sha256 == _sha256(texts[r.doc_id] or "")


def test_examples_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "no id here"), (None, None)], "doc_id long, text string")
    made = infilling.restore_texts(infilling.fill_in_middle(docs, percent=100)).collect()
    assert sorted(r.restored for r in made) == ["", "no id here"]
    assert infilling.restore_texts(infilling.fill_in_middle(docs.limit(0))).count() == 0


VECTORS = "vec_id long, embedding array<float>, label int, code string, node int"


def _vector_rows(count: int, length: int = 8) -> list[tuple]:
    draw = np.random.default_rng(3)
    rows = [(i, v.tolist(), None if i % 7 == 0 else i % 3) for i, v in enumerate(draw.normal(0, 0.4, (count, length)))]
    odd = [None, [], [None] * length, [float("nan")] * length, [float("inf")] + [0.0] * (length - 1), [1.0, 2.0]]
    rows += [(count + i, v, 1) for i, v in enumerate(odd)] + [(None, [0.1] * length, None), rows[0]]
    return [(*r, "x", 1) for r in rows]


def _expected_codes(rows: list[tuple], parts: int, entries: int) -> tuple[collections.Counter, list]:
    kept = []
    for vec_id, vector, label, *_ in rows:
        if vector and len(vector) > 2 and all(x is not None and math.isfinite(x) for x in vector):
            kept.append((vec_id, [math.floor(1024 * float(np.float32(x))) for x in vector], label))
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0))
    width = len(kept[0][1]) // parts
    books = [[v[p * width : p * width + width] for _, v, _ in kept[:entries]] for p in range(parts)]

    def nearest(part: list[int], book: list[list[int]]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(4):
        for p, book in enumerate(books):
            members = collections.defaultdict(list)
            for _, v, _ in kept:
                part = v[p * width : p * width + width]
                members[nearest(part, book)[1]].append(part)
            for i, own in members.items():
                book[i] = [sum(column) // len(own) for column in zip(*own)]
    result, by_label = [], collections.Counter()
    for vec_id, v, label in kept:
        found = [nearest(v[p * width : p * width + width], book) for p, book in enumerate(books)]
        result.append((vec_id, "".join(f"{i:02x}" for _, i in found), sum(d for d, _ in found), label))
        by_label[label] += result[-1][2]
    return collections.Counter((i, c, e, by_label[label]) for i, c, e, label in result), books


def test_vector_codes_match_brute_force(spark, tmp_path):
    rows = _vector_rows(400)
    spark.createDataFrame(rows, VECTORS).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected, books = _expected_codes(rows, 4, 256)
    found = vector_codes.coded_vectors(spark, str(tmp_path)).collect()
    assert collections.Counter((r.vec_id, r.code, r.error, r.label_error) for r in found) == expected
    told = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {r.codebooks_sha256 for r in found} == {_sha256(told)}


def test_vector_codes_of_odd_tables(spark):
    vectors = spark.createDataFrame(_vector_rows(3), VECTORS)
    coded, codebooks = vector_codes.compress_vectors(vectors)
    assert coded.count() == 5 and codebooks.shape == (4, 5, 2)
    assert vector_codes.compress_vectors(vectors.limit(0))[0].count() == 0
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(vectors, parts=3)
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(vectors, scale=1 << 40)


def _expected_groups(rows: list[tuple], least: float) -> collections.Counter:
    vectors = {}
    for vec_id, vector, *_ in rows:
        good = vec_id is not None and vector and len(vector) > 2 and all(x is not None and math.isfinite(x) for x in vector)
        if good and any(vector):
            vectors[vec_id, tuple(vector)] = np.array(vector, np.float32).astype(float) / np.linalg.norm(np.float32(vector).astype(float))
    keys, table = list(vectors), np.stack(list(vectors.values()))
    linked = table @ table.T >= least
    np.fill_diagonal(linked, False)
    label = [k[0] for k in keys]
    while True:
        new = [min([label[i], *(label[j] for j in np.flatnonzero(linked[i]))]) for i in range(len(keys))]
        if new == label:
            break
        label = new
    place = {k: i for i, k in enumerate(keys)}
    result = collections.Counter()
    for vec_id, vector, *_ in rows:
        i = place.get((vec_id, tuple(vector or [])))
        links, component = (int(linked[i].sum()), label[i]) if i is not None else (0, vec_id)
        result[vec_id, links, component, vec_id is None or vec_id == component] += 1
    return result


def _near_copies(length: int) -> list[tuple]:
    """Random vectors with copies, a dense group, chains of links and vectors that share an id."""
    draw = np.random.default_rng(8)
    base = draw.normal(0, 1, (150, length))
    near = [base[i % 20] + draw.normal(0, 0.15 + i % 5 / 10, length) for i in range(200)]
    crowd = base[3] + draw.normal(0, 0.08, (150, length))
    vectors = [*base, *near, *crowd, base[5], base[5] * 3, base[6] * 0, base[7] * 0]
    rows = [(1000 - i, np.float32(v).tolist(), 1, "x", 1) for i, v in enumerate(vectors)]
    return [*rows, (1000, rows[3][1], 1, "x", 1), *_vector_rows(5, length)]


@pytest.mark.parametrize("length, reach", [(4, 1.0), (8, 1.0), (48, 1.0), (48, 0.5)])
def test_vector_groups_match_brute_force(spark, monkeypatch, length, reach):
    monkeypatch.setattr(vector_groups, "BLOCK", 16)
    rows = _near_copies(length)
    found = vector_groups.similar_vectors(spark.createDataFrame(rows, VECTORS).repartition(3), reach=reach).collect()
    assert collections.Counter(map(tuple, found)) == _expected_groups(rows, 0.9)


def test_vector_groups_of_odd_tables(spark):
    vectors = spark.createDataFrame([(0, None), (1, [])], "vec_id long, embedding array<float>")
    assert {tuple(r) for r in vector_groups.similar_vectors(vectors).collect()} == {(0, 0, 0, True), (1, 0, 1, True)}
    assert vector_groups.similar_vectors(vectors.limit(0)).count() == 0
    doubles = [(1, [1e300, 1e300]), (2, [1e-300, 1e-300]), (3, [-1.0, 1.0])]
    doubles = vector_groups.similar_vectors(spark.createDataFrame(doubles, "vec_id long, embedding array<double>"))
    assert {tuple(r) for r in doubles.collect()} == {(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)}
