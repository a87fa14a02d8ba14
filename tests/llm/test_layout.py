"""Operators that place documents: shards, mixes, token files and packed sequences."""
from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from culdesac.llm import mixing, packing, sharding, token_files
from culdesac.llm.tokens import TokenizerFile


@pytest.fixture(scope="module")
def tokenizer():
    return TokenizerFile.named("byte_bpe_50k.json")


def encoded(tokenizer, text: str | None, end: int) -> list[int]:
    return [*tokenizer.encoder().tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_encode_as_the_library_does(name):
    encoder, r = TokenizerFile.named(name).encoder(), np.random.default_rng(3)
    parts = ["a", "word", "É", "ő", "я", "中", "1", "²", "½", "'s", "'", " ", " ", "  ", "\n", "\t", "\r\n", ".", ",", "!!", "_", "́", " ", "\x1c", "ª", "I'M", "Σ", "İ", "🙂", "<|endoftext|>"]
    texts = ["", *("".join(r.choice(parts, r.integers(1, 10))) for _ in range(3000))]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_token_files_round_trip(spark, table, rows, unique, tokenizer, tmp_path):
    path = f"file://{tmp_path}/tokens"
    token_files.write_token_files(table(unique), tokenizer, 2, path, blocks=5)
    files, start = token_files.read_token_files(spark, path), 0
    found = {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in token_files.token_index(files).collect()}
    for doc_id, text, *_ in sorted(unique, key=lambda r: r[0]):
        ids = encoded(tokenizer, text, 2)
        assert found.pop(doc_id) == (start, len(ids), crc(ids))
        start += len(ids)
    assert not found
    one = unique[4]
    assert [r["ids"] for r in token_files.read_token_files(spark, path, [one[0]]).collect()] == [encoded(tokenizer, one[1], 2)]
    token_files.write_token_files(table(rows), tokenizer, 2, path + "-odd")
    assert token_files.token_index(token_files.read_token_files(spark, path + "-odd")).count() == len(rows)
    token_files.write_token_files(table(rows).where("false"), tokenizer, 2, path + "-none")
    assert token_files.token_index(token_files.read_token_files(spark, path + "-none")).collect() == []


def test_packing(table, rows, tokenizer):
    placed = packing.pack(table(rows), tokenizer, end_id=1, capacity=512).collect()
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = encoded(tokenizer, text, 1)
        expected.update((doc_id, i // 512, i, len(ids[i : i + 512]), crc(ids[i : i + 512])) for i in range(0, len(ids), 512))
    assert Counter(tuple(r[:5]) for r in placed) == expected
    sequences = defaultdict(list)
    for r in placed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 512
    assert len(sequences) <= -(-sum(r["length"] for r in placed) // 512) + 1
    assert packing.pack(table(rows).where("false"), tokenizer, end_id=1).collect() == []


def test_best_fit_equals_one_document_at_a_time():
    r = np.random.default_rng(8)
    for _ in range(20):
        lengths = Counter(r.integers(1, 101, 300).tolist())
        gaps = []
        for length in sorted(lengths.elements(), reverse=True):
            fits = [g for g in gaps if g >= length]
            if fits:
                gaps.remove(min(fits))
            gaps.append((min(fits) if fits else 100) - length)
        runs = packing.best_fit(lengths, 100)
        used = {seq + i for _, _, n, seq, each, _ in runs for i in range(-(-n // each))}
        assert len(used) == len(gaps) and used == set(range(len(gaps)))


def test_shards(table, rows):
    placed = sharding.shuffle_into_shards(table(rows), 7).collect()
    size = lambda text: len((text or "").encode())
    assert Counter(tuple(r[:3]) for r in placed) == Counter((d, size(t) + 16, zlib.crc32((t or "").encode())) for d, t, *_ in rows)
    slots = defaultdict(list)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
    counts = [len(slots[s]) for s in range(7)]
    assert max(counts) - min(counts) <= 1 and all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sharding.shuffle_into_shards(table(rows).where("false"), 7).collect() == []


def test_hypergeometric_draws_follow_the_distribution(spark):
    drawn = spark.range(20_000).select(sharding.hypergeometric(F.lit(50).cast("long"), F.lit(12).cast("long"), F.lit(20).cast("long"), (F.col("id") + 0.5) / 20_000).alias("x"))
    found = {r["x"]: r["count"] / 20_000 for r in drawn.groupBy("x").count().collect()}
    from math import comb

    for k in range(13):
        assert abs(found.get(k, 0) - comb(12, k) * comb(38, 20 - k) / comb(50, 20)) < 2e-4


def test_the_matrix_has_exact_sums_and_is_drawn_by_many_tasks(spark):
    sizes = {i: i % 5 * 7 for i in range(100)}
    matrix = sharding.communication_matrix(spark.createDataFrame(list(sizes.items()), "block int, n long"), 100, 6, seed=1)
    assert matrix.rdd.getNumPartitions() > 4
    counts = {r["block"]: r["counts"] for r in matrix.collect()}
    assert {b: sum(c) for b, c in counts.items()} == sizes
    columns = [sum(c) for c in zip(*counts.values(), strict=True)]
    assert sum(columns) == sum(sizes.values()) and max(columns) - min(columns) <= 1


def test_shards_mix_all_partitions(spark):
    docs = spark.range(0, 4000, 1, 8).select(F.col("id").alias("doc_id"), F.lit("same").alias("text"))
    placed = sharding.shuffle_into_shards(docs, 4).collect()
    from_first = Counter(r["shard"] for r in placed if r["doc_id"] < 500)
    assert all(80 < from_first[s] < 170 for s in range(4))
    late = [r["slot"] >= 500 for r in placed if r["doc_id"] < 500]
    assert 0.4 < np.mean(late) < 0.6


def test_budgets_pass_shortages_to_siblings_first():
    tokens = {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 1000}
    assert mixing.budgets(tokens, {}, 400, 1) == {("a", "x"): 10, ("a", "y"): 190, ("b", "x"): 200}
    assert mixing.budgets(tokens, {}, 400, 2) == {("a", "x"): 20, ("a", "y"): 180, ("b", "x"): 200}
    assert mixing.budgets({("a", "x"): 10, ("a", "y"): 20, ("b", "x"): 1000}, {("a",): 3}, 400, 1) == {("a", "x"): 10, ("a", "y"): 20, ("b", "x"): 370}
    assert mixing.budgets({}, {}, 10, 1) == {}


def test_mix_takes_whole_epochs_and_a_prefix(table, rows):
    docs = table(rows)
    found = mixing.mix(docs, {"lang": docs["lang"], "source": docs["source"]}, {("en",): 3, (None,): 0.1}, total=60_000, epochs=5).collect()
    assert len(found) == len(rows)
    held, taken, longest = Counter(), Counter(), Counter()
    for r in found:
        leaf = (r["lang"], r["source"])
        held[leaf] += r["tokens"]
        taken[leaf] += r["tokens"] * r["copies"]
        longest[leaf] = max(longest[leaf], r["tokens"])
    for leaf, budget in mixing.budgets(held, {("en",): 3, (None,): 0.1}, 60_000, 5).items():
        assert budget - longest[leaf] - 1 <= taken[leaf] <= budget
    assert mixing.mix(docs.where("false"), {"lang": docs["lang"]}, {}).collect() == []


def test_mix_goes_on_after_documents_that_do_not_fit(spark):
    # Made-up sizes: one document outweighs all others of its source.
    sizes = [("a", 100 + i % 7) for i in range(2500)] + [("a", 1_000_000), ("b", 900_000)] + [("b", 50)] * 40 + [("c", 70)] * 9000
    docs = spark.createDataFrame([(i, str(i), s, n) for i, (s, n) in enumerate(sizes)], "doc_id long, text string, source string, n long")
    for hand_on in (False, True):
        found = mixing.mix(docs, {"source": docs["source"]}, {}, total=600_000, epochs=1, tokens=docs["n"], hand_on=hand_on).collect()
        taken = Counter()
        for r in found:
            taken[r["source"]] += r["tokens"] * r["copies"]
        # The source b has only 2,000 tokens in documents that fit; the others can share what it lacks.
        each = 299_000 if hand_on else 200_000
        assert len(found) == len(sizes) and taken["b"] == 2000
        assert min(each, sum(n for _, n in sizes[:2500])) - 110 < taken["a"] <= each
        assert taken["c"] > (598_000 - taken["a"] if hand_on else each) - 220


def test_ranges_take_every_document_that_fits_in_order(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 16)
    r = np.random.default_rng(6)
    sizes = {leaf: [int(x) for x in r.pareto(0.7, 300) * 10 + 1] for leaf in range(4)}
    placed = spark.createDataFrame([(leaf, i, n) for leaf, all_sizes in sizes.items() for i, n in enumerate(all_sizes)], "leaf int, place long, tokens long")
    rests = {0: 0, 1: 700, 2: 4000, 3: sum(sizes[3]) - 1}
    for leaf, (left, ranges) in mixing.taken_ranges(placed, rests).items():
        expected, rest = [], rests[leaf]
        for i, n in enumerate(sizes[leaf]):
            if n <= rest:
                expected.append(i)
                rest -= n
        assert left == rest
        assert [i for i, n in enumerate(sizes[leaf]) if any(a <= i < b and n <= most for a, b, most in ranges)] == expected
