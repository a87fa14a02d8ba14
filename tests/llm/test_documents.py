"""Operators that judge, compare or clean documents, held against brute-force versions."""
from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from culdesac.llm import exact_dedup, language, quality, repeats, simhash, weighted_sampling
from culdesac.llm.components import components
from culdesac.llm.windows import window_names

SPACE = r"[\x20\x09-\x0D]"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return [w for w in re.split(SPACE + "+", text or "") if w]


def test_exact_duplicates(table, unique):
    groups = defaultdict(list)
    for doc_id, text, *_ in unique:
        groups[re.sub(SPACE, "", text or "")].append((-len(text or ""), doc_id))
    expected = {d: (min(g)[1], len(g), d == min(g)[1], sha(bare)) for bare, g in groups.items() for _, d in g}
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.exact_duplicates(table(unique)).collect()} == expected


def test_chunks_cover_texts_and_follow_content():
    text = np.random.default_rng(1).integers(97, 123, 60_000, dtype=np.uint8).tobytes()
    ends = exact_dedup.cut(text)
    assert ends[-1] == len(text) and ends == sorted(set(ends))
    later = {e - 7 for e in exact_dedup.cut(b"shifted" + text)}
    assert len(later & set(ends)) > 0.8 * len(ends)
    assert max(np.diff(exact_dedup.cut(b"a" * 50_000))) <= exact_dedup.LONGEST


def brute_fingerprint(text: str | None) -> int:
    own = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(own[i : i + 3]) for i in range(max(1, len(own) - 2))] if own else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(table, unique):
    prints = {r[0]: brute_fingerprint(r[1]) for r in unique}
    component = {d: d for d in prints}
    for _ in prints:
        component = {d: min(component[e] for e in prints if (prints[d] ^ prints[e]).bit_count() <= 3) for d in prints}
    found = {r[0]: (r[1], r[2]) for r in simhash.near_duplicates(table(unique)).collect()}
    assert found == {d: (f"{p:016x}", component[d]) for d, p in prints.items()}


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_links_miss_no_pair(spark, distance):
    r = np.random.default_rng(distance)
    prints = [int(x) for x in r.integers(0, 1 << 64, 40, dtype=np.uint64)]
    prints += [p ^ sum(1 << int(b) for b in r.choice(64, r.integers(0, 8), replace=False)) for p in prints for _ in range(6)]
    prints = sorted(set(prints))
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    found = {tuple(sorted(x)) for x in simhash.links(spark.createDataFrame(rows, "node long, fingerprint long"), distance).collect()}
    assert found == {(i, j) for j in range(len(prints)) for i in range(j) if (prints[i] ^ prints[j]).bit_count() <= distance}


def test_components_of_a_long_chain(spark):
    chain = [(i * 7 % 64, (i + 1) * 7 % 64) for i in range(50)]
    found = dict(components(spark.createDataFrame([*chain, (100, 101), (101, 101)], "a long, b long")).collect())
    linked = {x for pair in chain for x in pair}
    assert found == {x: min(linked) for x in linked - {min(linked)}} | {101: 100}


def test_window_names_tell_word_sequences_apart():
    numbers = np.tile(np.arange(5, dtype=np.uint64), 30)
    names = window_names(numbers, 35)
    assert len(names) == 116 and len(set(names.tolist())) == 5


def without_repeats(texts: dict[int, str | None], window: int) -> dict[int, tuple[int, int, str]]:
    own = {d: words(t) for d, t in texts.items()}
    seen = Counter(tuple(w[i : i + window]) for w in own.values() for i in range(len(w) - window + 1))
    out = {}
    for d, w in own.items():
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        out[d] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


@pytest.mark.parametrize("window", [1, 20, 35])
def test_remove_repeats(table, unique, window):
    found = {r[0]: tuple(r[1:]) for r in repeats.remove_repeats(table(unique), window).collect()}
    assert found == without_repeats({r[0]: r[1] for r in unique}, window)


def test_repeats_in_slices_of_a_long_text(table, unique, monkeypatch):
    monkeypatch.setattr(repeats, "_WORDS_AT_ONCE", 50)
    w = (unique[-1][1] or "").encode().split() or [b"a"] * 300
    whole = [np.concatenate(x) for x in zip(*repeats._windows(w * 3, 5, 5, None), strict=True)]
    assert whole[3].sum() == len(w) * 3 - 4


def test_windows_whose_first_names_clash_are_told_apart(table, unique):
    def found(name_bits):
        return {r["doc_id"]: sorted(r["open"]) for r in repeats.repeated_windows(table(unique), 20, name_bits=name_bits).collect()}

    assert found(3) == found(64) != {}


def test_weighted_fingerprints(table, unique):
    ordered = sorted(unique)
    found = {r["doc_id"]: r for r in weighted_sampling.neighbour_fingerprints(table(unique), places=64).collect()}
    prints = {}
    for (doc_id, text, *_), after in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        text, following = text or "", after[1] or ""
        given, row = len(text) // 4, found[doc_id]
        edited = text[: len(text) - given] + following[:given]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), sha(edited))
        for other, near in ((edited, row["near_edited"]), (following, row["near_next"])):
            a, b = Counter(words(text)), Counter(words(other))
            alike = sum((a & b).values()) / sum((a | b).values()) if a or b else 1
            assert abs(near - alike) < 0.3
        assert prints.setdefault(text, row["fingerprint"]) == row["fingerprint"]
    assert len(found) == len(unique)


def test_long_texts_without_a_common_word_are_not_alike(table):
    # Made-up words, numbered on through both texts.
    texts = [" ".join(f"w{i}" for i in range(start, start + 50_000)) for start in (0, 50_000)]
    found = weighted_sampling.neighbour_fingerprints(table([(i, t, "en", "s", 1, None, None) for i, t in enumerate(texts)]), places=64).collect()
    assert [r["near_next"] for r in found] == [0, 0]


def test_quality_of_held_out_documents(spark, table, unique):
    # Made-up labels: texts that hold marks are bad.
    good = lambda i: i % 3 > 0
    made = [(i, (r[1] or "")[:300] + ("" if good(i) else " !!%% !!%%"), "en", "s", 1, None, None) for i, r in enumerate(unique * 4)]
    labels = spark.createDataFrame([(i, int(good(i))) for i in range(len(made))] + [(None, 1), (5000, None)], "doc_id long, quality int")
    net = quality.learn(table(made), labels, F.col("doc_id") % 4 > 0)
    scores = {r["doc_id"]: r["score"] for r in quality.score(table(made), net, ["doc_id"]).collect()}
    assert np.mean([(scores[i] >= 0.5) == good(i) for i in scores if i % 4 == 0]) > 0.9


def plain_quality(net: quality.Network, text: str | None) -> float:
    """The network's score by one loop over the chunks of a text."""
    data = (text or "").encode()
    data += bytes(max(8 - len(data), len(data) % 2))
    chunks = [np.concatenate([net.bytes[b] for b in data[i : i + 8]]) @ net.filters for i in range(0, len(data) - 7, 2)]
    strongest = np.tanh(np.max(chunks, axis=0))
    return 1 / (1 + np.exp(-(strongest @ net.weights[:-1] + net.weights[-1])))


def test_quality_scores_equal_a_plain_loop(table, unique):
    net = quality.Network.fresh(11)
    texts = {r[0]: r[1] for r in unique}
    got = {r["doc_id"]: r["score"] for r in quality.score(table(unique), net, ["doc_id"]).collect()}
    assert got == pytest.approx({i: plain_quality(net, t) for i, t in texts.items()}, abs=1e-5) and len(set(got.values())) > 5


def test_long_texts_are_convolved_in_slices(monkeypatch):
    net, text = quality.Network.fresh(1), np.random.default_rng(2).integers(0, 256, 5001, dtype=np.uint8).tobytes()
    whole = net.pooled(text)
    monkeypatch.setattr(quality, "SLICE", 64)
    assert np.allclose(whole[0], net.pooled(text)[0]) and (whole[1] == net.pooled(text)[1]).all()


def plain_language(model: language.Model, text: str) -> tuple[str, float]:
    """A prediction from every run of two to four bytes in each word with a space at both ends."""
    lowered = re.sub(rb"[^a-z\x80-\xff]", b" ", re.sub(rb"[A-Z]", lambda m: m[0].lower(), text.encode()))
    vectors = []
    for word in lowered.split(b" "):
        for size in (2, 3, 4) if word else ():
            for i in range(len(word) + 3 - size):
                number = int.from_bytes((b" " + word + b" ")[i : i + size], "little")
                vectors.append(model.buckets[(number * (2654435761 + 2 * (size - 2)) % 2**32) >> 17])
    z = np.exp(np.mean(vectors, axis=0) @ model.output * model.warmth)
    return model.languages[int(z.argmax())], float(z.max() / z.sum())


def test_language_scores_equal_plain_averages(table, unique):
    r = np.random.default_rng(5)
    model = language.Model(["de", "en", "fr"], r.normal(0, 1, (language.BUCKETS, language.WIDTH)), r.normal(0, 1, (language.WIDTH, 3)), 3.0)
    got = {x["doc_id"]: (x["lang_pred"], x["score"]) for x in language.identify(table(unique), model, ["doc_id"]).collect()}
    for doc_id, text, *_ in unique:
        lang, score = plain_language(model, text) if text and re.search(r"[^\W\d_]", text) else ("und", 0.0)
        assert got[doc_id] == (lang, pytest.approx(score, abs=1e-6))
    assert len({lang for lang, _ in got.values()}) == 4


def test_languages_of_held_out_documents(table, unique):
    # Made-up languages: one writes every text backwards.
    made = [(i, (r[1] or "")[:: 1 if i % 2 else -1].replace("a", "zu" if i % 2 else "a"), "en" if i % 2 else "fr", "s", 1, None, None) for i, r in enumerate(unique * 3)]
    model = language.learn(table(made), F.col("doc_id") % 3 != 1)
    found = language.identify(table([*made, (None, "123 !", None, None, None, None, None)]), model, ["doc_id", "text"]).collect()
    judged = [r for r in found if r["doc_id"] is not None and r["doc_id"] % 3 == 1 and len(r["text"]) > 40]
    assert np.mean([r["lang_pred"] == ("en" if r["doc_id"] % 2 else "fr") for r in judged]) > 0.9
    assert all((r["lang_pred"] == "und") == (re.search(r"[^\W\d_]", r["text"] or "") is None) and 0 <= r["score"] <= 1 for r in found)


def test_odd_and_empty_tables(spark, table, rows):
    labels = spark.createDataFrame([(None, None)], "doc_id long, quality int")
    def each(docs):
        net = quality.learn(docs, labels, F.lit(True))
        yield exact_dedup.exact_duplicates(docs)
        yield simhash.near_duplicates(docs)
        yield repeats.remove_repeats(docs)
        yield weighted_sampling.neighbour_fingerprints(docs)
        yield quality.score(docs, net, docs.columns)
        yield language.identify(docs, language.learn(docs, F.lit(True)), docs.columns)

    for result in each(table(rows)):
        assert len(result.collect()) == len(rows)
    for result in each(table(rows).where("false")):
        assert result.collect() == []
