"""Text operators against plain Python versions on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kindred.llm import language_model, line_dedup, mixing, near_duplicates, packing, quality, token_counts
from kindred.llm.words import split_words, text_slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, sequence_id long, bucket string"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_documents(copies: int = 12) -> list[tuple]:
    """Random words, near and exact copies of some texts, and odd rows."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 7))) for _ in range(400)]
    texts: list[str | None] = [None, "", " \n\t ", "one", "ONE", "One two three", "a\x1cb\xa0c  <|endoftext|> <|EndOfText|> it's 42!", "x" * 5000, "\x00 nul"]
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.randint(30, 300))
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 0, copies])):
            changed = list(words)
            for _ in range(rng.randint(0, len(words) // 25)):
                changed[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append("  ".join(changed).upper())
    texts.append(" ".join(rng.choices(vocabulary, k=9000)))
    return [(7 * i + 1, t, rng.choice(["en", None]), rng.choice(["a", "a", "b", "Z", "é", None]), 5, "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def linked_groups(rows: list[tuple], size: int) -> tuple[dict[int, int], dict[int, int]]:
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall(lower(text))
        n = min(size, len(words))
        sets[doc_id] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()
    group = {d: d for d in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: len(s) for d, s in sets.items()}, group


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_match_all_pairs(documents, size):
    sizes, groups = linked_groups(made_up_documents(), size)
    found = near_duplicates.near_duplicate_groups(documents, words_per_shingle=size).collect()
    assert {r["id"]: r["n_shingles"] for r in found} == sizes
    assert {r["id"]: r["component_id"] for r in found} == groups
    assert len(set(groups.values())) < len(groups) - 20


def test_links_beside_a_buckets_centre_are_found(spark):
    """Variants of one made-up text, most of them just too far apart to be linked, so
    that linked pairs stand in buckets whose centre is linked with neither."""
    rng = random.Random(11)
    base = [f"w{i}" for i in range(240)]
    rows = []
    for i in range(90):
        words = list(base)
        for at in rng.sample(range(240), 5 if i % 3 else 4):
            words[at] = f"v{i}x{at}"
        rows.append((i + 1, " ".join(words), None, None, 0, ""))
    sizes, groups = linked_groups(rows, 4)
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), words_per_shingle=4).collect()
    assert 5 < len(set(groups.values())) < 85
    assert {r["id"]: r["component_id"] for r in found} == groups


def test_near_duplicates_of_odd_tables(spark, empty):
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    rows = spark.createDataFrame([(None, "a b c", None, None, 0, ""), (2, "a b c", None, None, 0, ""), (2, "a b c", None, None, 0, ""), (1, "A  b c", None, None, 0, "")], SCHEMA)
    assert sorted(map(tuple, near_duplicates.near_duplicate_groups(rows).collect())) == [(1, 1, 1), (2, 1, 1)]


def vocabulary() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_packing_keeps_every_token_once(documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary())
    pieces = packing.pack_documents(documents, vocabulary(), 1, capacity=256).collect()
    by_document: dict = {}
    filled: Counter = Counter()
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        ids = memoryview(bytes(p["tokens"])).cast("I").tolist()
        held = by_document.setdefault(p["doc_id"], [])
        assert p["start"] == len(held) and p["length"] == len(ids) > 0
        held += ids
        filled[p["sequence_id"]] += len(ids)
    for doc_id, text, *_ in made_up_documents():
        assert by_document[doc_id] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    ends = Counter()
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends[p["sequence_id"]]
        ends[p["sequence_id"]] += p["length"]
    assert all(n <= 256 and n & (n - 1) == 0 for n in filled.values())


def test_copies_share_no_sequence(spark):
    """Made-up documents, each of them twice."""
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choices(["red", "green", "blue"], k=rng.randint(5, 60)))) for i in range(600)]
    twice = spark.createDataFrame([r for r in rows for _ in range(2)], "doc_id long, text string")
    pieces = packing.pack_documents(twice, vocabulary(), 1, capacity=256).where("start = 0").collect()
    shared = Counter((p["doc_id"], p["sequence_id"]) for p in pieces)
    assert len(pieces) == 1200 and sum(n - 1 for n in shared.values()) < 12


def test_first_fit_decreasing_matches_a_plain_scan():
    import numpy as np

    sizes = np.array([random.Random(i).randint(1, 100) for i in range(300)])
    bins: list[list[int]] = []
    for item in sorted(range(300), key=lambda i: -sizes[i]):
        target = next((b for b in bins if sum(sizes[b]) + sizes[item] <= 100), None)
        bins.append([item]) if target is None else target.append(item)
    assert packing.first_fit_decreasing(sizes, 100) == bins


def test_packing_an_empty_table(empty):
    assert packing.pack_documents(empty, vocabulary(), 1).count() == 0


def test_shared_prefixes_give_the_counts_of_single_words():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁ab": -3.5, "ba": -4.0, "aba": -4.5}
    words = ["▁abab", "▁ab", "▁a", "▁é", "▁abba", "▁aba", "▁"]

    def best(word: str) -> tuple[float, int]:
        if not word:
            return 0.0, 0
        size = len(word[-1].encode())
        before = best(word[:-1])
        options = [(before[0] - 9.0 * size, before[1] + size)]
        options += [(best(word[:i])[0] + scores[word[i:]], best(word[:i])[1] + 1) for i in range(len(word)) if word[i:] in scores]
        return max(options, key=lambda o: o[0])

    assert token_counts.count_pieces(words, scores).tolist() == [best(w)[1] for w in words]


def test_token_counts_of_odd_rows(documents, empty):
    found = {r["doc_id"]: r for r in token_counts.count_tokens(documents, {"▁": -1.0, "o": -1.0, "ne": -2.0}).collect()}
    assert [found[i]["n_tokens"] for i in (1, 8, 15, 22)] == [0, 0, 0, 3]
    assert all(found[d]["n_words"] == len(WORD.findall(t or "")) for d, t, *_ in made_up_documents())
    assert token_counts.count_tokens(empty, {}).count() == 0


def test_lines_on_many_pages_of_a_site_go(spark):
    """Against a plain count, on made-up pages of large and small sites."""
    rows = [(i, f"menu\nstory {i}\n\n shared by two \n" if i < 2 else f" menu \nstory {i}\nstory {i}", "a") for i in range(20)]
    rows += [(30 + i, f"menu\nonly here {i}\nhi" if i else "alone", "b") for i in range(4)] + [(40 + i, "menu", None) for i in range(9)]
    rows += [(50, None, "a"), (51, "", "a"), (52, "menu\nsingle page", "c"), (53, "x", "d"), (54, "x\ny", "d")]
    pages = spark.createDataFrame(rows, "lines long, text string, site string")
    size, held = Counter(r[2] for r in rows), Counter()
    for _, text, site in rows:
        held.update({(site, line.strip(" ")) for line in (text or "").split("\n")})
    expected = {
        i: text if text is None else "\n".join(x for x in text.split("\n") if not x.strip(" ") or 10 * (held[site, x.strip(" ")] - 1) <= size[site] - 1)
        for i, text, site in rows
    }
    found = {r["lines"]: r["text"] for r in line_dedup.drop_boilerplate_lines(pages, "site").collect()}
    assert found == expected and len(found) == len(rows)
    assert found[0] == "story 0\n\n shared by two \n" and found[31] == "only here 1" and found[40] == "" and found[52] == "menu\nsingle page"
    assert line_dedup.drop_boilerplate_lines(pages.limit(0), "site").count() == 0


def test_html_becomes_lines(spark):
    html = "<html><head><title>t</title></head><p>a <b>b</b></p><script>var x='<p>'</script><ul><li>c</li><li>d</ul><!-- e -->"
    text = spark.createDataFrame([(html,)], "html string").select(line_dedup.html_lines("html")).first()[0]
    assert text.split() == ["a", "b", "c", "d"] and text.strip().split("\n") == ["a b", "c", "d"]


def test_mix_meets_its_targets(spark, empty):
    rng = random.Random(5)
    sources = ["Z"] * 900 + ["a"] * 300 + ["b"] * 40 + ["é"] * 200 + [None] * 100
    rows = [(i, "w " * rng.randint(0, 60), None, s, 0, "") for i, s in enumerate(sources)] + [(9000, None, None, "a", 0, "")]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "source", "mix.*").collect()
    assert len(mixed) == len(rows)
    sizes = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len(WORD.findall(text or ""))
    weight = dict(zip(["Z", "a", "b", "é", None], [1, 2, 3, 1, 2]))
    target, stopped = {}, set()
    while len(target) < 5:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in stopped)
        share = {s: left * weight[s] / sum(weight[o] for o in weight if o not in stopped) for s in weight if s not in stopped}
        above = {s for s in share if share[s] > 3 * sizes[s]}
        stopped |= above
        if not above:
            target = share | {s: 3 * sizes[s] for s in stopped}
    taken = Counter()
    for r in mixed:
        taken[r["source"]] += r["size"] * r["copies"]
        assert r["target"] == pytest.approx(target[r["source"]]) and r["source_size"] == sizes[r["source"]] and 0 <= r["copies"] <= 3
    assert all(-30 <= taken[s] - target[s] <= 1e-6 for s in target)  # half the longest document
    again = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(5)).select("doc_id", "source", "mix.*").collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))
    assert mixing.mix_sources(empty).count() == 0


def test_language_model_scores(documents, empty):
    import math

    rows = made_up_documents()
    training = documents.where("doc_id % 3 != 0")
    found = {r["id"]: r for r in language_model.score_documents(documents, training).collect()}
    counts: Counter = Counter()
    for doc_id, text, *_ in rows:
        if doc_id % 3:
            counts.update([*WORD.findall(lower(text)), None])
    total = sum(counts.values())
    for doc_id, text, *_ in rows:
        tokens = [*WORD.findall(lower(text)), None]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens)
        r = found[doc_id]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(t in counts for t in tokens), total)
        assert r["base_score"] == pytest.approx(base)
        assert r["score"] < 0
    assert sum(r["score"] for r in found.values()) > sum(r["base_score"] for r in found.values())
    assert language_model.score_documents(empty, empty).count() == 0
    assert {r["score"] for r in language_model.score_documents(documents, empty).collect()} == {0.0}


def test_language_model_knows_every_pair(spark, documents):
    """In one portion or many, and also pairs that the training texts hold once."""
    whole = {r["id"]: r for r in language_model.score_documents(documents, documents).collect()}
    split = {r["id"]: r for r in language_model.score_documents(documents, documents, portion_bytes=4_000).collect()}
    assert whole.keys() == split.keys()
    for k, r in whole.items():
        assert r[:4] == split[k][:4] and r[4:] == pytest.approx(split[k][4:])
    words = [f"w{i}" for i in range(40)]
    pair = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[::-1]))], "doc_id long, text string")
    known, turned = (r["score"] for r in language_model.score_documents(pair, pair.where("doc_id = 1")).orderBy("id").collect())
    assert known > turned + 1


def test_count_filter_gives_back_levels():
    import numpy as np

    keys = np.random.default_rng(1).integers(0, 1 << 60, 20_000).astype(np.uint64)
    levels = np.arange(10_000) % 7 + 1
    data = language_model.build_segment(keys[:10_000], levels)
    found = language_model.CountFilter(data, np.array([0, len(data)])).levels(keys)
    assert (found[:10_000] >= levels).all() and (found[:10_000] != levels).mean() < 0.05 and (found[10_000:] > 0).mean() < 0.05


def test_repeated_words_and_pairs_are_looked_up_once(monkeypatch):
    import numpy as np

    tokens = np.tile(np.arange(1, 41, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), 500)
    distinct, at, known = np.unique(tokens, return_inverse=True, return_counts=True)
    pairs, pair_counts = np.unique(language_model.pair_hashes(tokens), return_counts=True)
    keys = np.concatenate([language_model.filter_key(distinct, 1, 1), language_model.filter_key(pairs, 2, 1)])
    data = language_model.build_segment(keys, language_model.level_of(np.concatenate([known, pair_counts])))
    counts = language_model.CountFilter(data, np.array([0, len(data)]))
    expected = counts.levels(language_model.filter_key(tokens, 1, 1)), counts.levels(language_model.filter_key(language_model.pair_hashes(tokens), 2, 1))
    probed, bits = [], language_model._bits
    monkeypatch.setattr(language_model, "_bits", lambda probes, size: probed.append(len(probes)) or bits(probes, size))
    for exact in (known, np.zeros(len(known))):  # with and without exact counts
        probed.clear()
        found = language_model.token_levels(tokens, distinct, at, exact, counts, 1)
        assert all((a == b).all() for a, b in zip(found, expected))
        assert max(probed) == len(pairs) and sum(probed) < len(tokens)


def test_words_of_slices():
    import pyarrow as pa

    texts = [f"Ä{i} b\xa0{i}  É\n{'x' * i}" if i % 7 else None for i in range(400)]
    for kind in (pa.string(), pa.large_string()):
        found = []
        for part in text_slices([pa.RecordBatch.from_arrays([pa.array(texts, kind)], names=["t"])], 0, 1000):
            words, codes, starts = split_words(part.column(0))
            found += [[words[int(c)].as_py() for c in codes[a:b]] for a, b in zip(starts[:-1], starts[1:])]
        assert found == [WORD.findall(lower(t)) for t in texts]


def test_chunks_cover_whole_texts():
    texts = [b"", b"a" * 256, b"b" * 257, bytes(range(1, 255)) * 9]
    chunks, counts = quality.cut_chunks(texts)
    assert counts.tolist() == [1, 1, 2, 1 + -(-(254 * 9 - 256) // 192)]
    last = chunks[-1]
    assert last[last > 0].tobytes() == texts[3][192 * (counts[3] - 1) :]


def test_mix_draws_by_document_weight(spark):
    """Half of source a is drawn; documents with four times the odds of the others then
    have a chance of 2/3 against 1/3."""
    rows = [(n, f"w{n} x y z", "ab"[n % 2]) for n in range(8000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 1.0), ("b", 3.0)], "source string, weight double")
    worth = F.when(F.col("doc_id") % 4 == 0, 4.0).when(F.col("doc_id") % 4 == 2, float("nan"))
    mixed = mixing.mix_sources(documents, weights, worth=worth).where("source = 'a'")
    drawn = {r[0]: r[1] for r in mixed.groupBy(F.col("doc_id") % 4).agg(F.avg("mix.copies")).collect()}
    assert abs(drawn[0] - 2 / 3) < 0.04 and abs(drawn[2] - 1 / 3) < 0.04
    assert abs(drawn[0] + drawn[2] - 1) < 0.001
