"""Corpus operators against brute force, the tokenizer libraries and hand-written cases.

All texts, labels, URLs and benchmark items are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash

from gridtally.llm import boilerplate, bpe, decontaminate, passages, sharding, simhash, token_files, toxicity, url_rules
from gridtally.llm.exact_dedup import exact_duplicates
from gridtally.llm.words import SPLIT_PATTERN

WORDS = "red green blue lamp river stone cloud paper glass wind tree house bread salt iron gold".split()
CLASHING = "doc_id long, text string, source string, rule string, boilerplate string, first_id long, shard int, row string"


def prose(rnd: random.Random, words: int) -> str:
    return " ".join(rnd.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rnd = random.Random(5)
    base = [prose(rnd, 60) for _ in range(12)]
    near = [t.replace("lamp", "lamps", 1) for t in base[:6]]
    odd = [None, "", " ", "\n\n", "one", "a  b\tc ", "a b c ", "é中😀 ña", "<|endoftext|>", "x" * 20_000, prose(rnd, 9_000)]
    return base + near + base[:3] * 4 + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None if k % 7 == 0 else f"s{k % 3}", "r", "b", 1, 2, "w") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, CLASHING)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], CLASHING)


def test_exact_duplicates(docs, empty, texts):
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    found = {r["doc_id"]: r for r in exact_duplicates(docs, salts=3).collect()}
    for k, text in enumerate(plain):
        first = plain.index(text)
        expected = (first, plain.count(text), first == k, hashlib.sha256(text.encode()).hexdigest())
        assert tuple(found[k][c] for c in ("keep_id", "group_size", "kept", "text_sha256")) == expected
    assert len(found) == len(texts) and exact_duplicates(empty).count() == 0


def test_shards_share_the_mixture(docs, empty):
    rows = sharding.interleaved_shards(docs, 4, block_rows=5).collect()
    assert len(rows) == docs.count()
    for shard in range(4):
        own = [r for r in rows if r["shard"] == shard]
        assert len(own) in (len(rows) // 4, -(-len(rows) // 4))
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
    for source in (None, "s0", "s1", "s2"):
        counts = [sum(r["source"] == source and r["shard"] == s for r in rows) for s in range(4)]
        assert max(counts) - min(counts) <= 2
    assert sharding.interleaved_shards(empty, 4).count() == 0


def test_shards_follow_the_fractional_ranks(spark):
    rnd = random.Random(13)
    rows = [(rnd.choice([None, 1, k]), rnd.choice("aaaab"), k) for k in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = sharding.interleaved_shards(table, 7, block_rows=20).orderBy("shard", "slot").collect()
    ranks, fractions = {"a": 0, "b": 0}, []
    for r in found:
        ranks[r["source"]] += 1
        fractions.append((ranks[r["source"]] - 0.5) / sum(source == r["source"] for _, source, _ in rows))
    assert fractions == sorted(fractions) and sorted(r["size"] for r in found) == list(range(300))
    moved = sharding.interleaved_shards(table.repartition(5, "size"), 7, block_rows=20).orderBy("shard", "slot").collect()
    assert moved == found
    assert [r["size"] for r in found if r["source"] == "a"] != [k for _, source, k in rows if source == "a"]


def slow_host_and_path(url: str | None) -> tuple[str, str]:
    _, mark, rest = (url or "").partition("://")
    before_query = min((rest.find(c) for c in "?#" if c in rest), default=len(rest))
    rest = rest[:before_query]
    slash = rest.find("/") if "/" in rest else len(rest)
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:slash])
    return (host, rest[slash:]) if mark else ("", "")


def test_url_rules_against_every_rule(spark):
    rnd = random.Random(3)
    hosts = ["net", "a.net", "b.a.net", "xa.net", "org", "A.org", ""]
    paths = ["", "/", "/en", "/en/", "/en/x", "/de"]
    rules = {(rnd.choice(hosts).lower(), rnd.choice(paths)): rnd.choice(["allow", "block"]) for _ in range(9)}
    urls = [f"http://{h}{p}{q}" for h in hosts for p in paths for q in ("", "?a=/b", "#c")] * 2 + [None, "", "a.net/en/"]
    urls += ["x://É.Net/a\nb?c", "://a.net", "http://a.net#/en/", "http://u://a.net/", "http:///en/", "http://a.net?x://b.net/en"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    table = spark.createDataFrame([(*k, v) for k, v in rules.items()] + [(None, "/", "block")], "host string, path string, verdict string")
    found = url_rules.judge_urls(pages, table, ranges=5).collect()
    assert len(found) == len(urls)
    for r in found:
        assert (r["host"], r["path"]) == slow_host_and_path(urls[r["page_id"]])
        fits = [
            (len(h + p), len(h), h + p, v)
            for (h, p), v in rules.items()
            if h and (r["host"] == h or r["host"].endswith("." + h)) and r["path"].startswith(p)
        ]
        assert (r["rule"], r["verdict"]) == (max(fits)[2:] if fits else (None, "allow")), r


def test_bpe_equals_the_library_and_decodes_back(docs, empty, texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    for r in bpe.decode_ids(bpe.encode_texts(docs, path), path).collect():
        text = texts[r["doc_id"]] or ""
        assert r["token_ids"] == library.encode_ordinary(text) and bytes(r["decoded"]) == text.encode()
    assert bpe.encode_texts(empty, path).count() == 0


def test_merge_replay_on_random_pieces():
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = bpe.read_ranks(path)
    library = tiktoken.Encoding("test", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    rnd = random.Random(8)
    pieces = ["".join(rnd.choice("aaabthe in é") for _ in range(rnd.randrange(0, 30))) for _ in range(2_000)]
    found = bpe.MergeReplay(ranks).encode([p.encode() for p in pieces])
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [library.encode_ordinary(p) for p in pieces]


def test_token_files_equal_the_library(spark, docs, empty, texts, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(docs, path, f"{scratch}/tokens", chars_per_file=10_000)
    found = token_files.with_id_checksums(token_files.read_token_positions(spark, f"{scratch}/tokens"))
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    start = 0
    for k, r in enumerate(found.orderBy("doc_id").collect()):
        ids = np.array(library.encode(texts[k] or "", add_special_tokens=False).ids + [0], dtype="<u4")
        assert (r["doc_id"], r["start"], r["n_tokens"], r["ids_crc32"]) == (k, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_files.write_token_files(empty, path, f"{scratch}/none")
    assert token_files.read_token_positions(spark, f"{scratch}/none").count() == 0


def test_token_ids_of_unusual_texts():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()
    library = Tokenizer.from_str(tokenizer_json)
    library.encode_special_tokens = True
    encode = token_files.library_encoder(tokenizer_json)
    scripts = [f"a{chr(c)}a 1{chr(c)}1 .{chr(c)}  {chr(c)}{chr(c)}\n" for c in range(0, 0xD800, 7)]
    for text in ["\n" * 1_000_000, " " * 1_000_000 + "a", "x" * 100_000, "<|endoftext|>", "", *scripts]:
        assert encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


def slow_fingerprint(text: str | None) -> int:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").lower()) if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def slow_groups(prints: list[int], bits: int) -> list[int]:
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= bits and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return group


def test_near_duplicates_against_all_pairs(docs, empty, texts):
    prints = [slow_fingerprint(t) for t in texts]
    groups = slow_groups(prints, 4)
    for r in simhash.near_duplicates(docs).collect():
        assert (r["simhash"] % 2**64, r["component_id"]) == (prints[r["doc_id"]], groups[r["doc_id"]])
    assert simhash.near_duplicates(empty).count() == 0


def test_near_duplicates_linked_by_a_text_without_id(spark, monkeypatch):
    def prints(docs, words, text_col):
        return docs.withColumn("simhash", docs[text_col].cast("bigint")).drop(text_col)

    monkeypatch.setattr(simhash, "with_fingerprints", prints)
    rows = [(5, "0"), (None, "15"), (3, "255"), (None, str(2**40 - 2**20))]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["simhash"]: r["component_id"] for r in found} == {0: 3, 15: 3, 255: 3, 2**40 - 2**20: None}


def test_bucket_links_keep_chains_and_dense_groups_together():
    rnd = random.Random(4)
    prints = [0]
    for _ in range(150):
        prints.append(rnd.choice(prints) ^ sum({1 << rnd.randrange(64) for _ in range(rnd.randrange(1, 7))}))
    prints = sorted(set(prints))
    links = simhash.group_links(np.array(prints, dtype=np.uint64).view(np.int64), 4)
    assert len(links) < len(prints)
    groups = list(range(len(prints)))
    for a, b in ((prints.index(a % 2**64), prints.index(b % 2**64)) for a, b in links):
        low, high = sorted((groups[a], groups[b]))
        groups = [low if g == high else g for g in groups]
    assert groups == slow_groups(prints, 4)


def test_large_buckets_are_searched_in_parts(monkeypatch):
    rnd = random.Random(12)
    prints = [rnd.getrandbits(36) for _ in range(150)]
    prints += [p ^ sum({1 << rnd.randrange(36) for _ in range(rnd.randrange(1, 6))}) for p in prints]
    prints = sorted(set(prints))
    monkeypatch.setattr(simhash, "SEARCHED_AT_ONCE", 10)
    links = simhash.bucket_links(np.array(prints, dtype=np.int64), 4)
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    groups = list(range(len(prints)))
    for a, b in ((prints.index(a), prints.index(b)) for a, b in links):
        low, high = sorted((groups[a], groups[b]))
        groups = [low if g == high else g for g in groups]
    assert groups == slow_groups(prints, 4)


def test_a_bucket_of_many_different_fingerprints():
    rnd = np.random.default_rng(5)
    prints = np.unique(rnd.integers(0, 2**37, 100_000))
    near = prints[:50] ^ 0b1011
    links = simhash.bucket_links(np.unique(np.concatenate([prints, near])), 4)
    assert {(min(a, b), max(a, b)) for a, b in zip(prints[:50].tolist(), near.tolist())} <= {(min(x), max(x)) for x in links}


def test_one_row_of_each_group_stays(spark, empty):
    rnd = random.Random(3)
    first, other, third = (prose(rnd, 80) for _ in range(3))
    rows = [(4, first), (2, first), (2, other), (2, other), (None, third), (None, third), (None, other), (7, None), (6, " ")]
    found = simhash.first_of_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(2, first), (2, other), (None, third), (6, " ")], key=str)
    assert simhash.first_of_groups(empty).columns == empty.columns and simhash.first_of_groups(empty).count() == 0


def test_passages_in_the_middle_of_lines(spark, docs, empty):
    shared = "Stone by stone the river moved. " * 3 + "Iron and gold lay under the paper house all winter long. " * 3
    rows = [(1, "Red lamp. " + shared + "Blue wind."), (2, f"Green tree here. {shared}Salt.\nSalt."), (3, "Salt. Blue wind."), (4, None)]
    found = passages.remove_passages(spark.createDataFrame(rows, "doc_id long, text string"), min_words=25).collect()
    assert {r["doc_id"]: r["text"] for r in found if not r["removed"]} == {k: t for k, t in rows if k != 2} and len(found) == 4
    second = next(r for r in found if r["doc_id"] == 2)
    assert "river" not in second["text"] and second["text"].startswith("Green tree here.")
    start, end = second["removed"][0]["start"], second["removed"][0]["end"]
    assert "Stone by stone" in rows[1][1][start:end]
    assert passages.remove_passages(empty).count() == 0
    assert passages.remove_passages(docs).where("size(removed) > 0").count() > 0
    assert passages.remove_passages(docs).count() == docs.count()


def slow_rest(texts: list[str], min_words: int) -> list[str]:
    """The words that stay, by comparing every window with all earlier ones."""
    seen: dict[tuple[str, ...], tuple[int, int]] = {}
    rest = []
    for k, text in enumerate(texts):
        words = text.split()
        gone = set()
        for at in range(len(words) - min_words + 1):
            doc, first = seen.setdefault(tuple(words[at : at + min_words]), (k, at))
            if (doc, first) != (k, at):
                gone.update(range(max(at, first + min_words) if doc == k else at, at + min_words))
        rest.append(" ".join(w for i, w in enumerate(words) if i not in gone))
    return rest


def test_passages_that_start_and_end_inside_sentences(spark):
    rnd = random.Random(8)
    texts = [prose(rnd, 300) for _ in range(20)]
    for size in (24, 25, 26, 30, 60, 81) * 6:
        source, target = rnd.choice(texts).split(), rnd.randrange(len(texts))
        start, at = rnd.randrange(len(source) - size), rnd.randrange(300)
        words = texts[target].split()
        texts[target] = " ".join(words[:at] + source[start : start + size] + words[at:])
    texts += ["red " * 90, "red green blue " * 40, texts[3]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for batch in ("10000", "3"):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        found = {r["doc_id"]: r for r in passages.remove_passages(rows).collect()}
        for k, rest in enumerate(slow_rest(texts, 25)):
            assert " ".join((found[k]["text"] if k in found else texts[k]).split()) == rest
            assert k not in found or sum(p["words"] for p in found[k]["removed"]) == len(texts[k].split()) - len(rest.split())
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_passages_of_repeated_rows(spark):
    rnd = random.Random(9)
    first, second, other = (prose(rnd, n) for n in (50, 50, 60))
    shared = " ".join(f"{prose(rnd, 10)}." for _ in range(4))
    rows = [(1, f"{first}. {shared}")] * 2 + [(2, f"{shared} {second}")] * 2 + [(2, other)]
    found = passages.remove_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r["text"] for r in found if r["removed"]] == [second] * 2


def test_boilerplate_is_relative_to_the_site(spark, empty):
    rows = [(k, "a", f"menu\nown {k}\nmenu") for k in range(8)] + [(k, "b", f"own {k}") for k in range(8, 40)]
    rows += [(40, "b", "menu\n\nlast"), (41, None, None), (42, "a", "")]
    found = {r["doc_id"]: r for r in boilerplate.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string"), 0.5).collect()}
    assert len(found) == len(rows)
    assert (found[3]["text"], found[3]["dropped_lines"]) == ("own 3", 2)
    assert found[40]["text"] == "menu\n\nlast" and found[41]["text"] is None and found[42]["text"] == ""
    assert boilerplate.drop_boilerplate(empty).count() == 0


def test_boilerplate_of_small_sites(spark):
    rows = [(k, "small", f"menu\nown {k}") for k in range(4)] + [(k, f"single {k}", "menu\nown") for k in range(4, 9)]
    rows += [(k, "large", f"own {k}" + "\nrare" * (k < 12)) for k in range(10, 110)]
    found = boilerplate.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    left = {r["doc_id"]: r["text"] for r in found}
    assert left == {k: f"own {k}" if site == "small" else text for k, site, text in rows}


def test_boilerplate_against_counts_of_every_line(spark):
    rnd = random.Random(10)
    pages = [(k, rnd.choice("aab"), "\n".join(rnd.choice(WORDS)[: rnd.randrange(1, 6)] for _ in range(4))) for k in range(150)]
    found = boilerplate.drop_boilerplate(spark.createDataFrame(pages, "doc_id long, source string, text string"), 0.1)
    lists = {k: (site, text.split("\n")) for k, site, text in pages}
    for r in found.collect():
        site, lines = lists[r["doc_id"]]
        own = [set(x) for s, x in lists.values() if s == site]
        n = len(own)
        kept = []
        for line in lines:
            p = sum(line in x for x in own) / n
            # The smallest true ratio q from which p is at most 1.96 standard deviations away.
            low = next(q for q in np.linspace(0, 1, 100_001) if p - q <= 1.96 * (q * (1 - q) / n) ** 0.5 or q >= p)
            if low <= 0.1 or p * n < 2:
                kept.append(line)
        assert r["text"] == "\n".join(kept)


def test_benchmark_search_against_every_item():
    rnd = random.Random(11)
    items = [(k, prose(rnd, rnd.choice((1, 3, 6, 15, 30)))) for k in range(60)]
    search = decontaminate.BenchmarkSearch(items, 0.05, 40)
    for _ in range(60):
        item = list(rnd.choice(items)[1])
        for _ in range(rnd.randrange(0, 9)):
            at = rnd.randrange(len(item))
            item[at : at + 1] = rnd.choice(["", "q", item[at] + "q"])
        text = decontaminate.normalised(f"{prose(rnd, 5)} {''.join(item)} {prose(rnd, 5)}")
        expected = set()
        for k, whole in items:
            if len(whole) < 40:
                expected |= {(k, 0)} if f" {whole} " in f" {text} " else set()
            elif (edits := slow_match(whole, text)[0]) <= int(0.05 * len(whole)):
                expected.add((k, edits))
        assert {(k, edits) for k, edits, _ in search.find(text)} == expected


def slow_match(item: str, text: str) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for k, a in enumerate(item, 1):
        new = [k]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row), row.index(min(row))


def test_edit_distance_and_contamination(spark, docs, empty):
    rnd = random.Random(6)
    for _ in range(500):
        item, text = ("".join(rnd.choice("abc") for _ in range(rnd.randrange(a, 20))) for a in (1, 0))
        assert decontaminate.best_match(item, text) == slow_match(item, text)
    item = "How many lamps does the blue house by the river have if every window has two of them?"
    benchmark = spark.createDataFrame([(9, item), (9, item), (8, None), (7, "short"), (6, "?!")], "item_id long, text string")
    texts = ["Stone. " + item.upper() + " Salt", "x " + item.replace("river", "rivers") + " y", item[:40], None, ""]
    corpus = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.contaminated(corpus, benchmark)
    assert sorted((r["doc_id"], r["item_id"], r["edits"]) for r in found.collect()) == [(0, 9, 0), (1, 9, 1)]
    assert sorted(r["doc_id"] for r in decontaminate.clean_documents(corpus, benchmark).collect()) == [2, 3, 4]
    assert decontaminate.contaminated(corpus, benchmark.limit(0)).count() == decontaminate.contaminated(empty, benchmark).count() == 0
    assert decontaminate.contaminated(docs, benchmark).count() == 0
    short = spark.createDataFrame([(1, "A short one."), (2, "no shortage"), (3, "short"), (None, "Short!")], "doc_id long, text string")
    assert {(r["doc_id"], r["end"]) for r in decontaminate.contaminated(short, benchmark).collect()} == {(1, 7), (3, 5), (None, 5)}
    assert [r["doc_id"] for r in decontaminate.clean_documents(short, benchmark).collect()] == [2]
    unnamed = spark.createDataFrame([(None, item), (9, item)], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.contaminated(corpus, unnamed).collect()} == {(0, None), (0, 9), (1, None), (1, 9)}
    assert sorted(r["doc_id"] for r in decontaminate.clean_documents(corpus, unnamed.where("item_id is null")).collect()) == [2, 3, 4]


def test_severity_orders_held_out_texts(spark, empty):
    rnd = random.Random(7)
    insults = ["zog", "zag"]  # made-up insults
    rows = [(k, prose(rnd, 30) + " " + " ".join(insults[: k % 3])) for k in range(600)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    grades = spark.createDataFrame([(k, k % 3) for k in range(400)] + [(None, 1), (5, None)], "doc_id long, grade int")
    model = toxicity.fit_severity(corpus, grades)
    assert len(model.thresholds) == 2 and model.thresholds[0] < model.thresholds[1]
    scored = toxicity.with_severity(corpus.where("doc_id >= 400"), model).collect()
    assert np.mean([round(r["severity"]) == r["doc_id"] % 3 for r in scored]) > 0.95
    assert toxicity.fit_severity(empty, grades).severity("zog") == 0
