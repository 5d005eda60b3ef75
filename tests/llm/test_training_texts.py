"""Fill-in-the-middle texts, the token automaton and phrase collocations against brute force and the tokenizer library.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridtally.llm import fill_middle, phrases, token_automaton

COLUMNS = "doc_id long, text string, lang string, lines string, form int, output string, token_ids string, phrase string, n int"
ODD = [None, "", " ", "\n", "\n\n\n", "one", "é中\n😀 ña\n\r\n", "a<S>b\nc", "<|endoftext|> x<|endoftext|>", "y " * 9_000 + "\nend", "x" * 20_000]


def corpus(spark, texts, langs=("en", None)):
    return spark.createDataFrame([(k, t, langs[k % len(langs)], "l", 1, "o", "t", "p", 2) for k, t in enumerate(texts)], COLUMNS)


def slow_middle(doc_id, text: str, seed: int, rate: int, suffix_first: int) -> tuple:
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    a, b, chosen, order = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or chosen % 100 >= rate:
        return len(lines), "plain", None, None, text
    a, b = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if order % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("seed,rate,suffix_first", [(7, 100, 50), (1, 60, 20)])
def test_texts_are_cut_rotated_and_restored(spark, seed, rate, suffix_first):
    rnd = random.Random(seed)
    texts = ODD + ["".join(rnd.choice("ab<>PSM \n") for _ in range(rnd.randrange(40))) for _ in range(300)]
    made = fill_middle.fill_in_middle(corpus(spark, texts), seed, rate, suffix_first)
    for r in made.collect():
        expected = slow_middle(r["doc_id"], texts[r["doc_id"]] or "", seed, rate, suffix_first)
        assert tuple(r[c] for c in ("lines", "form", "prefix_chars", "middle_chars", "output")) == expected
    restored = {r["doc_id"]: r["restored"] for r in fill_middle.restore(made).collect()}
    assert restored == {k: t or "" for k, t in enumerate(texts)}


def test_rows_without_id_and_empty_tables_are_restored(spark):
    rows = [(None, "a\nb\nc"), (None, "a\nb\nc"), (3, "a\nb\nc"), (3, "a\nb\nc")]
    made = fill_middle.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string"))
    assert made.select("doc_id", "output").distinct().count() == 2
    assert {r["restored"] for r in fill_middle.restore(made).collect()} == {"a\nb\nc"}
    assert fill_middle.restore(fill_middle.fill_in_middle(corpus(spark, []))).count() == 0


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_automaton_equals_the_library_and_decodes_back(spark, tokenizer_path):
    from tokenizers import Tokenizer

    rnd = random.Random(2)
    texts = ODD + ["".join(rnd.choice(["the", " of", "ing", " ", "é", "\n", "1", "--", "A"]) for _ in range(50)) for _ in range(100)]
    library = Tokenizer.from_file(tokenizer_path)
    encoded = token_automaton.encode_texts(corpus(spark, texts), tokenizer_path)
    for r in token_automaton.decode_ids(encoded, tokenizer_path).collect():
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["token_ids"] == ids and r["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert token_automaton.encode_texts(corpus(spark, []), tokenizer_path).count() == 0


def test_a_list_cut_inside_a_character_decodes_like_the_library(spark, tokenizer_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_path)
    ids = library.encode("a 😀 é", add_special_tokens=False).ids
    rows = [(k, ids[:k]) for k in range(len(ids))] + [(99, None)]
    decoded = token_automaton.decode_ids(spark.createDataFrame(rows, "doc_id long, token_ids array<int>"), tokenizer_path)
    for r in decoded.collect():
        assert r["decoded"] == library.decode(r["token_ids"] or [], skip_special_tokens=False)


def slow_merges(piece: bytes, merges: list[tuple[bytes, bytes]]) -> list[bytes]:
    parts = [bytes([b]) for b in piece]
    for left, right in merges:
        k = 0
        while k < len(parts) - 1:
            if (parts[k], parts[k + 1]) == (left, right):
                parts[k : k + 2] = [left + right]
            k += 1
    return parts


def test_automaton_of_random_merges():
    rnd = random.Random(4)
    for _ in range(60):
        tokens, merges = [b"a", b"b", b"c"], []
        for _ in range(12):
            pair = rnd.choice(tokens), rnd.choice(tokens)
            # A trained vocabulary only has merges that can happen.
            if slow_merges(b"".join(pair), merges) == list(pair):
                merges.append(pair)
                tokens.append(b"".join(pair))
        names = [bytes([b]) for b in range(256)] + [a + b for a, b in merges]
        encode = token_automaton.piece_encoder({name: k for k, name in enumerate(names)}, merges)
        pieces = [bytes(rnd.choice(b"abc") for _ in range(rnd.randrange(1, 25))) for _ in range(100)]
        for piece, ids in zip(pieces, encode(pieces)):
            assert [names[k] for k in memoryview(ids).cast("I")] == slow_merges(piece, merges)


def test_merges_must_build_on_each_other():
    with pytest.raises(ValueError):
        token_automaton.TokenAutomaton({bytes([b]): b for b in range(256)} | {b"abc": 256}, [(b"ab", b"c")])


def slow_counts(rows, longest: int) -> Counter:
    counts: Counter = Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und", ""] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang or "und", " ".join(words[k : k + size])) for k in range(len(words) - size + 1))
    return counts


def phrase_texts(seed: int) -> list[str | None]:
    rnd = random.Random(seed)
    words = ["red", "Red", "lamp", "É", " ", "of", "the"] + [f"w{k}" for k in range(30)]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".\n", "\r\n"]
    return ODD + ["".join(rnd.choice(words) + rnd.choice(marks) for _ in range(rnd.randrange(200))) for _ in range(60)]


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_runs_of_a_full_trie_add_up(longest):
    rows = [(("en", "de")[k % 2], text or "") for k, text in enumerate(phrase_texts(3))]
    counter = phrases.PhraseCounter(longest, most_paths=100, most_sorted=700, most_words=60)
    runs = [run for row in rows for run in counter.add([row[0].lower()], [re.sub("[A-Z]", lambda m: m[0].lower(), row[1])])]
    runs += counter.finish()
    counts: Counter = Counter()
    for run in runs:
        for r in run.to_pylist():
            others = r["rest"].split(" ") if r["rest"] else []
            for k in range(len(others) + 1):
                counts[r["lang"], " ".join([r["start"] or "", *others[:k]])] += r["count"]
    assert +counts == +slow_counts(rows, longest) and len(runs) > 20


def test_large_containers_burst():
    trie = phrases.PhraseTrie(3, burst_size=4)
    paths = [(a, b, c) for a in (1, 2) for b in range(1, 6) for c in range(3)]
    for path in paths * 2:
        trie.add(path, 5)
    assert isinstance(trie.root[1], phrases.Branch)
    found, counts = trie.take(1)
    assert sorted(map(tuple, found.tolist())) == paths and set(counts.tolist()) == {10} and not trie.root


def test_rare_words_share_a_container():
    trie = phrases.PhraseTrie(2, burst_size=100)
    frequent = [(7, k) for k in range(1, 301)]
    rare = [(k, 1) for k in range(8, 5_000)]
    for _ in range(2):
        trie.add_run(np.array(frequent + rare, np.int32), np.full(len(frequent + rare), 3))
    assert list(trie.root) == [7] and len(trie.root.others) <= 2
    found, counts = trie.take(0.05)
    assert found.tolist() == [list(path) for path in frequent] and set(counts.tolist()) == {6}
    found, counts = trie.take(1)
    assert found.tolist() == [list(path) for path in rare] and set(counts.tolist()) == {6}


@pytest.mark.parametrize("longest,covered", [(3, 50), (4, 90)])
def test_collocations_against_all_phrases(spark, longest, covered):
    texts = phrase_texts(5)
    docs = corpus(spark, texts)
    expected = []
    counts = slow_counts([(("en", None)[k % 2], t) for k, t in enumerate(texts)], longest)
    for lang in ("en", "und"):
        often = {p: a for (of, p), a in counts.items() if of == lang and a >= 4 and " " in p}
        rows = []
        for phrase, a in often.items():
            words = phrase.split(" ")
            around = [b for p, b in often.items() if len(p.split(" ")) > len(words) and f" {phrase} " in f" {p} "]
            if any(100 * b >= covered * a for b in around):
                continue
            cuts = []
            for k in range(1, len(words)):
                left, right = counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])]
                cuts.append((1_000_000 * a * a // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            rows.append((-score, -a, phrase.encode(), phrase, left, right))
        for rank, (score, a, _, phrase, left, right) in enumerate(sorted(rows)[:25], 1):
            expected.append((lang, rank, phrase, -a, left, right, counts[lang, ""], -score))
    table = phrases.count_phrases(docs, longest, min_count=4)
    found = phrases.collocations(table, min_count=4, covered_percent=covered, first=25, blocks=3).collect()
    assert len(expected) == 50 and sorted(map(tuple, found)) == sorted(expected)


def test_scores_of_huge_counts_are_exact(spark):
    a, b = 10**14 + 7, 10**14 + 9
    rows = [("en", "", 10**15 - 1), ("en", "x y", a), ("en", "x", b), ("en", "y", b)]
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, phrase string, count long")).first()
    assert found["score"] == 1_000_000 * a * a // (b * b)


def test_no_texts_have_no_phrases(spark):
    table = phrases.count_phrases(corpus(spark, []))
    assert table.where(F.col("phrase") != "").count() == phrases.collocations(table).count() == 0
