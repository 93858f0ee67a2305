"""Rules by likelihood ratio, spelling variants and token alignment against plain versions of themselves."""

import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tabula.llm import alignment, rules, spelling


def _counts(text):
    """What the rules count, word by word."""
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_rules_count_like_a_plain_version(spark, docs, rows):
    odd = [(100, "a b c a b c a b c", None), (101, "x\n\nx\n \nx \n", None), (102, "\x0b#a\x0c|b c 𝒳&\r\n", None), (103, "a a a a", None)]
    table = docs.select("doc_id", "text", "lang").union(spark.createDataFrame(odd, "doc_id bigint, text string, lang string"))
    judged = {r.doc_id: r for r in rules.judge(table, [0.0] * rules.BUCKETS).collect()}
    for doc_id, text, *_ in [*rows, *odd]:
        r = judged[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _counts(text), text
        failed = r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words
        assert (r.base_failed, r.kept, r.likeness) == (failed, not failed, 0.0)


def test_likeness_is_the_average_log_ratio_of_all_features(spark):
    """Made-up texts; the features are hashed by Spark, their distributions added up here."""
    texts = [("clean one two three", True), ("clean two, one", True), ("junk!! one!! junk!!", False), (None, None), ("", True)]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id bigint, text string, trusted boolean")
    found = [r.f for r in docs.orderBy("doc_id").select(F.transform(rules._features(), rules._bucket).alias("f")).collect()]
    assert [len(f) for f in found] == [7, 7, 11, 0, 0]  # runs, and one pair less
    raw, trusted = Counter(b for f in found for b in f), Counter(b for f, t in zip(found, texts) if t[1] for b in f)
    share = lambda counts, b: (counts[b] + 1) / (sum(counts.values()) + rules.BUCKETS)
    judged = rules.judge(docs, rules.log_ratios(docs)).orderBy("doc_id").collect()
    for r, f in zip(judged, found):
        expected = sum(math.log(share(trusted, b) / share(raw, b)) for b in f) / max(len(f), 1)
        assert r.likeness == pytest.approx(expected, abs=1e-12)
    assert judged[0].likeness > judged[2].likeness
    assert set(rules.log_ratios(docs.withColumn("trusted", F.lit(None).cast("boolean")))) == {0.0}


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    return a != b and any(a[:i] + a[i + (len(a) == len(b)) :] == b[:i] + b[i + 1 :] for i in range(len(b)))


def test_spellings_match_comparing_all_words(spark):
    """Made-up words: variants of a few stems, letters outside ASCII, one very long word, ties."""
    draw = random.Random(4)
    words = {"n" * 3000: 3, "n" * 3001: 40, "aabbaabb": 100, "bbaabbaa": 100, "aabbaab": 1}
    for stem in ("thering", "ération", "wwwwwwww", "abcdefgh"):
        words[stem] = 1000
        for _ in range(60):
            word = stem
            for _ in range(draw.randint(1, 3)):
                i = draw.randrange(len(word) + 1)
                word = word[:i] + draw.choice(["", "e", "é", "w"]) + word[i + draw.randint(0, 1) :]
            words.setdefault(word, draw.choice([1, 2, 10, 100]))
    found = spelling.variant_forms(spark.createDataFrame(list(words.items()), "word string, n bigint").repartition(3)).collect()
    near = {w: [x for x in words if _one_edit(w, x)] for w in words}
    best = {w: min(near[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: b if b and words[b] >= 10 * words[w] else None for w, b in best.items()}
    assert len(found) == len(words) and sum(f is not None for f in form.values()) > 50
    deepest = 0
    for r in found:
        root, steps = r.word, 0
        while form[root]:
            root, steps = form[root], steps + 1
        deepest = max(deepest, steps)
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (form[r.word], root, words[r.word], len(near[r.word]), words.get(form[r.word]))
    assert deepest >= 2


def test_no_words_or_signatures_are_broadcast(spark, capsys):
    words = spark.createDataFrame([("lettering", 100), ("letering", 1)], "word string, n bigint")
    for table in (spelling.near_words(words), spelling.variant_forms(words)):
        table.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def _overlaps(aligner, text):
    """Links and groups of one text from its whole tokenizations."""
    a = aligner.first.encode(" " + text, add_special_tokens=False).ids
    b = aligner.second.encode(text)
    if any(b"".join(t[i] for i in ids) != f" {text}".encode() for ids, t in ((a, aligner.first_bytes), (b, aligner.second_bytes))):
        return None
    spans = []
    for ids, token in ((a, aligner.first_bytes), (b, aligner.second_bytes)):
        ends = np.cumsum([len(token[i]) for i in ids]).tolist()
        spans.append(list(zip([0, *ends], ends, ids)))
    links = [(x, y) for s, e, x in spans[0] for t, f, y in spans[1] if s < f and t < e]
    both = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
    cut = lambda side, low, high: ",".join(str(i) for _, e, i in spans[side] if low < e <= high)
    return len(a), len(b), links, ";".join(f"{cut(0, s, e)}|{cut(1, s, e)}" for s, e in zip([0, *both], both))


def test_alignment_matches_whole_texts_token_by_token(spark, docs, rows):
    """Made-up texts with every kind of white space, special tokens' names, and signs both tokenizers split."""
    odd = ["  two  blanks ", "a\n\n b\t c \n", "<|endoftext|> <s>", "it's 12345 — ☃☃", " x  　y", "▁ x", "\x00\x1c a", "a  "]
    texts = [*((r[0], r[1]) for r in rows), *((100 + i, t) for i, t in enumerate(odd)), (100, odd[0])]
    table = spark.createDataFrame([(i, t, 1, "b") for i, t in texts], "doc_id bigint, text string, n_a int, groups string").repartition(3)
    files = alignment.load_tokenizers()
    aligner = alignment.Aligner(files)
    expected = [(i, _overlaps(aligner, t) if t else None) for i, t in texts]
    docs_of = Counter(p for _, e in expected if e for p in set(e[2]))
    highest = defaultdict(int)
    for (a, _), n in docs_of.items():
        highest[a] = max(highest[a], n)
    wanted = sorted(
        (i, e[0], e[1], e[3].count(";") + 1, len(e[2]), sum(docs_of[p] == highest[p[0]] for p in e[2]), sum(docs_of[p] for p in e[2]), e[3])
        if e else (i, 0, 0, 0, 0, 0, 0, "")
        for i, e in expected
    )
    assert sum(e is None for _, e in expected) >= 3  # NULL, empty, and a sign that one tokenizer reads as a blank
    assert sorted(map(tuple, alignment.align_texts(table, files).collect())) == wanted
    # in several shares
    assert sorted(map(tuple, alignment.align_texts(table, files, share_pairs=len(docs_of) // 3).collect())) == wanted


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.random.default_rng(1).choice(1 << 40, 20_000, replace=False)
    hashed = alignment.PerfectHash(keys)
    assert sorted(hashed.number(keys)) == list(range(len(keys)))
    assert hashed.number(keys + (1 << 41)).max() < len(keys)
    assert len(alignment.PerfectHash(keys[:0]).number(keys)) == len(keys)


def test_word_operators_take_empty_tables(spark, nothing):
    assert rules.judge(nothing, rules.log_ratios(nothing.withColumn("trusted", F.lit(True)))).count() == 0
    assert spelling.variant_forms(spark.createDataFrame([], "word string, n bigint")).count() == 0
    assert alignment.align_texts(nothing).count() == 0


def test_the_first_tokenizer_holds_few_chunks_at_a_time(monkeypatch):
    aligner = alignment.Aligner(alignment.load_tokenizers())
    chunks = [f" word{i}" for i in range(50)]
    whole, tokenizer, sizes = aligner.align(chunks), aligner.first, []

    class Counting:
        def encode_batch_fast(self, given, **options):
            sizes.append(len(given))
            return tokenizer.encode_batch_fast(given, **options)

    monkeypatch.setattr(alignment, "ENCODED_CHUNKS", 8)
    aligner.first = Counting()
    for one, other in zip(whole, aligner.align(chunks), strict=True):
        assert np.array_equal(one, other)
    assert max(sizes) == 8 and sum(sizes) == 50


def test_repeated_chunks_are_held_once():
    aligner = alignment.Aligner(alignment.load_tokenizers())
    texts = pa.array(["so it goes on " * 100] * 1000)
    tracemalloc.start()
    (_, first, code, chunks), = aligner.slices(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert first[-1] == len(code) and len(chunks.n_a) == code.max() + 1 < 10
    assert peak < 24 * len(code)


def test_aligned_texts_are_written_in_small_row_groups(spark, monkeypatch):
    monkeypatch.setattr(alignment, "ROW_GROUP_BYTES", 1 << 16)
    rows = spark.range(0, 4000, 1, 1).select("id", F.repeat(F.sha2(F.col("id").cast("string"), 256), 4).alias("groups"))
    written = alignment._write_texts(rows)
    (file,) = written.inputFiles()
    assert pq.ParquetFile(file.removeprefix("file://")).num_row_groups > 4
    assert written.count() == 4000


def test_every_text_is_tokenized_once(spark, docs, tmp_path):
    """Whatever the number of shares in which pairs are counted."""
    calls = spark.sparkContext.accumulator(0)
    seen = F.udf(lambda text: calls.add(1) or text, "string")
    table = docs.select("doc_id", seen("text").alias("text"))
    alignment.align_texts(table, share_pairs=200).collect()
    assert calls.value == docs.count()
