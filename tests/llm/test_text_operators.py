"""Operators on texts against plain versions of what they compute."""

import hashlib
import math
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from tabula.llm import digest, gru, language, mixing, perplexity, pieces, quality, repeats, simhash, suffixes, textbytes


def test_suffix_array_and_common_prefixes_match_sorting():
    random = np.random.default_rng(3)
    for trial in range(150):
        text = np.append(random.integers(1, random.integers(2, 6), random.integers(1, 50)), 0)
        if trial % 3 == 0:
            text = np.append(np.tile(text[:-1], 3), 0)
        order = suffixes.suffix_array(text)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        found = suffixes.permuted_common_prefixes(text, order, np.arange(len(text))[::-1].copy())
        for a, b in zip(order[1:], order[:-1], strict=True):
            assert found[a] == len(os.path.commonprefix([text[a:].tolist(), text[b:].tolist()]))


def removed_by_hand(rows, length):
    owner, out = {}, {}
    for i, text, *_ in rows:
        raw = (text or "").encode()
        for k in range(len(raw) - length + 1):
            owner[raw[k : k + length]] = min(i, owner.get(raw[k : k + length], i))
    for i, text, *_ in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - length + 1):
            if owner[raw[k : k + length]] < i:
                gone[k : k + length] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out[i] = (len(raw), int(gone.sum()), spans, np.frombuffer(raw, np.uint8)[~gone].tobytes())
    return out


@pytest.mark.parametrize("length", [50, 12])
def test_repeats_are_removed_to_the_byte(docs, rows, length):
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs, length).collect()}
    assert found == removed_by_hand(rows, length)


def test_near_duplicate_groups_match_all_pairs(docs, rows):
    def fingerprint(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r[0]: fingerprint(r[1]) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    found = simhash.near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == group


def test_many_trees_in_one_shard_find_the_same_links(spark):
    """A chain of fingerprints one bit apart, with at most three nodes in a tree."""
    nodes = spark.createDataFrame([(i, (1 << i) - 1) for i in range(30)], "node bigint, fingerprint bigint")
    links = simhash.near_links(nodes, 1, tree_nodes=3)
    assert {r.component for r in simhash.components(links).collect()} == {0}


def test_pieces_without_dropout_are_the_librarys_and_with_it_decode_to_the_text(docs, rows):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = {r[0]: r[1] for r in rows}
    plain = {r.doc_id: r.piece_ids for r in pieces.encode_texts(docs, dropout=0).collect()}
    for i, text in texts.items():
        if text is None or "▁" not in text:  # the library loses that sign
            assert plain[i] == (None if text is None else model.encode(text)), text
    varied = [pieces.decode_texts(pieces.encode_texts(docs, 0.3, seed)).collect() for seed in (1, 1, 2)]
    assert all({r.doc_id: r.text for r in found} == texts for found in varied)
    first, again, other = ({r.doc_id: r.piece_ids for r in found} for found in varied)
    assert first == again != other


def test_long_chunks_merge_like_short_ones():
    vocabulary = pieces.load_vocabulary()
    encoder = pieces.Encoder(vocabulary, 0.2, 4)
    symbols = encoder.chars[[ord(c) for c in "internationalisation"]].astype(np.int32)
    draw = np.array([99], dtype=np.uint64)
    table, length = encoder._merge_short(symbols[None, :].copy(), np.array([len(symbols)]), draw)
    assert table[0, : length[0]].tolist() == encoder._merge_long(symbols, draw[0]).tolist()


def test_every_occurrence_of_a_word_draws_its_own_dropout():
    class Unshared(pieces.Encoder):
        """Merges every occurrence on its own: the first question is whether any skips a candidate."""

        asked = False

        def _skipped(self, draw, place):
            first, self.asked = not self.asked, True
            return np.full(len(draw), True) if first else super()._skipped(draw, place)

    vocabulary = pieces.load_vocabulary()
    (part,) = textbytes.text_slices(pa.array(["international " * 3000 + "and other relationships " * 300]))
    ids, count = pieces.Encoder(vocabulary, 0.1, 3).encode(part)
    assert ids.tolist() == Unshared(vocabulary, 0.1, 3).encode(part)[0].tolist() and count.tolist() == [len(ids)]
    cuts = " ".join(vocabulary.pieces[i] for i in ids).split("▁")
    assert len({c for c in cuts if c.replace(" ", "") == "international"}) > 8


def test_encoding_needs_a_bounded_multiple_of_its_text():
    """On made-up words, most of them rare."""
    random = np.random.default_rng(5)
    letters = random.choice(list("aeinorst"), (1 << 17, 6))
    text = " ".join(map("".join, letters.tolist()))
    (part,) = textbytes.text_slices(pa.array([text]))
    encoder = pieces.Encoder(pieces.load_vocabulary(), 0.1, 3)
    tracemalloc.start()
    try:
        encoder.encode(part)
        assert tracemalloc.get_traced_memory()[1] < 90 * len(text)
    finally:
        tracemalloc.stop()


def test_seats_go_to_the_highest_quotients(spark):
    claims = [("a", 5300), ("b", 2400), ("c", 1), ("d", 0), ("e", 2299), ("f", 5300)]
    parties = spark.createDataFrame(claims, "name string, claim long").withColumn("seats", F.lit(37))
    found = {r.name: r.won for r in mixing.apportion(parties, [], [F.col("name")], "claim", "seats", "won").collect()}
    quotients = sorted(((-c / (2 * k + 1), name) for name, c in claims if c for k in range(37)))[:37]
    won = Counter(name for _, name in quotients)
    assert found == {name: won[name] for name, _ in claims}


def test_targets_are_refilled_until_none_is_above_its_limit(spark):
    sizes = {"a": 10, "b": 1000, "c": 300, "d": 20, None: 5}
    found = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2], strict=True))
    held, total = {}, sum(sizes.values())
    while True:
        level = (total - sum(held.values())) / sum(w for s, w in weights.items() if s not in held)
        above = {s: 3 * sizes[s] for s, w in weights.items() if s not in held and level * w > 3 * sizes[s]}
        if not above:
            break
        held |= above
    assert found == pytest.approx({s: held.get(s, level * w) for s, w in weights.items()})


def test_the_mix_takes_what_it_says(docs, rows):
    mix = mixing.mix_sources(docs, shard_words=400)
    found = mix.collect()
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mixing.mix_sources(docs, shard_words=400).collect()), key=str)
    assert len(found) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in found)
    for source in {r.source for r in found}:
        assert abs(sum(r.taken for r in found if r.source == source) - next(r.target for r in found if r.source == source)) <= 24
    words = mixing.mixed_texts(docs, mix).groupBy("doc_id").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()
    assert {r.doc_id: r.n for r in words} == {r.doc_id: r.taken for r in found if r.taken}


def made_up(spark, n=120):
    """Documents in two made-up languages; the even ones shout."""
    random = np.random.default_rng(1)
    kinds = [["the", "thing", "with", "other", "and"], ["der", "und", "schön", "nicht", "eine"]]
    rows = []
    for i in range(n):
        text = " ".join(random.choice(kinds[i // 2 % 2], 25))
        rows.append((i, text.upper() + "!!" if i % 2 == 0 else text, ["en", "de"][i // 2 % 2], i % 2))
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, label int")


def test_languages_are_told_apart_on_unseen_texts(spark):
    table = made_up(spark)
    languages = language.learn_languages(table.filter("doc_id < 80"))
    assert all(v.sum() == pytest.approx(1) for v in languages.values())
    found = language.identify_language(table.filter("doc_id >= 80"), languages).join(table, "doc_id").collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found)


def test_texts_without_letters_have_no_language(docs, rows):
    found = {r.doc_id: r.lang_pred for r in language.identify_language(docs, language.learn_languages(docs)).collect()}
    assert {i for i, x in found.items() if x == "und"} == {r[0] for r in rows if not re.search(r"[^\W\d_]", r[1] or "")}


def test_forward_pass_sums_all_segmentations():
    index, _ = language.piece_index(["a", "b", "ab", "▁a", "▁", "ba"], [True] * 6)
    weights = np.array([[0.1], [0.2], [0.05], [0.3], [0.15], [0.25]])
    part = next(iter(language.text_slices(language.pa.array(["aba"]))))
    lattice = language._distinct(part, index)[2]
    table = dict(zip(["a", "b", "ab", " a", " ", "ba"], weights[:, 0], strict=True))

    def total(text):
        if not text:
            return 1.0
        return total(text[:-1]) * language.ESCAPE + sum(total(text[: -len(p)]) * w for p, w in table.items() if text.endswith(p))

    assert lattice.at_end(lattice.forward(weights))[0, 0] == pytest.approx(total(" aba"))


def test_quality_is_learned_from_labels(spark):
    table = made_up(spark)
    model = quality.train_quality(table, table.filter("doc_id < 80").select("doc_id", "label"))
    found = quality.score_quality(table, model).join(table, "doc_id").filter("doc_id >= 80").collect()
    assert all((r.score > 0.5) == (r.label == 1) for r in found)


def test_likelihood_by_counts_is_exact_and_the_network_improves_on_it(spark):
    random = np.random.default_rng(2)
    after = {w: random.choice(list("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), 2) for w in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    rows = []
    for i in range(900):
        words = ["A"]
        while len(words) < 40:
            words.append(random.choice(after[words[-1]]))
        rows.append((i, " ".join(words) + (f" rare{i}" if i % 3 else "")))
    rows += [(900, None), (901, "never seen"), (902, "")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    training = table.filter("doc_id < 800")
    counts = perplexity.count_words(training)
    lexicon = perplexity.read_lexicon(counts, frequent=20)
    found = perplexity.score_documents(table, counts, lexicon, perplexity.train_network(training, lexicon, rounds=4)).collect()
    plain = Counter(w for i, t in rows[:800] for w in [*t.lower().split(), None])
    total = sum(plain.values()) + 0.1 * (len(plain) + 1)
    for r in found:
        words = [*(rows[r.doc_id][1] or "").lower().split(), None]
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in plain for w in words))
        assert r.base_score == pytest.approx(sum(math.log10((plain[w] + 0.1) / total) for w in words))
    unseen = [r for r in found if 800 <= r.doc_id < 900]
    assert sum(r.score for r in unseen) > 0.9 * sum(r.base_score for r in unseen)


def test_every_word_of_a_long_text_teaches_the_network(spark):
    """Made-up words, each of which occurs once in the text."""
    table = spark.createDataFrame([(" ".join(f"w{i}" for i in range(700)),)], "text string")
    lexicon = perplexity.read_lexicon(perplexity.count_words(table))
    before = gru.start(lexicon.counts[: lexicon.words] + perplexity.SMOOTHING, lexicon.bands, 0)
    after = perplexity.train_network(table, lexicon)
    assert lexicon.words == 701
    assert (after["input"] != before["input"]).any(axis=1)[:701].all()


def test_network_gradient_matches_differences_and_probabilities_sum_to_one():
    network = {k: v.astype(np.float64) for k, v in gru.start(np.arange(1, 41.0), np.ones(3), 5).items()}
    random = np.random.default_rng(0)
    network["class"] += random.normal(size=network["class"].shape)
    states = random.normal(size=(1, gru.HIDDEN))
    every = np.arange(43)
    assert np.exp(gru.log_probabilities(network, np.repeat(states, 43, 0), every, 40)).sum() == pytest.approx(1, abs=1e-6)
    symbols = random.integers(0, 43, (3, gru.WINDOW))
    loss = lambda p: -gru.score_texts(p, symbols.ravel(), np.arange(4) * gru.WINDOW, 40, 0).sum()
    for name in ("state", "input", "class", "word_bias"):
        at = np.unravel_index(np.abs(network[name]).argmax() if name != "input" else symbols[0, 0] * 72 + 3, network[name].shape)
        up, down = ({k: v.copy() for k, v in network.items()} for _ in range(2))
        up[name][at] += 1e-2
        down[name][at] -= 1e-2
        slope = (loss(up) - loss(down)) / 2e-2 / gru.WINDOW
        moved, memory = {k: v.copy() for k, v in network.items()}, {k: np.zeros_like(v) for k, v in network.items()}
        gru.learn(moved, memory, symbols, 40, 0)
        assert np.sqrt(memory[name][at]) == pytest.approx(abs(slope), rel=0.05, abs=1e-3), name


def test_fingerprints_show_shared_parts(spark):
    """Random made-up words; each document keeps half of itself when edited."""
    random = np.random.default_rng(4)
    word = lambda: "".join(random.choice(list("abcdefghijklmnop"), random.integers(2, 9)))
    texts = [" ".join(word() for _ in range(200)) for _ in range(12)] + [None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    ranks = digest.entropy_ranks(table)
    found = sorted(digest.compare_with_edited(table, ranks, 4).collect())
    assert [r.doc_id for r in found] == list(range(14))
    for r in found:
        text, other = texts[r.doc_id] or "", texts[(r.doc_id + 1) % 14] or ""
        edited = text[: len(text) - len(text) // 2] + other[: len(text) // 2]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert all(r.near_edited > r.near_next + 0.2 for r in found[:11])
    same = digest.fingerprint_documents(table, ranks).collect()
    assert {r.doc_id: r.fingerprint for r in same} == {r.doc_id: r.fingerprint for r in found}


def test_window_entropy_is_shannons():
    text = np.random.default_rng(0).integers(0, 9, 300).astype(np.uint8)
    found = digest.window_entropies(text)
    for i in range(len(found)):
        share = np.unique(text[i : i + digest.WINDOW], return_counts=True)[1] / digest.WINDOW
        assert found[i] == pytest.approx(-(share * np.log2(share)).sum() / np.log2(digest.WINDOW) * digest.STEPS, abs=1.01)


def test_a_shard_sorts_a_bounded_number_of_bytes_whatever_its_keys(monkeypatch):
    # made-up texts: one line stands in all of them, each time between other letters
    draw = np.random.default_rng(3)
    letters = lambda n: bytes(draw.integers(97, 123, n, dtype=np.uint8))
    line, length = letters(70), 50
    texts = [letters(40) + line + letters(40) for _ in range(300)] + [letters(60) * 2 for _ in range(5)] * 2
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    begin, count, key = repeats._runs(textbytes.TextSlice(0, len(texts), data, offsets), length)
    doc = np.searchsorted(offsets, begin, side="right") - 1
    sorted_, covered = [], repeats._covered
    monkeypatch.setattr(repeats, "SORTED_BYTES", 4000)
    monkeypatch.setattr(repeats, "_covered", lambda data, *rest: sorted_.append(len(data)) or covered(data, *rest))
    stretch, place, windows = repeats._repeated(data, begin, count + length - 1, doc, key, length)
    found = {int(begin[s] + p + i) for s, p, n in zip(stretch, place, windows, strict=True) for i in range(n)}
    seen, expected = {}, set()
    for d, text in enumerate(texts):
        for i in range(len(text) - length + 1):
            if seen.setdefault(text[i : i + length], d) < d:
                expected.add(int(offsets[d]) + i)
    assert found == expected and len(expected) > 299 * 21
    assert max(sorted_, default=0) <= 2 * 4000


def test_a_phrase_in_every_text_gathers_no_part_of_the_corpus(spark):
    # made-up texts: one phrase, shorter than a passage, stands in all of them between other letters
    draw = np.random.default_rng(4)
    letters = lambda n: bytes(draw.integers(97, 123, n, dtype=np.uint8)).decode()
    phrase = letters(35)
    rows = [(i, letters(60) + phrase + letters(60)) for i in range(600)]
    rows += [(600 + i, rows[i][1][20:140]) for i in range(20)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    common = repeats._common_keys(table, 50, len(rows))
    part = next(textbytes.text_slices(pa.array([r[1] for r in rows])))
    _, (starts, counts, keys) = repeats._dealt(part, np.arange(len(rows)), *repeats._runs(part, 50), common, 50)
    assert len(common) and np.unique(keys, return_counts=True)[1].max() < 30
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(table).collect()}
    assert found == removed_by_hand(rows, 50)
