"""Search, quotations and the pipeline, and every operator on an empty table."""

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tabula.llm import digest, language, mixing, perplexity, pieces, quality, quotes, repeats, simhash, topk


def test_top_k_matches_sorting_with_ties_and_unusable_vectors(spark):
    random = np.random.default_rng(0)
    rows = [(i, [float(x) for x in random.integers(-3, 4, 5) / 7]) for i in range(200)]
    rows += [(i, rows[3][1]) for i in range(200, 260)]
    rows += [(300, None), (320, [1.0, None, 0.0, 0.0, 0.0]), (340, [float("nan")] * 5), (360, [float("inf")] * 5), (None, [1.0] * 5)]
    table = spark.createDataFrame(rows, "id bigint, vector array<double>").repartition(3)
    found = topk.top_k(table, F.col("id") % 20 == 0, k=7, query_block=5).collect()
    whole = {i: np.floor(64 * np.array(v)) for i, v in rows[:260]}
    expected = []
    for q in range(0, 260, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == expected
    few = topk.top_k(table.filter("id < 3"), F.col("id") == 0, k=7).collect()
    assert {r.id for r in few} == {1, 2}


def test_quotations_lead_to_their_messages(spark):
    """Made-up messages: nested quotes, an unknown one, a repeated row, NULLs."""
    rows = [
        (1, 0, "a", "Hello there\nHow are you?"),
        (1, 1, "b", "Ann wrote:\n> how  ARE you?\nFine.\nAnd you?"),
        (1, 2, "a", "> Fine.\n> And you?\n> > How are you?\n\nGreat"),
        (1, 3, "b", "> hello there\nHi again"),
        (1, 4, "a", "> unknown line\nHm"),
        (1, 4, "a", "> unknown line\nHm"),
        (2, 0, "a", None),
        (None, 1, None, "> Fine.\nok"),
    ]
    found = quotes.link_replies(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    brief = sorted(((r.conv_id, r.thread, r.turn, r.reply_to, r.depth, r.text) for r in found), key=str)
    assert brief == sorted(
        [
            (1, 0, 0, None, 0, "Hello there\nHow are you?"),
            (1, 0, 1, 0, 1, "Fine.\nAnd you?"),
            (1, 0, 2, 1, 2, "Great"),
            (1, 0, 3, 0, 1, "Hi again"),
            (1, 4, 4, None, 0, "Hm"),
            (1, 4, 4, None, 0, "Hm"),
            (2, 0, 0, None, 0, None),
            (None, 1, 1, None, 0, "ok"),
        ],
        key=str,
    )


def test_replies_go_to_the_turn_that_wrote_most_of_the_quotation(spark):
    """Made-up messages of few different lines, so that many turns share them."""
    draw = random.Random(2)
    some = lambda most: [draw.choice("abcdef") for _ in range(draw.randint(1, most))]
    talks = {0: [("abc", ""), ("abd", ""), ("x", "abd")], 1: [("ab", ""), ("ax", ""), ("by", ""), ("z", "ab")]}
    talks |= {i: [(some(4), some(5) if draw.random() < 0.6 else "") for _ in range(12)] for i in range(2, 40)}
    rows = [(i, t, "a", "\n".join([*(f"> {x}" for x in quoted), *own])) for i, talk in talks.items() for t, (own, quoted) in enumerate(talk)]
    found = quotes.link_replies(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert len(found) == len(rows)
    for r in found:
        talk = talks[r.conv_id]
        votes = max(((sum(x in own for x in talk[r.turn][1]), t) for t, (own, _) in enumerate(talk[: r.turn])), default=(0, 0))
        assert r.reply_to == (votes[1] if votes[0] else None), (r, talk)


def test_deeper_quotations_link_where_the_nearer_message_is_missing(spark):
    """Made-up messages; turn 1, which the second answers, is not in the table."""
    rows = [(1, 0, "a", "one"), (1, 2, "a", "> lost\n> > one\ntwo"), (1, 3, "b", ">> two\n>>> one\nthree"), (1, 4, "a", "> three\n>> two\n>> one")]
    found = quotes.link_replies(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert sorted((r.turn, r.reply_to, r.thread, r.depth) for r in found) == [(0, None, 0, 0), (2, 0, 0, 1), (3, 2, 0, 2), (4, 3, 0, 3)]


def test_stages_keep_the_columns_and_clean_documents(spark, docs, rows):
    """The made-up rows twice, so that every id repeats."""
    kept = docs.union(docs)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, spark.createDataFrame(stage(spark, kept, "").collect(), docs.schema)
        assert kept.columns == docs.columns, name
        if name == "near_duplicates":
            ids = [r.doc_id for r in kept.collect()]
            assert len(ids) == len(set(ids)) and rows[0][0] in ids and rows[13][0] in ids
    assert kept.count() and corpus_pipeline.encode(spark, kept, "").count() == kept.count()


def test_stages_keep_clean_texts_without_an_id_of_their_own(spark, docs):
    """Made-up texts of random words; one id is shared with a text without letters."""
    draw = random.Random(8)
    texts = [" ".join("".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(60)) for _ in range(12)]
    ids = [None] * 4 + [7] * 4 + [1, 2, 3, 4]
    rows = [(i, t, "xx", "s", "a", 1, 2, "b") for i, t in zip([*ids, 7, None], [*texts, "12 34", "56 !"], strict=True)]
    kept = spark.createDataFrame(rows, docs.schema)
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = spark.createDataFrame(stage(spark, kept, "").collect(), docs.schema)
        assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted(zip(texts, ids, strict=True)), name
    mix = mixing.mix_sources(kept.withColumn("doc_id", F.xxhash64("text")))
    assert mix.filter("taken > 0").count() == 12
    assert {r.doc_id for r in corpus_pipeline.mix_to_weights(spark, kept, "").collect()} == set(ids)


def test_documents_go_by_the_language_of_their_text(spark, docs):
    """Made-up texts of two languages; one label is wrong and one is missing."""
    draw = random.Random(3)
    words = {"en": "the house and a river with many green trees".split(), "de": "das Haus und ein Fluss mit vielen Bäumen".split()}
    langs = ["en", "de"] * 15
    texts = [" ".join(draw.choices(words[lang], k=30)) for lang in langs]
    labels = ["de", None, *langs[2:]]
    rows = [(i, t, label, "s", "a", 1, 2, "b") for i, (t, label) in enumerate(zip(texts, labels, strict=True))]
    table = spark.createDataFrame([*rows, (99, "12 34", "en", "s", "a", 1, 2, "b")], docs.schema)
    every = corpus_pipeline.keep_known_languages(spark, table, "")
    assert sorted((r.doc_id, r.text, r.lang) for r in every.collect()) == list(zip(range(30), texts, langs))
    german = corpus_pipeline.keep_known_languages(spark, table, "", wanted=["de"])
    assert sorted(r.doc_id for r in german.collect()) == list(range(1, 30, 2))


def test_a_cut_keeps_replacement_characters_that_the_text_holds(spark, docs):
    """Made-up texts; the second shares a passage that begins and ends within a character, and holds odd characters."""
    shared = "0123456789 abcdefghij klmnopqrst uvwxyz ABCDEFGHIJ KLMNOP"
    rows = [(1, f"one \u00e9{shared}\u00e9 end", "xx", "s", "a", 1, 2, "b"), (2, f"\ufffd two \ufdd0r \u00e8{shared}\u00ea \ufdd0 \ufffdn", "xx", "s", "a", 1, 2, "b")]
    found = corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(rows, docs.schema), "").collect()
    # what is left of both letters is one whole one only by chance; here the second's first byte stays alone
    assert {r.doc_id: r.text for r in found}[1] == rows[0][1]
    cut = {r.doc_id: r.text for r in found}[2]
    assert cut.startswith("\ufffd two \ufdd0r ") and cut.endswith(" \ufdd0 \ufffdn") and shared not in cut


def test_the_mix_takes_any_column_names(spark):
    """Made-up rows with columns named like the mix's own."""
    names = ["doc_id", "text", "source", "m", "of_doc", "whole", "row", "taken", "part_from"]
    table = spark.createDataFrame([(i, f"w{i} " * 40, "s", 1, i, 3, 4, 5, 6) for i in range(6)], names)
    mixed = corpus_pipeline.mix_to_weights(spark, table, "")
    assert mixed.columns == names
    assert {(r.doc_id, r.of_doc, r.m, r.whole) for r in mixed.collect()} == {(i, i, 1, 3) for i in range(6)}


def test_every_operator_takes_an_empty_table(spark, nothing):
    counts = perplexity.count_words(nothing)
    lexicon = perplexity.read_lexicon(counts)
    model = quality.train_quality(nothing, nothing.select("doc_id", F.lit(1).alias("label")))
    messages = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    vectors = spark.createDataFrame([], "id bigint, vector array<float>")
    for found in (
        repeats.remove_repeats(nothing),
        simhash.near_duplicate_groups(nothing),
        pieces.decode_texts(pieces.encode_texts(nothing)),
        mixing.mixed_texts(nothing, mixing.mix_sources(nothing)),
        language.identify_language(nothing, language.learn_languages(nothing)),
        quality.score_quality(nothing, model),
        perplexity.score_documents(nothing, counts, lexicon, perplexity.train_network(nothing, lexicon)),
        digest.compare_with_edited(nothing, digest.entropy_ranks(nothing), 3),
        quotes.link_replies(messages),
        topk.top_k(vectors, F.col("id") % 20 == 0),
    ):
        assert found.count() == 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, "").count() == 0


def test_a_very_long_run_of_quote_marks_is_read(spark):
    """Made-up messages; one line has 200,000 marks and nothing else, one has a text behind as many."""
    rows = [(1, 0, "a", "one"), (1, 1, "b", ">" * 200_000 + "\ntwo"), (1, 2, "a", "> " * 100_000 + "one\nthree")]
    found = quotes.link_replies(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert sorted((r.turn, r.reply_to, r.text) for r in found) == [(0, None, "one"), (1, None, "two"), (2, 0, "three")]


def test_a_long_conversation_of_two_greetings_is_linked(spark):
    """Made-up messages: 20,000 turns that write one greeting or the other and quote both."""
    rows = [(1, t, "a", f"> hello\n> good day\n{'hello' if t % 3 else 'good day'}") for t in range(20_000)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(4)
    found = quotes.link_replies(table).collect()
    assert len(found) == len(rows) and all(r.reply_to == (r.turn - 1 if r.turn else None) and r.depth == r.turn for r in found)
