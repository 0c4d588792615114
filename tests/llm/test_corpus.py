"""Corpus operators against brute force on small texts, all made up for these tests."""

from __future__ import annotations

import glob
import hashlib
import random
import time

import numpy as np
import pytest

pytest.importorskip("starforge.llm")

import corpus_pipeline
from starforge.llm import (
    bpe, contamination, jaccard, outliers, pagetext, quality, repeats, shards, toxicity, training)
from starforge.session import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, score string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "s", "ed", "ing"]) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    long = prose(1, 900)
    near = long.replace(" alpha ", " changed ", 1)
    texts = [None, "", "  \n", "one", "one", "two words", long, long, near, prose(2, 300) + "\n" + long[:900],
             "x" * 3000, "héé ñ " * 200, prose(3, 60)]
    rows = [(i, t, "en", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[6], (None, "no key", None, None)], SCHEMA)


def texts_of(docs) -> list[str]:
    return [r["text"] or "" for r in docs.collect()]


def test_encoding_long_texts_in_chunks_equals_encoding_them_whole(docs):
    vocabulary = bpe.read_vocabulary()
    whole = bpe._encoding(vocabulary)
    coded = bpe.encode_texts(docs, vocabulary, chunk_chars=500, overlap_chars=60)
    expected = sorted(whole.encode_ordinary(t) for t in texts_of(docs))
    assert sorted(r["token_ids"] for r in coded.collect()) == expected
    assert sorted(bytes(r["decoded"]) for r in bpe.decode_tokens(coded, vocabulary).collect()) == sorted(
        t.encode() for t in texts_of(docs))


def test_chunks_may_begin_anywhere_in_white_space(spark):
    vocabulary = bpe.read_vocabulary()
    texts = ["x" * i + "one\n\ntwo\t\tthree \n\n\tfour  five" * 8 for i in range(60)]
    coded = bpe.encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary,
                             chunk_chars=60, overlap_chars=30)
    assert {r["doc_id"]: r["token_ids"] for r in coded.collect()} == {
        i: bpe._encoding(vocabulary).encode_ordinary(t) for i, t in enumerate(texts)}


def test_repeat_removal_equals_brute_force(docs):
    raw = [t.encode() for t in texts_of(docs)]
    seen: dict[bytes, int] = {}
    for text in raw:
        for i in range(len(text) - 399):
            seen[text[i:i + 400]] = seen.get(text[i:i + 400], 0) + 1
    expected = []
    for text in raw:
        gone = set()
        for i in range(len(text) - 399):
            if seen[text[i:i + 400]] > 1:
                gone.update(range(i, i + 400))
        expected.append(bytes(b for i, b in enumerate(text) if i not in gone))
    assert sorted(bytes(r["kept"]) for r in repeats.remove_repeats(docs).collect()) == sorted(expected)


def test_repeats_are_found_before_whole_texts_are_shuffled(docs):
    plan = repeats.remove_repeats(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1  # only the step that cuts the texts is left


def test_repeated_passages_of_over_50_words_go_whatever_their_bytes(spark):
    draw = random.Random(9)
    word = lambda: "".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(1, 6)))
    passages = [" ".join(word() for _ in range(n)) for n in (50, 51, 57, 120)]
    ideographs = "".join(chr(draw.randrange(0x4E00, 0x9FA0)) for _ in range(51))
    rows = [(2 * i + j, f"before{i}{j} {p if j else p.replace(' ', chr(10), 3)} after{i}{j}")
            for i, p in enumerate([*passages, ideographs]) for j in (0, 1)]
    rows.append((10, "a broken \ufffd character"))  # made up, as crawled pages have it
    found = {r["doc_id"]: r["text"].split() for r in corpus_pipeline.cut_repeats(
        spark, spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_chars long"), "").collect()}
    assert found == {i: text.split() if i in (0, 1, 10) else [text.split()[0], text.split()[-1]] for i, text in rows}


def test_similarity_classes_link_copies_and_leave_others(docs):
    found = {r["doc_id"]: r["component_id"] for r in jaccard.similarity_classes(docs).collect() if r["doc_id"] is not None}
    assert found[7] == found[8] == found[6] == 6 and found[4] == 3
    assert all(found[i] == i for i in (0, 1, 2, 5, 9, 10, 11, 12))


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_similarity_classes_of_edited_copies_equal_brute_force(spark, size, percent):
    """Families without their original, whose members differ by about as much as a link allows."""
    draw, texts = random.Random(5), []
    for family, words in enumerate((70, 150, 400)):
        base = prose(20 + family, words).split()
        for _ in range(60):
            copy = list(base)
            for _ in range(draw.randint(1, 2 + words // 50)):  # few new words, so edits are often shared
                copy[draw.randrange(words)] = draw.choice(["new", "other", f"word{draw.randrange(50)}"])
            texts.append(" ".join(copy))
    sets = [{tuple(w[i:i + size]) for i in range(len(w) - size + 1)} for w in (t.split() for t in texts)]
    label = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    found = jaccard.similarity_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                       words=size, percent=percent)
    assert len(set(label)) > 10
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == {
        i: (len(sets[i]), label[i]) for i in range(len(sets))}


def test_pipeline_drops_copies_with_a_sixth_added(spark):
    text = prose(30, 300)
    docs = spark.createDataFrame([(1, text), (2, text + " " + prose(31, 50)), (3, prose(32, 300))], "doc_id long, text string")
    assert jaccard.keep_one_of_each_class(docs).count() == 3
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").count() == 2


def test_shingles_are_kept_on_storage_only_once(spark, docs):
    """They take as much room as the texts, so the table they come from goes once the distinct sets are written."""
    root = checkpoint_root(spark).removeprefix("file:")
    earlier = set(glob.glob(f"{root}/starforge-*"))
    jaccard.similarity_classes(docs).count()
    written = set(glob.glob(f"{root}/starforge-*")) - earlier
    assert sum("shingles" in spark.read.parquet(path).columns for path in written) == 1


def test_one_row_of_each_class_stays(docs):
    kept = jaccard.keep_one_of_each_class(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(set(ids) & {6, 7, 8}) == 1 and len(set(ids) & {3, 4}) == 1 and {0, 1, 2, 5, 9, None} <= set(ids)


def test_benchmark_overlap_finds_whole_short_items_and_windows(spark, docs):
    copied = prose(1, 900).split()[100:120]
    items = spark.createDataFrame([(1, " ".join(copied)), (1, " ".join(copied)), (2, "TWO words"), (3, None)],
                                  "item_id long, text string")
    found = {r["doc_id"]: r for r in contamination.benchmark_overlap(docs, items).collect()}
    assert found[6]["n_hit"] == 20 and {m["item"] for m in found[6]["matches"]} == {"1"}
    assert max(m["n_words"] for m in found[6]["matches"]) == 20
    assert (found[5]["n_hit"], found[5]["n_words"]) == (2, 2) and found[0]["n_words"] == 0
    empty = contamination.benchmark_overlap(docs, items.limit(0))
    assert empty.where("n_hit > 0").isEmpty() and empty.where("n_words > 0").count() > 5


def test_shards_keep_copies_together_and_sizes_near_equal(spark):
    rows = [(i, prose(i % 400, 20 + i % 7)) for i in range(1000)]
    placed = shards.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    texts = dict(rows)
    of_text, sizes, slots = {}, [0] * 8, [set() for _ in range(8)]
    for r in placed:
        assert of_text.setdefault(texts[r["doc_id"]], r["shard"]) == r["shard"]
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].add(r["slot"])
    assert max(sizes) - min(sizes) < 4000 and all(s == set(range(len(s))) for s in slots)
    assert len(placed) == 1000


def test_statistics_and_rules(docs):
    rows = {r["doc_id"]: r for r in outliers.judge_documents(docs, groups=("lang", "score")).collect()}
    assert rows[0]["n_words"] == 0 and rows[0]["base_failed"] and not rows[0]["kept"]
    assert rows[11]["n_repeat_words"] == 400 and rows[11]["word_chars"] == 800


def test_main_text_leaves_out_everything_around_the_article():
    page = """<html><head><title>t</title></head><body><nav><a href=/>Home</a></nav><div class="ad">Buy, now.</div>
        <article><h1>Head</h1><p>One, two &amp; three.<p>Four <b>five</b>.</p></article>
        <div class="comments"><p>First!</p></div><footer>&copy; x</footer><script>var a="</p>";</script></body></html>"""
    assert pagetext.main_text(page) == "Head\nOne, two & three.\nFour five."
    assert pagetext.main_text(None) == pagetext.main_text("") == pagetext.main_text("<p></p>") == ""


def test_main_text_survives_an_open_head_and_a_form_around_the_page():
    article = "<h1>Head</h1><p>One, two and three.<p>Four, five."
    search = "<form action=/find><p>Find, here.</p></form>"
    for page in (f"<html><head><meta charset=utf-8><title>T <b></title><style>p {{}}</style><body>{search}{article}",
                 f"<head><title>T</title><link rel=icon href=x><div>{article}</div>{search}",
                 f"<head><title>T</title></head><body><form id=page><nav>Home</nav><div>{article}</div></form>",
                 f"<body><form><main>{article}</main></form><div class=ad>{'Buy, now. ' * 20}</div>"):
        assert pagetext.main_text(page) == "Head\nOne, two and three.\nFour, five."


def test_main_text_drops_parts_with_little_text_whatever_their_names():
    article = "<h1>Head</h1><div class=k1><p>One, two and three; four.</p></div><p>Five, six. Seven and eight.</p><ul><li>Nine.</ul>"
    for page in (f"<div class=xq>Buy, now.</div><article>{article}</article><div class=zz>Made by x.</div>",
                 f"<div class=p1><div class=xq>Buy, now.</div><div class=p2>{article}</div><div class=zz><p>Made by x.</div></div>"):
        assert pagetext.main_text(page) == "Head\nOne, two and three; four.\nFive, six. Seven and eight.\nNine."


def test_main_text_takes_broken_pages_in_linear_time():
    def seconds(page: str) -> float:
        start = time.process_time()
        pagetext.main_text(page)
        return time.process_time() - start
    for piece in ("<script ", "<div>a", "<a href='", "</section>", "<!-- ", "<div></p>", "<p <b>"):
        assert seconds(piece * 20_000) < 40 * seconds(piece * 1_000) + 1
    assert pagetext.main_text("<p>One, two.</p><script>" + "<script " * 9) == "One, two."


def test_classifiers_learn_a_made_up_rule_and_score_held_out_texts(spark):
    rows = [(i, prose(i, 80) + (" gruntlow" if i % 2 else ""), i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.where("doc_id < 300"), table.where("doc_id < 300").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(table.where("doc_id >= 300"), model).collect()
    assert sum((r["score"] >= 0.5) == bool(r["toxic"]) for r in scored) >= 95

    rows = [(i, prose(i, 80) if i % 2 else "## ".join(prose(i, 80).split()), i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    fitted = quality.train(table.where("doc_id < 300"), table.where("doc_id < 300").select("doc_id", "quality"))
    scored = quality.score_quality(table.where("doc_id >= 300"), fitted).collect()
    assert sum((r["score"] >= 0.7) == bool(r["quality"]) for r in scored) >= 95
    assert quality.train(table, table.where("quality = 1").select("doc_id", "quality")) is None


def test_classifiers_learn_from_every_labelled_document(spark):
    table = spark.range(9_000).selectExpr("id doc_id", "'some words' text", "cast(id % 3 = 0 as int) toxic").repartition(3)
    texts, counts = training.labelled_texts(table, table.select("doc_id", "toxic"), "toxic")
    assert sum(counts.values()) == 9_000 and training.share_of_ones(counts) == 1 / 3
    seen = training.total(texts, lambda labelled: sum((np.bincount(labels, minlength=2) for _, labels in labelled), np.zeros(2)), 2)
    assert seen.tolist() == [6_000, 3_000]


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    vocabulary = bpe.read_vocabulary()
    for result in (bpe.encode_texts(none, vocabulary), repeats.remove_repeats(none), jaccard.similarity_classes(none),
                   outliers.judge_documents(none, groups=("lang",)), shards.assign_shards(none), quality.score_quality(none, None),
                   toxicity.score_toxicity(none, None), pagetext.extract_main_text(none, "text", "text")):
        assert result.count() == 0


def test_digests_describe_ids_and_text(docs):
    vocabulary = bpe.read_vocabulary()
    row = bpe.token_digests(docs.where("doc_id = 5"), vocabulary).first()
    ids = bpe._encoding(vocabulary).encode_ordinary("two words")
    assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert row["decoded_sha256"] == hashlib.sha256(b"two words").hexdigest()
