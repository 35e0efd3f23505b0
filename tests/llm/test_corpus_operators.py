"""Corpus operators on small inputs made up for the tests, against brute force,
exact round trips or results worked out by hand."""

import os
import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from govlens.llm import (
    extraction,
    fingerprints,
    language_model,
    mixing,
    near_duplicates,
    packing,
    quality,
    token_codes,
    toxicity,
    vector_search,
)
from govlens.llm.pieces import PieceEncoder
from govlens.llm.shared import join_uneven, tokenizer_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double"


def words(seed, count):
    """Invented words, the same for the same seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 8))) for _ in range(count)]


def documents(spark, texts, sources=None):
    sources = sources or ["web"] * len(texts)
    rows = [(i, t, None, s, None, 0.5) for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, DOCS)


ODD_TEXTS = [None, "", " ", "one", "one", "two words here", " ".join(words(1, 30_000))]


def test_token_codes_give_back_every_id():
    ids = np.array([0, 255, 256, 65_535, 65_536, 2**32 - 1, 7] * 700, np.uint32)
    codes = token_codes.TokenCodes(token_codes.TokenCodes.pack([4, 9], [7, len(ids) - 7], ids))
    assert (codes.ids() == ids).all()
    assert [codes[i] for i in range(0, len(ids), 37)] == ids[::37].tolist()
    with pytest.raises(IndexError):
        codes[len(ids)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_tokenize_like_the_whole_text(name):
    encoder = PieceEncoder(tokenizer_path(name), 0)
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "\x1c", "\x85", " ", "it's", "Don't", "7", ".", ",", "été", "é", "<|endoftext|>"]
    for _ in range(2_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        ids = np.frombuffer(next(encoder.encode([text])), "<u4")
        assert ids.tolist() == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 0], repr(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_plain_words_go_to_the_model_directly(name):
    encoder = PieceEncoder(tokenizer_path(name), 0)
    whole = encoder.tokenizer
    # Letters that change their number or their form when normalised, and other scripts.
    odd = ["\u0130stanbul", "\u1112\u1161\u11ab", "\u039f\u03a3", "\u6587\u5b57", "e\u0301t\u00e9", "\u017fs", "\u00aa", "x\u0e33"]
    text = "".join(a + w + b for w in odd + words(5, 50) for a in ("", " ", "\n", "\n ", ".") for b in ("", ".", ",", "'s", ".,"))
    for each in [text, *odd, *(f" {w}," for w in odd)]:
        ids = np.frombuffer(next(encoder.encode([each])), "<u4").tolist()
        assert ids == [*whole.encode(each, add_special_tokens=False).ids, 0], repr(each)
    plain = "\n".join(f"{' '.join(words(seed, 20))}, and so on." for seed in range(9))
    encoder.tokenizer = SimpleNamespace(normalizer=whole.normalizer, model=whole.model)
    ids = np.frombuffer(next(encoder.encode([plain])), "<u4").tolist()
    assert ids == [*whole.encode(plain, add_special_tokens=False).ids, 0]


def test_encoded_documents_are_in_order(spark):
    docs = documents(spark, ODD_TEXTS)
    blocks = token_codes.encode_documents(docs, tokenizer_path("byte_bpe_50k.json"))
    rows = sorted(token_codes.documents_in(blocks).collect())
    assert [r["doc_id"] for r in rows] == list(range(len(ODD_TEXTS)))
    assert rows[0]["n_tokens"] == rows[1]["n_tokens"] == 1
    assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(rows, rows[1:]))
    assert token_codes.documents_in(blocks.limit(0)).count() == 0


def test_packing_loses_nothing_and_pads_nothing(spark):
    pieces = packing.pack_documents(documents(spark, ODD_TEXTS), tokenizer_path("word_bpe_49k.json"), size=64).toPandas()
    for _, own in pieces.sort_values("start").groupby("doc_id"):
        assert sum(len(i) // 4 for i in own["ids"]) == own["doc_tokens"].iloc[0]
        assert own["start"].tolist() == [0, *np.cumsum([len(i) // 4 for i in own["ids"]])[:-1]]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        lengths = [len(i) // 4 for i in own["ids"]]
        assert own["offset"].tolist() == [0, *np.cumsum(lengths)[:-1]]
        assert sum(lengths) <= 64 and sum(lengths).bit_count() == 1


def test_mixing_targets_and_copies(spark):
    # Weights 5, 2, 1 over 300, 300 and 400 words: a stops at 600, and the other
    # 900 words are shared 2 to 1.
    texts = [" ".join(words(i, 10)) for i in range(100)]
    sources = ["a"] * 30 + ["b"] * 30 + [None] * 40
    sizes = documents(spark, texts, sources).select(F.col("doc_id").alias("key"), "source", mixing.word_count(F.col("text")).alias("size"))
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert targets == pytest.approx({"a": 600, "b": 600, None: 300})
    taken = mixing.copies(sizes, mixing.source_targets(sizes)).toPandas()
    assert taken["copies"].between(0, 2).all() and len(taken) == 100
    got = taken.assign(words=taken["copies"] * taken["size"]).groupby("source", dropna=False)["words"].sum()
    assert sorted(got) == [300, 600, 600]
    assert mixing.mix(documents(spark, ODD_TEXTS)).columns == [c.split()[0] for c in DOCS.split(", ")]
    assert mixing.mix(documents(spark, ODD_TEXTS).limit(0)).count() == 0


def test_mixing_with_null_and_repeated_ids(spark):
    # All ids are null or repeated, and some rows are wholly alike.
    texts = [" ".join(words(i // 2 if i % 3 else i, 5 + i % 7)) for i in range(60)]
    docs = documents(spark, texts, ["a"] * 20 + ["b"] * 40)
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") % 4 > 0, F.floor(F.col("doc_id") / 8)))
    rows, mixed = (Counter((r["doc_id"], r["source"], r["text"]) for r in d.collect()) for d in (docs, mixing.mix(docs)))
    assert set(mixed) <= set(rows) and all(n <= 2 * rows[k] for k, n in mixed.items())
    taken = mixing.taken_words(docs).collect()
    assert len(taken) == 60 and all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in taken)
    for source_size, target in {(r["source_size"], r["target"]) for r in taken}:
        # Within one document, the longest of which has 11 words, times two.
        assert abs(sum(r["taken"] for r in taken if r["source_size"] == source_size) - target) <= 22


def test_near_duplicates_and_clean_documents(spark):
    long = words(5, 400)
    near = [*long[:200], "changed", *long[201:]]
    texts = [" ".join(long), " ".join(near), " ".join(words(6, 400)), None, "", " ".join(long)]
    docs = documents(spark, texts)
    classes = dict(near_duplicates.duplicate_classes(docs).collect())
    assert classes == {0: 0, 1: 0, 2: 2, 3: 3, 4: 3, 5: 0}
    assert {r["doc_id"] for r in near_duplicates.keep_one_each(docs).collect()} == {0, 2, 3}
    assert near_duplicates.keep_one_each(docs.limit(0)).count() == 0


def test_near_duplicates_close_to_the_threshold(spark):
    # Every changed word changes five of 396 shingles: 8 changes leave a
    # similarity of 356 / 436 = 0.817, and 9 leave 351 / 441 = 0.796.
    texts = []
    for i in range(40):
        text = words(100 + i, 400)
        changed = list(text)
        for at in range(8 + i % 2):
            changed[20 + 40 * at] = "changed"
        texts += [" ".join(text), " ".join(changed)]
    classes = dict(near_duplicates.duplicate_classes(documents(spark, texts)).collect())
    assert [classes[2 * i + 1] == 2 * i for i in range(40)] == [i % 2 == 0 for i in range(40)]


def test_near_duplicates_against_all_pairs(spark):
    """Large groups of equal and of slightly changed texts, and ids that repeat."""
    texts = []
    for i in range(12):
        base = words(200 + i, 120)
        for j in range(1 + 5 * (i % 4)):
            changed = list(base)
            if j % 3:
                changed[10 * (j % 12)] = "changed"
            texts.append(" ".join(changed))
    texts += [None, "", "one two", "one two"]
    docs = documents(spark, texts)
    shared_id = documents(spark, texts[:1]).withColumn("doc_id", F.lit(len(texts) - 1).cast("long"))
    found = near_duplicates.duplicate_classes(docs.union(shared_id)).toPandas()
    assert len(found) == len(texts) + 1 and found.groupby("doc_id")["class_id"].nunique().max() == 1

    units = [near_duplicates.regions(t or "") for t in texts]
    least = list(range(len(texts)))
    pairs = [(a, b) for a in least for b in range(a) if near_duplicates.likeness(units[a], units[b]) >= 0.8]
    for a, b in [*pairs, (len(texts) - 1, 0)]:
        low, high = sorted((least[a], least[b]))
        least = [low if c == high else c for c in least]
    assert dict(zip(found["doc_id"], found["class_id"])) == dict(enumerate(least))


def test_near_duplicates_among_many_similar_texts(spark):
    """Two texts that are alike, in buckets whose centers are too far from both."""
    base = words(304, 400)

    def changed(places, word="other"):
        text = list(base)
        for at in places:
            text[5 * at + 4] = f"changed{at}"
        text[5 * places[-1] + 4] = word
        return " ".join(text)

    # Each changed word changes five of 396 shingles. The first two differ in 8
    # places, which leaves 0.817, and in 11 from the others, which leaves 0.756.
    texts = [changed([0, 1, *range(2, 6)]), changed([0, 1, *range(6, 10)])]
    texts += [changed(range(10 + 5 * i, 15 + 5 * i), f"variant{j}") for i in range(12) for j in range(4)]
    docs = documents(spark, texts)
    classes = dict(near_duplicates.duplicate_classes(docs).collect())
    assert classes == {0: 0, 1: 0, **{i: i - (i - 2) % 4 for i in range(2, 50)}}


def test_links_that_merge_classes_do_not_grow_with_the_pairs():
    """All texts of two kinds are alike pair by pair; one link for each text is enough."""
    units = [near_duplicates.regions(" ".join([*words(400 + i % 2, 200), f"end{i}"])) for i in range(60)]
    found = near_duplicates.merging_links(list(range(60)), list(range(60)), units, 0.8)
    assert len(found) == 58 and all((a - b) % 2 == 0 for a, b in found)
    classes = [i % 2 if i < 50 else i for i in range(60)]
    assert len(near_duplicates.merging_links(list(range(60)), classes, units, 0.8)) == 10


def test_near_duplicates_in_blocks_of_a_large_bucket(spark, monkeypatch):
    """Links between blocks of a bucket are found like those inside one."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    texts = spark.createDataFrame([(i, " ".join([*words(500 + i // 2, 100), f"end{i}"])) for i in range(20)], "doc_id long, text string")
    members = texts.select(F.lit(7).cast("long").alias("key"), "doc_id")
    groups = near_duplicates.groups_between_classes(members, spark.createDataFrame([], "node long, to long"))
    assert groups.groupBy("group", "part").count().agg(F.max("count")).first()[0] < 20
    found = near_duplicates.links(texts, groups).collect()
    assert {tuple(sorted(pair)) for pair in found} == {(i, i + 1) for i in range(0, 20, 2)}


def test_uneven_join_equals_a_plain_join(spark):
    rows = spark.range(3_000).select("id", F.when(F.col("id") < 2_000, 7).otherwise(F.col("id")).alias("key"))
    sizes = rows.where("key != 2500").groupBy("key").agg(F.count("*").alias("size"))
    joined = join_uneven(rows, sizes, ["key"], "size", 3_000)
    assert sorted(joined.collect()) == sorted(rows.join(sizes, "key").collect())


def test_components_of_a_long_path(spark):
    pairs = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in near_duplicates.components(pairs).collect()} == {(i, 0) for i in range(1, 41)}


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, (300, 40)).astype(float)
    vectors[50:60] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 40)]
    codes = spark.createDataFrame(rows, "vec_id long, v array<double>").select("vec_id", vector_search.integer_codes("v", 1).alias("code"))
    found = vector_search.nearest(codes, F.col("vec_id") % 20 == 0, 7).toPandas().sort_values(["query_id", "rank"])
    for query, own in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:7]
        assert own["vec_id"].tolist() == order and own["score"].tolist() == scores[order].tolist()
    assert found["query_id"].nunique() == 15


def test_every_query_embedding_has_twenty_partners(spark, scratch):
    vectors = np.random.default_rng(3).normal(size=(60, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = vector_search.nearest_embeddings(spark, scratch).toPandas()
    ranks = found.groupby("query_id")["rank"].apply(sorted).to_dict()
    assert ranks == {query: list(range(1, 21)) for query in (0, 20, 40)}


def test_fingerprints_and_radius(spark):
    docs = documents(spark, ODD_TEXTS)
    bits = dict(fingerprints.fingerprints(docs, ["doc_id"]).collect())
    assert bits[0] == bits[1] and bits[3] == bits[4] != bits[5] and len(bits) == len(ODD_TEXTS)
    rng = random.Random(4)
    numbers = [rng.getrandbits(63) for _ in range(20)]
    numbers += [n ^ sum(1 << b for b in rng.sample(range(63), k)) for n in numbers for k in (1, 3, 4)]
    df = spark.createDataFrame([(n,) for n in numbers], "bits long")
    found = {tuple(r) for r in fingerprints.within_radius(df, df).collect()}
    assert found == {(a, b) for a in numbers for b in numbers if (a ^ b).bit_count() <= 3}


def test_language_model_against_brute_force(spark):
    vocabulary = words(8, 30)
    rng = random.Random(9)
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(60)] + ["zq Xj qqz " * 20, None, "", "one one ONE"]
    docs = documents(spark, texts).repartition(3, "doc_id")
    scores = language_model.score_texts(docs, F.col("doc_id") % 4 != 0).toPandas().set_index("doc_id").sort_index()

    tokens = [[*(t or "").lower().split(), "\n"] for t in texts]
    learned = [t for i, t in enumerate(tokens) if i % 4]
    single = Counter(w for t in learned for w in t)
    double = Counter(p for t in learned for p in zip(["\n", *t], t))
    total, kinds = sum(single.values()), len(single)
    assert len(scores) == len(texts) and set(scores["train_tokens"]) == {total}
    for i, t in enumerate(tokens):
        alone = [(single[w] + 1) / (total + kinds + 1) for w in t]
        mixed = [
            (double[p] / single[p[0]] + a) / 2 if single[p[0]] else a for p, a in zip(zip(["\n", *t], t), alone)
        ]
        row = scores.loc[i]
        assert (row["n_tokens"], row["n_known"]) == (len(t), sum(single[w] > 0 for w in t))
        assert np.isclose(row["base_score"], np.log10(alone).sum())
        assert np.isclose(row["score"], np.log10(mixed).sum())


def test_language_model_does_not_depend_on_blocks(monkeypatch):
    texts = [" ".join(words(i % 7, 40)) for i in range(30)]
    frame = pd.DataFrame({"doc_id": range(30), "learn": [i % 3 > 0 for i in range(30)], "text": texts})

    def scores(block_tokens, parts):
        monkeypatch.setattr(language_model, "BLOCK_TOKENS", block_tokens)
        blocks = pd.concat(language_model.read_blocks(iter([frame])), ignore_index=True)
        blocks["block"] = range(len(blocks))
        counted = pd.concat(language_model.count_parts(iter([blocks]), parts))
        answers = pd.concat([language_model.add_up(rows) for _, rows in counted.groupby("part")])
        size = int(answers["tokens"].sum()), int(answers["kinds"].sum())
        found = [
            language_model.score_block(blocks[blocks["block"] == b], answers[answers["block"] == b], *size) for b in blocks["block"]
        ]
        return len(blocks), pd.concat(found, ignore_index=True)

    (one, whole), (many, cut) = scores(10**6, 1), scores(100, 5)
    assert one == 1 and many > 5
    pd.testing.assert_frame_equal(whole, cut)


def test_language_model_without_training_text(spark):
    scores = language_model.score_texts(documents(spark, ODD_TEXTS), F.lit(False)).toPandas()
    assert len(scores) == len(ODD_TEXTS) and (scores["score"] == 0).all() and (scores["n_known"] == 0).all()
    assert language_model.score_texts(documents(spark, ODD_TEXTS).limit(0), F.lit(True)).count() == 0


def test_extraction_takes_the_article_alone():
    page = """<html><head><title>T</title><script>var a="<p>x</p>";</script></head><body>
    <nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies on this page.</div>
    <article><h1>Title &amp; more</h1><p>A long first   paragraph of the article,<br>with a break.<p>Short.
    <form><input name="q">Search</form></article><section id="comments"><p>First!</p></section><footer>Imprint</footer></body>"""
    assert extraction.main_text(page) == "Title & more\nA long first paragraph of the article, with a break.\nShort."
    assert extraction.main_text("") == "" and extraction.main_text("plain < text") == "plain < text"


LONG, SHORTER = "A long paragraph of the article with many words. " * 13, "Another paragraph of the same article. " * 9


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_extraction_takes_all_sections_of_an_article(tag):
    menu = "<nav><a href='/'>Home</a></nav>"
    page = f"<body>{menu}<{tag}><section><p>{LONG}</p></section><section><p>{SHORTER}</p></section></{tag}></body>"
    assert extraction.main_text(page) == f"{LONG.strip()}\n{SHORTER.strip()}"
    if tag != "div":
        page = f"<body>{menu}<{tag}><h1>Title</h1><div><p>{LONG}</p></div></{tag}></body>"
        assert extraction.main_text(page) == f"Title\n{LONG.strip()}"


@pytest.mark.parametrize("name", ["layout with-sidebar", "no-sidebar", "has-comments"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_extraction_keeps_an_article_in_a_box_with_a_misleading_name(name, tag):
    sidebar = "<div class='sidebar'><a href='/a'>Other</a> <a href='/b'>pages</a></div>"
    comments = "<div id='comments'><article><p>First!</p></article></div>" if tag == "article" else ""
    article = f"<{tag}><p>{LONG}</p><p>{SHORTER}<span class='ad'>Buy</span></p></{tag}>"
    for page in (f"<div class='{name}'>{sidebar}{article}{comments}</div>", f"<main><div id='{name}'>{article}</div>{comments}</main>"):
        assert extraction.main_text(f"<body>{page}</body>") == f"{LONG.strip()}\n{SHORTER.strip()}"


def test_extraction_keeps_a_page_that_is_one_form():
    menu, search = "<nav><a href='/'>Home</a></nav>", "<div class='search'><input name='q'>Search</div>"
    for article in (f"<p>{LONG}</p><p>{SHORTER}</p>", f"<article><p>{LONG}</p><p>{SHORTER}</p></article>"):
        page = f"<body><form action='/page'>{menu}<div>{article}</div></form></body>"
        assert extraction.main_text(page) == f"{LONG.strip()}\n{SHORTER.strip()}"
    page = f"<body><article><p>{LONG}</p><form>Your name <input></form><p>{SHORTER}</p></article>{search}</body>"
    assert extraction.main_text(page) == f"{LONG.strip()}\n{SHORTER.strip()}"


def test_extraction_closes_elements_without_end_tags():
    page = f"<body><article><p>{LONG}<p class='ad'>Buy now<p>{SHORTER}<ul><li>one<li class='share'>Share this<li>two</ul><p>End</article></body>"
    assert extraction.main_text(page) == f"{LONG.strip()}\n{SHORTER.strip()}\none\ntwo\nEnd"
    page = f"<body><article><p>{LONG}</p><table><tr><td class='ad'>Buy<td>kept<tr><td>last</table><dl><dt>a<dd class='ad'>b<dt>c</dl></article></body>"
    assert extraction.main_text(page) == f"{LONG.strip()}\nkept\nlast\na\nc"


def labelled(spark):
    """Invented documents: good prose, shouting, and prose with an insult."""
    texts, labels = [], []
    for i in range(300):
        text = words(i, 60)
        kind = i % 6
        if kind == 0:
            text = [w.upper() + "!!" for w in text]
        if kind == 1:
            text[20:20] = ["blockhead"]
        texts.append(" ".join(text))
        labels.append((i, int(kind != 0), int(kind == 1)))
    return documents(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_classifiers_on_held_out_documents(spark):
    docs, labels = labelled(spark)
    held_out = {r["doc_id"] for r in docs.where(F.crc32(F.col("doc_id").cast("string")) % 5 == 0).collect()}
    good = {r["doc_id"] for r in quality.keep_good(docs, labels).collect()}
    assert all((i in good) == (i % 6 != 0) for i in held_out)
    calm = {r["doc_id"] for r in toxicity.drop_toxic(docs, labels).collect()}
    assert all((i in calm) == (i % 6 != 1) for i in held_out)


def test_quality_learns_from_few_labels_among_many_documents(spark):
    docs, labels = labelled(spark)
    more = documents(spark, [" ".join(words(1000 + i, 30)) for i in range(2_000)]).withColumn("doc_id", F.col("doc_id") + 1_000)
    model = quality.fit_quality(docs.union(more), labels, sample=150)
    scores = {r["doc_id"]: r["score"] for r in quality.quality_scores(docs.drop("score"), model).collect()}
    good, bad = ([s for i, s in scores.items() if (i % 6 == 0) == wanted] for wanted in (False, True))
    assert min(good) > max(bad)


def test_classifiers_without_labels_and_with_odd_texts(spark):
    docs, none = documents(spark, ODD_TEXTS), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.keep_good(docs, none).count() == toxicity.drop_toxic(docs, none).count() == len(ODD_TEXTS)
    assert quality.keep_good(docs.limit(0), none).columns == docs.columns


def test_misspelt_and_quoted_terms():
    lexicon = toxicity.FuzzyLexicon({"blockhead": 5.0, "oaf": 4.0})
    assert lexicon.match("blockhead") == lexicon.match("blockheads") == 5.0
    for misspelt in ("blokhead", "blockheaad", "blackhead"):
        assert 0 < lexicon.match(misspelt) < 5
    assert lexicon.match("oak") == lexicon.match("black") == 0
    meant = toxicity.match_features("you blockhead", lexicon, {})
    quoted = toxicity.match_features('he said "blockhead" then', lexicon, {})
    assert quoted[0] < meant[0]


def test_whole_pipeline(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    packed = corpus_pipeline.run(spark, folder)
    assert packed.count() > 0 and packed.columns[:2] == ["doc_id", "start"]
