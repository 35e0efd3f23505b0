"""Exact copies, token alignment and spelling forms against brute force, on texts
made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from govlens.llm import alignment, exact_duplicates, spelling
from govlens.llm.shared import tokenizer_path
from test_corpus_operators import ODD_TEXTS, documents, words


@pytest.mark.parametrize("block_bytes", [1, 4, 4096])
def test_equal_texts_and_only_those_are_copies(spark, block_bytes):
    texts = [t for t in ODD_TEXTS if t is None or len(t) < 100] + ["é" * 9, "é" * 9 + "e", "abcdabcd", "abcd", "abcdabcdabcd", "abcdabcd", "é" * 9]
    texts += ["".join(random.Random(i % 40).choices("ab", k=i % 9)) for i in range(120)]
    rows = {r["doc_id"]: r for r in exact_duplicates.copy_groups(documents(spark, texts), block_bytes).collect()}
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    assert len(rows) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            digest = hashlib.sha256(text.encode()).hexdigest()
            assert tuple(rows[i])[1:] == (max(ids), len(ids), i == max(ids), digest)


def test_copies_with_repeated_and_missing_ids(spark):
    rows = [(1, "x", "a"), (1, "x", "b"), (1, "y", "c"), (None, "y", "d"), (None, "z", "e"), (None, "z", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, stays_id string")
    found = exact_duplicates.copy_groups(docs)
    assert found.where("kept").count() == 3 and {r["group_size"] for r in found.collect()} == {2}
    kept = exact_duplicates.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [(0, "z"), (1, "x"), (1, "y")]
    assert exact_duplicates.keep_one_each(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def aligner():
    return alignment.Aligner(tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))


TEXTS = ["One day, it's over -- isn't it?  Yes\n\n so  ", "été 日本語のテキスト 😀", "<|endoftext|> <s>", "\t", " ", "a\x00b", "x" * 50, " \n b \x1c c"]


def test_words_are_encoded_like_the_whole_text(aligner):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    rng = random.Random(1)
    parts = [*TEXTS, *words(4, 40), " ", "  ", "\n", ".", "7"]
    for text in TEXTS + ["".join(rng.choices(parts, k=8)) for _ in range(500)]:
        first, second = aligner.tokens(" " + text)
        assert first.tolist() == reference.encode(" " + text, add_special_tokens=False).ids
        assert second.tolist() == aligner.pieces.encode(text)
    assert aligner.tokens(" ") is None and aligner.tokens(" a▁b") is None


def brute_alignment(aligner, text):
    spans = []
    for ids, table in zip(aligner.tokens(" " + text), (aligner.first, aligner.second)):
        ends = np.cumsum([len(table[i]) for i in ids]).tolist()
        spans.append(list(zip([0, *ends], ends, ids.tolist())))
    links = Counter((i, j) for a, b, i in spans[0] for c, d, j in spans[1] if max(a, c) < min(b, d))
    common = sorted({b for _, b, _ in spans[0]} & {d for _, d, _ in spans[1]})
    groups = ["|".join(",".join(str(i) for _, e, i in s if a < e <= b) for s in spans) for a, b in zip([0, *common], common)]
    return groups, links


def test_fragments_compose_in_any_order(aligner):
    rng = random.Random(2)
    for text in [*TEXTS, " ".join(words(5, 60)), "日本語のテキスト" * 9]:
        groups, links = brute_alignment(aligner, text)
        tokens, size = aligner.tokens(" " + text), len((" " + text).encode())
        for _ in range(10):
            cuts = [None, *sorted(rng.sample(range(1, size), min(size - 1, 6))), None]
            parts = [aligner.fragment(tokens, a, b) for a, b in zip(cuts, cuts[1:])]
            while len(parts) > 1:
                at = rng.randrange(len(parts) - 1)
                parts[at : at + 2] = [aligner.compose(*parts[at : at + 2])]
            assert parts[0].groups == ";".join(groups) + ";"
            assert Counter(zip((parts[0].links >> 32).tolist(), (parts[0].links & 0xFFFFFFFF).tolist())) == links


@pytest.mark.parametrize("size", [25, 1_000_000])
def test_alignment_of_documents(spark, aligner, size):
    texts = [*TEXTS, None, "", "a▁b", " ".join(words(6, 300)), " ".join(words(6, 200))]
    rows = alignment.align_documents(documents(spark, texts), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"), size)
    rows = {r["doc_id"]: r for r in rows.collect()}
    assert len(rows) == len(texts)
    alone = {i: brute_alignment(aligner, t) for i, t in enumerate(texts) if t and "▁" not in t}
    common = Counter(link for _, links in alone.values() for link in links)
    for i, row in rows.items():
        groups, links = alone.get(i, ([], Counter()))
        assert row["groups_sha256"] == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        assert (row["n_groups"], row["n_links"]) == (len(groups), links.total())
        assert row["count_sum"] == sum(common[k] * n for k, n in links.items())
        best = {k for k in links if common[k] == max(n for other, n in common.items() if other[0] == k[0])}
        assert row["n_best"] == sum(links[k] for k in best)


def test_ranges_cover_a_text_once():
    for text in [" " + " ".join(words(7, 200)), " " + "x" * 500 + " y" * 90, " x"]:
        covered = b""
        for part, begin, end in alignment.ranges(text, 60):
            covered += part.encode()[begin or 0 : end]
        assert covered == text.encode()


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_forms_and_roots(spark):
    rng = random.Random(3)
    known = {"".join(rng.choices("abé", k=rng.randint(1, 7))): rng.choice([1, 2, 4, 9, 30]) for _ in range(700)}
    known |= {"a" * 5_000: 3, "a" * 4_999 + "b": 50}
    rows = {r["word"]: r for r in spelling.spelling_forms(spark.createDataFrame(list(known.items()), "word string, n long")).collect()}
    assert rows.keys() == known.keys()
    form = {}
    for word, n in known.items():
        near = [w for w in known if one_edit(w, word)]
        best = min(near, key=lambda w: (-known[w], w), default=None)
        form[word] = best if best and known[best] >= 2 * n else None
        assert (rows[word]["n"], rows[word]["n_near"], rows[word]["form"]) == (n, len(near), form[word])
        assert rows[word]["form_n"] == known.get(form[word])
    for word in known:
        root = word
        while form[root]:
            root = form[root]
        assert rows[word]["root"] == root


def test_words_of_texts(spark):
    docs = documents(spark, ["One ONE Éa été-x", None, "", "one"])
    assert Counter(r["word"] for r in spelling.word_runs(docs).collect()) == {"one": 3, "Éa": 1, "été": 1, "x": 1}
    assert spelling.vocabulary(spelling.word_runs(docs), 3, 2).collect() == [("one", 3)]
    assert spelling.spelling_forms(spelling.vocabulary(spelling.word_runs(docs.where(F.lit(False))))).count() == 0
