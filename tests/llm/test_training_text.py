"""Token counts, packing, chat formatting, quality scores and the pipeline; all texts are made up."""

from __future__ import annotations

import random
import zlib
from array import array
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from kgloom.llm import chat, jobs, packing, quality, token_counts, tokenizer

ODD_TEXTS = [
    "", " ", "a", "a b", " a  b ", "a\n b", "a \nb\t\tc", "don't I'll", "x" * 3000, "a " * 50, " a b c", "é\U0001f600 ß1२",
    "<|endoftext|> a", "\x1c a\x1f b", "trailing ", "line.\nNext line, 12 3/4!",
]


@pytest.fixture(scope="module")
def source():
    return tokenizer.definition()


def test_token_ids_match_the_tokenizer(source, prose):
    whole = Tokenizer.from_str(source)
    encode = tokenizer.Encoder(source).encode
    rng = random.Random(0)
    bits = [" ", "\n", "  ", "a", "Öl", "12", "'s", "!?", "the"]
    mixed = ["".join(rng.choices(bits, k=20)) for _ in range(500)]
    for text in ODD_TEXTS + mixed + [prose(1, 500)] * 2:
        assert encode(text) == array("I", whole.encode(text, add_special_tokens=False).ids).tobytes(), repr(text)


def test_packed_pieces_give_every_document_back(spark, docs_of, source, prose):
    texts = ODD_TEXTS + [prose(k, random.Random(k).randint(1, 900)) for k in range(300)] + [None]
    encode = tokenizer.Encoder(source).encode
    rows = packing.pack_documents(docs_of(texts), "doc_id", "text", source).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) > 0 and r.ids_crc32 == zlib.crc32(array("I", r.ids).tobytes())
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, text in enumerate(texts):
        pieces = sorted(documents[doc_id], key=lambda r: r.start)
        ids = [i for r in pieces for i in r.ids]
        assert array("I", ids).tobytes() == encode(text or "") + bytes(4)
        assert {r.doc_tokens for r in pieces} == {len(ids)}
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
    sizes = []
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        ends = np.cumsum([0, *(r.length for r in pieces)]).tolist()
        assert [r.offset for r in pieces] == ends[:-1]
        sizes.append(ends[-1])
    assert max(sizes) == 1024 and sum(s < 1024 for s in sizes) <= 8  # one a partition at most


@pytest.mark.parametrize(
    "lengths", [[], [1], [1024], [1025], [600] * 50, [700, 700, 700], [1] * 5000, list(range(1, 2100, 7))]
)
def test_packing_fills_all_sequences_but_the_last(lengths):
    sequences = packing.pack(lengths, 1024)
    seen = sorted(piece for s in sequences for piece in s)
    at = defaultdict(int)
    for doc, start, length in seen:
        assert start == at[doc] and length > 0
        at[doc] += length
    assert [at[k] for k in range(len(lengths))] == lengths
    assert sum(sum(n for _, _, n in s) < 1024 for s in sequences) <= 1


def test_repeat_counts_reach_a_histogram_that_can_be_reached():
    columns = packing.combinations()
    wanted = np.zeros(columns.shape[1])
    wanted[[3, 50, 200]] = 10, 20, 5
    histogram = columns @ wanted
    found = packing.repeat_counts(histogram, columns, steps=3000)
    assert found.min() >= 0 and np.abs(columns @ found - histogram).max() < 0.1


def greedy(pieces, word):
    """Greedy longest match, piece by piece."""
    count, at = 0, 0
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in pieces), None)
        if end is None:
            return 1
        count, at = count + 1, end
    return count


def test_token_counts_match_greedy_matching(docs_of, source, odd_docs, no_docs):
    rng = random.Random(4)
    small = {b" ", b" a", b"a", b"ab", b"abcd", b"b", b"bc", b"bcda", b"cda", b" abcdx", b"d", b"dabc", b"c"}
    word = lambda: "".join(rng.choices("abcdx", [5, 5, 5, 5, 1], k=rng.randint(1, 15)))
    texts = [" ".join(word() for _ in range(30)) for _ in range(50)]
    for pieces in (small, set(tokenizer.vocabulary(source))):
        for r in token_counts.count_tokens(docs_of(texts), "doc_id", "text", pieces).collect():
            words = [b" " + w.encode() for w in texts[r.doc_id].split()]
            assert (r.n_words, r.n_tokens) == (len(words), sum(greedy(pieces, w) for w in words))
    assert token_counts.count_tokens(odd_docs, "doc_id", "text", small).count() == odd_docs.count()
    assert token_counts.count_tokens(no_docs, "doc_id", "text", small).count() == 0


def test_conversations_read_back_unchanged(spark):
    """Texts made of bits of control marks, in any order of rows."""
    rng = random.Random(6)
    bits = ["<", "|", "<|", "|>", "\\", "<\\|", "im_end", "<|im_end|>\n", "<|im_start|>assistant\n"]
    bits += ["é\U0001f600", "\n", "a", ""]
    write = lambda: "".join(rng.choice(bits) for _ in range(rng.randint(0, 9)))
    role = lambda: rng.choice(["user", "assistant", "a\nb\\n", None])
    rows = [(c, t, role(), rng.choice([write(), write(), None])) for c in range(80) for t in range(6)]
    shuffled = spark.createDataFrame(rng.sample(rows, len(rows)), "c long, t long, r string, x string")
    typed = shuffled.withColumn("p", chat.text_parts(F.col("x")))
    for r in chat.format_conversations(typed, "c", "t", "r", "p").collect():
        want = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        assert chat.read_turns(r.formatted) == want
        learnt = [chat.unescape(r.formatted[s.start : s.end]) for s in r.loss_spans]
        assert learnt == [text for role, text in want if role == "assistant"]


def test_attachments_become_placeholders(spark):
    # type, text, uri, width, height, seconds, pages
    content = [
        ("text", "<", None, None, None, None, None),
        ("text", "|see", None, None, None, None, None),
        ("image", None, "a.png", 56, 57, None, None),
        ("audio", None, "b.wav", None, None, 1.5, None),
        ("document", None, "c.pdf", None, None, None, 2),
    ]
    schema = f"c long, t long, r string, p array<{chat.PART}>"
    turns = spark.createDataFrame([(1, 0, "user", content), (1, 1, "assistant", None)], schema)
    (row,) = chat.format_conversations(turns, "c", "t", "r", "p").collect()
    assert row.formatted == (
        "<|im_start|>user\n<\\|see<|image_1|><|audio_2|><|document_3|><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    assert [(a.uri, a.tokens, row.formatted[a.start :][:4]) for a in row.attachments] == [
        ("a.png", 6, "<|im"), ("b.wav", 38, "<|au"), ("c.pdf", 2000, "<|do"),
    ]


def test_quality_scores_hold_on_unseen_documents(spark, docs_of, prose):
    """Good prose against shouting, symbols and repetition."""
    spoil = [
        lambda t: t.upper().replace(" ", "!! "),
        lambda t: t.replace(" ", "*** "),
        lambda t: " ".join(t.split()[:2] * 40),
    ]
    texts = [spoil[k % 9](prose(k, 80)) if k % 9 < 3 else prose(k, 80) for k in range(900)]
    labels = spark.createDataFrame([(k, int(k % 9 >= 3)) for k in range(0, 900, 2)] + [(1, None)], "doc_id long, quality int")
    scored = quality.score_documents(docs_of(texts), "doc_id", "text", labels, "doc_id", "quality").collect()
    unseen = [r.predicted == int(r.doc_id % 9 >= 3) for r in scored if r.doc_id % 2]
    assert np.mean(unseen) > 0.97 and all(0 <= r.score <= 1 for r in scored)


def test_share_of_distinct_words_counts_words():
    import numpy as np

    words = np.random.default_rng(0).integers(0, 1 << 63, 20_000).astype(np.uint64)
    vectors = np.zeros((quality.WORDS, quality.DIMENSIONS), np.float32)
    features = quality.pool(vectors, np.concatenate((words, words, words)), np.array([0, 20_000, 60_000]))
    assert features[:, -1].tolist() == pytest.approx([1, 0.5])


def test_quality_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(4, 1), (6, 0)], "doc_id long, quality int")
    for known in (labels, labels.where("false")):
        given = ("doc_id", "text", known, "doc_id", "quality")
        assert quality.score_documents(odd_docs, *given).count() == odd_docs.count()
        assert quality.keep_good(odd_docs, *given).columns == odd_docs.columns
        assert quality.score_documents(no_docs, *given).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.001"])
def test_pipeline_stages_keep_columns_and_never_add_rows(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, base).checkpoint()
        assert left.schema == docs.schema or left.columns == docs.columns
        assert 0 < left.count() <= docs.count() and left.join(docs, "doc_id", "left_anti").count() == 0
        docs = left
    packed = corpus_pipeline.run(spark, base)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES])
def test_pipeline_stages_take_empty_tables(spark, data_root, stage):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where("doc_id < 0")
    assert stage(spark, docs, f"{data_root}/sf0.001").count() == 0


def test_held_out_accuracy_on_the_tables(spark, data_root):
    base = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{base}/labels.parquet")
    rows = jobs.score_quality(spark, base).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
