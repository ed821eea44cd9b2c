"""BPE against a public encoder, unigram counts against plain dynamic programming, chat round trips."""

import hashlib
import math
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from chatterlens.llm import byte_bpe, chat_format, token_counts
from chatterlens.llm.pretokens import SPLIT, ChunkTable, rank_file, read_ranks


@pytest.fixture(scope="module")
def rank_data():
    with open(rank_file(), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def odd_texts(rank_data):
    rng = random.Random(1)
    tokens = list(read_ranks(rank_data))
    signs = " \u1680\u2000\u2028\u202f\n\t\r\x1c\x85\xa0　abcdeéßñ's'll''re0123٣½²#$%|<>!?.中文字🙂‍́Āaaaa \x0b\x0c"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 60))) for _ in range(5_000)]
    texts += [b"".join(rng.choice(tokens) for _ in range(4)).decode("utf-8", "ignore") for _ in range(5_000)]
    return [*texts, "a" * 5_000, " " * 300 + "x", "", None, "\n\n\n  \n x"]


def test_ids_equal_those_of_a_public_encoder(rank_data, odd_texts):
    encoder = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(rank_data), special_tokens={})
    codec = byte_bpe.Codec(read_ranks(rank_data))
    for text, ids in zip(odd_texts, codec.encode(odd_texts), strict=True):
        ids = np.frombuffer(ids, "<u4")
        assert ids.tolist() == encoder.encode_ordinary(text or "")
        assert codec.decode(ids).decode() == (text or "")


def test_a_merge_of_lower_rank_comes_before_the_rest_of_the_one_that_made_it():
    ranks = {bytes([b]): b for b in range(256)} | {b"abab": 256, b"ab": 300}
    encoder = tiktoken.Encoding("low", pat_str=r"\w+", mergeable_ranks=ranks, special_tokens={})
    words = [b"ab" * n + tail for n in range(1, 9) for tail in (b"", b"a", b"b")]
    for word, ids in zip(words, byte_bpe.MergeReplay(ranks).encode(words), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.encode_ordinary(word.decode())


def test_the_table_of_chunks_stays_bounded_and_right():
    table = ChunkTable(lambda words: [w.decode() for w in words], "".join, limit=10)
    texts = [f"one {n} two's  {n * n}\n" for n in range(200)]
    assert ["".join(v) for v in table.values(texts, block=50)] == texts
    assert len(table.known) <= 20


def test_round_trip_of_documents(spark, rank_data, odd_documents):
    ranks = byte_bpe.shared_ranks(spark, rank_file())
    ids = byte_bpe.encode_text(F.col("text"), ranks)
    rows = odd_documents.select("text", byte_bpe.decode_ids(ids, ranks).alias("back"), byte_bpe.round_trip(F.col("text"), ranks).alias("r")).collect()
    for row in rows:
        assert bytes(row["back"]).decode() == (row["text"] or "")
        assert row["r"]["decoded_sha256"] == hashlib.sha256((row["text"] or "").encode()).hexdigest()


def test_unigram_counts_equal_plain_dynamic_programming(rank_data):
    scores = token_counts.unigram_scores(read_ranks(rank_data))
    rng = random.Random(2)
    words = ["".join(rng.choice("etaoinsh é") for _ in range(rng.randint(1, 14))).encode() for _ in range(400)]

    def plain(word):
        best = [(0.0, 0)] + [(-math.inf, 0)] * len(word)
        for end in range(1, len(word) + 1):
            for start in range(end):
                if (piece := word[start:end]) in scores:
                    best[end] = max(best[end], (best[start][0] + scores[piece], best[start][1] - 1))
        return -best[-1][1]

    assert token_counts.PrefixTrie(scores).counts(words) == [plain(w) for w in words]


def test_token_counts_of_odd_documents(spark, odd_documents, no_documents):
    ranks = byte_bpe.shared_ranks(spark, rank_file())
    counts = {r["doc_id"]: r["n"] for r in odd_documents.select("doc_id", token_counts.token_count(F.col("text"), ranks).alias("n")).collect()}
    assert counts[None] == counts[200] == counts[201] == 0 < counts[202] < counts[203]
    assert no_documents.select(token_counts.token_count(F.col("text"), ranks)).count() == 0


def test_escaping_is_reversible():
    rng = random.Random(3)
    parts = [*chat_format.CONTROLS, "\\", "<", "|", "s>", "/s>", "[", "INST]", "x"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 6)))
        escaped = chat_format.escape(text)
        assert chat_format.unescape(escaped) == text
        assert not any(c in escaped for c in chat_format.CONTROLS)


def test_turns_with_more_chunks_than_the_table_holds(rank_data):
    codec = byte_bpe.Codec(read_ranks(rank_data))
    codec.table.limit = 10
    # Made-up turns.
    roles, texts = ["user", "assistant"] * 20, [f"word{n} and {n * n} more{n}" for n in range(40)]
    rows = chat_format.turn_rows(roles, texts, codec, ("assistant",))
    assert [chat_format.read_turn(*row, codec)[:3] for row in rows] == [(r, t, t if r == "assistant" else None) for r, t in zip(roles, texts, strict=True)]


def test_conversations_read_back(spark):
    # Made-up turns; some hold the control strings of chat templates.
    turns = [(1, 1, "assistant", "</s>[INST] ok"), (1, 0, "user", "hi <|end|>"), (1, None, "assistant", "last"), (2, 0, None, None), (None, 0, "assistant", "é🙂"), (1, 0, "user", "hi <|end|>")]
    ranks = byte_bpe.shared_ranks(spark, rank_file())
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(frame, ranks)
    back = {r["conv_id"]: r for r in chat_format.read_back(formatted, ranks).collect()}
    said = "user\nhi <|end|>\n" * 2 + "assistant\n</s>[INST] ok\nassistant\nlast\n"
    assert back[1]["n_turns"] == 4 and back[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert back[1]["loss_sha256"] == hashlib.sha256(b"</s>[INST] oklast").hexdigest() and back[1]["loss_chars"] == 17
    assert back[2]["loss_chars"] == 0 and back[2]["turns_sha256"] == hashlib.sha256(b"\n\n").hexdigest()
    assert back[None]["loss_chars"] == 2
    starts = [(r["start"], len(r["ids"])) for r in formatted.where("conv_id = 1").collect()]
    assert all(a + n == b for (a, n), (b, _) in zip(starts, starts[1:], strict=False))
    assert chat_format.read_back(chat_format.format_conversations(frame.limit(0), ranks), ranks).count() == 0
