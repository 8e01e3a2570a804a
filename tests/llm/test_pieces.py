"""Tests for SentencePiece tokenization using the reference library, exhaustive segmentation and round trips."""

import itertools
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from lendwright.llm import pieces, plans
from lendwright.llm.piece_lattice import segment_words
from lendwright.llm.piece_model import PieceModel
from lendwright.llm.pieces import decode, encode
from lendwright.sources.schemas import small_frame
from tests.llm.texts import make_documents, fail_first_attempt, prose

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  a  b ",
    "\n\t\x00",
    "<s> <0x41> <unk>",
    "日本語のテキスト 🦄𝔘",
    "é",
    "a" * 200,
    "=" * 97,
]
EDGE_CASE_TEXTS += [" " * 41 + "x", "ab" * 50_000, prose("long", 5000)]


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load()


@pytest.fixture(scope="module")
def library(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model.content)


def all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(1, max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def with_pieces(
    model: PieceModel, model_type: int, scores: dict[str, float]
) -> PieceModel:
    """Build a model with a custom vocabulary, keeping the control and byte pieces of `model`."""
    proto = ModelProto.FromString(model.content)
    del proto.pieces[max(model.byte_ids) + 1 :]
    proto.pieces.extend(
        ModelProto.SentencePiece(piece=piece, score=score)
        for piece, score in scores.items()
    )
    proto.trainer_spec.model_type, proto.normalizer_spec.add_dummy_prefix = (
        model_type,
        False,
    )
    return PieceModel(proto.SerializeToString())


def collect_segmentations(
    spark, words: list[str], model: PieceModel
) -> dict[str, list[int]]:
    return dict(
        segment_words(
            small_frame(spark, zip(words), {"word": "string"}), model
        ).collect()
    )


def test_plan_matches_sentencepiece_ids_and_round_trips(
    spark, corpus_dir, corpus_sql, library
):
    texts = corpus_sql("select text from documents order by doc_id")[0].to_pylist()
    encoded = plans.piece_ids(spark, corpus_dir).toArrow().sort_by("doc_id")
    assert encoded["ids"].to_pylist() == library.encode(texts)
    assert all(encoded["round_trips"].to_pylist())


@pytest.mark.parametrize("seed", range(3))
def test_segmentation_matches_bpe_for_random_merge_orders(spark, model, seed):
    rng = random.Random(seed)
    scores = {
        piece: -rng.randint(0, 12)
        for piece in all_strings("ab", 5)
        if rng.random() < 0.7
    }
    bpe_model = with_pieces(model, TrainerSpec.BPE, scores)
    words = all_strings("ab", 10) + ["aéb"]
    processor = SentencePieceProcessor(model_proto=bpe_model.content)
    assert collect_segmentations(spark, words, bpe_model) == dict(
        zip(words, processor.encode(words))
    )


def test_unigram_segmentation_maximizes_likelihood(spark, model):
    rng = random.Random(0)
    scores = {
        piece: -rng.randint(8, 80) / 8
        for piece in all_strings("ab", 4)
        if len(piece) == 1 or rng.random() < 0.6
    }
    piece_by_id = dict(enumerate(scores, max(model.byte_ids) + 1))

    def compute_best_score(word: str) -> float:
        return max(
            (
                scores[piece] + compute_best_score(word[len(piece) :])
                for piece in scores
                if word.startswith(piece)
            ),
            default=0,
        )

    for word, ids in collect_segmentations(
        spark, all_strings("ab", 7), with_pieces(model, TrainerSpec.UNIGRAM, scores)
    ).items():
        assert "".join(map(piece_by_id.get, ids)) == word and sum(
            scores[piece_by_id[piece_id]] for piece_id in ids
        ) == compute_best_score(word)


def test_edge_case_texts_round_trip_with_small_blocks(spark, model, library):
    docs = make_documents(
        spark, [(None, text) for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, None]]
    )
    rows = decode(encode(docs, model, block_bytes=50), model).toArrow().to_pylist()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) + 1
    for row in rows:
        assert row["ids"] == (
            None if row["text"] is None else library.encode(row["text"])
        )
        assert (row["decoded"], row["block"]) == (row["text"], "block")


def test_encode_uses_lattice_ids_after_task_retries(spark, model, monkeypatch):
    monkeypatch.setattr(
        pieces,
        "segment_words",
        lambda words, _: words.withColumn("ids", F.array(F.lit(-7))),
    )
    docs = fail_first_attempt(
        make_documents(spark, [(doc_id, prose(doc_id)) for doc_id in range(40)]).select(
            "text"
        )
    )
    assert encode(docs, model, block_bytes=2000).select(
        F.explode("ids")
    ).distinct().collect() == [(-7,)]


def test_encode_uses_lattice_ids_when_partitioning_changes(
    spark, model, monkeypatch, settings, tmp_path
):
    monkeypatch.setattr(
        pieces,
        "segment_words",
        lambda words, _: words.withColumn("ids", F.array(F.lit(-7))),
    )
    make_documents(spark, enumerate(map(prose, range(40)))).repartition(
        4
    ).write.parquet(f"{tmp_path}/docs")
    encoded = encode(spark.read.parquet(f"{tmp_path}/docs"), model)
    settings({"spark.sql.files.maxPartitionBytes": "2k"})
    assert encoded.select(F.explode("ids")).distinct().collect() == [(-7,)]


def test_encode_raises_for_word_missing_from_dictionaries(spark, model, monkeypatch):
    monkeypatch.setattr(
        pieces,
        "segment_words",
        lambda words, _: words.withColumn("ids", F.array(F.lit(7))).limit(1),
    )
    with pytest.raises(PythonException, match="in no dictionary"):
        encode(make_documents(spark, [(1, "two words")]), model).collect()


def test_decode_handles_edge_case_ids(spark, model, library):
    hello_ids = library.encode("hello world")
    truncated_utf8_ids = [library.piece_to_id("<0xE2>")]
    in_vocab_ids = [
        [],
        [1],
        [1, *hello_ids, 2],
        [0, *hello_ids],
        truncated_utf8_ids,
        hello_ids[1:],
    ]
    df = small_frame(
        spark, zip([*in_vocab_ids, None, [None, 10**6, -1]]), {"ids": "array<int>"}
    )
    expected = [*map(library.decode, in_vocab_ids), None, library.decode([0, 0, 0])]
    assert [row.decoded for row in decode(df, model).collect()] == expected


def test_handles_empty_table(spark, model):
    assert decode(encode(make_documents(spark, []), model), model).collect() == []


def test_rejects_model_without_byte_fallback(model, tmp_path):
    proto = ModelProto.FromString(model.content)
    proto.trainer_spec.byte_fallback = False
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="byte fallback"):
        PieceModel.load(str(tmp_path / "other.model"))
