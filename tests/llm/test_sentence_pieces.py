import hashlib
import random
from unittest import mock

import pyarrow as pa
import pytest

from flightpulse.llm import queries
from flightpulse.llm.sentence_pieces import (
    ChunkCache,
    decode,
    encode,
    load_model,
    build_frequent_chunk_table,
)
from tests.frames import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_documents_df,
    generate_text,
)


@pytest.fixture(scope="module")
def model(model_path):
    return load_model(model_path)


@pytest.mark.parametrize("table_bytes", [0, 2**20])
def test_mixed_whitespace_and_markers_match_sentencepiece(model, table_bytes):
    rng = random.Random(0)
    cache = ChunkCache(model, table_bytes)
    parts = [
        " ",
        " ",
        " " * 17,
        "▁",
        "a",
        "the",
        "\n",
        "\r",
        "é",
        "ā",
        "🙂",
        "<s>",
        "12",
        "\xa0",
    ]
    for _ in range(20):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(200)]
        assert cache.encode(pa.array(texts)).as_lists().to_pylist() == model.encode(
            texts
        )


def test_each_chunk_is_encoded_once_across_batches(model):
    model_spy = mock.Mock(wraps=model)
    cache = ChunkCache(model)
    with mock.patch.object(cache, "_model", model_spy):
        cache.encode(pa.array(["to be or not to be", "be"]))
        cache.encode(pa.array(["not  be"]))
    encoded_chunks = [
        chunk for call in model_spy.encode.call_args_list for chunk in call.args[0]
    ]
    assert encoded_chunks == ["to", "be", "or", "not", " be"]


def test_shared_table_stores_frequent_chunks_once_and_tasks_encode_cache_misses(
    spark, model
):
    docs_df = create_documents_df(
        spark, ["to be or", "not to", "be to", None, ""]
    ).repartition(5)
    shared_table = build_frequent_chunk_table(docs_df, model)
    expected = [
        {"chunk": word.encode(), "ids": model.encode(word)} for word in ("be", "to")
    ]
    assert shared_table.sort_by("chunk").to_pylist() == expected
    assert (
        build_frequent_chunk_table(docs_df, model, max_bytes=40).to_pylist()
        == expected[1:]
    )

    cache = ChunkCache(model, 0, shared_table)
    model_spy = mock.Mock(wraps=model)
    with mock.patch.object(cache, "_model", model_spy):
        for text in ("to be or", "not to be"):
            assert cache.encode(pa.array([text])).values.tolist() == model.encode(text)
    assert [call.args[0] for call in model_spy.encode.call_args_list] == [
        ["or"],
        ["not"],
    ]


@pytest.mark.parametrize("table_bytes", [0, 2000])
def test_table_size_limit_does_not_affect_results(
    spark, model, model_path, table_bytes
):
    texts = [generate_text(seed, 300) for seed in range(20)]
    docs_df = create_documents_df(spark, texts)
    assert build_frequent_chunk_table(docs_df, model, table_bytes).nbytes <= table_bytes
    assert collect_ordered_by_id(
        encode(docs_df, model_path, table_bytes=table_bytes), "ids"
    ) == model.encode(texts, add_eos=True)


def test_rejects_model_incompatible_with_whitespace_splitting(model):
    with mock.patch.object(model, "id_to_piece", lambda _: "of▁the"):
        with pytest.raises(ValueError, match="cross white space"):
            ChunkCache(model)
    with mock.patch.object(model, "normalize", str.lower), pytest.raises(
        ValueError, match="keep"
    ):
        ChunkCache(model)


def test_edge_case_and_long_texts_match_sentencepiece_and_round_trip(
    spark, model, model_path
):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 350_000), "x" * 100_000]
    non_null_texts = [text or "" for text in texts]
    encoded_df = encode(create_documents_df(spark, texts), model_path, add_start=True)
    expected = model.encode(non_null_texts, add_bos=True, add_eos=True)
    assert collect_ordered_by_id(
        decode(encoded_df, model_path), "ids", "decoded"
    ) == list(zip(expected, non_null_texts))


def test_decode_handles_null_and_empty_lists(spark, model, model_path):
    id_lists = [None, [], [None, *model.encode("hi")]]
    ids_df = create_df(spark, "doc_id long, ids array<int>", enumerate(id_lists))
    assert collect_ordered_by_id(decode(ids_df, model_path), "decoded") == [
        None,
        "",
        "hi",
    ]


def test_sample_data_digests_match_sentencepiece(spark, sample_dir, model):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = collect_ordered_by_id(
        queries.read_table(spark, sample_dir, "documents"), "text"
    )
    result = queries.piece_round_trip(spark, sample_dir)
    assert collect_ordered_by_id(
        result, "n_tokens", "ids_sha256", "decoded_sha256"
    ) == [
        (len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(model.decode(ids)))
        for ids in model.encode(texts, add_eos=True)
    ]
